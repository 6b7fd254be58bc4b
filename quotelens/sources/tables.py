"""Reading input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens import schemas
from quotelens.sources import published


def table_path(base: str, name: str) -> str:
    """Location of input table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base`` with its declared schema: its current state if it is a published table."""
    path = table_path(base, name)
    if published.current(spark, path):
        return published.read(spark, path, schemas.TABLES[name]).drop(published.LOAD_COLUMN)
    return spark.read.schema(schemas.TABLES[name]).parquet(path)
