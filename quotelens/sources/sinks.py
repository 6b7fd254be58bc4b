"""Writing tables: append and overwrite with checked modes and schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotelens import schemas
from quotelens.session import new_run_dir
from quotelens.sources import published

WRITE_MODES = ("append", "overwrite")


def check_mode(mode: str) -> str:
    """Accept ``append`` (the default elsewhere) or ``overwrite``; refuse the rest."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported write mode {mode!r}; use 'append' or 'overwrite'")
    return mode


def check_layout(df: DataFrame, expected: T.StructType, what: str) -> None:
    """Refuse a DataFrame whose columns, order or types differ from ``expected``."""
    if not schemas.same_layout(df.schema, expected):
        raise ValueError(
            f"{what}: expected columns {expected.simpleString()}, got {df.schema.simpleString()}"
        )


def write_parquet(df: DataFrame, path: str, mode: str = "append", partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the work folder and read it back.

    Used where a result is read several times: the plan runs once and later
    reads do not depend on recomputing it (or on a lost executor's blocks).
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        # Reading resolves the path at once and fails when it does not exist.
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table.

    Rerunning with the same rows appends nothing. The existing keys are
    read once and anti-joined, a shuffle on the keys on both sides.
    """
    check_layout(df, schema, path)
    existing = read_if_exists(df.sparkSession, path, schema)
    rows = df if existing is None else df.join(existing.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(path)


def replace_whole(df: DataFrame, root: str, schema: T.StructType, table: str | None = None) -> DataFrame:
    """Replace a table whole, so that readers see the old or the new rows.

    ``root`` becomes a published table (``quotelens.sources.published``), which
    ``read_table`` reads in its current state. The catalog table ``table``
    (when given) is turned over to the new rows too. Earlier versions are left
    for readers still using them. Returns the new version as read back.
    """
    spark = df.sparkSession
    rows = df.select(*schema.fieldNames())
    check_layout(rows, schema, root)
    (load,) = published.overwrite(rows, root).loads
    version = f"{root}/{published.LOAD_COLUMN}={load}"
    if table:
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=version, source="parquet", schema=schema)
    return spark.read.schema(schema).parquet(version)


def write_checked(df: DataFrame, path: str, schema: T.StructType, mode: str = "append") -> DataFrame:
    """Append ``df`` to (or, with ``overwrite``, replace) the table at ``path``.

    The mode and the batch's columns, order and types are checked before
    anything is written. Returns the table after the write.
    """
    check_mode(mode)
    check_layout(df, schema, path)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def point_view(spark: SparkSession, view: str, source: str) -> None:
    """Make ``view`` (``namespace.name``) show ``source``, a catalog table or parquet.`path`, from now on; what it showed before stays where it is."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.split('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source}")
