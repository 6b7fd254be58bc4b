"""Helpers for tables that jobs write between their steps, and for joins on keys that may be very frequent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.session import new_run_dir

SPREAD = 32
WHILE_SAVING = {
    # Has Spark delete a query's shuffle files when it ends, not when the driver next collects garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Long texts go to Python a few megabytes at a time. By default a batch has 10,000 rows, however long they are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back: later steps neither repeat its work nor depend on its executors."""
    spark = df.sparkSession
    folder = new_run_dir(spark, label)
    before = {name: spark.conf.get(name, None) for name in WHILE_SAVING}
    for name, value in WHILE_SAVING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(folder)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(folder)


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], by: str | Column, how: str = "left") -> DataFrame:
    """Join each row to its group, of which ``groups`` has one row per key.

    One key may hold a large share of all rows. Its rows are therefore dealt
    by ``by`` over 32 partitions, each of which gets a copy of the group's row.
    The copies are never broadcast: Spark would judge their size by one of them.
    """
    part = F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).hint("merge")
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"], how).drop("_part")


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in the only column of ``dropped``. Rows without an id stay.

    The ids are written first, so Spark knows their size and sends them to the texts when they are few.
    """
    ids = saved(dropped.toDF("_dropped"), "dropped-ids")
    return docs.join(ids, docs[id_col] == ids["_dropped"], "left_anti")
