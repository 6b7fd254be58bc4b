"""Exact duplicates: a tree of merges over sorted runs of text digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import join_spread

RUN_SCHEMA = "run int, digest long, text_sha256 string, n_bytes int, keep_id long, group_size long"
SAME_TEXT = ["run", "digest", "text_sha256", "n_bytes"]


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce sorted rows to the first of each text, with the sizes of all its rows added up.

    Rows are one text only if the short digest, the SHA-256 digest and the
    length all agree. One open row is held from batch to batch.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        new = np.ones(rows.num_rows, dtype=bool)
        new[1:] = False
        for name in SAME_TEXT:
            values = rows.column(name).combine_chunks()
            new[1:] |= pc.not_equal(values.slice(1), values.slice(0, len(values) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        sizes = np.add.reduceat(rows.column("group_size").to_numpy(), starts)
        # The field stays as it came: a held row must fit the next batch in nullability too.
        merged = rows.take(starts).set_column(rows.column_names.index("group_size"), rows.schema.field("group_size"), pa.array(sizes))
        *_, last = merged.slice(merged.num_rows - 1).to_batches()
        held = last
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if held is not None:
        yield held


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", runs: int = 256, fan_in: int = 16
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are copies when identical. Each input partition's digests form a
    run; in every round ``fan_in`` runs are exchanged, sorted and merged into
    one, which keeps a single row per text. A text that fills a third of the
    corpus thus shrinks to one row per run before it meets itself again.

    ``keep`` says whether the smallest or the largest id of a group stays.
    A null text counts as empty. A null id stays only where a group has no
    other. Rows that share text and id are one document, kept or dropped
    together. An empty input gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"), F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"))
    first = F.col("keep_id").asc_nulls_last() if keep == "smallest" else F.col("keep_id").desc_nulls_last()
    merged = digests.select((F.spark_partition_id() % runs).alias("run"), "digest", "text_sha256", "n_bytes", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    merged = merged.sortWithinPartitions(*SAME_TEXT, first).mapInArrow(merge_sorted, RUN_SCHEMA)
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        merged = merged.repartition("run", "digest").sortWithinPartitions(*SAME_TEXT, first).mapInArrow(merge_sorted, RUN_SCHEMA)
    copied = merged.where("group_size > 1").select("text_sha256", "keep_id", "group_size")
    rows = join_spread(digests.select("doc_id", "text_sha256"), copied, ["text_sha256"], "doc_id")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep_id.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
