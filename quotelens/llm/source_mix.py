"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, target and repetition rate.

    Sources in code point order, null last, take the weights of ``cycle`` in
    turn. They share ``budget`` times all words by weight, but none gets more
    than ``most`` times its own; what it can't take goes to the others. Sorted
    by the share at which they fill up, all sources before some point are full
    and the rest share evenly, so running sums find the level directly.
    The windows run over one row per source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in cycle])
    totals = totals.withColumn("weight", F.get(weights, (position % len(cycle)).cast("int"))).withColumn("limit", F.col("source_size") * most)
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * budget - full_before) / weight_from
    totals = totals.withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    totals = totals.withColumn("level", F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return totals.select("source", "source_size", target.alias("target"), F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def copies_of(rate: Column, key: Column, seed: int) -> Column:
    """floor(rate) copies, and one more with the probability of the fraction. The draw is a hash of the key, so reruns agree."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """doc_id, source and size in words, written once so that texts are read a single time."""
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
    return saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.cast("long").alias("size")), "source-sizes")


def with_targets(rows: DataFrame, targets: DataFrame, source: Column) -> DataFrame:
    """Add source_size, target and rate to each row. Null is a source of its own, which a join on the name alone would miss.

    ``targets`` is a written table, so Spark knows its size: it goes to all
    tasks when small, else both sides are shuffled and large sources split.
    """
    named = lambda source: [F.coalesce(source, F.lit("")).alias("_source"), source.isNull().alias("_unnamed")]
    groups = targets.select(*named(F.col("source")), "source_size", "target", "rate")
    return rows.select("*", *named(source)).join(groups, ["_source", "_unnamed"], "left").drop("_source", "_unnamed")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0, **shares) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken, copies.

    Size is the number of words set apart by white space; a null text has
    none. A null source is a source of its own. Documents that share an id
    are drawn alike. An empty input gives an empty result. ``shares`` are the
    options of ``source_targets``.
    """
    sizes = source_sizes(docs, id_col, text_col, source_col)
    rows = with_targets(sizes, saved(source_targets(sizes, **shares), "source-targets"), F.col("source"))
    copies = copies_of(F.col("rate"), F.col("doc_id"), seed)
    return rows.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: each document as often as ``mixing_plan`` takes it, with the columns of ``docs``."""
    targets = saved(source_targets(source_sizes(docs, id_col, text_col, source_col), **shares), "source-targets")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"))
    rows = with_targets(rows, targets, F.col("row")[source_col])
    copies = copies_of(F.col("rate"), F.col("doc_id"), seed)
    return rows.where(copies > 0).select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("row.*")
