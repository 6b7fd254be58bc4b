"""Data quality over raw quotes: the collection cutoff, repeats and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.functions.calendar import clock_before, local_time
from quotelens.functions.location import has_location_separator
from quotelens.functions.volume import parse_volume_decimal

# The collector's daily cutoff: quotes are taken only before this clock time.
CUTOFF_HOUR, CUTOFF_MINUTE = 16, 30


def before_close(raw_quotes: DataFrame, hour: int = CUTOFF_HOUR, minute: int = CUTOFF_MINUTE) -> DataFrame:
    """Raw quotes taken before the cutoff clock time, unchanged, repeats kept."""
    return raw_quotes.where(clock_before(F.col("call_at"), hour, minute))


def dedupe_quotes(raw_quotes: DataFrame) -> DataFrame:
    """One row per (ticker_symbol, call_at).

    Among rows sharing the pair the one with the largest price wins (nulls
    lowest), then the largest of the remaining columns in table order. The
    choice is an aggregate, so the result does not depend on partitioning;
    applying it twice changes nothing. Rows are first dealt into small parts,
    as the aggregate sorts what a task reads. Repeats are combined in each.
    """
    rest = [c for c in schemas.RAW_COLUMNS if c not in ("call_at", "ticker_symbol", "price")]
    best = F.max(F.struct("price", *rest))
    dealt = raw_quotes.withColumn("_part", F.monotonically_increasing_id() % 1024).hint("rebalance", "_part")
    agg = dealt.groupBy("ticker_symbol", "call_at").agg(best.alias("_best"))
    return agg.select(*[F.col(c) if c in ("call_at", "ticker_symbol") else F.col(f"_best.{c}").alias(c) for c in schemas.RAW_COLUMNS])


QUARANTINE_REASONS = ("bad_location", "bad_volume", "nonpositive_price", "null_price", "repeat")


def tag_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Raw quotes with ``reasons``, the sorted reasons each row is unusable
    for leaderboards (empty for a clean row); see ``quarantine_quotes``."""
    counted = raw_quotes.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    price = F.col("price")
    base = F.array_compact(
        F.array(
            F.when(~has_location_separator(F.col("hq_location")) | F.col("hq_location").isNull(), F.lit("bad_location")),
            F.when(F.col("total_vol").isNotNull() & parse_volume_decimal(F.col("total_vol")).isNull(), F.lit("bad_volume")),
            F.when(price <= 0, F.lit("nonpositive_price")),
            F.when(price.isNull() | F.isnan(price), F.lit("null_price")),
        )
    )
    copies = counted.select(
        *schemas.RAW_COLUMNS, base.alias("_base"), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    )
    reasons = F.when(F.col("_copy") > 1, F.array_sort(F.array_union(F.col("_base"), F.array(F.lit("repeat"))))).otherwise(
        F.col("_base")
    )
    return copies.select(*schemas.RAW_COLUMNS, reasons.alias("reasons"))


def quarantine_quotes(raw_quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw quotes into (clean, quarantined).

    Quarantined rows carry ``reasons``: the sorted distinct reasons among
    ``null_price``, ``nonpositive_price``, ``bad_volume`` (text that does not
    parse), ``bad_location`` (no comma-space) and ``repeat`` (every copy of an
    identical row but one). Identical rows are counted with an aggregate and
    expanded back into copies, so no row is compared with its neighbours.
    """
    tagged = tag_quotes(raw_quotes)
    clean = tagged.where(F.size("reasons") == 0).select(*schemas.RAW_COLUMNS)
    quarantined = tagged.where(F.size("reasons") > 0)
    return clean, quarantined


def localize_quotes(raw_quotes: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Quotes stamped by a UTC clock, with ``call_at`` in the exchange's local time; repeats and other columns stay as they are."""
    return raw_quotes.withColumn("call_at", local_time(F.col("call_at"), zone))
