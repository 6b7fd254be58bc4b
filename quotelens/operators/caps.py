"""Market-cap tables: the current cap per ticker, weights, gaps and merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_caps(market_caps: DataFrame) -> DataFrame:
    """One row per ticker from its latest ``call_at``: ticker, market_cap, call_at.

    Ties in ``call_at`` keep the larger cap, so the choice is deterministic.
    """
    latest = F.max(F.struct(F.col("call_at"), F.col("market_cap")))
    return (
        market_caps.groupBy("ticker_symbol")
        .agg(latest.alias("_latest"))
        .select("ticker_symbol", F.col("_latest.market_cap").alias("market_cap"), F.col("_latest.call_at").alias("call_at"))
    )


def usable_caps(market_caps: DataFrame) -> DataFrame:
    """Tickers whose latest cap is not null: ticker_symbol, market_cap."""
    return latest_caps(market_caps).where(F.col("market_cap").isNotNull()).select("ticker_symbol", "market_cap")


def total_cap(caps: DataFrame) -> Column:
    """The sum of ``caps.market_cap`` as a scalar subquery column."""
    return caps.agg(F.sum("market_cap")).scalar()


def cap_weights(market_caps: DataFrame) -> DataFrame:
    """Each usable ticker's share of the total cap: ticker, market_cap, weight.

    Empty when the total is 0 or there are no caps.
    """
    caps = usable_caps(market_caps)
    total = total_cap(caps)
    weight = F.try_divide(F.col("market_cap").cast("double"), total.cast("double"))
    return caps.select("ticker_symbol", "market_cap", weight.alias("weight")).where(total != 0)


def missing_caps(raw_quotes: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Quoted tickers that staging drops for want of a usable cap.

    One row per ticker without a non-null latest cap, with its quote count,
    first and last call time, and why: ``no_cap_row`` or ``null_cap``.
    """
    quoted = raw_quotes.groupBy("ticker_symbol").agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.min("call_at").alias("first_call_at"),
        F.max("call_at").alias("last_call_at"),
    )
    caps = latest_caps(market_caps).select("ticker_symbol", F.col("market_cap").alias("_cap"), F.lit(True).alias("_has_row"))
    joined = quoted.join(caps, "ticker_symbol", "left").where(F.col("_cap").isNull())
    reason = F.when(F.col("_has_row").isNull(), F.lit("no_cap_row")).otherwise(F.lit("null_cap"))
    return joined.select("ticker_symbol", "quote_rows", "first_call_at", "last_call_at", reason.alias("reason"))


def upsert_caps(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge ``update`` into ``current`` by ticker.

    The update wins where it has a non-null cap; otherwise the current
    table's latest row stays; when neither has a cap the later row is kept.
    Merging the same update twice gives the same table.
    """
    cur = latest_caps(current).select(
        "ticker_symbol", F.struct("market_cap", "call_at").alias("_cur")
    )
    new = latest_caps(update).select("ticker_symbol", F.struct("market_cap", "call_at").alias("_new"))
    both = cur.join(new, "ticker_symbol", "full_outer")
    new_ok = F.col("_new").isNotNull() & F.col("_new.market_cap").isNotNull()
    cur_ok = F.col("_cur").isNotNull() & F.col("_cur.market_cap").isNotNull()
    later_new = F.col("_cur").isNull() | (
        F.col("_new").isNotNull() & (F.col("_new.call_at") >= F.col("_cur.call_at"))
    )
    chosen = (
        F.when(new_ok, F.col("_new"))
        .when(cur_ok, F.col("_cur"))
        .when(later_new, F.col("_new"))
        .otherwise(F.col("_cur"))
    )
    return both.select("ticker_symbol", chosen.alias("_c")).select(
        "ticker_symbol", F.col("_c.market_cap").alias("market_cap"), F.col("_c.call_at").alias("call_at")
    )


def cap_weight_drift(lookups: DataFrame) -> DataFrame:
    """Each ticker's share of total capitalisation, compared with its previous refresh.

    A refresh is all lookups of one date; a ticker's cap there is that of its
    latest lookup. A refresh in which a ticker has no cap is skipped for it.
    """
    day = F.to_date("call_at").alias("refresh_date")
    latest = lookups.groupBy(day, "ticker_symbol").agg(F.max(F.struct("call_at", "request_id", "market_cap")).alias("_latest"))
    caps = latest.select("refresh_date", "ticker_symbol", F.col("_latest.market_cap").alias("_cap")).where("_cap IS NOT NULL")
    totals = caps.groupBy("refresh_date").agg(F.sum(F.col("_cap").cast("decimal(38,0)")).alias("_total")).where("_total <> 0")
    weights = caps.join(totals, "refresh_date").select("refresh_date", "ticker_symbol", (F.col("_cap") / F.col("_total").cast("double")).alias("weight"))
    before = Window.partitionBy("ticker_symbol").orderBy("refresh_date")
    rows = weights.select("*", F.lag("refresh_date").over(before).alias("previous_date"), F.lag("weight").over(before).alias("previous_weight"))
    change = (F.col("weight") - F.col("previous_weight")).alias("weight_change")
    return rows.where("previous_date IS NOT NULL").select("refresh_date", "ticker_symbol", "previous_date", "previous_weight", "weight", change)


def caps_over_time(lookups: DataFrame) -> DataFrame:
    """Which cap each ticker had from when until when, by its successive lookups.

    Columns: ticker_symbol, market_cap, valid_from, valid_to (exclusive; null
    for the last) and cap_change, by which the sum of all caps rose at
    valid_from. A lookup without a cap ends the one before it.
    """
    latest = lookups.groupBy("ticker_symbol", "call_at").agg(F.max(F.struct("request_id", "market_cap")).alias("_latest"))
    in_order = Window.partitionBy("ticker_symbol").orderBy("valid_from")
    rows = latest.select("ticker_symbol", F.col("_latest.market_cap").alias("market_cap"), F.col("call_at").alias("valid_from"))
    known = F.coalesce("market_cap", F.lit(0))
    return rows.select("*", F.lead("valid_from").over(in_order).alias("valid_to"), (known - F.lag(known, 1, 0).over(in_order)).alias("cap_change"))


def total_caps_at(times: DataFrame, periods: DataFrame) -> DataFrame:
    """The sum of all caps in force at each time: call_at, total_cap.

    ``times`` has the column call_at, ``periods`` is ``caps_over_time``
    output. Changes are added up over the days first, one row a day, and then
    within each day, so days are summed in parallel.
    """
    changes = periods.select(F.col("valid_from").alias("call_at"), "cap_change").unionByName(times.select("call_at").distinct().withColumn("cap_change", F.lit(0).cast("bigint")))
    changes = changes.groupBy("call_at").agg(F.sum("cap_change").alias("_change")).withColumn("_day", F.to_date("call_at"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("_day").agg(F.sum("_change").alias("_sum")).select("_day", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    so_far = F.sum("_change").over(Window.partitionBy("_day").orderBy("call_at"))
    return changes.withColumn("_so_far", so_far).join(days, "_day").select("call_at", (F.col("_before") + F.col("_so_far")).alias("total_cap"))
