"""When tables were last written, and whether they are fresh enough."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.durations import is_fresh, limit_count, limit_unit
from quotelens.sources.sinks import materialize


def last_updated(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: its latest ``call_at`` (ticker_symbol null) and each ticker's.

    One ``rollup`` per table gives the per-ticker rows and the whole-table
    row in a single aggregation. Empty tables give no rows.
    Columns: table_name, ticker_symbol, last_updated.
    """
    parts = []
    for name, df in tables.items():
        agg = df.rollup("ticker_symbol").agg(
            F.max("call_at").alias("last_updated"), F.grouping("ticker_symbol").alias("_whole")
        )
        # A null ticker inside the table would collide with the whole-table row.
        agg = agg.where(((F.col("_whole") == 1) | F.col("ticker_symbol").isNotNull()) & F.col("last_updated").isNotNull())
        parts.append(agg.select(F.lit(name).alias("table_name"), "ticker_symbol", "last_updated"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY = ["table_name", "_whole", "_ticker"]


def daily_maxima(tables: dict[str, DataFrame], until: Column) -> DataFrame:
    """The latest call time of each day up to ``until``, per ticker and for each whole table: ``KEY``, _day, _latest.

    Tables are scanned once; what all rules share is one row per ticker and day.
    """
    parts = [df.where(F.col("call_at") <= until).groupBy("ticker_symbol", F.to_date("call_at").alias("_day")).agg(F.max("call_at").alias("_latest")).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    tickers = materialize(reduce(DataFrame.unionByName, parts), "daily-maxima")
    whole = tickers.groupBy("table_name", "_day").agg(F.max("_latest").alias("_latest"))
    per_ticker = tickers.where(F.col("ticker_symbol").isNotNull()).select("table_name", F.lit(False).alias("_whole"), F.col("ticker_symbol").alias("_ticker"), "_day", "_latest")
    return per_ticker.unionByName(whole.select("table_name", F.lit(True).alias("_whole"), F.lit("").alias("_ticker"), "_day", "_latest"))


def latest_within_day(tables: dict[str, DataFrame], checks: DataFrame) -> DataFrame:
    """For each check (rule_id, ``KEY``, checked_at, _day), the latest call time at or before it on its own day: rule_id, _same_day.

    Only the days and tickers asked for are read. Their distinct times and the checks share one
    timeline, on which a window carries the last time forward; it holds one day of one key at most.
    """
    asked = checks.select(*KEY, "_day").distinct()
    keys = F.explode(F.array(F.struct(F.lit(False).alias("_whole"), F.col("ticker_symbol").alias("_ticker")), F.struct(F.lit(True).alias("_whole"), F.lit("").alias("_ticker"))))
    parts = [df.select(F.lit(name).alias("table_name"), keys.alias("_key"), F.to_date("call_at").alias("_day"), F.col("call_at").alias("_at")) for name, df in tables.items()]
    events = reduce(DataFrame.unionByName, parts).select("table_name", "_key.*", "_day", "_at")
    times = events.join(asked, [*KEY, "_day"], "left_semi").distinct().withColumn("_time", F.col("_at"))
    timeline = times.unionByName(checks.select("rule_id", *KEY, "_day", F.col("checked_at").alias("_at")), allowMissingColumns=True)
    # Times stand before a check of the same instant.
    so_far = Window.partitionBy(*KEY, "_day").orderBy("_at", F.col("rule_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return timeline.withColumn("_same_day", F.last("_time", ignorenulls=True).over(so_far)).where(F.col("rule_id").isNotNull()).select("rule_id", "_same_day")


def freshness_check(rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Answer each freshness rule against the table it names.

    ``last_updated`` is the latest ``call_at`` at or before ``checked_at`` in
    the rule's table, for its ticker or for the whole table when the ticker is
    null. ``max_age`` must be digits and one unit of s, m, h or d (any case);
    ``is_fresh`` compares elapsed whole seconds for s, m, h and calendar days
    for d, and is null for an invalid limit or a missing last update.
    Columns: rule_id, last_updated, limit_count, limit_unit, is_fresh.

    Most rules are answered from daily maxima. Exact times are read only for
    rules checked on a day with later quotes.
    """
    checks = rules.select(
        "rule_id", F.col("target_table").alias("table_name"), F.col("ticker_symbol").isNull().alias("_whole"), F.coalesce("ticker_symbol", F.lit("")).alias("_ticker"), "checked_at", F.to_date("checked_at").alias("_day")
    )
    daily = daily_maxima(tables, rules.agg(F.date_add(F.max(F.to_date("checked_at")), 1).cast("timestamp_ntz")).scalar())
    # A check stands after the latest call of its day if that came before it.
    days = daily.withColumn("_at", F.col("_latest")).unionByName(checks.select("rule_id", *KEY, "_day", F.col("checked_at").alias("_at")), allowMissingColumns=True)
    so_far = Window.partitionBy(*KEY).orderBy("_at", F.col("rule_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    by_day = days.withColumn("_found", F.last("_latest", ignorenulls=True).over(so_far)).where(F.col("rule_id").isNotNull()).select("rule_id", "_found")
    between = checks.join(daily, [*KEY, "_day"]).where(F.col("_latest") > F.col("checked_at")).drop("_latest")
    found = by_day.join(latest_within_day(tables, between), "rule_id", "left").select("rule_id", F.coalesce("_same_day", "_found").alias("last_updated"))
    count, unit = limit_count(F.col("max_age")), limit_unit(F.col("max_age"))
    fresh = is_fresh(F.col("last_updated"), F.col("checked_at"), count, unit)
    return rules.join(found, "rule_id", "left").select("rule_id", "last_updated", count.alias("limit_count"), unit.alias("limit_unit"), fresh.alias("is_fresh"))
