"""Price series: splits, gaps and risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.calendar import snap_half_hour
from quotelens.operators.periods import minus_months, to_datetime

# How many shares one became. Reverse splits are the inverses.
SPLIT_FACTORS = (1.5, 2.0, 3.0, 4.0, 5.0, 10.0, 20.0)


def usable(price: Column) -> Column:
    """Finite and above 0."""
    return (price > 0) & ~F.isnan(price) & (price < float("inf"))


def micros(ts: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def price_alerts(quotes: DataFrame, threshold: float, span: dt.timedelta) -> DataFrame:
    """Quotes whose price is ``threshold`` percent or more above or below that of the ticker's earliest quote within ``span`` before.

    ``quotes`` has one row per ticker_symbol and call_at, with a price above 0. Columns: ticker_symbol,
    call_at, price, starting_at, starting_price and pcnt_change.
    """
    at = micros(F.col("call_at"))
    # Each quote stands at its own time and at the start of its span. Going back in time, the last
    # quote met up to that start is the earliest within the span: one pass, however dense the quotes.
    moments = quotes.withColumn("_at", F.explode(F.array(at, at - int(span.total_seconds() * 1_000_000))))
    own = F.col("_at") == at
    back = Window.partitionBy("ticker_symbol").orderBy(F.desc("_at"), own.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.last(F.when(own, F.struct("call_at", "price")), ignorenulls=True).over(back)
    rows = moments.withColumn("_start", start).where(~own & (F.col("_start.call_at") < F.col("call_at")))
    change = (F.col("price") - F.col("_start.price")) / F.col("_start.price") * 100
    rows = rows.select("ticker_symbol", "call_at", "price", F.col("_start.call_at").alias("starting_at"), F.col("_start.price").alias("starting_price"), change.alias("pcnt_change"))
    return rows.where(F.abs("pcnt_change") >= threshold)


def find_splits(raw_quotes: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Stock splits, by the quotes alone: ticker_symbol, split_date and factor.

    On the day of a split, quotes report their change from a previous close that is
    already on the new share basis. The typical price of the ticker's day before,
    divided by that close, is then within ``tolerance`` of a usual factor.
    """
    close = F.col("price") - F.col("change_point")
    good = raw_quotes.where(usable(F.col("price"))).withColumn("_close", F.when(~F.isnan(close) & (F.abs(close) < float("inf")), close))
    # Of an even number of values the lower middle one.
    days = good.groupBy("ticker_symbol", F.to_date("call_at").alias("split_date")).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("_level"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _close)").alias("_close")
    )
    ratio = F.try_divide(F.lag("_level").over(Window.partitionBy("ticker_symbol").orderBy("split_date")), F.col("_close"))
    factors = sorted({*SPLIT_FACTORS, *(1 / f for f in SPLIT_FACTORS)})
    factor = F.coalesce(*[F.when(F.abs(F.col("_ratio") - f) <= tolerance * f, F.lit(f)) for f in factors])
    return days.withColumn("_ratio", ratio).select("ticker_symbol", "split_date", factor.alias("factor")).where(F.col("factor").isNotNull())


def adjust_splits(raw_quotes: DataFrame, splits: DataFrame) -> DataFrame:
    """Raw quotes with price and change_point on the present share basis: divided by the factors of all later ``splits`` of the ticker."""
    lists = splits.groupBy("ticker_symbol").agg(F.sort_array(F.collect_list(F.struct("split_date", "factor"))).alias("_splits"))
    later = F.filter(F.coalesce("_splits", F.array()), lambda s: s.split_date > F.to_date("call_at"))
    adjusted = {c: F.aggregate(later, F.col(c), lambda value, s: value / s.factor) for c in ("price", "change_point")}
    return raw_quotes.join(lists, "ticker_symbol", "left").withColumns(adjusted).select(*raw_quotes.columns)


def fill_missed_polls(raw_quotes: DataFrame, max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """A price for every ticker in every poll slot, carried on from its last quote for up to ``max_age``.

    A slot is a half hour with a quote of any ticker. Each priced slot of a ticker is spread over
    the polls up to the ticker's next one, so no quote is compared with all slots. Slots are
    numbered in one window, which holds a row for each half hour of the calendar at most.
    Columns: aprx_datetime, ticker_symbol, price, quoted_at, carried.
    """
    slot = snap_half_hour(F.col("call_at"))
    reach = Window.orderBy("_at").rangeBetween(0, int(max_age.total_seconds() * 1_000_000))
    polls = raw_quotes.select(slot.alias("aprx_datetime")).distinct().withColumn("_at", micros(F.col("aprx_datetime")))
    polls = polls.select("aprx_datetime", F.row_number().over(Window.orderBy("_at")).alias("_poll"), F.count(F.lit(1)).over(reach).alias("_reach"))
    last = F.min(F.struct(-micros(F.col("call_at")), "price", "call_at")).alias("_last")
    priced = raw_quotes.where(usable(F.col("price"))).groupBy("ticker_symbol", slot.alias("aprx_datetime")).agg(last).join(polls, "aprx_datetime")
    following = F.lead("_poll").over(Window.partitionBy("ticker_symbol").orderBy("_poll"))
    until = F.least(F.col("_poll") + F.col("_reach"), following) - 1
    spread = priced.withColumn("_until", until).select("ticker_symbol", "_last", F.col("_poll").alias("_from"), F.explode(F.sequence(F.col("_poll").cast("long"), F.col("_until").cast("long"))).alias("_poll"))
    return spread.join(polls, "_poll").select("aprx_datetime", "ticker_symbol", F.col("_last.price").alias("price"), F.col("_last.call_at").alias("quoted_at"), (F.col("_poll") != F.col("_from")).alias("carried"))


def stock_risk(bars: DataFrame, weights: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Volatility, beta against the index and worst fall of each stock, from its daily bars of the ``months`` up to ``as_of``.

    ``weights`` has each ticker's share of the index. A return runs from the latest earlier day with
    any bar; a stock without a bar on that day has none. ``as_of`` defaults to the latest bar's date.
    Columns: ticker_symbol, return_days, volatility, beta, max_drawdown.
    """
    end = to_datetime(as_of or bars.agg(F.max("quote_date")).first()[0] or dt.date.today())
    bars = bars.where((F.col("quote_date") > F.lit(minus_months(end, months).date())) & (F.col("quote_date") <= F.lit(end.date())))
    days = bars.select("quote_date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("quote_date")))
    in_order = Window.partitionBy("ticker_symbol").orderBy("_day")
    change = F.when(F.lag("_day").over(in_order) == F.col("_day") - 1, F.col("close") / F.lag("close").over(in_order) - 1)
    series = bars.select("ticker_symbol", "quote_date", "close").join(days, "quote_date")
    series = series.select("ticker_symbol", "_day", change.alias("_return"), (1 - F.col("close") / F.max("close").over(in_order)).alias("_fall"))
    weighted = series.join(weights.where("weight > 0").select("ticker_symbol", "weight"), "ticker_symbol").where(F.col("_return").isNotNull())
    index = weighted.groupBy("_day").agg((F.sum(F.col("weight") * F.col("_return")) / F.sum("weight")).alias("_index"))
    both = F.col("_return").isNotNull() & F.col("_index").isNotNull()
    variance = F.var_samp(F.when(both, F.col("_index")))
    beta = F.when(variance >= 1e-12, F.covar_samp("_return", "_index") / variance)
    return series.join(index, "_day", "left").groupBy("ticker_symbol").agg(
        F.count("_return").alias("return_days"), F.stddev_samp("_return").alias("volatility"), beta.alias("beta"), F.max("_fall").alias("max_drawdown")
    )
