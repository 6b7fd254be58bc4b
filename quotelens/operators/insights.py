"""Insights over staged and raw quotes: busiest periods, sectors, movers, index
level, poll coverage and cheap approximate counts.

All of them are aggregations that Spark combines map-side before shuffling,
followed where needed by the distributed dense rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.calendar import snap_half_hour, wall_clock
from quotelens.functions.prices import rounded_mean, rounded_ratio, to_cents
from quotelens.functions.volume import parse_volume
from quotelens.operators import leaderboards as lb
from quotelens.operators.periods import filter_period, filter_trailing
from quotelens.operators.ranking import dense_rank, top_n

_MICRO = 1_000_000

# Calendar grains of the busiest-period reports and their staged columns.
BUSIEST_GRAINS = {
    "weekday": ("call_at_weekday",),
    "week": ("call_at_year", "call_at_week"),
    "month": ("call_at_year", "call_at_month"),
    "year": ("call_at_year",),
}


def busiest_period(staged: DataFrame, grain: str) -> DataFrame:
    """Calendar groups ranked by mean traded volume per quote.

    Columns: busiest_rank, the grain's staged calendar columns, avg_volume
    (0 decimals, null when no quote has a volume) and quotes (all rows).
    """
    cols = BUSIEST_GRAINS[grain]
    units = lb._volume_units(F.col("total_volume"))
    agg = staged.groupBy(*cols).agg(
        rounded_mean(F.sum(units), F.count(units), _MICRO, 0).alias("avg_volume"),
        F.count(F.lit(1)).alias("quotes"),
    )
    ranked = dense_rank(agg, "avg_volume", "busiest_rank")
    return ranked.select("busiest_rank", *cols, "avg_volume", "quotes")


def _sector_board(staged: DataFrame, measure: str, period: str, as_of) -> DataFrame:
    rows = filter_period(staged, period, as_of)
    if measure == "val":
        unit = to_cents(F.col("stock_index"))
        units, decimals = 100, lb.value_decimals(period)
    else:
        unit = lb._volume_units(F.col("total_volume"))
        units, decimals = _MICRO, 0
    per_stock = rows.groupBy("sector", *lb.KEY).agg(F.sum(unit).alias("_s"), F.count(unit).alias("_n"))
    # The stock's rounded mean in steps of 10 ** -decimals, summed exactly.
    step = 10**decimals
    den = F.col("_n").cast("decimal(38,0)") * F.lit(units // step)
    rounded_steps = F.when(F.col("_n") > 0, rounded_ratio(F.col("_s"), den))
    per_sector = per_stock.groupBy("sector").agg(
        F.sum(rounded_steps).alias("_steps"), F.count(F.lit(1)).alias("stocks")
    )
    return per_sector.select("sector", (F.col("_steps").cast("double") / F.lit(float(step))).alias("_total"), "stocks")


def sector_value(staged: DataFrame, as_of, period: str = "this_year") -> DataFrame:
    """Sectors ranked by the sum of their stocks' mean index value in ``period``."""
    board = _sector_board(staged, "val", period, as_of).withColumnRenamed("_total", "total_index")
    ranked = dense_rank(board, "total_index", "sector_value_rank")
    return ranked.select("sector_value_rank", "sector", "total_index", "stocks")


def sector_volume(staged: DataFrame, as_of, period: str = "this_year") -> DataFrame:
    """Sectors ranked by the sum of their stocks' mean traded volume in ``period``."""
    board = _sector_board(staged, "vol", period, as_of).withColumnRenamed("_total", "total_volume")
    ranked = dense_rank(board, "total_volume", "sector_volume_rank")
    return ranked.select("sector_volume_rank", "sector", "total_volume", "stocks")


def trailing_movers(staged: DataFrame, as_of, span: str = "7 days", direction: str = "gainers", n: int = 25) -> DataFrame:
    """Largest gainers or losers over a trailing span ending at ``as_of``.

    Rows with ``as_of - span < call_at <= as_of``; per stock the change from
    the first to the last priced quote as on the change boards. Stocks with
    no percent change are left out. ``mover_rank`` is dense, highest first
    for gainers and lowest first for losers; ranks up to ``n`` are kept.
    """
    if direction not in ("gainers", "losers"):
        raise ValueError("direction must be 'gainers' or 'losers'")
    rows = filter_trailing(staged, as_of, span)
    parts = lb.partial_aggregates("chg")
    agg = rows.groupBy(*lb.KEY).agg(*[c.alias(f"_{k}") for k, c in parts.items()]).where(F.col("_n") > 0)

    def part(name: str) -> Column:
        return F.col(f"_{name}")

    measures = lb.measure_columns("chg", part)
    board = agg.select(*lb.KEY, *[c.alias(k) for k, c in measures.items()]).where(F.col("pcnt_change").isNotNull())
    ranked = dense_rank(board, "pcnt_change", "mover_rank", descending=direction == "gainers")
    return top_n(ranked, "mover_rank", n).select("mover_rank", *board.columns)


def index_level(staged: DataFrame) -> DataFrame:
    """Cap-weighted index level per half-hour poll slot.

    Per (slot, ticker) the latest quote with an index value counts (ties:
    the lowest value); the level is the exact sum of those values.
    Columns: aprx_datetime, index_level, tickers.
    """
    priced = staged.where(F.col("stock_index").isNotNull())
    last = F.max(F.struct(F.col("call_at"), (-to_cents(F.col("stock_index"))).alias("neg_cents")))
    per_ticker = priced.groupBy("aprx_datetime", "ticker_symbol").agg(last.alias("_last"))
    per_slot = per_ticker.groupBy("aprx_datetime").agg(
        (-F.sum("_last.neg_cents")).alias("_cents"), F.count(F.lit(1)).alias("tickers")
    )
    return per_slot.select("aprx_datetime", (F.col("_cents").cast("double") / F.lit(100.0)).alias("index_level"), "tickers")


def poll_coverage(raw_quotes: DataFrame) -> DataFrame:
    """Per half-hour poll slot: quotes, distinct tickers, time span, null prices."""
    slotted = raw_quotes.withColumn("aprx_datetime", snap_half_hour(F.col("call_at")))
    return slotted.groupBy("aprx_datetime").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.countDistinct("ticker_symbol").alias("tickers"),
        F.min("call_at").alias("first_call_at"),
        F.max("call_at").alias("last_call_at"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("null_prices"),
    )


def approx_active_tickers(raw_quotes: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per calendar day: an estimate of distinct tickers quoted, and exact quotes.

    HyperLogLog++ keeps a fixed-size sketch per day, so the cost does not grow
    with the number of tickers.
    """
    return raw_quotes.groupBy(F.to_date("call_at").alias("quote_date")).agg(
        F.approx_count_distinct("ticker_symbol", relative_error).alias("approx_tickers"),
        F.count(F.lit(1)).alias("quotes"),
    )


def approx_volume_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (sector, year, month): count and approximate 50th, 90th, 99th percentile volume.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most ``n / accuracy``.
    """
    vol = F.col("total_volume")
    agg = staged.where(vol.isNotNull()).groupBy("sector", "call_at_year", "call_at_month").agg(
        F.count(vol).alias("n"), F.percentile_approx(vol, [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        "sector", "call_at_year", "call_at_month", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def sector_change(staged: DataFrame, period: str, as_of) -> DataFrame:
    """Sectors ranked by the cap-weighted mean percent change of their stocks.

    A stock is a (sector, ticker) pair, so a renamed one counts once; its
    change is that of the change boards. Columns: sector_change_rank, sector,
    avg_pcnt_change (1 decimal) and stocks (those with a change).
    """
    per_stock = filter_period(staged, period, as_of).groupBy("sector", "ticker_symbol").agg(F.max("market_cap").alias("_cap"), *[c.alias(f"_{n}") for n, c in lb.partial_aggregates("chg").items()])
    change = lb.measure_columns("chg", lambda name: F.col(f"_{name}"))["pcnt_change"]
    # Changes have one decimal: summed as whole tenths, the mean is exact.
    tenths = F.round(change * 10, 0).cast("bigint")
    changed = per_stock.where("_n > 0").select("sector", tenths.alias("_tenths"), F.when(tenths.isNotNull(), F.col("_cap")).alias("_cap"))
    caps = F.sum(F.col("_cap").cast("decimal(38,0)"))
    mean = F.when(caps > 0, rounded_ratio(F.sum(F.col("_cap").cast("decimal(38,0)") * F.col("_tenths")), caps).cast("double") / 10.0)
    board = changed.groupBy("sector").agg(mean.alias("avg_pcnt_change"), F.count("_tenths").alias("stocks"))
    return dense_rank(board, "avg_pcnt_change", "sector_change_rank").select("sector_change_rank", "sector", "avg_pcnt_change", "stocks")


def daily_bars(raw_quotes: DataFrame) -> DataFrame:
    """One price bar per ticker and day from quotes with a finite price above 0.

    Quotes are first reduced to one row per call time, the lowest price
    opening or closing the day where several share it, so repeats don't count.
    """
    price = F.col("price")
    good = raw_quotes.where((price > 0) & ~F.isnan(price) & (price < float("inf")))
    times = good.groupBy("ticker_symbol", "call_at").agg(F.min("price").alias("_low"), F.max("price").alias("_high"), F.max(parse_volume(F.col("total_vol"))).alias("_volume"))
    return times.groupBy("ticker_symbol", F.to_date("call_at").alias("quote_date")).agg(
        F.min_by("_low", "call_at").alias("open"),
        F.max("_high").alias("high"),
        F.min("_low").alias("low"),
        F.max_by("_low", "call_at").alias("close"),
        F.max("_volume").alias("volume"),
        F.count(F.lit(1)).alias("quotes"),
    )


# Polls run Monday to Friday, every half hour from 09:30 to 16:00.
FIRST_POLL_MINUTE = 9 * 60 + 30
POLLS_PER_DAY = 14


def collector_outages(raw_quotes: DataFrame, until=None) -> DataFrame:
    """Longest runs of scheduled polls in which no quote of any ticker arrived.

    Considered are the polls after the earliest quote's half hour and at least
    15 minutes before ``until`` (default: the latest quote). Friday's last
    poll is followed by Monday's first. Columns: first_missed, last_missed and
    missed_polls. The final window runs over missed polls only, of which the
    calendar has 14 a day however many quotes there are.
    """
    slots = raw_quotes.select(snap_half_hour(F.col("call_at")).alias("_poll")).distinct()
    end = F.max("call_at") if until is None else F.first(wall_clock(until))
    span = raw_quotes.agg(F.min("call_at").alias("_start"), end.alias("_end")).where("_start <= _end")
    days = span.select(snap_half_hour(F.col("_start")).alias("_start"), "_end", F.explode(F.expr("sequence(to_date(_start), to_date(_end))")).alias("_day"))
    polls = days.where(F.weekday("_day") < 5).withColumn("_nth", F.explode(F.sequence(F.lit(0), F.lit(POLLS_PER_DAY - 1))))
    poll = F.timestamp_add("MINUTE", F.col("_nth") * 30 + FIRST_POLL_MINUTE, F.col("_day").cast("timestamp_ntz"))
    # Day 0 is a Monday, so the schedule's polls are numbered without gaps.
    day = F.date_diff("_day", F.lit("1900-01-01").cast("date"))
    number = (F.floor(day / 7) * 5 + day % 7) * POLLS_PER_DAY + F.col("_nth")
    due = polls.select("_start", "_end", poll.alias("_poll"), number.alias("_number")).where("_poll > _start AND _poll <= _end - INTERVAL 15 MINUTES")
    missed = due.join(slots, "_poll", "left_anti")
    run = F.col("_number") - F.row_number().over(Window.orderBy("_number"))
    return missed.withColumn("_run", run).groupBy("_run").agg(
        F.min("_poll").alias("first_missed"), F.max("_poll").alias("last_missed"), F.count(F.lit(1)).alias("missed_polls")
    ).drop("_run")
