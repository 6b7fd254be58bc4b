"""Leaderboards: stocks ranked by value, traded volume or price change.

Fifteen boards come from three measures crossed with five periods. Each board
is one pass over the period's staged rows: a partial (map-side) aggregation
per stock, one shuffle of per-stock partial results, and a distributed dense
rank over the (small) per-stock table. A stock is the exact triple
``(ticker_symbol, stock_name, industry)``, so a renamed stock is two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions.prices import percent_change, point_change, rounded_mean, to_cents
from quotelens.operators.periods import PERIODS, filter_period, filter_ranges, in_ranges, period_ranges
from quotelens.operators.ranking import dense_rank

KEY = ["ticker_symbol", "stock_name", "industry"]

MEASURES = ("val", "vol", "chg")

RANK_COLUMNS = {"val": "stock_value_rank", "vol": "stock_volume_rank", "chg": "price_change_rank"}

MEASURE_COLUMNS = {"val": "avg_index", "vol": "avg_volume", "chg": "pcnt_change"}

# Labels shown on each board, in column order. Value and volume boards take
# them from a stock's latest quote in the period, change boards from its
# earliest. Months are names on value and volume boards, numbers on change
# boards, and the yearly change board also shows the quarter.
_LABELS = {
    "today": ("date",),
    "this_week": ("year", "quarter", "month", "week"),
    "this_month": ("year", "quarter", "month"),
    "this_quarter": ("year", "quarter"),
    "this_year": ("year",),
}


def label_names(measure: str, period: str) -> tuple[str, ...]:
    if measure == "chg" and period == "this_year":
        return ("year", "quarter")
    return _LABELS[period]


def _label(name: str, ts: Column, measure: str) -> Column:
    if name == "date":
        return F.to_date(ts)
    if name == "year":
        return cal.year_of(ts)
    if name == "quarter":
        return cal.quarter_of(ts)
    if name == "month":
        return cal.month_of(ts) if measure == "chg" else cal.month_name(ts)
    if name == "week":
        return cal.sunday_week(ts)
    raise ValueError(name)


_MICRO = 1_000_000


def _volume_units(volume: Column) -> Column:
    """Volume in whole millionths, exact for volumes parsed from decimal text."""
    return (volume.cast("decimal(38,6)") * F.lit(_MICRO)).cast("decimal(38,0)")


def partial_aggregates(measure: str) -> dict[str, Column]:
    """Per-stock aggregates that a board of ``measure`` needs, by name.

    All are algebraic (sums, counts, minima and maxima), so Spark combines
    them map-side before the shuffle and a hot ticker does not skew it.
    """
    t = F.col("call_at")
    if measure == "val":
        cents = to_cents(F.col("stock_index"))
        return {"sum": F.sum(cents), "n": F.count(cents), "label_at": F.max(t)}
    if measure == "vol":
        units = _volume_units(F.col("total_volume"))
        return {"sum": F.sum(units), "n": F.count(units), "label_at": F.max(t)}
    if measure == "chg":
        priced = F.col("price").isNotNull()
        # Earliest quote, ties the lowest price; latest quote, ties the lowest price.
        first = F.min(F.when(priced, F.struct(t.alias("t"), F.col("price").alias("p"))))
        last = F.max(F.when(priced, F.struct(t.alias("t"), (-F.col("price")).alias("np"))))
        return {"first": first, "last": last, "n": F.count("price")}
    raise ValueError(f"unknown measure {measure!r}")


# How partial aggregates of several days become those of all of them.
COMBINE = {"sum": F.sum, "n": F.sum, "label_at": F.max, "first": F.min, "last": F.max}


def value_decimals(period: str) -> int:
    """Decimals of the value board's mean: 0 for today, else 2."""
    return 0 if period == "today" else 2


def measure_columns(measure: str, part, decimals: int = 2) -> dict[str, Column]:
    """Measure columns of a board from partial aggregates ``part(name)``."""
    if measure == "val":
        return {"avg_index": rounded_mean(part("sum"), part("n"), 100, decimals)}
    if measure == "vol":
        return {"avg_volume": rounded_mean(part("sum"), part("n"), _MICRO, 0)}
    start = part("first")["p"]
    end = -part("last")["np"]
    return {
        "starting_price": start,
        "ending_price": end,
        "point_change": point_change(start, end),
        "pcnt_change": percent_change(start, end),
    }


def board_rows_exist(measure: str, part) -> Column | None:
    """Change boards only hold stocks with at least one priced quote."""
    return part("n") > 0 if measure == "chg" else None


def label_time(measure: str, part) -> Column:
    return part("first")["t"] if measure == "chg" else part("label_at")


def leaderboard(staged: DataFrame, measure: str, period: str, as_of, iso_year: bool = False) -> DataFrame:
    """One board for the calendar ``period`` containing ``as_of``.

    Columns: the rank, the period labels, the stock key and the measure(s).
    ``iso_year`` applies to ``this_month`` and ``this_quarter`` only and keys
    the period by ISO week-numbering year instead of calendar year.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}")
    if iso_year and period not in ("this_month", "this_quarter"):
        raise ValueError("iso_year applies to this_month and this_quarter")
    rows = filter_period(staged, period, as_of, iso_year)
    agg = rows.groupBy(*KEY).agg(*[c.alias(f"_{n}") for n, c in partial_aggregates(measure).items()])

    def part(name: str) -> Column:
        return F.col(f"_{name}")

    keep = board_rows_exist(measure, part)
    if keep is not None:
        agg = agg.where(keep)
    ts = label_time(measure, part)
    labels = [_label(name, ts, measure).alias(name) for name in label_names(measure, period)]
    measures = [c.alias(n) for n, c in measure_columns(measure, part, value_decimals(period)).items()]
    board = agg.select(*labels, *KEY, *measures)
    rank = RANK_COLUMNS[measure]
    ranked = dense_rank(board, MEASURE_COLUMNS[measure], rank)
    return ranked.select(rank, *board.columns)


def value_board(staged: DataFrame, period: str, as_of, iso_year: bool = False) -> DataFrame:
    """Stocks ranked by mean cap-weighted index value (2 decimals, 0 for today)."""
    return leaderboard(staged, "val", period, as_of, iso_year)


def volume_board(staged: DataFrame, period: str, as_of, iso_year: bool = False) -> DataFrame:
    """Stocks ranked by mean traded volume per quote (0 decimals)."""
    return leaderboard(staged, "vol", period, as_of, iso_year)


def change_board(staged: DataFrame, period: str, as_of, iso_year: bool = False) -> DataFrame:
    """Stocks ranked by percent change from first to last priced quote."""
    return leaderboard(staged, "chg", period, as_of, iso_year)


def all_leaderboards(staged: DataFrame, as_of) -> DataFrame:
    """All fifteen boards for ``as_of`` in one job, as one long table.

    The staged table is scanned once over the union of the five periods and
    aggregated per stock and day. Each day's results then count for the
    periods it lies in (at most five), each (period, stock) yields one entry
    per board, and one dense rank partitioned by board ranks all boards at once.
    Columns: board, board_rank, ticker_symbol, stock_name, industry, measure.
    """
    ranges = {p: period_ranges(p, as_of) for p in PERIODS}
    every = [r for rs in ranges.values() for r in rs]
    rows = filter_ranges(staged, [(min(r[0] for r in every), max(r[1] for r in every))])
    partial = {f"_{m}_{n}": (c, COMBINE[n]) for m in MEASURES for n, c in partial_aggregates(m).items()}
    daily = rows.groupBy(F.to_date("call_at").alias("_day"), *KEY).agg(*[c.alias(n) for n, (c, _) in partial.items()])
    day = F.col("_day").cast("timestamp_ntz")
    tags = F.array_compact(F.array(*[F.when(in_ranges(day, ranges[p]), F.lit(p)) for p in PERIODS]))
    agg = daily.withColumn("_period", F.explode(tags)).groupBy("_period", *KEY).agg(*[combine(n).alias(n) for n, (_, combine) in partial.items()])
    period = F.col("_period")
    entries = []
    for m in MEASURES:
        def part(name: str, m=m) -> Column:
            return F.col(f"_{m}_{name}")

        if m == "val":
            value = F.when(
                period == "today", measure_columns(m, part, value_decimals("today"))["avg_index"]
            ).otherwise(measure_columns(m, part, value_decimals("this_week"))["avg_index"])
        else:
            value = measure_columns(m, part)[MEASURE_COLUMNS[m]]
        entry = F.struct(F.concat(F.lit(f"{m}_"), period).alias("board"), value.cast("double").alias("measure"))
        keep = board_rows_exist(m, part)
        entries.append(entry if keep is None else F.when(keep, entry))
    boards = agg.select(*KEY, F.explode(F.array_compact(F.array(*entries))).alias("_b")).select(
        F.col("_b.board").alias("board"), *KEY, F.col("_b.measure").alias("measure")
    )
    ranked = dense_rank(boards, "measure", "board_rank", by=["board"])
    return ranked.select("board", "board_rank", *KEY, "measure")


def board_history(staged: DataFrame) -> DataFrame:
    """The three boards for "today" of every day with staged rows, with each stock's rank on the day before.

    The day before is the latest earlier one with staged rows. Each day's boards depend on that
    day's rows only, and all of them are ranked in one job. Columns: board_date, board,
    ticker_symbol, stock_name, industry, board_rank, measure, previous_rank and rank_change
    (positive for a climb); the last two are null for stocks that weren't on the board.
    """
    aggregates = {f"_{m}_{n}": c for m in MEASURES for n, c in partial_aggregates(m).items()}
    daily = staged.groupBy(F.to_date("call_at").alias("board_date"), *KEY).agg(*[c.alias(n) for n, c in aggregates.items()])
    entries = []
    for m in MEASURES:
        part = lambda name, m=m: F.col(f"_{m}_{name}")
        value = measure_columns(m, part, value_decimals("today"))[MEASURE_COLUMNS[m]].cast("double")
        entry = F.struct(F.lit(f"{m}_today").alias("board"), value.alias("measure"))
        entries.append(entry if board_rows_exist(m, part) is None else F.when(board_rows_exist(m, part), entry))
    boards = daily.select("board_date", *KEY, F.explode(F.array_compact(F.array(*entries))).alias("_b")).select("board_date", "_b.board", *KEY, "_b.measure")
    ranked = dense_rank(boards, "measure", "board_rank", by=["board_date", "board"])
    # One row a day. Value boards hold every stock with staged rows, so all days are there.
    days = ranked.select("board_date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("board_date")))
    before = Window.partitionBy("board", *KEY).orderBy("_day")
    previous = F.when(F.lag("_day").over(before) == F.col("_day") - 1, F.lag("board_rank").over(before))
    rows = ranked.join(days, "board_date").withColumn("previous_rank", previous)
    return rows.select("board_date", "board", *KEY, "board_rank", "measure", "previous_rank", (F.col("previous_rank") - F.col("board_rank")).alias("rank_change"))
