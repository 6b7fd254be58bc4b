"""The staged quote table and the ways it is loaded.

Staging keeps each raw quote whose ticker has a usable market cap and adds
calendar, location, volume, cap and cap-weighted index columns. The cap table
is a dimension: one row per ticker. The planner broadcasts it when its
measured size is under the broadcast threshold (adaptive execution re-checks
that at run time) and otherwise falls back to a sort-merge join, whose skewed
partitions (one ticker can hold a large share of quotes) adaptive execution
splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens import schemas
from quotelens.functions import calendar as cal
from quotelens.functions import location as loc
from quotelens.functions.prices import stock_index
from quotelens.functions.volume import parse_volume
from quotelens.operators.caps import caps_over_time, total_cap, total_caps_at, usable_caps
from quotelens.sources import published

# Staged tables are partitioned by this date so period filters prune files.
PARTITION_COLUMN = "call_date"


def cap_dimension(market_caps: DataFrame) -> DataFrame:
    """Usable caps with the cap total: ticker_symbol, market_cap, total_cap.

    One row per ticker whose latest cap is not null; the total is over all
    of them, quoted or not. Small (one row per listed ticker), so loads that
    stage many batches compute it once and reuse it.
    """
    caps = usable_caps(market_caps)
    return caps.select("ticker_symbol", "market_cap", total_cap(caps).alias("total_cap"))


def stage_quotes(raw_quotes: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Staged rows (the 20 columns of ``schemas.STAGED_QUOTES``) for raw quotes.

    One row per raw row, repeats kept, whose ticker's latest cap is not null.
    The cap total is over every usable cap, quoted or not.
    """
    return stage_with_caps(raw_quotes, cap_dimension(market_caps))


def stage_with_caps(raw_quotes: DataFrame, caps: DataFrame) -> DataFrame:
    """Staged rows for raw quotes, given ``cap_dimension`` output."""
    return staged_columns(raw_quotes.join(caps, "ticker_symbol", "inner"))


def stage_with_past_caps(raw_quotes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Staged rows with the caps that were known when each quote was taken.

    ``lookups`` are decoded cap lookups. A quote meets its ticker's latest
    lookup up to its own time and the total of all caps then in force, so
    later lookups never change it. Quotes without a cap at that time, and
    quotes without a time, are left out.
    """
    periods = caps_over_time(lookups)
    totals = total_caps_at(raw_quotes.where(F.col("call_at").isNotNull()), periods)
    caps = periods.where(F.col("market_cap").isNotNull()).select(F.col("ticker_symbol").alias("_ticker"), "market_cap", "valid_from", "valid_to")
    t = F.col("call_at")
    in_force = (F.col("ticker_symbol") == F.col("_ticker")) & (t >= F.col("valid_from")) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return staged_columns(raw_quotes.join(caps, in_force).join(totals, "call_at"))


def staged_columns(joined: DataFrame) -> DataFrame:
    """The staged columns from raw quotes that carry market_cap and total_cap."""
    t = F.col("call_at")
    location = F.col("hq_location")
    return joined.select(
        t.alias("call_at"),
        cal.snap_half_hour(t).alias("aprx_datetime"),
        cal.year_of(t).alias("call_at_year"),
        cal.quarter_of(t).alias("call_at_quarter"),
        cal.month_name(t).alias("call_at_month"),
        cal.sunday_week(t).alias("call_at_week"),
        cal.weekday_name(t).alias("call_at_weekday"),
        "ticker_symbol",
        "stock_name",
        "sector",
        "industry",
        loc.hq_city(location).alias("hq_city"),
        loc.hq_state(location).alias("hq_state"),
        loc.hq_country(location).alias("hq_country"),
        parse_volume(F.col("total_vol")).alias("total_volume"),
        "price",
        "change_point",
        "change_percentage",
        F.col("market_cap").cast("bigint").alias("market_cap"),
        stock_index(F.col("market_cap"), F.col("total_cap"), F.col("price")).alias("stock_index"),
    )


PARTITION = T.StructField(PARTITION_COLUMN, T.DateType(), True)


def by_date(staged: DataFrame) -> DataFrame:
    """Staged rows with their partition column, brought together by date.

    An ordinary day is then one file however many tasks staged it; days too large for one task are split.
    """
    return staged.select(*schemas.STAGED_COLUMNS, F.to_date("call_at").alias(PARTITION_COLUMN)).hint("rebalance", PARTITION_COLUMN)


def write_staged(staged: DataFrame, path: str, mode: str, batch: tuple[str, int] | None = None) -> None:
    """Write staged rows partitioned by call date (``append`` or ``overwrite``), all visible at once.

    ``batch`` names the stream and batch that the rows came with; appended again, they are ignored.
    """
    if mode == "overwrite":
        published.overwrite(by_date(staged), path, PARTITION_COLUMN)
    elif mode == "append":
        published.append(by_date(staged), path, PARTITION_COLUMN, batch)
    else:
        raise ValueError(f"unsupported write mode {mode!r}")


def read_staged(spark, path: str, since: dt.date | None = None) -> DataFrame:
    """Read a staged table (from the date ``since`` on); ``call_date`` is kept for partition pruning."""
    recent = f"{PARTITION_COLUMN}={since or dt.date.min}"
    return published.read(spark, path, schemas.STAGED_QUOTES, PARTITION, lambda part: part >= recent).drop(published.LOAD_COLUMN)


def compact_staged(spark, path: str) -> DataFrame:
    """Merge the files that several loads have left for the same day, and return the staged table.

    Rows keep all values they were loaded with. Readers see either the old files or the merged ones.
    """
    published.merge_loads(spark, path, schemas.STAGED_QUOTES, PARTITION)
    return read_staged(spark, path)
