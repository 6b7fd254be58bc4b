"""Reporting periods as literal time ranges.

A period is the whole calendar period that contains an ``as_of`` date. Each
period becomes one or more half-open ranges ``[lo, hi)`` of literal
timestamps, so the filter reaches the Parquet scan as pushed predicates (and
prunes ``call_date`` partitions of a staged table) instead of applying a
function to every row.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.calendar import wall_clock

PERIODS = ("today", "this_week", "this_month", "this_quarter", "this_year")

Range = tuple[dt.datetime, dt.datetime]


def to_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO string and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def _month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def _iso_year_range(iso_year: int) -> tuple[dt.date, dt.date]:
    return dt.date.fromisocalendar(iso_year, 1, 1), dt.date.fromisocalendar(iso_year + 1, 1, 1)


def _intersect(a: tuple[dt.date, dt.date], b: tuple[dt.date, dt.date]) -> tuple[dt.date, dt.date] | None:
    lo, hi = max(a[0], b[0]), min(a[1], b[1])
    return (lo, hi) if lo < hi else None


def period_ranges(period: str, as_of, iso_year: bool = False) -> list[Range]:
    """Half-open timestamp ranges covering ``period`` around ``as_of``.

    ``this_week`` is Monday to Sunday. ``this_month`` and ``this_quarter``
    are calendar periods; with ``iso_year=True`` they instead hold the days
    of the same calendar month (or quarter) whose ISO week-numbering year is
    that of ``as_of``, so 2024-12-30 belongs to December 2025.
    """
    d = to_date(as_of)
    if period == "today":
        days = [(d, d + dt.timedelta(days=1))]
    elif period == "this_week":
        monday = d - dt.timedelta(days=d.weekday())
        days = [(monday, monday + dt.timedelta(days=7))]
    elif period in ("this_month", "this_quarter"):
        if period == "this_month":
            months = [d.month]
        else:
            first = 3 * ((d.month - 1) // 3) + 1
            months = [first, first + 1, first + 2]
        if iso_year:
            iso = d.isocalendar()[0]
            span = _iso_year_range(iso)
            days = []
            for year in (iso - 1, iso, iso + 1):
                lo = _month_range(year, months[0])[0]
                hi = _month_range(year, months[-1])[1]
                part = _intersect((lo, hi), span)
                if part:
                    days.append(part)
        else:
            days = [(_month_range(d.year, months[0])[0], _month_range(d.year, months[-1])[1])]
    elif period == "this_year":
        days = [(dt.date(d.year, 1, 1), dt.date(d.year + 1, 1, 1))]
    else:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    return [(_midnight(lo), _midnight(hi)) for lo, hi in days]


def in_ranges(ts: Column, ranges: Sequence[Range]) -> Column:
    cond = None
    for lo, hi in ranges:
        part = (ts >= wall_clock(lo)) & (ts < wall_clock(hi))
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)


def date_partition_filter(df: DataFrame, ranges: Sequence[Range], date_col: str = "call_date") -> DataFrame:
    """Add a matching predicate on a ``call_date`` partition column, if present."""
    if date_col not in df.columns:
        return df
    cond = None
    for lo, hi in ranges:
        last = (hi - dt.timedelta(microseconds=1)).date()
        part = (F.col(date_col) >= F.lit(lo.date())) & (F.col(date_col) <= F.lit(last))
        cond = part if cond is None else cond | part
    return df.where(cond)


def filter_ranges(df: DataFrame, ranges: Sequence[Range], ts_col: str = "call_at") -> DataFrame:
    """Rows whose ``ts_col`` lies in any of ``ranges``."""
    return date_partition_filter(df, ranges).where(in_ranges(F.col(ts_col), ranges))


def filter_period(df: DataFrame, period: str, as_of, iso_year: bool = False, ts_col: str = "call_at") -> DataFrame:
    return filter_ranges(df, period_ranges(period, as_of, iso_year), ts_col)


def minus_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar months back from ``ts``; the day is clamped to the month's end."""
    index = ts.year * 12 + (ts.month - 1) - months
    year, month = divmod(index, 12)
    day = min(ts.day, calendar.monthrange(year, month + 1)[1])
    return ts.replace(year=year, month=month + 1, day=day)


TRAILING_SPANS = ("24 hours", "7 days", "1 month", "3 months", "12 months")


def trailing_start(as_of: dt.datetime, span: str) -> dt.datetime:
    """Start (exclusive) of a trailing span ending at ``as_of``."""
    key = " ".join(str(span).lower().split())
    if key in ("24 hours", "1 day"):
        return as_of - dt.timedelta(hours=24)
    if key == "7 days":
        return as_of - dt.timedelta(days=7)
    for months in (1, 3, 12):
        if key in (f"{months} month", f"{months} months"):
            return minus_months(as_of, months)
    raise ValueError(f"unknown span {span!r}; expected one of {TRAILING_SPANS}")


def filter_trailing(df: DataFrame, as_of, span: str, ts_col: str = "call_at") -> DataFrame:
    """Rows with ``as_of - span < ts <= as_of``."""
    end = to_datetime(as_of)
    start = trailing_start(end, span)
    ts = F.col(ts_col)
    cond = (ts > wall_clock(start)) & (ts <= wall_clock(end))
    if "call_date" in df.columns:
        df = df.where((F.col("call_date") >= F.lit(start.date())) & (F.col("call_date") <= F.lit(end.date())))
    return df.where(cond)
