"""Calendar columns: poll slots, Sunday-based weeks and English names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A literal of this wall-clock time. Spark converts ``datetime`` literals through the time zone of the driver's machine, text it takes as it is."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def snap_half_hour(ts: Column) -> Column:
    """Snap a timestamp to the nearest half hour by its minute alone.

    Minutes 0-14 go to ``:00``, 15-44 to ``:30`` and 45-59 to the next hour;
    seconds never matter. The carry crosses day and year boundaries because
    the slot is built as the hour plus a number of minutes.
    """
    hour_start = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
    step = ((F.minute(ts) + F.lit(15)) / F.lit(30)).cast("int") * F.lit(30)
    return F.timestamp_add("MINUTE", step, hour_start)


def sunday_week(ts: Column) -> Column:
    """Week of the year, 0-53, with weeks starting on Sunday.

    Days before the first Sunday of the year are in week 0. ``dayofweek``
    gives 1 for Sunday, so ``(day_of_year + 6 - d) div 7`` with d = 0 for
    Sunday becomes ``(day_of_year + 7 - dayofweek) div 7``.
    """
    return F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("bigint")


def month_name(ts: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(ts, "MMMM")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(ts, "EEEE")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("bigint")


def quarter_of(ts: Column) -> Column:
    return F.quarter(ts).cast("bigint")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("bigint")


def clock_before(ts: Column, hour: int, minute: int) -> Column:
    """True when the clock time of ``ts`` is strictly before ``hour:minute``.

    Seconds and fractions count: 16:29:59.9 is before 16:30, 16:30:00 is not.
    """
    return (F.hour(ts) * F.lit(60) + F.minute(ts)) < F.lit(hour * 60 + minute)


def local_time(ts: Column, zone: str) -> Column:
    """The wall-clock time in ``zone`` at the UTC time ``ts``, with the summer time in force on that date."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
