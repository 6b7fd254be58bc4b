"""Age limits written as ``<n><unit>``, such as ``30m`` or ``1d``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds per unit for the elapsed-time units; ``d`` counts calendar days.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600}

_FORM = r"([0-9]+)([smhdSMHD])"
_LIMIT = rf"^{_FORM}\z"


def limit_count(limit: Column) -> Column:
    """The number of a valid limit as a long, else null."""
    digits = F.regexp_extract(limit, _LIMIT, 1)
    return F.when(limit.rlike(_LIMIT), digits.try_cast("bigint"))


def limit_unit(limit: Column) -> Column:
    """The lower-case unit of a valid limit, else null."""
    return F.when(limit.rlike(_LIMIT), F.lower(F.regexp_extract(limit, _LIMIT, 2)))


def parse_limit(limit: str) -> tuple[int, str]:
    """Validate a limit given as an argument; raises ``ValueError`` if invalid."""
    if not isinstance(limit, str):
        raise ValueError(f"invalid age limit: {limit!r}")
    m = re.fullmatch(_FORM, limit)
    if not m:
        raise ValueError(f"invalid age limit: {limit!r}")
    return int(m.group(1)), m.group(2).lower()


def is_fresh(last_updated: Column, checked_at: Column, count: Column, unit: Column) -> Column:
    """True when ``last_updated`` is younger than ``count`` ``unit`` at ``checked_at``.

    Units ``s``, ``m`` and ``h`` compare the whole seconds elapsed; ``d``
    compares calendar dates, so 23:59 to 00:01 is a day. Null when any input
    is null or the unit is unknown.
    """
    elapsed = F.timestamp_diff("SECOND", last_updated, checked_at)
    days = F.datediff(F.to_date(checked_at), F.to_date(last_updated))
    seconds_limit = F.when(unit == "s", F.lit(1)).when(unit == "m", F.lit(60)).when(unit == "h", F.lit(3600))
    return (
        F.when(last_updated.isNull() | count.isNull(), F.lit(None).cast("boolean"))
        .when(unit == "d", days < count)
        .when(seconds_limit.isNotNull(), elapsed < count.cast("decimal(38,0)") * seconds_limit)
    )
