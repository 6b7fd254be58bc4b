"""Traded-volume text such as ``12.5K`` or ``8.2M`` parsed to a number."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case suffixes and their multipliers; anything else parses to null.
VOLUME_SUFFIXES: Mapping[str, int] = {"K": 1_000, "M": 1_000_000}

# Exact decimal type used while scaling, so 8.2M is 8200000 and not 8199999.99...
VOLUME_DECIMAL = "decimal(38,9)"

VOLUME_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def parse_volume_decimal(text: Column, suffixes: Mapping[str, int] = VOLUME_SUFFIXES) -> Column:
    """Exact volume as a decimal, or null.

    The text must end in one of ``suffixes`` (case-sensitive) and the rest,
    with spaces removed, must be a plain decimal number.
    """
    compact = F.regexp_replace(text, " ", "")
    prefix = F.substring(compact, F.lit(1), F.length(compact) - F.lit(1))
    number = F.when(prefix.rlike(VOLUME_NUMBER), prefix.try_cast(VOLUME_DECIMAL))
    result = None
    for suffix, factor in suffixes.items():
        branch = number * F.lit(factor).cast("decimal(10,0)")
        cond = text.endswith(suffix)
        result = F.when(cond, branch) if result is None else result.when(cond, branch)
    return result.cast(VOLUME_DECIMAL)


def parse_volume(text: Column, suffixes: Mapping[str, int] = VOLUME_SUFFIXES) -> Column:
    """Volume as a double, or null when the text is not ``<number><suffix>``."""
    return parse_volume_decimal(text, suffixes).cast("double")
