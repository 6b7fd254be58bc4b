"""Headquarters location split into city, state and country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 US states and the four territories (American Samoa, Guam, Puerto Rico,
# Virgin Islands) that count as a US state in a headquarters location.
US_STATES: tuple[str, ...] = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado",
    "Connecticut", "Delaware", "Florida", "Georgia", "Hawaii", "Idaho",
    "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine",
    "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi",
    "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey",
    "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio",
    "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina",
    "South Dakota", "Tennessee", "Texas", "Utah", "Vermont", "Virginia",
    "Washington", "West Virginia", "Wisconsin", "Wyoming",
    "American Samoa", "Guam", "Puerto Rico", "Virgin Islands",
)

US_COUNTRY = "United States of America"

# Locations are split at every comma followed by a space.
_SEPARATOR = ", "


def _part(location: Column, index: int) -> Column:
    return F.get(F.split(location, _SEPARATOR), index)


def hq_city(location: Column) -> Column:
    """Text before the first comma-space (the whole value when there is none)."""
    return _part(location, 0)


def hq_state(location: Column, states: Sequence[str] = US_STATES) -> Column:
    """The second part when it is exactly one of ``states``, else null."""
    second = _part(location, 1)
    return F.when(second.isin(list(states)), second)


def hq_country(location: Column, states: Sequence[str] = US_STATES) -> Column:
    """The US when the second part is a state, else the second part (or null).

    Later parts are ignored, so ``City, Province, Country`` yields the province.
    """
    second = _part(location, 1)
    return F.when(second.isin(list(states)), F.lit(US_COUNTRY)).otherwise(second)


def has_location_separator(location: Column) -> Column:
    return F.instr(location, _SEPARATOR) > 0
