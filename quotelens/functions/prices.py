"""Price measures: cap-weighted index value, point and percent change.

Rounded means and percentages are computed exactly with integer or decimal
arithmetic and rounded half away from zero, so a result never depends on the
order in which partial sums were added across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are converted to this exact decimal before differences are taken.
PRICE_DECIMAL = "decimal(24,6)"
_WHOLE = "decimal(38,0)"


def stock_index(market_cap: Column, total_cap: Column, price: Column) -> Column:
    """``round(cap / total * price, 2)``: the stock's share of a cap-weighted price."""
    weight = F.try_divide(market_cap.cast("double"), total_cap.cast("double"))
    return F.round(weight * price, 2)


def exact_quotient(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative integral ``a`` and positive integral ``b``.

    ``a - a % b`` is a multiple of ``b``, so the decimal division is exact.
    """
    a = a.cast(_WHOLE)
    b = b.cast(_WHOLE)
    return ((a - a % b) / b).cast(_WHOLE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero, as decimal(38,0).

    ``numerator`` is integral of any sign and ``denominator`` integral and
    positive; the result is exact.
    """
    num = F.abs(numerator.cast(_WHOLE))
    den = denominator.cast(_WHOLE)
    whole = exact_quotient(F.lit(2) * num + den, F.lit(2) * den)
    return F.signum(numerator).cast(_WHOLE) * whole


def to_cents(value: Column) -> Column:
    """A value with at most two decimals as a whole number of hundredths; null for NaN and infinite values."""
    return F.round(value * F.lit(100), 0).try_cast("bigint")


def rounded_mean(total: Column, count: Column, units: int, decimals: int) -> Column:
    """Mean of values summed as whole ``1 / units`` steps, rounded to ``decimals``.

    ``total`` is the exact integral sum and ``count`` the number of values,
    so the mean times ``10 ** decimals`` is ``total * 10 ** decimals / (count
    * units)``. ``units`` and ``10 ** decimals`` must divide one another.
    Null when ``count`` is 0.
    """
    step = 10**decimals
    if units % step == 0:
        num, den = total, count.cast(_WHOLE) * F.lit(units // step)
    elif step % units == 0:
        num, den = total.cast(_WHOLE) * F.lit(step // units), count
    else:
        raise ValueError("units and 10 ** decimals must divide one another")
    q = rounded_ratio(num, den)
    return F.when(count > 0, q.cast("double") / F.lit(float(step)))


def point_change(start: Column, end: Column) -> Column:
    """``round(end - start, 2)`` from exact decimal prices."""
    diff = end.try_cast(PRICE_DECIMAL) - start.try_cast(PRICE_DECIMAL)
    return F.round(diff, 2).cast("double")


def percent_change(start: Column, end: Column) -> Column:
    """``round((end - start) / start * 100, 1)``; null when ``start`` is 0.

    The unrounded difference is used. With prices as exact decimals
    ``d = end - start`` and ``s = start``, ten times the percentage is
    ``1000 d / s``, rounded half away from zero by integral division.
    """
    s = start.try_cast(PRICE_DECIMAL)
    d = end.try_cast(PRICE_DECIMAL) - s
    micro = F.lit(1_000_000)
    # Scale both to whole millionths so the ratio is of integers.
    d_units = (d * micro).cast(_WHOLE)
    s_units = (s * micro).cast(_WHOLE)
    tenths = rounded_ratio(d_units * F.lit(1000) * F.signum(s_units).cast(_WHOLE), F.abs(s_units))
    return F.when(s_units != 0, tenths.cast("double") / F.lit(10.0))
