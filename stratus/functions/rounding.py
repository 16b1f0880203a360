"""Exact decimal arithmetic for the summary views.

Measures are taken as decimals with six places, summed exactly, and rounded half away from
zero only once at the end, so 85.05 rounds to 85.1 however the double stores it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC6 = "decimal(18,6)"


def dec6(c: Column) -> Column:
    return c.cast(DEC6)


def round_dec(c: Column, scale: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(c, scale).cast("double")


def midpoint_sum_term(high: Column, low: Column) -> Column:
    """``high + low`` as an exact decimal, null unless both are present."""
    return dec6(high) + dec6(low)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, exactly.

    ``numerator`` is a decimal with six places, ``denominator`` a positive count. The ratio is
    computed in integer units of 1e-6, so no intermediate rounding can move a tie.
    """
    units = (numerator * F.lit(1_000_000)).cast("decimal(38,0)")
    den = (denominator.cast("decimal(38,0)") * F.lit(1_000_000)).cast("decimal(38,0)")
    q = (F.abs(units) * F.lit(2 * 10**scale) + den).cast("decimal(38,0)")
    d = (den * F.lit(2)).cast("decimal(38,0)")
    # Exact floor division of non-negative integers: (q - q mod d) / d has no remainder.
    mag = ((q - q % d) / d).cast("decimal(38,0)")
    signed = F.when(units < 0, -mag).otherwise(mag)
    return F.when(denominator > 0, (signed / F.lit(10**scale)).cast("double"))


def mean_midpoint(sum_high_plus_low: Column, n: Column, scale: int = 1) -> Column:
    """Mean of ``(high + low) / 2`` from the exact sum of ``high + low`` over ``n`` rows."""
    return rounded_ratio(sum_high_plus_low, n * F.lit(2), scale)
