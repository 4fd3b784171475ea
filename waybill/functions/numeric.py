"""Exact rounding of ratios and means.

Spark divides decimals to a fixed number of places and doubles cannot hold
most decimal fractions, so rounding a quotient of either can land on the
wrong side of a tie.  Every mean and percentage here is instead computed
from integer numerators and denominators (cents, microseconds, counts) and
rounded once, half away from zero:

    value = sign(n) * ((2 * |n| * 10^s + d) div (2 * d)) / 10^s

The arithmetic runs in ``decimal(38,0)``, so sums of microseconds over
billions of journeys do not overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded to ``scale`` places, half away from zero, as a double.

    ``num`` and ``den`` must hold whole numbers.  A NULL or zero denominator
    gives NULL.
    """
    raw_n = num.cast(_WIDE)
    raw_d = den.cast(_WIDE)
    # Move the sign of the denominator onto the numerator.
    n = F.when(raw_d < 0, -raw_n).otherwise(raw_n)
    d = F.abs(raw_d)
    factor = F.lit(10 ** scale).cast(_WIDE)
    top = F.abs(n) * factor * 2 + d
    bottom = d * 2
    # Exact floor division: top - (top mod bottom) is a multiple of bottom.
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast(_WIDE)
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10 ** scale)))


def rounded_mean(total: Column, count: Column, unit: int, scale: int) -> Column:
    """Mean of whole-number values given their ``total`` and non-NULL ``count``.

    ``unit`` is how many integer steps make one output unit: 100 for cents
    to currency, 3_600_000_000 for microseconds to hours, and so on.
    """
    return round_ratio(total, count.cast(_WIDE) * F.lit(unit).cast(_WIDE), scale)


def exact_sum(col: Column | str) -> Column:
    """Sum of a decimal money column without overflow, kept exact."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,2)")).cast("decimal(38,2)")


def cents(col: Column | str) -> Column:
    """A decimal(p,2) value as whole cents."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(38,2)") * 100).cast(_WIDE)
