"""Exact percentages.

A share is ``100 * part / whole`` rounded half away from zero to two places.
Decimal division in Spark keeps a bounded number of fractional digits, and
rounding that already-rounded quotient can be off by a hundredth, so the
hundredths are computed with integer arithmetic instead:
``(20000 * |n| + |d|) div (2 * |d|)``, then the sign is restored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL = "decimal(38,0)"
PERCENT_TYPE = "decimal(38,2)"


def _integral(x: Column, scale: int) -> Column:
    if scale:
        x = x * F.lit(10**scale)
    return x.cast(INTEGRAL)


def percent(part: Column, whole: Column, scale: int = 0) -> Column:
    """``100 * part / whole`` as ``decimal(38,2)``, exact, half away from zero.

    ``part`` and ``whole`` are exact numbers with at most ``scale`` decimal
    places (0 for counts, 2 for money).  NULL when either is NULL or
    ``whole`` is 0.
    """
    n = _integral(part, scale)
    d = _integral(whole, scale)
    an, ad = F.abs(n), F.abs(d)
    num = an * F.lit(20000) + ad
    den = ad * F.lit(2)
    hundredths = ((num - num % den) / den).cast(INTEGRAL)
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    value = (signed * F.lit(Decimal("0.01"))).cast(PERCENT_TYPE)
    return F.when(d != 0, value)


def ratio(total: Column, rows: Column) -> Column:
    """Unrounded ``total / rows`` as a double; NULL when either is NULL or rows is 0."""
    return F.try_divide(total.cast("double"), rows.cast("double"))
