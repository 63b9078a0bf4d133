"""Rounding and guarded ratios.

Spark's ``round(x, n)`` rounds the printed decimal of a double (1.005 -> 1.01),
while the published figures round the binary value (1.005 -> 1.0). Scaling by
10^n and rounding to a whole number gives the latter, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """x rounded to ``places`` decimals, halves away from zero, as a double."""
    x = x.cast("double")
    if places == 0:
        return F.round(x, 0)
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null (never an ANSI error)."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, null on a zero or null denominator."""
    return ratio(F.lit(100.0) * num, den)


def sum_minutes(minutes: Column) -> Column:
    """Sum of a minutes column whose values are whole seconds / 60.

    Summed as whole seconds, the total is exact, so it does not depend on the
    order in which partial sums of a distributed aggregation are combined.
    """
    return F.sum(F.rint(minutes * F.lit(60.0))) / F.lit(60.0)


def mean_minutes(minutes: Column) -> Column:
    """Mean of a whole-second minutes column, exact before the final division."""
    return F.try_divide(F.sum(F.rint(minutes * F.lit(60.0))), F.count(minutes) * F.lit(60.0))
