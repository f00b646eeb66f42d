"""Aggregate measures shared by the gold tables and reports.

Means of integer columns and shares of counts are exact ratios of integers, so
they are rounded from integers: half away from zero, to four decimals, with no
floating-point error at the half.  Means of double columns are summed as
fixed-point integers, so they too are exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 4


def round_ratio(num: Column, den: Column, scale: int = SCALE) -> Column:
    """``num / den`` for integer ``num`` and positive ``den``, rounded half away from zero.

    Computed as ``sign * floor((2|num|·10^s + den) / (2·den)) / 10^s`` in
    decimal arithmetic, so it is exact for any count of rows.  NULL when
    ``den`` is 0 or NULL.
    """
    p = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2 * p).cast("decimal(38,0)") + d
    b = d * F.lit(2).cast("decimal(38,0)")
    # (a - a mod b) / b is an exact integer quotient; no decimal rounding can bump it.
    quotient = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d > 0, F.signum(n) * quotient.cast("double") / F.lit(float(p)))


def exact_mean(col: Column | str, scale: int = SCALE) -> Column:
    """Mean of an integer column, exact and rounded half away from zero; NULLs ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return round_ratio(F.sum(c.cast("long")), F.count(c), scale)


# Doubles are summed as integers in units of 1e-12, so the sum does not depend
# on the order rows arrive in, and the rounded mean is the same on every run.
FIXED_POINT_DIGITS = 12


def double_mean(col: Column | str, scale: int = SCALE) -> Column:
    """Mean of a double column rounded half away from zero to ``scale`` decimals, independent of row order."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.round(c * F.lit(float(10**FIXED_POINT_DIGITS))).cast("decimal(38,0)")
    total, count = F.sum(units), F.count(c).cast("decimal(38,0)")
    # Each value may have lost up to half a unit; giving it back keeps exact ties from falling short.
    total = total + F.signum(total).cast("decimal(1,0)") * count
    return round_ratio(total, count * F.lit(10**FIXED_POINT_DIGITS).cast("decimal(38,0)"), scale)


def share(matching: Column, total: Column, scale: int = SCALE) -> Column:
    """Fraction ``matching / total`` of two counts, rounded exactly."""
    return round_ratio(matching, total, scale)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
