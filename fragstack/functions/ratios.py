"""Rounded ratios computed exactly with integer arithmetic.

Ratios of counts are reported with two decimals, halves away from zero. Doing
the division in doubles first would let binary representation move ties
(201/200 would become 1.00), so the rounding is done on integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fragstack.functions.text import col_of


def _half_away_hundredths(num: Column, den: Column) -> Column:
    """round(num / den * 100) with halves away from zero, for integer num and den != 0."""
    a = F.abs(num)
    b = F.abs(den)
    q = F.floor((a * 200 + b) / (b * 2)).cast("bigint")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(num == 0, F.lit(0).cast("bigint")).otherwise(q * sign)


def rounded_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den rounded to 2 places, halves away from zero; NULL when den is 0 or either is NULL."""
    n = col_of(num).cast("bigint")
    d = col_of(den).cast("bigint")
    return F.when(d != 0, _half_away_hundredths(n, d) / F.lit(100.0))


def safe_ratio(num: Column | str, den: Column | str, fallback: float = 1.0) -> Column:
    """Like :func:`rounded_ratio`, but an undefined ratio counts as ``fallback`` (1.0 by default)."""
    return F.coalesce(rounded_ratio(num, den), F.lit(float(fallback)))


def hundredths(value: Column | str) -> Column:
    """A two-decimal double as an exact integer count of hundredths."""
    return F.round(col_of(value) * 100).cast("bigint")


def mean_of_hundredths(total: Column, n: Column) -> Column:
    """Mean of values given as a sum of hundredths, rounded to 2 places, halves away from zero."""
    return F.when(n != 0, _half_away_hundredths(total, n * 100) / F.lit(100.0))


def relative_difference(value_h: Column, mean_h: Column) -> Column:
    """(value - mean) / mean rounded to 2 places from two values in hundredths; NULL if mean is 0."""
    return rounded_ratio(value_h - mean_h, mean_h)


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """Unrounded num / den as a double, NULL when den is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
