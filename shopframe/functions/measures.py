"""Aggregate expressions with exact decimal arithmetic.

Money columns are decimals. Sums stay decimal, so they do not depend on how
the rows are partitioned, and are rounded half away from zero to 2 places
only at the end, then handed out as double. Means and percentages divide the
exact sums as decimals with enough scale that rounding to 2 places is exact
for every practical input.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(value: Column, places: int = 2) -> Column:
    """Round half away from zero and hand out as double."""
    return F.round(value, places).cast("double")


def money(c: ColumnOrName) -> Column:
    """Exact sum of the non-null values, rounded to 2 places, as double (null if none)."""
    return rounded(F.sum(_col(c)))


def exact_mean(c: ColumnOrName, scale_by: int = 1, places: int = 2) -> Column:
    """Mean of the non-null values times ``scale_by``, from the exact sum and count."""
    total = F.sum(_col(c))
    if scale_by != 1:
        total = total * F.lit(Decimal(scale_by))
    return rounded(F.try_divide(total, F.count(_col(c)).cast("decimal(20,0)")), places)


def percent_of(numerator_sum: Column, denominator_sum: Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` of two decimal sums, rounded; null on 0 or null.

    Whole-number division of the scaled sums rounds half away from zero
    exactly, whatever their size.
    """
    scale = F.lit(Decimal(200 * 10**places))
    top = F.abs(numerator_sum).cast("decimal(28,4)") * scale
    bottom = F.when(denominator_sum != 0, F.abs(denominator_sum).cast("decimal(28,4)"))
    steps = F.call_function("div", top + bottom, bottom * F.lit(Decimal(2)))
    return steps * F.signum(numerator_sum) * F.signum(denominator_sum) / F.lit(float(10**places))


def count_when(condition: Column) -> Column:
    """Number of rows where ``condition`` holds; null on empty input, like SUM(CASE ...)."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def share(part: Column, whole: Column, places: int = 4) -> Column:
    """``part / whole`` as an exactly rounded double, null when ``whole`` is 0."""
    quotient = F.try_divide(part.cast("decimal(20,0)"), whole.cast("decimal(20,0)"))
    return rounded(quotient, places)
