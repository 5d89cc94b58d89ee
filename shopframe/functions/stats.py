"""Order statistics that stay distributed.

Spark's exact ``median`` gathers every value of a group into one buffer. The
exact median here is read from a histogram of distinct values instead: the
``groupBy(value).count()`` runs distributed (for ratings it has at most 41
rows per group), the running counts over the histogram are computed with
range partitioning (``functions.ranking.running_total_within``), so even a
column with a distinct value per row never meets in one task, and the middle
values are picked by a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.ranking import running_total_within


def present(c) -> Column:
    """The double value, with NaN turned into null (NaN counts as missing)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def histogram_median(histogram: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Per group of ``keys``: ``median``, the exact median of a (value, count) histogram.

    ``value`` must be non-null and appear once per group. With an even total
    count it is the mean of the two middle values.
    """
    entries = histogram.select(*keys, F.col(value).alias("_v"), F.col(count).alias("_n"))
    through = running_total_within(entries, [F.asc("_v")], "_n", keys, name="_through")
    # The last running total is the count; taking it from there spares a second pass over the input.
    totals = through.groupBy(*keys).agg(F.max("_through").alias("_total"))
    if keys:
        renamed = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_total")
        condition = F.lit(True)
        for k in keys:
            condition = condition & through[k].eqNullSafe(renamed[f"_t_{k}"])
        cumulative = through.join(renamed, condition).drop(*[f"_t_{k}" for k in keys])
    else:
        cumulative = through.withColumn("_total", totals.select("_total").scalar())
    lower_rank = F.floor((F.col("_total") + 1) / 2)
    upper_rank = F.floor(F.col("_total") / 2) + 1
    picked = cumulative.groupBy(*keys).agg(
        F.min(F.when(F.col("_through") >= lower_rank, F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_through") >= upper_rank, F.col("_v"))).alias("_hi"),
    )
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def grouped_exact_median(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Per group of ``keys``: ``median``, the exact median of the non-null, non-NaN values.

    With an even count it is the mean of the two middle values. Groups with no
    present value get no row. Work and memory grow with the number of distinct
    (group, value) pairs, not with the number of rows.
    """
    values = df.select(*keys, present(column).alias("_v")).where(F.col("_v").isNotNull())
    histogram = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    return histogram_median(histogram, keys, "_v", "_n")


def exact_median_frame(df: DataFrame, column: str) -> DataFrame:
    """One row, column ``median``: the exact median of the non-null, non-NaN values, or null."""
    medians = grouped_exact_median(df, [], column)
    return medians.agg(F.max("median").alias("median"))


def exact_median(df: DataFrame, column: str) -> Column:
    """The exact median as a scalar-subquery column, usable in any projection of any frame."""
    return exact_median_frame(df, column).scalar()
