"""Exact row numbers within groups without bringing a group into one task.

``row_number()`` over a window gathers each whole group (or, with no
grouping, the whole table) in one task. Here the rows are range-partitioned
on (group, order) instead, so a large group spreads over many partitions.
Each partition numbers its rows locally; a small table of per-partition,
per-group counts gives every partition its offset, and the row number is the
offset plus the local position. The sorted rows are checkpointed to the
shared checkpoint folder so both uses see the same partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join_condition(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def row_number_within(df: DataFrame, order: list[Column], groups: list[str] | None = None,
                      name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the exact 1-based position of each row in its group, by ``order``.

    ``order`` must make the order total (end it with a unique key) for the
    result to be repeatable. Null group values form one group.
    """
    groups = list(groups or [])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.asc_nulls_first(g) for g in groups]
    ranged = df.repartitionByRange(n, *group_cols, *order).sortWithinPartitions(*group_cols, *order)
    positioned = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()).checkpoint(eager=True)
    stats = positioned.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_count"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    stats = stats.select(*[F.col(g).alias(f"_k_{g}") for g in groups], F.col("_part").alias("_k_part"),
                         "_first", "_offset")
    condition = positioned["_part"] == stats["_k_part"]
    for g in groups:
        condition = condition & positioned[g].eqNullSafe(stats[f"_k_{g}"])
    joined = positioned.join(stats, condition, "inner")
    numbered = joined.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1))
    return numbered.drop("_part", "_local", "_first", "_offset", "_k_part", *[f"_k_{g}" for g in groups])


def running_total_within(df: DataFrame, order: list[Column], value: str, groups: list[str] | None = None,
                         name: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all earlier rows of its group, by ``order``.

    Like :func:`row_number_within`, the rows are range-partitioned on (group,
    order), so a large group spreads over many partitions: each partition
    sums locally, and a small table of per-partition group totals supplies
    the offset from earlier partitions. ``order`` must be total within a group.
    """
    groups = list(groups or [])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.asc_nulls_first(g) for g in groups]
    ranged = df.repartitionByRange(n, *group_cols, *order).withColumn(
        "_part", F.spark_partition_id()).checkpoint(eager=True)
    local_order = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(local_order))
    stats = ranged.groupBy("_part", *groups).agg(F.sum(value).alias("_psum"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_psum").over(earlier), F.lit(0)))
    stats = stats.select(*[F.col(g).alias(f"_k_{g}") for g in groups], F.col("_part").alias("_k_part"), "_offset")
    condition = local["_part"] == stats["_k_part"]
    for g in groups:
        condition = condition & local[g].eqNullSafe(stats[f"_k_{g}"])
    joined = local.join(stats, condition, "inner")
    totalled = joined.withColumn(name, F.col("_offset") + F.col("_local"))
    return totalled.drop("_part", "_local", "_offset", "_k_part", *[f"_k_{g}" for g in groups])
