"""Partitions that stay the same size however large a table is.

Before a shuffle, Spark groups the rows of a whole scan task, and afterwards it
joins partitions by their compressed size. Where nearly every row is a group of
its own, that memory follows the size of files and how well they compress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups or sorts.
ROWS_PER_TASK = 250_000


def in_portions(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in the same partition, about ``ROWS_PER_TASK`` rows in each.

    Grouping by ``keys``, or by these and other columns, needs no further
    shuffle. ``rows`` is the number to divide by, by default that of ``df``.
    """
    return df.repartition(1 + (df.count() if rows is None else rows) // ROWS_PER_TASK, *keys)
