"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.text_columns import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    larger = both.where("b > a").join(smallest, "a")
    return larger.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links run from large to small."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    others = links.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) for every linked node, ``root`` being the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``, in any direction, without
    nulls. Roots themselves get no row, nor do links from a node to itself. The
    number of steps grows with the logarithm of the longest chain; each is a
    grouped minimum and a join, so no component meets in one task.
    """
    state = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while True:
        summary = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == before or summary[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = summary
        state = stored(_small_star(_large_star(state)))
