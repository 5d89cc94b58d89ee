"""Hard negatives: vectors of another label that score nearly as high for an anchor as its positives do.

All rows are scored against the anchors in tasks of bounded size, each holding
one block of similar anchors and one slice of the rows. Inside a task the anchors
hang in a spanning tree. What a row scores for an anchor differs from what it
scores for the anchor's parent by at most their distance times the row's length,
so only rows whose bounds reach the wanted scores are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.ranking import row_number_within
from shopframe.llm.text_columns import stored

#: Anchors and rows that meet in one task.
BLOCK, SLICE = 1024, 16_384
#: Components whose signs say which anchors are put into one block.
SIGNS = 24


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    result, of = np.zeros((len(lists), width)), np.repeat(np.arange(len(lists)), lengths)
    result[of, np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return result


def _width(*columns: pa.ChunkedArray) -> int:
    return max(int(np.diff(column.combine_chunks().offsets.to_numpy()).max(initial=0)) for column in columns)


def spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Children of each point in a minimum spanning tree from point 0, and the distance of each point to its parent."""
    children, edge = [[] for _ in points], np.full(len(points), np.inf)
    parent, outside = np.zeros(len(points), int), np.ones(len(points), bool)
    # The first point hangs on the origin, for which every row scores 0.
    edge[0] = np.sqrt(points[0] @ points[0])
    node = 0
    for _ in range(len(points) - 1):
        outside[node] = False
        distance = np.sqrt(((points - points[node]) ** 2).sum(1))
        closer = outside & (distance < edge)
        edge[closer], parent[closer] = distance[closer], node
        node = int(np.argmin(np.where(outside, edge, np.inf)))
        children[parent[node]].append(node)
    return children, edge


def scores_within_bounds(anchors: np.ndarray, rows: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the rows that ``wanted(anchor, low, high)`` picks by their bounds, and their scores."""
    children, edge = spanning_tree(anchors)
    # A little more than the exact length, for what rounding takes off the bounds.
    lengths = np.sqrt((rows ** 2).sum(1)) * (1 + 1e-9)
    waiting = [(0, np.zeros(len(rows)), np.zeros(len(rows)))]
    while waiting:
        anchor, low, high = waiting.pop()
        low, high = low - edge[anchor] * lengths, high + edge[anchor] * lengths
        picked = np.flatnonzero(wanted(anchor, low, high))
        # Copying many rows out costs more than scoring them all.
        many = 4 * len(picked) > len(rows)
        scores = (rows @ anchors[anchor])[picked] if many else rows[picked] @ anchors[anchor]
        low[picked] = high[picked] = scores
        yield anchor, picked, scores
        waiting += [(child, low, high) for child in children[anchor]]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        candidates = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        candidates = np.arange(len(scores))
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))][:count]


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({name: np.concatenate(parts) if parts else np.zeros(0) for name, parts in columns.items()})


def _find_positives(count: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = _width(anchors["vector"], rows["vector"])
        found = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(anchors) and len(rows):
            anchor_ids, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
            anchor_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
                least = low[same]
                return same & (high >= np.partition(least, -count)[-count]) if len(least) > count else same

            for anchor, picked, scores in scores_within_bounds(
                    _matrix(anchors["vector"], width), _matrix(rows["vector"], width), wanted):
                best = _best(scores, ids[picked], count)
                found["anchor_id"].append(np.full(len(best), anchor_ids[anchor]))
                found["positive_id"].append(ids[picked[best]])
                found["positive_score"].append(scores[best])
        return _table(found).cast(POSITIVES)
    return find


def _find_negatives(count: int, percent: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = _width(anchors["vector"], rows["vector"])
        found = {"anchor_id": [], "place": [], "negative_id": [], "negative_score": []}
        if len(anchors) and len(rows):
            anchor_ids, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
            anchor_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
            positives = [np.array(scores) for scores in anchors["positive_scores"].to_pylist()]

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                most, least = positives[anchor].max(), positives[anchor].min()
                return (labels != anchor_labels[anchor]) & (100 * high >= percent * max(least, 0)) & (low <= most)

            for anchor, picked, scores in scores_within_bounds(
                    _matrix(anchors["vector"], width), _matrix(rows["vector"], width), wanted):
                order = np.flatnonzero((scores >= 0) & (100 * scores >= percent * positives[anchor].min())
                                       & (scores <= positives[anchor].max()))
                order = order[np.lexsort((ids[picked[order]], -scores[order]))]
                for place, positive in enumerate(positives[anchor].tolist()):
                    first = np.searchsorted(-scores[order], -positive)
                    best = order[first:first + count]
                    best = best[100 * scores[best] >= percent * positive]
                    found["anchor_id"].append(np.full(len(best), anchor_ids[anchor]))
                    found["place"].append(np.full(len(best), place))
                    found["negative_id"].append(ids[picked[best]])
                    found["negative_score"].append(scores[best])
        return _table(found).cast(NEGATIVES)
    return find


POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.float64())])
NEGATIVES = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("negative_id", pa.int64()),
                       ("negative_score", pa.float64())])


def _first(df: DataFrame, groups: list[str], score: str, id_col: str, count: int, name: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), id_col)
    return df.withColumn(name, F.row_number().over(order)).where(F.col(name) <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
                        block: int = BLOCK, rows_per_slice: int = SLICE) -> DataFrame:
    """Rows of another label that score close to, but no higher than, an anchor's best rows of its own label.

    A row's score is its inner product with the anchor. The first ``positives``
    other rows of the anchor's label are its positives. For each, the first
    ``negatives`` rows of other labels are returned that score from ``percent``
    percent of the positive's score up to all of it: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Higher scores come first, ties by smaller id.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors count as ending in zeros. Of
    anchors with one id, the one with the lowest label and vector counts; other
    repeated rows are rows of their own. Scores of whole numbers are exact up to
    2**53. An anchor without positives or close negatives has no rows.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.withColumn("is_anchor", is_anchor).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), "is_anchor").where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    counted = rows.agg(F.count("*").alias("rows"), F.count_distinct(F.when(F.col("is_anchor"), F.col("id"))).alias("anchors")).first()
    slices, blocks = max(1, ceil(counted["rows"] / rows_per_slice)), max(1, ceil(counted["anchors"] / block))

    signs = F.aggregate(F.slice("vector", 1, SIGNS), F.lit(0), lambda code, x: 2 * code + (x > 0).cast("int"))
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    ordered = row_number_within(anchors.withColumn("signs", signs), [F.col("signs"), F.col("id")], name="number")
    anchors = ordered.select("id", "label", "vector", F.floor((F.col("number") - 1) / block).cast("int").alias("block"))

    # Counting rows deals them evenly, however their ids are spread.
    dealt = rows.select("id", "label", "vector", (F.monotonically_increasing_id() % slices).cast("int").alias("slice"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def meet(side: DataFrame, find: Callable, schema: str) -> DataFrame:
        everywhere = side.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        return everywhere.groupBy("block", "slice").cogroup(dealt.groupBy("block", "slice")).applyInArrow(find, schema)

    best = stored(_first(meet(anchors, _find_positives(positives), "anchor_id long, positive_id long, positive_score double"),
                         ["anchor_id"], "positive_score", "positive_id", positives, "place"))
    known = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("best"))
    close = meet(anchors.join(known, "id").withColumn("positive_scores", F.col("best.positive_score")).drop("best"),
                 _find_negatives(negatives, percent), "anchor_id long, place int, negative_id long, negative_score double")
    ranked = _first(close, ["anchor_id", "place"], "negative_score", "negative_id", negatives, "rank")
    return ranked.withColumn("place", F.col("place") + 1).join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
