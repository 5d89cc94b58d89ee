from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopframe.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id long, vector string, slice int"


def expected(rows: list[tuple], step: int) -> set[tuple]:
    rows = [(i, v, l) for i, v, l in rows if None not in (i, v, l) and all(x is not None and abs(x) < float("inf") for x in v)]
    result = []
    for anchor, a, label in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, l) for i, v, l in rows if i != anchor)
        positives = [(-s, i) for s, i, l in scored if l == label][:5]
        for score, positive in positives:
            close = [(-s, i) for s, i, l in scored if l != label and 80 * score <= -100 * s <= 100 * score][:5]
            result += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(close, 1)]
    return result


def made_up_rows(count: int) -> list[tuple]:
    """Small whole numbers, so that many scores tie; a third of the vectors lie close to an earlier one."""
    random.seed(count)
    rows = []
    for i in range(count):
        vector = [float(random.randint(-9, 9)) for _ in range(12)]
        if rows and random.random() < 0.35:
            vector = [x + random.choice((0, 0, 0, 1)) for x in random.choice(rows)[1]]
        rows.append((i, vector, random.choice((0, 0, 0, 1, 2, 3))))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("block, rows_per_slice", [(1024, 16_384), (16, 90)])
def test_matches_all_pairs(spark, block, rows_per_slice):
    rows = made_up_rows(700)
    got = mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0, block=block, rows_per_slice=rows_per_slice)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, 10))


def test_odd_rows(spark):
    odd = [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan"), 1.0], 0), (1030, [float("inf")], 0),
           (1040, [3.0, 4.0], None), (None, [3.0, 4.0], 1), (1050, [], 0), (1060, [5.0], 0), (1070, [-9.0] * 12, 8)]
    rows = made_up_rows(60) + odd
    got = mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 10))
    assert mine_hard_negatives(frame(spark, []), F.col("vec_id") % 10 == 0).collect() == []
    repeated = mine_hard_negatives(frame(spark, made_up_rows(60) * 2), F.col("vec_id") % 10 == 0).collect()
    assert len({(r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in repeated}) > 0
