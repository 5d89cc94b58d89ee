from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopframe.llm.minhash import BINS, as_text, fingerprint, likeness, with_fingerprints
from tests.llm.odd_rows import documents, odd_texts


def runs(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_near_the_true_share(spark):
    random.seed(5)
    pairs = []
    for size in (1, 2, 6, 12, 40, 150, 600, 3000):
        for _ in range(25):
            left = [f"w{random.randrange(10 ** 6)}" for _ in range(size)]
            cut = random.randint(0, size)
            pairs.append((" ".join(left), " ".join(left[cut:] + [f"v{random.randrange(10 ** 6)}" for _ in range(cut)])))
    found = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    off = [row.near - len(runs(row.a) & runs(row.b)) / len(runs(row.a) | runs(row.b)) for row in found]
    assert max(map(abs, off)) < 0.2
    assert sum(map(abs, off)) / len(off) < 0.03
    assert abs(sum(off) / len(off)) < 0.01


def test_odd_rows(spark):
    texts = odd_texts() + [(90, "ONE two  THREE\tfour"), (91, "one Two three four ")]
    rows = with_fingerprints(documents(spark, texts)).withColumn("digits", as_text(F.col("fingerprint"))).collect()
    assert len(rows) == len(texts)
    by_words = {}
    for row in rows:
        assert len(row.digits) == BINS
        by_words.setdefault(" ".join((row.text or "").lower().split()), set()).add(row.digits)
    assert all(len(digits) == 1 for digits in by_words.values())
    assert len({digits for group in by_words.values() for digits in group}) == len(by_words)
    assert with_fingerprints(documents(spark, [])).collect() == []
