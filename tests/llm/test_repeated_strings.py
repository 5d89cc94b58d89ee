"""Removal of repeated strings against a brute-force search."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shopframe.llm.repeated_strings import PIECE_BYTES, remove_repeated_strings
from shopframe.llm.suffix_sort import deep_shallow_sort

SIZE = 130


def brute_force(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    counts = Counter(t[i:i + SIZE] for t in texts for i in range(len(t) - SIZE + 1))
    results = []
    for text in texts:
        hit = bytearray(len(text))
        for i in range(len(text) - SIZE + 1):
            if counts[text[i:i + SIZE]] > 1:
                hit[i:i + SIZE] = b"\1" * SIZE
        runs = sum(1 for i, h in enumerate(hit) if h and (i == 0 or not hit[i - 1]))
        results.append((sum(hit), runs, bytes(b for b, h in zip(text, hit) if not h)))
    return results


def made_up_texts() -> list[str | None]:
    """Random text with shared passages, near copies, periodic runs, non-ASCII letters and odd rows."""
    random.seed(3)
    letters = "abcdefgh é\n"
    make = lambda n: "".join(random.choices(letters, k=n))
    passage, other = make(260), make(140)
    texts = [make(random.randint(0, 900)) for _ in range(40)]
    texts += [make(random.randint(0, 50)) + passage[random.randint(0, 90):] + make(60) for _ in range(15)]
    texts += [make(30) + other + make(40) + passage + other, passage + passage[:150]]
    base = make(700)
    texts += [base[:i] + "X" + base[i + 1:] for i in range(20, 700, 67)] + [base, base, base]
    texts += ["z" * n for n in (129, 130, 131, 190)] + [make(20) + "=-" * n + make(20) for n in (64, 66, 80, 300)]
    texts += [make(90) + "ab12cd34ef5" * 40, "q" * 131 + make(5), make(9) + "Is it. " * 30 + make(40), "Is it. " * 90, make(50) + "a line of some length, 40 bytes or more\n" * 9, "", None, "one two"]
    return texts


@pytest.mark.parametrize("partitions, piece_bytes", [(1, PIECE_BYTES), (7, PIECE_BYTES), (1, 300), (7, 200)])
def test_matches_brute_force(spark, partitions, piece_bytes):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(partitions)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, string_bytes=SIZE, piece_bytes=piece_bytes).collect()}
    want = brute_force([(t or "").encode() for t in texts])
    assert [got[i] for i in range(len(texts))] == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(docs).collect() == []


def test_deep_shallow_sort_orders_long_shared_prefixes():
    random.seed(5)
    stems = [bytes(random.choices(b"ab", k=n)) for n in (0, 3, 40, 90)]
    texts = [random.choice(stems) + bytes(random.choices(b"ab", k=random.randint(0, 60))) for _ in range(600)]
    texts += [b"a" * n for n in range(0, 80)] + texts[:50]
    assert [texts[i] for i in deep_shallow_sort(texts)] == sorted(texts)
