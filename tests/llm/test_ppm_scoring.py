from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.llm import ppm_scoring
from shopframe.llm.ppm_scoring import adapted, context_model, escape, score_texts, text_contexts
from tests.llm.odd_rows import documents, odd_texts


def test_probabilities_after_a_context_sum_to_one(spark):
    texts = [b"the then thin hen ", b"a banana then a hen "]
    every = [t + bytes([b]) + b" " for t in (b"", b"t", b"th", b"ban", b"hen ", b"then a", b"x") for b in range(256) if b != 32]
    every += [b"t ", b"th ", b"ban ", b"then a "]
    packed, _ = text_contexts(texts + every, 3)
    learned, _ = text_contexts(texts, 3)
    counts = Counter(learned.tolist())
    rows = spark.createDataFrame([(int(k), counts[k]) for k in set(packed.tolist())], "context long, times long")
    sums = defaultdict(float)
    for r in context_model(rows, 3).collect():
        sums[r.context >> 8] += 10 ** r.log10_p
    for before in (b"  t", b" th", b"ban", b"n a"):
        key = 3 << 48 | int.from_bytes(before, "big")
        assert sums[key] == pytest.approx(1.0)


def test_base_scores_and_counts(spark):
    texts = odd_texts() + [(100 + i, f"common words and rare{i % 7}") for i in range(40)]
    held_out = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    rows = score_texts(documents(spark, texts), held_out).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), "end"]
    train = Counter(w for i, t in texts if i is None or i % 5 != 2 for w in tokens(t))
    assert len(rows) == len(texts)
    key = lambda row: (str(row[0]), row[1:])
    want = [(i, i is not None and i % 5 == 2, len(tokens(t)), sum(w in train for w in tokens(t)),
             round(sum(log10((train[w] + 1) / (train.total() + len(train) + 1)) for w in tokens(t)), 4)) for i, t in texts]
    got = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows]
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r.train_tokens for r in rows} == {train.total()}
    assert all(r.score < 0 for r in rows)


def test_beats_word_frequencies_on_unseen_copies_and_spellings(spark):
    random.seed(2)
    syllables = ["ka", "lo", "mi", "ten", "sur", "va", "do"]
    line = lambda: " ".join("".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(12))
    shared = [line() for _ in range(150)]
    texts = [(i, "\n".join([line(), *random.sample(shared, 3)])) for i in range(400)]
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 7 == 2).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_words_of_a_text_keep_probabilities_that_sum_to_one():
    model = np.array([0.5, 0.3, 0.15, 0.05])
    for before in ([], [0], [3, 3, 1, 3], [2, 0, 2, 1, 3]):
        after = [adapted(np.array([*before, word]), np.log10(model[[*before, word]]))[-1] for word in range(4)]
        assert sum(10 ** a for a in after) == pytest.approx(1.0)


def test_scores_match_a_plain_model(spark):
    """Every byte, word and line coded by dictionaries of counts, one symbol at a time."""
    train = ["the cat sat\nthe cat ran", "a cat\nthe dog sat", ""]
    texts = [*train, "the cat sat\nthe bat sat sat", "zebra cat\n\na cat", "THE DOG SAT", ""]
    split = lambda text: [*([*line.encode().lower().split(), b"\r"] for line in text.split("\n") if line.split()), [b"\n"]]
    lines = Counter(tuple(line) for text in train for line in split(text))
    coded = lambda text: b" " * 5 + b"".join(word + b" " for line in split(text) for word in line)
    follows = defaultdict(Counter)
    for text in map(coded, train):
        for i in range(5, len(text)):
            for start in range(i - 5, i + 1):
                follows[text[start:i]][text[i]] += 1

    def byte(context: bytes, symbol: int) -> float:
        shorter = byte(context[1:], symbol) if context else 1 / 256
        seen = follows[context]
        if not seen:
            return shorter
        if symbol in seen:
            return seen[symbol] / (seen.total() + len(seen))
        excluded = sum(byte(context[1:], other) if context else 1 / 256 for other in seen)
        return len(seen) / (seen.total() + len(seen)) * shorter / (1 - excluded)

    def score(text: str) -> float:
        total, before, symbols, at = 0.0, Counter(), coded(text), 5
        for line in split(text):
            spelled = escape(lines.total(), len(lines))
            for word in line:
                word_p = sum(log10(byte(symbols[i - 5:i], symbols[i])) for i in range(at, at + len(word) + 1))
                at += len(word) + 1
                trained = 1 + 3 * len(before)
                spelled += log10((before[word] + trained * 10 ** word_p) / (before.total() + trained))
                before[word] += 1
            total += log10(10 ** spelled + lines[tuple(line)] / (lines.total() + len(lines)))
        return total

    rows = score_texts(documents(spark, list(enumerate(texts))), F.col("doc_id") >= len(train)).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: score(text) for i, text in enumerate(texts)})


def test_words_are_predicted_from_the_words_before_them(spark):
    """All words are equally frequent in training, so only contexts that reach across words can tell these texts apart."""
    train = [(i, "red stone blue water") for i in range(20)]
    rows = score_texts(documents(spark, [*train, (100, "blue water red stone"), (101, "blue stone red water")]), F.col("doc_id") >= 100)
    score = {r.doc_id: r.score for r in rows.collect()}
    assert score[100] > score[101] + 1


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    """A line that is known from another block than that of its document counts as well."""
    docs = documents(spark, [(i, f"a line known to all\nword{i % 3} {i}") for i in range(12)])
    score = lambda: {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 == 2).collect()}
    whole = score()
    monkeypatch.setattr(ppm_scoring, "BLOCK_BYTES", 30)
    assert score() == pytest.approx(whole)


def test_empty_table(spark):
    assert score_texts(documents(spark, []), F.lit(False)).collect() == []
