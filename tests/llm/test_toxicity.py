from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopframe.llm.deobfuscation import CharacterModel, plain_word, spaced_words
from shopframe.llm.toxicity import THRESHOLD, fit_toxicity
from tests.llm.odd_rows import documents, odd_texts

PLAIN = ["the", "harbour", "stone", "water", "little", "green", "summer", "letter", "garden", "window", "school", "river"]
#: Made-up insults for the test.
INSULTS = ["grobnik", "blatworm"]


@pytest.fixture(scope="module")
def model(spark):
    random.seed(9)
    text = lambda extra: " ".join(random.sample([*random.choices(PLAIN, k=30), f"name{random.random()}", *extra], 31))
    texts = [(i, text([random.choice(INSULTS)] if i % 6 == 0 else ["tree"])) for i in range(600)]
    labels = [(i, int(i % 6 == 0)) for i in range(600)] + [(3, 0), (None, 1), (9999, 1)]
    return fit_toxicity(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))


# The misspellings below are made up to test the restoring of disguised words.
@pytest.mark.parametrize("word", ["gr0bn1k", "g.r.o.b.n.i.k", "grooobnik", "GROBNIK!!", "g r o b n i k", "bl@tw0rm", "b-l-a-t-w-o-r-m", "blatwormmmm",
                                  "gr" + "o" * 50 + "bnik", "is a g r o b n i k", "g r o b n i k r i v e r",
                                  "l i t t l e g r e e n b l a t w o r m s t o n e"])
def test_disguised_words_are_recognised(spark, model, word):
    docs = documents(spark, [(1, f"The garden {word} by the river."), (2, "The garden by the river, no. 10 at 4.30 am")])
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.column(F.col("text")).alias("score")).collect()}
    assert scores[1] >= THRESHOLD > scores[2]


def test_odd_rows(spark, model):
    docs = documents(spark, odd_texts())
    scores = [r.score for r in docs.select(model.column(F.col("text")).alias("score")).collect()]
    assert len(scores) == docs.count() and all(0 <= s < THRESHOLD for s in scores)
    unlabelled = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.s for r in docs.select(unlabelled.column(F.col("text")).alias("s")).collect()} == {0.0}


def test_model_does_not_depend_on_row_order(spark):
    random.seed(2)
    texts = [(i, " ".join(random.choices(PLAIN, k=20) + [random.choice(INSULTS)] * (i % 5 == 0))) for i in range(300)]
    # Near copies with other endings, of which only one may count.
    texts += [(1000 + i, text + " " + random.choice(PLAIN + INSULTS)) for i, text in texts for _ in range(2)]
    labels = spark.createDataFrame([(i, int(any(word in text for word in INSULTS))) for i, text in dict(texts).items()], "doc_id long, toxic int")
    fits = [fit_toxicity(documents(spark, rows, partitions), labels) for rows, partitions in ((texts, 1), (texts[::-1], 7))]
    assert fits[0].stem_share == fits[1].stem_share and fits[0].stem_share
    assert (fits[0].base, fits[0].words) == (fits[1].base, fits[1].words)
    assert fit_toxicity(documents(spark, []), labels).stem_share == {}


def test_every_labelled_text_counts(spark):
    """A word that a few of very many labelled texts hold is learned, and its share is that among all of them."""
    random.seed(4)
    rare = set(range(0, 20_000, 1000))
    texts = [(i, " ".join(random.choices(PLAIN, k=8) + [f"{i}"] + ["grobnik"] * (i in rare))) for i in range(20_000)]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i, _ in texts], "doc_id long, toxic int")
    found = fit_toxicity(documents(spark, texts), labels)
    assert found.stem_share["grobnik "] == pytest.approx(20 / 20.5)


def test_near_copies_count_too(spark):
    """What only the later of two near copies holds is learned, with the weight that the two share."""
    random.seed(6)
    texts = [(i, " ".join(random.choices(PLAIN, k=40))) for i in range(100)]
    texts += [(1000 + i, f"{text} grobnik") for i, text in texts]
    labels = spark.createDataFrame([(i, int(i >= 1000)) for i, _ in texts], "doc_id long, toxic int")
    found = fit_toxicity(documents(spark, texts), labels)
    assert 0.95 < found.stem_share["grobnik "] < 100 / 100.5


def test_plain_words_are_left_alone():
    letters = CharacterModel([(word, 5) for word in PLAIN])
    assert [plain_word(word, letters) for word in ("letter,", "(school)", "water***", "10", "a")] == ["letter", "school", "water", "10", "a"]
    assert plain_word("w4t3r", letters) == "water" and plain_word("riiiver", letters) == "river"
    assert spaced_words("so r i v e r runs") == ["r i v e r"]
    assert plain_word("g r e e n r i v e r", letters) == "green river"
