"""Toxicity scores that see through disguised words.

Words that look disguised are first restored (see ``deobfuscation``). The score
then depends on stems, whole words and word beginnings that mark toxic texts.
They are learned from labelled texts: a stem is used if the texts it occurs in
are toxic far more often than chance would allow, given how many stems there
are. Each word with such a stem raises the score by the stem's share of toxic
texts.

All labelled texts count, near copies together as much as one text, and every
text is scored whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, prod

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.bit_filter import filter_array, may_contain
from shopframe.llm.deobfuscation import CharacterModel, plain_word, spaced_words
from shopframe.llm.text_columns import stored

#: Lengths of word beginnings that may be stems.
STEM_CHARS = (4, 5, 6)
#: Share of toxic texts that a stem needs: more for beginnings, as they stand for words not seen yet.
WORD_SHARE, BEGINNING_SHARE = 0.5, 0.95
#: Plain words that the character model is made from: those that are stems, then the most frequent.
MODEL_WORDS = 10_000
#: Texts scored at or above this count as toxic.
THRESHOLD = 0.3
#: Words whose stems a task remembers.
REMEMBERED_WORDS = 300_000
#: Stems counted by a task before it passes its counts on.
HELD_STEMS = 500_000
#: Weight of a labelled text without near copies; in whole numbers, sums don't depend on the order of the rows.
ONE_TEXT = 10 ** 9
#: 64-bit words in the filter that keeps most unlabelled texts from being read word by word.
FILTER_WORDS = 1 << 17


def stems(word: str) -> list[str]:
    """What a word may be recognised by: its beginnings, and the whole word marked by a space."""
    return [word[:n] for n in STEM_CHARS if len(word) > n] + [word + " "]


@dataclass
class ToxicityModel:
    """Stems with their share of toxic texts, the score without any, and word counts for the character model."""

    stem_share: dict[str, float]
    base: float
    words: list[tuple[str, int]]

    def column(self, text: Column) -> Column:
        """The score of a text column, from 0 to 1; null and empty texts get the score without stems."""
        return F.pandas_udf(self._score, "double")(F.coalesce(text.cast("string"), F.lit("")))

    def _score(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        letters, clean_share = CharacterModel(self.words), {}

        def clean_with(token: str) -> float:
            if token not in clean_share:
                if len(clean_share) > REMEMBERED_WORDS:
                    clean_share.clear()
                clean_share[token] = prod(1 - max(self.stem_share.get(stem, 0.0) for stem in stems(word))
                                          for word in plain_word(token, letters).split())
            return clean_share[token]

        def score(text: str) -> float:
            text, clean = text.lower(), 1 - self.base
            for token in {*text.split(), *spaced_words(text)}:
                clean *= clean_with(token)
            return 1 - clean

        for texts in batches:
            yield texts.map(score).astype("float64")


def _first_shingles(text: str) -> int:
    """The two smallest hashes of five words in a row, as one number; near copies mostly agree in it."""
    words = text.lower().split()
    hashes = {xxhash.xxh64_intdigest(" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4))}
    first = min(hashes)
    hashes.remove(first)
    return (31 * first + min(hashes, default=0)) % 2 ** 63


def _plain_words(text: str | None) -> set[str]:
    return {plain_word(token, None) for token in set((text or "").lower().split())} - {""}


def _find_copies(batches):
    for batch in batches:
        copy_of = [_first_shingles(text or "") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text_hash": batch.column("text_hash"), "copy_of": pa.array(copy_of, pa.int64())})


def _list_words(batches):
    """The distinct plain words of each text, with spaces between them."""
    for batch in batches:
        words = [" ".join(_plain_words(text)) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text_hash": batch.column("text_hash"), "words": pa.array(words, pa.string())})


def _count_stems(batches):
    """The weight of the toxic and of the other texts that each stem occurs in."""

    def flush() -> Iterator[pa.RecordBatch]:
        for (toxic, weight), times in counts.items():
            yield pa.RecordBatch.from_pydict({"stem": pa.array(list(times), pa.string()), "toxic": pa.array([toxic] * len(times), pa.int32()),
                                              "weight": pa.array([n * weight for n in times.values()], pa.int64())})

    counts: defaultdict[tuple[int, int], Counter] = defaultdict(Counter)
    for batch in batches:
        for toxic, weight, words in zip(*(batch.column(name).to_pylist() for name in ("toxic", "weight", "words"))):
            counts[toxic, weight].update({stem for word in words.split(" ") if word for stem in stems(word)})
            if sum(map(len, counts.values())) > HELD_STEMS:
                yield from flush()
                counts.clear()
    yield from flush()


def _find_stems(known: frozenset[str]):
    """Whether each text has one of the ``known`` stems."""

    def find(batches):
        has_stem: dict[str, bool] = {}

        def marked(word: str) -> bool:
            if word not in has_stem:
                if len(has_stem) > REMEMBERED_WORDS:
                    has_stem.clear()
                has_stem[word] = not known.isdisjoint(stems(plain_word(word, None)))
            return has_stem[word]

        for batch in batches:
            found = [any(map(marked, set((text or "").lower().split()))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text_hash": batch.column("text_hash"), "marked": pa.array(found, pa.bool_())})

    return find


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from all texts that ``labels`` marks with 1 (toxic) or 0.

    Texts that are near copies of each other share the weight of one, so that a
    passage does not become a mark by being copied. The model does not depend on
    the order of the rows. Ids with both labels, or none, are left out, rows with
    equal id and text count once, and null texts are empty ones. Without labelled texts, or with no
    documents at all, no stem is known and every text scores 0.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).alias("toxic"), F.max(label_col).alias("largest")).where("toxic = largest and toxic in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    id_type = dict(texts.dtypes)["id"]
    key, columns = ["id", "text_hash"], f"id {id_type}, text_hash long"
    id_hash = F.xxhash64(F.col("id").cast(id_type))
    labelled = stored(filter_array(known.select(id_hash.alias("key")), FILTER_WORDS))
    texts = texts.where(may_contain(labelled.scalar(), id_hash, FILTER_WORDS))
    # Weights are settled on narrow rows, so the words are moved only once.
    found = stored(texts.mapInArrow(_find_copies, f"{columns}, copy_of long").join(known, "id").groupBy(key).agg(
        F.min("copy_of").alias("copy_of"), F.min("toxic").cast("int").alias("toxic")))
    copies = found.groupBy("copy_of").agg(F.count(F.lit(1)).alias("copies"))
    weighted = stored(found.join(copies, "copy_of").select(*key, "toxic", F.ceil(F.lit(ONE_TEXT) / F.col("copies")).alias("weight")))
    total, toxic_total = weighted.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.sum(F.col("weight") * F.col("toxic")), F.lit(0))).first()
    if not 0 < toxic_total < total:
        return ToxicityModel({}, 0.0, [])

    chance = toxic_total / total
    words = texts.mapInArrow(_list_words, f"{columns}, words string").join(weighted, key).groupBy(key).agg(
        F.min("words").alias("words"), F.min("toxic").alias("toxic"), F.min("weight").alias("weight"))
    weight_if = lambda toxic: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("weight"))), F.lit(0)) / ONE_TEXT
    counted = stored(words.select("toxic", "weight", "words").mapInArrow(_count_stems, "stem string, toxic int, weight long")
                     .groupBy("stem").agg(weight_if(1).alias("toxic"), weight_if(0).alias("clean"))
                     .where("toxic + clean >= 2"))
    texts_with, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = texts_with * (F.when(share > 0, share * F.log(share / chance)).otherwise(0.0)
                             + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - chance))).otherwise(0.0))
    needed = F.when(F.col("stem").endswith(" "), WORD_SHARE).otherwise(BEGINNING_SHARE)
    candidates = counted.where(texts_with >= 3).count()
    is_mark = (texts_with >= 3) & (share > needed) & (surprise > log(max(candidates, 1)) + 1)
    found = counted.where(is_mark).select("stem", (F.col("toxic") / (texts_with + 0.5)).alias("share")).collect()
    stem_share = {row.stem: row.share for row in found}

    marked = texts.mapInArrow(_find_stems(frozenset(stem_share)), f"{columns}, marked boolean").join(weighted, key).groupBy(key).agg(
        F.max("marked").alias("marked"), F.min("toxic").alias("toxic"), F.min("weight").alias("weight"))
    missed = marked.where("not marked").agg((F.sum(F.col("weight") * F.col("toxic")) / (F.sum("weight") + ONE_TEXT)).alias("share")).first()[0] or 0.0
    word = F.rtrim("stem")
    plain = counted.where(F.col("stem").endswith(" ") & (F.length(word) <= 20) & word.rlike(r"^\p{L}+$"))
    # Each task sends its best words on, so rare ones, of which a large table has very many, go first.
    share_needed = min(1.0, 2 * MODEL_WORDS / max(1, plain.count()))
    enough = plain.agg(F.percentile_approx(texts_with, 1 - share_needed, 10_000)).first()[0] or 0
    plain = plain.where(is_mark | (texts_with >= enough)).orderBy(
        F.desc(is_mark), F.desc(texts_with), "stem").limit(MODEL_WORDS).select(word, texts_with)
    # Texts without any stem stay below the threshold.
    return ToxicityModel(stem_share, min(missed, THRESHOLD / 2), [(row[0], row[1]) for row in plain.collect()])
