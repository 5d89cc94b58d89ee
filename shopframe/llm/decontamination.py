"""Benchmark decontamination by winnowing.

Texts are compared as word sequences. Of every ten consecutive words, the six
5-word hashes inside are looked at and the smallest is kept as a fingerprint,
so any ten words that a document shares with a benchmark item give both the
same fingerprint. Fingerprints of the benchmark go into a filter of fixed size
that every task gets. Where a document's fingerprint is in it, the hit is
extended to the full ten words: their hash must be in a second filter. What is
left, a tiny part of all windows, is joined with the benchmark's windows on the
fingerprint and a 128-bit hash, which settles every hit.

Items shorter than ten words count as one window of their own length; their
fingerprint is the hash of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.bit_filter import LocalFilter
from shopframe.llm.hashed_words import HashedWords, chunks, mix, window_hashes
from shopframe.llm.text_columns import stored, stored_with_row_id

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: 64-bit words of each filter: 2**18 words are 16 million bits in 2 MB.
FILTER_WORDS = 1 << 18
#: Letters (A-Z lower-cased), digits and all non-ASCII characters form words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_SEEDS = (11, 29)
_HITS = "array<struct<position:int,length:int,fingerprint:bigint,hash_a:bigint,hash_b:bigint>>"


def _fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every window of ``length`` words."""
    if length < WINDOW_WORDS:
        return mix(window_hashes(words, length) + np.uint64(length))
    grams = window_hashes(words, GRAM_WORDS)
    if len(grams) <= WINDOW_WORDS - GRAM_WORDS:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(grams, WINDOW_WORDS - GRAM_WORDS + 1).min(axis=1)


def _benchmark_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every window of every item: the item id, length, fingerprint and 128-bit hash."""
    names = ["item_id", "length", "fingerprint", "hash_a", "hash_b"]

    def windows(batches):
        for batch in batches:
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                found = HashedWords([text.as_py() or b""], WORD_BYTES)
                length = min(WINDOW_WORDS, len(found.start))
                if length:
                    a, b = (found.hashes(seed) for seed in _SEEDS)
                    hashes = [_fingerprints(a, length), window_hashes(a, length), window_hashes(b, length)]
                    item_id = batch.column(0).take(pa.array([i] * len(hashes[0]), pa.int64()))
                    columns = [item_id, np.full(len(item_id), length, np.int32), *(h.view(np.int64) for h in hashes)]
                    yield pa.RecordBatch.from_pydict(dict(zip(names, columns)))

    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, length int, fingerprint long, hash_a long, hash_b long"
    return rows.mapInArrow(windows, schema).distinct()


def _candidates(lengths: list[int], prints: LocalFilter, whole: LocalFilter):
    """Per document: the number of words, and the windows that pass both filters."""
    hit_type = pa.struct([("position", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64()),
                          ("hash_a", pa.int64()), ("hash_b", pa.int64())])

    def search(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        found = HashedWords(texts, WORD_BYTES)
        words = found.hashes(_SEEDS[0])
        parts = []
        for length in lengths:
            fingerprint = _fingerprints(words, length)
            at = np.flatnonzero(prints.may_contain(fingerprint))
            owner = np.searchsorted(found.first, at, side="right") - 1
            at = at[at + length <= found.first[owner + 1]]  # windows end with their text
            spread = at[:, None] + np.arange(length)
            hash_a = _hash_rows(words[spread])
            known = whole.may_contain(hash_a)
            at, spread, hash_a = at[known], spread[known], hash_a[known]
            needed, where = np.unique(spread, return_inverse=True)
            hash_b = _hash_rows(found.hashes(_SEEDS[1], needed)[where.reshape(spread.shape)])
            parts.append((at, np.full(len(at), length), fingerprint[at].view(np.int64), hash_a.view(np.int64),
                          hash_b.view(np.int64)))
        at, length, fingerprint, hash_a, hash_b = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(at, kind="stable")
        at = at[order]
        owner = np.searchsorted(found.first, at, side="right") - 1
        values = pa.StructArray.from_arrays(
            [pa.array((at - found.first[owner]).astype(np.int32)), pa.array(length[order].astype(np.int32)),
             *(pa.array(x[order]) for x in (fingerprint, hash_a, hash_b))], fields=list(hit_type))
        offsets = np.searchsorted(at, found.first).astype(np.int32)
        return np.diff(found.first), pa.ListArray.from_arrays(pa.array(offsets), values)

    def per_batch(batches):
        for batch in batches:
            done = 0
            for texts in chunks(t.as_py() for t in batch.column(1).cast(pa.large_binary())):
                counts, hits = search(texts)
                ids = batch.column(0).slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_pydict({"id": ids, "n_words": counts.astype(np.int64), "hits": hits})

    return per_batch


def _hash_rows(words: np.ndarray) -> np.ndarray:
    """``window_hashes`` of windows given as the rows of a matrix."""
    value = np.full(len(words), words.shape[1], np.uint64)
    for column in words.T:
        value = value * np.uint64(0x9E3779B97F4A7C15) + column
    return mix(value)


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find every run of ten words (or whole shorter item) that a document shares with an item.

    Returns one row per document row: the id, ``n_words``, ``n_hit`` (words
    inside any shared run), ``n_items`` and ``items`` (the ids of the items with
    shared runs, as strings in order) and ``contaminated`` (any word hit).

    A null text has no words; an item without words matches nothing. Repeated
    rows are reported each. Other columns are ignored; an empty table on either
    side gives no hits.
    """
    spark = docs.sparkSession
    windows = stored(_benchmark_windows(items, item_id_col, item_text_col))
    lengths = [row[0] for row in windows.select("length").distinct().collect()] or [WINDOW_WORDS]
    prints = LocalFilter(windows.select(F.col("fingerprint").alias("key")), FILTER_WORDS)
    whole = LocalFilter(windows.select(F.col("hash_a").alias("key")), FILTER_WORDS)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = stored_with_row_id(rows.mapInArrow(
        _candidates(lengths, prints, whole), f"id {kind}, n_words long, hits {_HITS}"))
    hits = found.select("row_id", F.inline("hits"))
    keys = ["length", "fingerprint", "hash_a", "hash_b"]
    matched = hits.join(windows, keys)
    per_item = matched.select("row_id", F.col("item_id").cast("string").alias("item")).distinct()
    item_lists = per_item.groupBy("row_id").agg(F.sort_array(F.collect_list("item")).alias("items"),
                                                F.count(F.lit(1)).alias("n_items"))
    spans = hits.join(windows.select(keys).distinct(), keys, "left_semi").groupBy("row_id").agg(
        F.sort_array(F.collect_set(F.struct("position", "length"))).alias("spans"))

    def cover(done: Column, span: Column) -> Column:
        stop = span["position"] + span["length"]
        new = F.greatest(F.lit(0), stop - F.greatest(done["end"], span["position"]))
        return F.struct(F.greatest(done["end"], stop).alias("end"), (done["words"] + new).alias("words"))

    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), cover)
    counted = spans.select("row_id", covered["words"].alias("n_hit"))
    joined = found.drop("hits").join(counted, "row_id", "left").join(item_lists, "row_id", "left")
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))
