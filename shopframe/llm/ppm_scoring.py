"""Language-model scores by prediction by partial matching (PPM).

The model predicts every text byte by byte. What may follow a byte context is
counted over all training documents, for contexts of every length up to a
limit; contexts reach back across words and lines to the start of the text. A
byte seen after the longest context gets its share of the counts there. For any
other byte the model escapes to the context one byte shorter, with a probability
that grows with the number of different bytes seen so far (method C), and
excludes the bytes that the longer context would have predicted. The
probabilities of all bytes after a context sum to one.

Two things that reach further than a context add to this. Words grow likelier
within a document each time they occur there. And a line that occurs in training
as a whole gets its share of all lines on top of what its bytes give it, so
copied passages are cheap. All documents are scored by this one model, those it
has learned from too.

Documents are scored in blocks that hold a fixed amount of text. Words, contexts
and lines grow with the corpus and are never sent around whole: each block names
those it holds, a join looks up their statistics, and only these meet the
block's documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.text_columns import stored

#: Longest context in bytes; a context, its byte and its length fit into 64 bits up to 6.
CONTEXT_BYTES = 5
#: Text bytes per block.
BLOCK_BYTES = 24 << 20
#: Text bytes whose contexts are worked on at once.
CHUNK_BYTES = 1 << 20
#: Words, and contexts, with counts that a task holds before it passes them on.
HELD_WORDS, HELD_CONTEXTS = 400_000, 3_000_000
#: Weight of the trained model against a document's own words, for each different word among them.
TRAINED_WEIGHT = 3
#: Stand for the end of a text and of a line; no word contains white space.
END, LINE_END = b"\n", b"\r"


def text_contexts(texts: list[bytes], context_bytes: int = CONTEXT_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, packed with its context into 64 bits, and the position of each word's first one.

    Texts are words with one space after each; before its first word a text has
    spaces as context. The lowest byte is the predicted one, above it lies its
    context, nearest byte first, and the top byte is the context's length.
    """
    before = b" " * context_bytes
    data = np.frombuffer(before + before.join(texts), np.uint8)
    packed = np.full(len(data) - context_bytes, context_bytes << 56, np.uint64)
    for back in range(context_bytes + 1):
        packed |= data[context_bytes - back:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    space = data == 32
    after_space = space[context_bytes - 1:-1]
    coded = ~(space[context_bytes:] & after_space)  # as no word is empty, a second space stands before a text
    return packed[coded], np.flatnonzero(after_space[coded])


def _merged(parts: list[pa.Table]) -> pa.Table:
    """Each context once, with the sum of its counts."""
    merged = pa.concat_tables(parts).group_by("context", use_threads=False).aggregate([("times", "sum")])
    return merged.select(["context", "times_sum"]).rename_columns(["context", "times"])


def _chunks(items: Iterable[tuple[bytes, object]]) -> Iterator[list[tuple[bytes, object]]]:
    """Texts, each with something that belongs to it, in lists of ``CHUNK_BYTES`` or one text more."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += len(item[0])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _lines(text: bytes | None) -> list[list[bytes]]:
    """The words of every line that has any, each with its end mark, and the end of the text as a last line."""
    lines = map(bytes.split, (text or b"").lower().split(b"\n"))
    return [*([*words, LINE_END] for words in lines if words), [END]]


def _coded(lines: list[list[bytes]]) -> bytes:
    """The text that the model predicts: all words and marks, with a space after each."""
    return b" ".join(chain.from_iterable(lines)) + b" "


def _line_key(line: list[bytes]) -> int:
    """A hash of the line, negative to differ from packed contexts."""
    return -1 - (xxhash.xxh64_intdigest(b" ".join(line)) >> 1)


def _count(context_bytes: int):
    """Count words, lines and contexts of the documents to learn from; others add words and contexts with count 0."""

    def flush(words: Counter, lines: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "word": pa.array([*words, *[b""] * len(lines)], pa.binary()),
            "context": pa.array([*[0] * len(words), *lines], pa.int64()),
            "times": pa.array([*words.values(), *lines.values()], pa.int64())})

    def flush_contexts(counted: pa.Table) -> list[pa.RecordBatch]:
        no_word = pa.repeat(pa.scalar(b"", pa.binary()), len(counted))
        return counted.add_column(0, "word", no_word).combine_chunks().to_batches()

    def count(batches):
        words, lines, parts = Counter(), Counter(), []
        rows = ((_lines(text.as_py()), learn.as_py()) for batch in batches
                for text, learn in zip(batch.column(0).cast(pa.large_binary()), batch.column(1)))
        for chunk in _chunks((_coded(row[0]), row) for row in rows):
            for _, (found, learn) in chunk:
                if learn:
                    lines.update(map(_line_key, found))
                    words.update(chain.from_iterable(found))
                else:
                    words.update(dict.fromkeys(chain.from_iterable(found), 0))
            for learned in (True, False):
                packed, _ = text_contexts([text for text, (_, learn) in chunk if learn == learned], context_bytes)
                found = pc.value_counts(pa.array(packed.view(np.int64)))
                parts.append(pa.table({"context": found.field("values"), "times": found.field("counts").to_numpy() * learned}))
            if len(words) > HELD_WORDS:
                yield flush(words, lines)
                words, lines = Counter(), Counter()
            if sum(map(len, parts)) > HELD_CONTEXTS:
                parts = [_merged(parts)]
                if len(parts[0]) > HELD_CONTEXTS // 2:
                    yield from flush_contexts(parts.pop())
        yield flush(words, lines)
        if parts:
            yield from flush_contexts(_merged(parts))

    return count


def _low_bytes(value: Column, count: int) -> Column:
    return value.bitwiseAND(F.lit((1 << (8 * count)) - 1))


def context_model(contexts: DataFrame, context_bytes: int = CONTEXT_BYTES) -> DataFrame:
    """``log10_p`` of every packed ``context`` from its count ``times``.

    Works up from the empty context: the probability after a context of one
    more byte is either its own count's share or the escape's share of the
    shorter context's probability, spread over the bytes not excluded.
    """
    level = lower = None
    for order in range(context_bytes + 1):
        level = contexts.groupBy(_low_bytes(F.col("context"), order + 1).alias("key")).agg(F.sum("times").alias("times"))
        if order:
            level = level.withColumn("short_key", _low_bytes(F.col("key"), order)).join(lower, "short_key")
        else:
            level = level.withColumn("p_short", F.lit(1 / 256))
        seen = F.col("times") > 0
        per_context = (level.groupBy(F.shiftright("key", 8).alias("before")).agg(
            F.sum("times").alias("total"), F.count_if(seen).alias("kinds"),
            F.coalesce(F.sum(F.when(seen, F.col("p_short"))), F.lit(0.0)).alias("excluded")))
        level = level.withColumn("before", F.shiftright("key", 8)).join(per_context, "before")
        room = F.greatest(1 - F.col("excluded"), F.col("p_short"))
        p = (F.when(F.col("total") == 0, F.col("p_short"))
             .when(seen, F.col("times") / (F.col("total") + F.col("kinds")))
             .otherwise(F.col("kinds") / (F.col("total") + F.col("kinds")) * F.col("p_short") / room))
        level = stored(level.select("key", p.alias("p")))
        lower = level.select(F.col("key").alias("short_key"), F.col("p").alias("p_short"))
    return level.select((F.col("key") + F.lit(context_bytes << 56)).alias("context"), F.log10("p").alias("log10_p"))


def _listed(context_bytes: int):
    """The distinct words, contexts and lines of one block."""

    def listed(table: pa.Table) -> pa.Table:
        words, lines, parts = set(), set(), []
        split = (_lines(text.as_py()) for text in table.column("text").cast(pa.large_binary()))
        for chunk in _chunks((_coded(found), found) for found in split):
            for _, found in chunk:
                lines.update(map(_line_key, found))
                words.update(chain.from_iterable(found))
            packed, _ = text_contexts([text for text, _ in chunk], context_bytes)
            parts.append(pc.unique(pa.array(packed.view(np.int64))))
        keys = np.concatenate((pc.unique(pa.chunked_array(parts)).to_numpy(), np.fromiter(lines, np.int64, len(lines))))
        block = np.full(len(words) + len(keys), table.column("block")[0].as_py(), np.int64)
        return pa.table({"word": pa.array([*words, *[b""] * len(keys)], pa.binary()),
                         "context": np.concatenate((np.zeros(len(words), np.int64), keys)), "block": block})

    return listed


def escape(total: int, kinds: int) -> float:
    """log10 probability of something new after ``total`` symbols of ``kinds`` different ones; with none seen all is new."""
    return log10(kinds / (total + kinds)) if total else 0.0


def adapted(words: np.ndarray, log10_p: np.ndarray) -> np.ndarray:
    """log10 probability of each word of a text, given as numbers, after those before it.

    ``log10_p`` holds their probabilities under the trained model, which keep a
    share that shrinks as the text repeats its words.
    """
    order = np.argsort(words, kind="stable")
    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
    earlier = np.empty(len(words), np.int64)
    earlier[order] = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    new = earlier == 0
    trained = 1 + TRAINED_WEIGHT * (np.cumsum(new) - new)
    total = trained + np.arange(len(words))
    # New words stay in logarithms: a very long one is too unlikely for a float.
    repeated = np.where(new, 1, earlier + trained * 10.0 ** log10_p)
    return np.where(new, np.log10(trained / total) + log10_p, np.log10(repeated / total))


def _scored(context_bytes: int, train_tokens: int, train_words: int, lines_seen: tuple[int, int]):
    """Score a block's documents with the statistics of its words, contexts and lines."""

    def scored(docs: pa.Table, found: pa.Table) -> pa.Table:
        context, value = found.column("context").to_numpy(), found.column("value").to_numpy()
        is_word = context == 0
        words, times = found.column("word").filter(pa.array(is_word)).to_pylist(), value[is_word]
        lines = dict(zip(context[context < 0].tolist(), value[context < 0].tolist()))
        known_contexts, log10_p = pa.array(context[context > 0]), value[context > 0]
        word_base = np.log10((times + 1) / (train_tokens + train_words + 1))
        place = dict(zip(words, range(len(words))))
        n_tokens, n_known, base, score = [], [], [], []
        split = (_lines(text.as_py()) for text in docs.column("text").cast(pa.large_binary()))
        for chunk in _chunks((_coded(found), found) for found in split):
            packed, first = text_contexts([text for text, _ in chunk], context_bytes)
            where = pc.index_in(pa.array(packed.view(np.int64)), known_contexts).to_numpy()
            spelled, done = np.add.reduceat(log10_p[where], first), 0
            for _, text in chunk:
                sizes = np.fromiter(map(len, text), np.int64, len(text))
                at = np.fromiter(map(place.__getitem__, chain.from_iterable(text)), np.int64, sizes.sum())
                by_words = np.add.reduceat(adapted(at, spelled[done:done + len(at)]), np.cumsum(sizes) - sizes)
                done += len(at)
                copies = np.fromiter((lines.get(_line_key(line), 0) for line in text), np.float64, len(text))
                by_words += escape(*lines_seen)
                copied = copies > 0
                by_words[copied] = np.log10(10.0 ** by_words[copied] + copies[copied] / max(1, sum(lines_seen)))
                score.append(float(by_words.sum()))
                at = np.delete(at, np.cumsum(sizes)[:-1] - 1)  # line ends are no tokens
                n_tokens.append(len(at))
                n_known.append(int(np.count_nonzero(times[at])))
                base.append(float(word_base[at].sum()))
        return pa.table({"id": docs.column("id"), "held_out": docs.column("held_out"), "n_tokens": n_tokens,
                         "n_known": n_known, "train_tokens": pa.array([train_tokens] * len(base), pa.int64()),
                         "base_score": base, "score": score})

    return scored


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                context_bytes: int = CONTEXT_BYTES) -> DataFrame:
    """Score every text with a model that learns from the rows where ``held_out`` is false.

    Texts are read as A-Z lower-cased words with one space after each, then an
    end mark. Returns one row per input row: the id, ``held_out``, ``n_tokens``
    (words and end mark), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word
    frequencies) and ``score`` (log10 probability under the PPM model).

    A null text is empty: it has the end mark alone. A null ``held_out`` counts
    as false. Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = stored(rows.select("text", ~F.col("held_out")).mapInArrow(
        _count(context_bytes), "word binary, context long, times long")
        .groupBy("word", "context").agg(F.sum("times").alias("times")))
    words, lines = counts.where("context = 0"), counts.where("context < 0")
    seen = F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)
    tokens, kinds = words.where(F.col("word") != F.lit(LINE_END)).agg(*seen).first()
    lines_seen = tuple(lines.agg(*seen).first())
    model = context_model(counts.where("context > 0").select("context", "times"), context_bytes)
    lookup = (counts.where("context <= 0").select("word", "context", F.col("times").cast("double").alias("value"))
              .unionByName(model.select(F.lit(b"").alias("word"), "context", F.col("log10_p").alias("value"))))

    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    listed = blocks.groupBy("block").applyInArrow(_listed(context_bytes), "word binary, context long, block long")
    found = listed.join(lookup.hint("merge"), ["word", "context"])
    kind = rows.schema["id"].dataType.simpleString()
    columns = (f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _scored(context_bytes, tokens, kinds, lines_seen), columns).withColumnRenamed("id", id_col)
