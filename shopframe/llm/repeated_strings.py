"""Removal of long byte strings that occur more than once, by suffix sorting.

Every string of ``STRING_BYTES`` bytes has one anchor: the 32-byte gram inside
it with the smallest hash. Equal strings have equal anchors at the same place,
so it is enough to compare the surroundings of equal anchors, and only one
position in about 170 is an anchor.

All surroundings of one anchor are suffix-sorted to the right of it and, read
backwards, to the left. Neighbours in these orders share the longest stretches.
Joining groups of surroundings from the longest shared left side downwards and
looking only at neighbours on the right finds, for each, how far a repeated
string around the anchor reaches. The union of these reaches over all anchors
is exactly the text covered by repeated strings.

Texts made of one byte or a short pattern would have an anchor at every
position. Grams with a period of up to ``MAX_PERIOD`` bytes are therefore the
last choice; long runs of them repeat within themselves and are marked directly.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.bit_filter import LocalFilter
from shopframe.llm.hashed_words import mix
from shopframe.llm.suffix_sort import common_prefix, deep_shallow_sort

STRING_BYTES = 400
GRAM_BYTES = 32
MAX_PERIOD = 32
#: 64-bit words of the filter of repeated anchors: 2**19 words are 32 million bits in 4 MB.
FILTER_WORDS = 1 << 19
#: Texts are searched in pieces of up to this many bytes.
PIECE_BYTES = 1 << 20
_POSITION_BITS = 21


def _pieces(texts: list[bytes], string_bytes: int, piece_bytes: int):
    """Join texts to pieces of bounded size; long texts give several, overlapping by a string less a byte.

    Yields the joined bytes and, per part, its text, its offset in that text, its start and its end in the piece.
    """
    parts, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - string_bytes + 1), piece_bytes):
            if len(text) < string_bytes:
                break
            part = text[offset:offset + piece_bytes + string_bytes - 1]
            parts.append((number, offset, size, size + len(part), part))
            size += len(part)
            if size >= piece_bytes // 2:
                yield b"".join(p[4] for p in parts), np.array([p[:4] for p in parts])
                parts, size = [], 0
    if parts:
        yield b"".join(p[4] for p in parts), np.array([p[:4] for p in parts])


def _gram_hashes(joined: bytes) -> np.ndarray:
    """Hash of the 32 bytes from each position."""
    lanes = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    eight = mix(lanes + np.uint64(1))
    sixteen = mix(eight[:-8] * np.uint64(3) + eight[8:])
    return mix(sixteen[:-16] * np.uint64(5) + sixteen[16:])


def find_anchors(texts: list[bytes], string_bytes: int = STRING_BYTES, piece_bytes: int = PIECE_BYTES):
    """Yield arrays (text, position, hash) of all anchors, and (text, start, stop) of runs that repeat within themselves.

    Every position of a text comes once, also where two of its pieces overlap.
    """
    last_text, last_positions = -1, np.zeros(0, np.int64)
    for joined, parts in _pieces(texts, string_bytes, piece_bytes):
        hashes = _gram_hashes(joined)
        grams = len(hashes) - MAX_PERIOD
        periods, short = np.zeros(grams, np.int64), hashes.astype(np.uint32)
        for period in range(MAX_PERIOD, 0, -1):
            again = short[:grams] == short[period:period + grams]
            if again.any():
                periods[again] = period
        periodic = periods > 0
        # The order of choice: hash first, then the leftmost. Only grams whose following bytes count too are used.
        order = (hashes[:grams] >> np.uint64(_POSITION_BITS + 1)) << np.uint64(_POSITION_BITS)
        order |= periodic.astype(np.uint64) << np.uint64(63)
        order |= np.arange(grams, dtype=np.uint64)
        order[periodic] |= np.uint64(((1 << 63) - 1) ^ ((1 << _POSITION_BITS) - 1))
        width, done, smallest = string_bytes - GRAM_BYTES - MAX_PERIOD + 1, 1, order
        while done < width:
            step = min(done, width - done)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            done += step
        starts = np.concatenate([np.arange(a, b - string_bytes + 1) for _, _, a, b in parts])
        chosen = smallest[starts]
        anchor = (chosen & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        runs = np.flatnonzero(chosen >> np.uint64(63))
        run_spans = np.zeros((3, 0), np.int64)
        if len(runs):
            owner = np.searchsorted(parts[:, 2], starts[runs], side="right") - 1
            first = np.flatnonzero(np.append(True, (np.diff(starts[runs]) != 1) | (np.diff(owner) != 0)))
            count = np.diff(np.append(first, len(runs)))
            inside = np.arange(len(runs)) - np.repeat(first, count)
            long = count >= 2 * MAX_PERIOD
            keep = np.repeat(~long, count) | (inside < MAX_PERIOD) | (np.repeat(count, count) - inside <= MAX_PERIOD)
            anchor = np.delete(anchor, runs[~keep])
            own, at, last = parts[owner[first[long]]], starts[runs[first[long]]], count[long] - 1
            begin = own[:, 1] + at - own[:, 2]
            # The last gram of the run shows how far the pattern goes on.
            length = last + string_bytes - MAX_PERIOD + periods[at + last + width - 1]
            run_spans = np.array([own[:, 0], begin, begin + length])
        anchor = np.unique(anchor)
        own = parts[np.searchsorted(parts[:, 2], anchor, side="right") - 1]
        text, position = own[:, 0], own[:, 1] + anchor - own[:, 2]
        new = (text != last_text) | ~np.isin(position, last_positions)
        last_text, last_positions = text[-1], position[text == text[-1]]
        yield (text[new], position[new], hashes[anchor[new]]), run_spans


def _batches(batches):
    """Texts of a batch in lists of bounded size."""
    for batch in batches:
        texts, size = [], 0
        for text in batch.column(0).cast(pa.large_binary()):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size > 8 * PIECE_BYTES:
                yield texts
                texts, size = [], 0
        if texts:
            yield texts


def _count_anchors(string_bytes: int, piece_bytes: int):
    def count(batches):
        for texts in _batches(batches):
            hashes = [found[2] for found, _ in find_anchors(texts, string_bytes, piece_bytes)]
            if hashes:
                values, times = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": values.view(np.int64), "times": times})

    return count


def _surroundings(string_bytes: int, piece_bytes: int, repeated: LocalFilter):
    """The bytes on both sides of every anchor that may occur elsewhere; whole repeated runs have none."""
    names = ["anchor", "text_md5", "position", "stop", "left", "right"]

    def rows(batches):
        seen: Counter = Counter()
        for texts in _batches(batches):
            digests = [hashlib.md5(text, usedforsecurity=False).digest() for text in texts]
            for i, digest in enumerate(digests):
                seen[digest] += 1
                if seen[digest] > 2:  # two copies of a text show that all of it repeats
                    texts[i] = b""
            for (text, position, hashes), runs in find_anchors(texts, string_bytes, piece_bytes):
                may = np.flatnonzero(repeated.may_contain(hashes))
                found = [(h, digests[t], p, p, texts[t][max(0, p - string_bytes):p][::-1], texts[t][p:p + string_bytes])
                         for h, t, p in zip(hashes[may].view(np.int64).tolist(), text[may].tolist(), position[may].tolist())]
                found += [(start, digests[t], start, stop, None, None) for t, start, stop in runs.T.tolist()]
                if found:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))))

    return rows


def reaches(lefts: list[bytes], rights: list[bytes], string_bytes: int = STRING_BYTES) -> list[tuple[int, int]]:
    """How far strings around one anchor that occur around another of them too reach to the left and right.

    ``lefts`` are read backwards from the anchor. (0, 0) if no string of ``string_bytes`` is shared.
    """
    reach = [(0, 0)] * len(lefts)

    def compare(i: int, j: int, left: int) -> None:
        right = common_prefix(rights[i], rights[j])
        if left + right >= string_bytes:
            for k in (i, j):
                reach[k] = (max(reach[k][0], left), max(reach[k][1], right))

    rank = [0] * len(rights)
    by_right = deep_shallow_sort(rights)
    for place, i in enumerate(by_right):
        rank[i] = place
    by_left = deep_shallow_sort(lefts)
    shared = [common_prefix(lefts[i], lefts[j]) for i, j in zip(by_left, by_left[1:])]
    # groups[g] lists the right ranks of surroundings that agree on the left as far as the current depth.
    group, groups = list(range(len(lefts))), [[rank[i]] for i in by_left]

    def find(g: int) -> int:
        while group[g] != g:
            group[g] = group[group[g]]
            g = group[g]
        return g

    for depth, at in sorted(((depth, at) for at, depth in enumerate(shared)), reverse=True):
        small, large = sorted((find(at), find(at + 1)), key=lambda g: len(groups[g]))
        for place in groups[small]:
            near = bisect_left(groups[large], place)
            for other in groups[large][max(0, near - 1):near + 1]:
                compare(by_right[place], by_right[other], depth)
        if len(groups[small]) * 8 > len(groups[large]):
            groups[large] = sorted(groups[large] + groups[small])
        else:
            for place in groups[small]:
                insort(groups[large], place)
        group[small], groups[small] = large, []
    return reach


def _spans(string_bytes: int):
    """Per repeated surrounding: the text and the bytes it covers; rows arrive sorted by anchor."""

    def solve(rows: list[tuple]) -> list[tuple]:
        places, times, spans = defaultdict(set), Counter(), []
        for digest, position, stop, left, right in rows:
            if right is None:
                spans.append((digest, position, stop))
            else:
                places[left, right].add((digest, position))
                times[left, right] += 1
        if times.total() < 2:
            return spans
        keys = list(places)
        for (left, right), (to_left, to_right) in zip(keys, reaches([k[0] for k in keys], [k[1] for k in keys], string_bytes)):
            if times[left, right] > 1 and len(left) + len(right) >= string_bytes:
                to_left, to_right = len(left), len(right)
            if to_right or to_left:
                spans += [(digest, at - to_left, at + to_right) for digest, at in places[left, right]]
        return spans

    def per_partition(batches):
        current, rows = None, []
        for batch in chain(batches, [None]):
            spans = []
            columns = [c.to_pylist() for c in batch.columns] if batch is not None else [[None]] * 6
            for anchor, *row in zip(*columns):
                if anchor != current:
                    spans += solve(rows)
                    current, rows = anchor, []
                rows.append(row)
            if spans:
                yield pa.RecordBatch.from_pydict(dict(zip(("text_md5", "start", "stop"), map(list, zip(*spans)))))

    return per_partition


def _cut(batches):
    """Remove the listed spans from each text."""
    for batch in batches:
        removed, runs, kept = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
            text = text.as_py()
            if not spans.is_valid:
                removed.append(0), runs.append(0), kept.append(text)
                continue
            start, stop = (spans.values.field(name).to_numpy() for name in ("start", "stop"))
            order = np.argsort(start)
            start, stop = start[order], np.maximum.accumulate(stop[order])
            new = np.append(True, start[1:] > stop[:-1])
            start, stop = start[new], stop[np.append(np.flatnonzero(new)[1:] - 1, len(stop) - 1)]
            kept.append(b"".join(text[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(text)])))
            removed.append(int((stop - start).sum()))
            runs.append(len(start))
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n_removed": removed, "n_spans": runs, "kept": kept})


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            string_bytes: int = STRING_BYTES, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``string_bytes`` bytes that also starts anywhere else.

    Texts are compared as UTF-8 bytes. A string may repeat in the same text,
    overlapping itself, but never runs across two texts. All strings are judged
    on the input. Returns one row per input row: the id, ``n_removed`` bytes,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes in order.

    A null text is empty. Repeated rows are copies of each other, so all their
    strings repeat. Other columns are ignored; an empty table gives an empty
    result. The surroundings of one anchor meet in one task, each with 800
    bytes; further copies of the same text are left out before. Long texts are
    searched in pieces of ``piece_bytes``, which bounds memory and leaves the
    result as it is.
    """
    if string_bytes < 2 * (GRAM_BYTES + MAX_PERIOD):
        raise ValueError(f"string_bytes must be at least {2 * (GRAM_BYTES + MAX_PERIOD)}")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counted = rows.select("text").mapInArrow(_count_anchors(string_bytes, piece_bytes), "anchor long, times long")
    repeated = counted.groupBy(F.col("anchor").alias("key")).agg(F.sum("times").alias("times")).where("times > 1")
    around = rows.select("text").mapInArrow(
        _surroundings(string_bytes, piece_bytes, LocalFilter(repeated, FILTER_WORDS)),
        "anchor long, text_md5 binary, position long, stop long, left binary, right binary")
    spans = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _spans(string_bytes), "text_md5 binary, start long, stop long")
    per_text = spans.groupBy("text_md5").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    marked = rows.withColumn("text_md5", F.unhex(F.md5("text"))).join(per_text, "text_md5", "left")
    kind = rows.schema["id"].dataType.simpleString()
    return marked.select("id", "text", "spans").mapInArrow(
        _cut, f"id {kind}, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
