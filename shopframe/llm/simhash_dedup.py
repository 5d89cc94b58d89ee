"""Near-duplicate detection on SimHash fingerprints with a Gray-order hierarchical index.

A 64-bit fingerprint is cut into six parts. Two fingerprints that differ in at
most two bits agree in at least four parts, so each fingerprint is sent to the
15 groups named by four of its parts. The other two parts hold at most 22 bits,
which bounds any group to 2**22 different fingerprints (32 MB), however many
documents there are.

Inside a group the fingerprints are sorted by Gray rank, which puts similar bit
patterns side by side. An index on top of that order stores, for every eight
neighbours, the bits that they all share; nodes of eight nodes do the same one
level up. A search compares a fingerprint with the shared bits of a node first:
if these alone differ in too many places, the whole node is skipped.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.components import connected_components
from shopframe.llm.text_columns import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Widths of the parts a fingerprint is cut into.
PART_BITS = (11, 11, 11, 11, 10, 10)
FAN_OUT_BITS = 3
#: Shingles hashed, or fingerprints searched for, at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased; 0 if it has no words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes,
    repeated shingles counted each time. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(words, i, None) for i in range(width)))),
                 repeat(HASH_SEED))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, "<u8", min(CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and ``fingerprint`` (as a signed bigint) of every row; null texts have no words."""

    def compute(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            values = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray-code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``first`` to before ``stop``, with the row each belongs to."""
    count = np.maximum(stop - first, 0)
    row = np.repeat(np.arange(len(first)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]


class GrayIndex:
    """Index over groups of fingerprints that lie one after the other, each in Gray order."""

    def __init__(self, codes: np.ndarray, group_end: np.ndarray, max_bits: int = MAX_BITS):
        self.codes, self.end, self.max_bits = codes, group_end, max_bits
        shared, pattern = np.full(len(codes), np.iinfo(np.uint64).max, np.uint64), codes
        self.levels = [(shared, pattern)]
        while len(pattern) > 1:
            starts = np.arange(0, len(pattern), 1 << FAN_OUT_BITS)
            first = np.repeat(pattern[starts], np.diff(np.append(starts, len(pattern))))
            shared = ~np.bitwise_or.reduceat((pattern ^ first) | ~shared, starts)
            pattern = pattern[starts] & shared
            self.levels.append((shared, pattern))

    def pairs(self):
        """Yield arrays (i, j), i < j, of the positions in one group that differ in few enough bits."""
        for start in range(0, len(self.codes), CHUNK):
            query = np.arange(start, min(start + CHUNK, len(self.codes)))
            yield self._search(query, query + 1, self.end[query])

    def _search(self, query: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Each search begins at the lowest level where its stretch of the group is a handful of nodes.
        level_of = np.zeros(len(query), np.int64)
        for level in range(1, len(self.levels)):
            level_of += (stop - first) >> (FAN_OUT_BITS * level) > 0
        row, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            shift = FAN_OUT_BITS * level
            begin = np.flatnonzero((level_of == level) & (stop > first))
            new_row, new_node = _ranges(first[begin] >> shift, ((stop[begin] - 1) >> shift) + 1)
            row, node = np.append(row, begin[new_row]), np.append(node, new_node)
            shared, pattern = self.levels[level]
            differing = np.bitwise_count((self.codes[query[row]] ^ pattern[node]) & shared[node])
            row, node = row[differing <= self.max_bits], node[differing <= self.max_bits]
            if level:
                below = shift - FAN_OUT_BITS
                child, child_node = _ranges(np.maximum(node << FAN_OUT_BITS, first[row] >> below),
                                            np.minimum((node + 1) << FAN_OUT_BITS, ((stop[row] - 1) >> below) + 1))
                row, node = row[child], child_node
        return query[row], node


def _tree_links(codes: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all close pairs do, at most one per fingerprint and group."""
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    last = np.append(np.flatnonzero(group[1:] != group[:-1]), len(group) - 1)
    end = last[np.searchsorted(last, np.arange(len(group)))] + 1
    root = np.arange(len(codes))
    for a, b in GrayIndex(codes, end, max_bits).pairs():
        while len(a):
            a, b = root[a], root[b]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return codes[linked], codes[root[linked]]


def _link_batches(max_bits: int):
    """Link fingerprints within groups; rows arrive sorted by group, and a group may span batches."""

    def link(batches):
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows == 0:
                continue
            if batch is not None:
                held.append(batch)
                if sum(b.num_rows for b in held) < CHUNK:
                    continue
            if not held:
                continue
            table = pa.Table.from_batches(held)
            choice, part, code = (table.column(i).to_numpy() for i in range(3))
            starts = np.flatnonzero(np.append(True, (choice[1:] != choice[:-1]) | (part[1:] != part[:-1])))
            ready = len(code) if batch is None else starts[-1]
            held = [] if batch is None else table.slice(ready).combine_chunks().to_batches()
            if ready:
                group = np.searchsorted(starts, np.arange(ready), side="right")
                a, b = _tree_links(code[:ready].view(np.uint64), group, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return link


def close_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that join all that differ in up to ``max_bits`` bits."""
    if not 0 <= max_bits < len(PART_BITS):
        raise ValueError(f"max_bits must be from 0 to {len(PART_BITS) - 1}")
    starts = [sum(PART_BITS[:i]) for i in range(len(PART_BITS))]
    parts = [((1 << width) - 1) << start for start, width in zip(starts, PART_BITS)]
    masks = [reduce(int.__or__, choice, 0) for choice in combinations(parts, len(parts) - max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("part"))
                        for i, mask in enumerate(signed)])
    routed = codes.select("fingerprint", F.explode(choices).alias("c")).select("c.choice", "c.part", "fingerprint")
    grouped = routed.repartition("choice", "part").sortWithinPartitions("choice", "part")
    return grouped.mapInArrow(_link_batches(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group (itself for a text without
    near copies). Null and blank texts have fingerprint zero and are linked like
    any other. Null ids are never a component's id unless it has no other.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words))
    codes = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_fingerprints(codes.select("fingerprint"), max_bits))
    rooted = stored(codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
