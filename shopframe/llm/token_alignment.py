"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

A text is cut into stretches that start at a single space after a word. Neither
tokenizer joins anything across such a space, so a stretch gives the same
tokens wherever it stands, and each task encodes it once. The character spans
that the tokenizers report give most token ends; where a character is spread
over several tokens, their decoded bytes say how far each one reaches.

Every document is reduced to its distinct pairs of overlapping tokens, which
are written to the shared work folder and read twice: to count each pair over
the whole corpus, and to give every document the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.llm.row_keys import ROW_KEY, with_row_key
from shopframe.llm.text_columns import stored
from shopframe.session import work_path

#: Pairs that hold at least one in so many of all links are looked up in a broadcast table; there are at most so many.
FREQUENT = 1 << 18
#: Texts are handled in portions of about so many characters.
PORTION = 1 << 22
#: Stretches that a task remembers before it starts afresh.
REMEMBERED = 450_000
#: Stretches that are encoded in one call.
TOGETHER = 100

#: The space between two stretches: after something else than white space, and before anything.
BETWEEN = re.compile(r" (?<=\S )(?=.)", re.DOTALL)
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the JSON format of ``tokenizers``."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = True
        alphabet = byte_of_character()
        self.token_bytes = [b""] * self._tokenizer.get_vocab_size()
        for token, i in self._tokenizer.get_vocab().items():
            self.token_bytes[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        self._lengths = np.array([len(token) for token in self.token_bytes])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text's tokens and the bytes at which they end."""
        for text, found in zip(texts, self._tokenizer.encode_batch(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.int64)
            spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
            ends = spans[:, 1]
            if not text.isascii():
                code = np.frombuffer(text.encode("utf-32-le"), "<u4")
                width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                ends = np.append(0, np.cumsum(width))[ends]
                # A token that ends inside a character shares it with the next one.
                inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
                ends = np.where(inside, np.cumsum(self._lengths[ids]), ends)
            yield ids, ends


class PieceTokenizer:
    """A SentencePiece model that puts a space before each text and spells unknown characters in bytes."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_proto=definition)
        size = self._model.get_piece_size()
        self._is_byte = np.array([self._model.is_byte(i) for i in range(size)])
        pieces = [self._model.id_to_piece(i) for i in range(size)]
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self._is_byte[i] else piece.replace("▁", " ").encode()
                            for i, piece in enumerate(pieces)]
        self._lengths = np.array([len(token) for token in self.token_bytes])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text's tokens and the bytes at which they end; the texts start with the space."""
        for found in self._model.encode([text[1:] for text in texts], return_type="proto", num_threads=1):
            pieces = found.pieces
            ids = np.array([piece.id for piece in pieces], np.int64)
            ends = np.array([piece.end for piece in pieces], np.int64) + 1
            yield ids, np.where(self._is_byte[ids], np.cumsum(self._lengths[ids]), ends)


class Stretches:
    """Token counts, overlapping pairs and written groups of every stretch met so far (named without its space)."""

    def __init__(self, a: ByteLevelTokenizer, b: PieceTokenizer):
        self._a, self._b = a, b
        # Ids in writing, with what follows them: first inside a group of tokens, then at its end.
        self._written = [np.array([f"{i}{after}" for after in marks for i in range(len(side.token_bytes))], object)
                         for side, marks in ((a, ",|"), (b, ",;"))]
        self.forget()

    def forget(self) -> None:
        self._number: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def numbers(self, stretches: list[str]) -> np.ndarray:
        """Position of each stretch in the tables, after adding the new ones."""
        new = [text for text in dict.fromkeys(stretches) if text not in self._number]
        # White space at an end would run on into the next stretch.
        closed = [text for text in new if not text[-1:].isspace()]
        self._add([closed[i:i + TOGETHER] for i in range(0, len(closed), TOGETHER)])
        self._add([[text] for text in new if text[-1:].isspace()])
        return np.fromiter(map(self._number.__getitem__, stretches), np.int64, len(stretches))

    def _add(self, together: list[list[str]]) -> None:
        texts, counts, pairs, alone = [" " + " ".join(part) for part in together], [self.counts], [self.pairs], []
        for part, text, (a, a_end), (b, b_end) in zip(together, texts, self._a.encode(texts), self._b.encode(texts)):
            if not text.encode() == self._a.decode(a) == self._b.decode(b):
                if len(part) > 1:
                    alone += [[one] for one in part]
                else:
                    self._remember(part, [None])
                    counts.append(np.zeros((1, 4), np.int64))
                continue
            stops = np.cumsum([len(one.encode()) + 1 for one in part])
            # Between two neighbouring ends of either side lies exactly one overlap of an A and a B token.
            every, shared = np.union1d(a_end, b_end), np.intersect1d(a_end, b_end, assume_unique=True)
            pairs.append(a[np.searchsorted(a_end, every)] << 32 | b[np.searchsorted(b_end, every)])
            upto = [np.searchsorted(ends, stops, "right") for ends in (a_end, b_end, shared, every)]
            counts.append(np.diff(np.stack(upto, 1), axis=0, prepend=0))
            tokens = self._written_tokens((a, a_end), (b, b_end), shared)
            ends = (upto[0] + upto[1]).tolist()
            self._remember(part, ["".join(tokens[i:j]) for i, j in zip([0, *ends], ends)])
        self.counts, self.pairs = np.concatenate(counts), np.concatenate(pairs)
        if alone:
            self._add(alone)

    def _written_tokens(self, a: tuple, b: tuple, shared: np.ndarray) -> list[str]:
        """The ids of all tokens in writing: group by group, those of A before those of B."""
        tokens = np.empty(len(a[0]) + len(b[0]), object)
        for (ids, ends), (_, others), written, side in ((a, b, self._written[0], "left"), (b, a, self._written[1], "right")):
            group = np.searchsorted(shared, ends)
            # Tokens of the other side that come first: those of earlier groups, and for B those of its own.
            before = np.searchsorted(np.searchsorted(shared, others), group, side)
            tokens[np.arange(len(ids)) + before] = written[ids + len(written) // 2 * (shared[group] == ends)]
        return tokens.tolist()

    def _remember(self, part: list[str], groups: list[str | None]) -> None:
        for text in part:
            self._number[text] = len(self._number)
        self.groups += groups

    def __len__(self) -> int:
        return len(self._number)


def _portions(texts: list[str | None]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def align_portion(texts: list[str], known: Stretches) -> tuple[np.ndarray, list[str], list[np.ndarray], list[np.ndarray]]:
    """Counts, digest of the groups, distinct pairs and how often each occurs, for every text."""
    cut = [BETWEEN.split(text) if text else [] for text in texts]
    numbers = known.numbers([stretch for stretches in cut for stretch in stretches])
    ends = np.cumsum(known.counts[:, 3])
    counts, digests, pairs, times, at = np.zeros((len(texts), 4), np.int64), [], [], [], 0
    nothing = np.zeros(0, np.int64)
    for i, stretches in enumerate(cut):
        mine = numbers[at:at + len(stretches)]
        at += len(stretches)
        groups = [known.groups[n] for n in mine.tolist()]
        if not groups or None in groups:
            digests.append("")
            pairs.append(nothing)
            times.append(nothing)
            continue
        counts[i] = known.counts[mine].sum(0)
        digests.append(hashlib.sha256("".join(groups)[:-1].encode()).hexdigest())
        links = known.counts[mine, 3]
        distinct, often = np.unique(known.pairs[_ranges(ends[mine] - links, links)], return_counts=True)
        pairs.append(distinct)
        times.append(often)
    return counts, digests, pairs, times


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(array) for array in arrays]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), kind))


def _aligner(a_definition, b_definition):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        known = Stretches(ByteLevelTokenizer(a_definition.value), PieceTokenizer(b_definition.value))
        for batch in batches:
            at = 0
            for texts in _portions(batch.column("text").to_pylist()):
                counts, digests, pairs, times = align_portion(texts, known)
                keys = batch.select(["id", *ROW_KEY]).slice(at, len(texts)).columns
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*keys, *(pa.array(column) for column in counts.T), pa.array(digests, pa.string()),
                     _lists(pairs, pa.int64()), _lists(times, pa.int32())],
                    names=["id", *ROW_KEY, *COUNTS, "groups_sha256", "pairs", "times"])
                if len(known) > REMEMBERED:
                    known.forget()
    return align


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair (``a_id``, ``b_id``) is linked, and whether no other token is linked to ``b_id`` more often."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counted = links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # At most as many rows per b_id as the other vocabulary has tokens.
    most = F.max("count").over(Window.partitionBy("b_id"))
    return counted.select("pair", F.shiftright("pair", 32).alias("a_id"), b_id.alias("b_id"), "count").withColumn(
        "is_best", F.col("count") == most)


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = FREQUENT) -> DataFrame:
    """One row per document: how its tokens under two tokenizers lie over each other.

    ``a_file`` is a byte-level BPE tokenizer in JSON, ``b_file`` a SentencePiece
    BPE model with byte fallback. Both encode a space and the text, without
    special tokens; the driver reads the files and sends them to the tasks.

    ``n_a`` and ``n_b`` count the tokens. Where tokens of both end at the same
    byte, the text is cut into ``n_groups`` groups; ``groups_sha256`` is the
    digest of their ids, written ``a1,a2|b1;a3|b2``. ``n_links`` counts the
    overlapping pairs. How often a pair is linked in all documents together is
    its count: ``count_sum`` adds it up over the links, and ``n_best`` counts
    those links whose A token is the one most often linked to the B token.

    Null and empty texts, and texts that a tokenizer cannot give back byte for
    byte, have no tokens: all numbers are 0 and the digest is empty. Repeated
    rows and ids are separate documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    definitions = []
    for path in (a_file, b_file):
        with open(path, "rb") as file:
            definitions.append(spark.sparkContext.broadcast(file.read()))
    rows = with_row_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    kind = dict(rows.dtypes)["id"]
    key_types = ", ".join(f"{name} {dict(rows.dtypes)[name]}" for name in ROW_KEY)
    folder = work_path(spark, "token_alignment", fresh=True)
    rows.mapInArrow(_aligner(*definitions), (
        f"id {kind}, {key_types}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<int>")).write.parquet(folder)
    aligned = spark.read.parquet(folder)

    counts = stored(pair_counts(aligned).drop("a_id", "b_id"))
    total = aligned.agg(F.sum("n_links")).first()[0] or 0
    often = counts.where(F.col("count") * frequent >= total)

    links = aligned.select(*ROW_KEY, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        *ROW_KEY, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    scored = links.join(F.broadcast(often), "pair", "left")
    # Frequent pairs are added up before the shuffle, under a number that no pair has and few documents share.
    # Each rare pair is a row that still needs its count.
    nobody = -1 - F.abs(F.xxhash64(*ROW_KEY) % (1 << 40))
    summed = scored.groupBy(*ROW_KEY, F.when(F.col("count").isNull(), F.col("pair")).otherwise(nobody).alias("pair")).agg(
        F.sum("times").alias("times"), F.sum(F.col("times") * F.col("count")).alias("known_sum"),
        F.sum(F.when(F.col("is_best"), F.col("times"))).alias("known_best"))
    sums = summed.join(counts, "pair", "left").groupBy(*ROW_KEY).agg(
        F.sum(F.coalesce("known_sum", F.col("times") * F.col("count"))).alias("count_sum"),
        F.sum(F.when(F.col("count").isNull(), F.col("known_best")).when(F.col("is_best"), F.col("times"))).alias("n_best"))
    return aligned.join(sums, ROW_KEY, "left").select(
        F.col("id").alias(id_col), *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
