"""License detection by conditional compression.

A text compresses better when the compressor already knows its wording. Lines
with words typical of licenses, and what lies between them, form candidate
blocks. Short overlapping pieces of each block are compressed with the known
wordings as raw zstandard dictionaries, and the wordings are ranked by the bytes
they save on any piece; on a long block as a whole the saving would be lost.

In this order the wordings are compared with the block word by word. One that the
block holds with hardly any difference is confirmed and takes the words it covers.
A passage that resembles several wordings therefore goes to the one that explains
most of it. Names and versions must agree entirely: one word tells the Lesser from
the plain GPL, or version 2 from version 3. Wordings that the block holds exactly
come first and are always reported, however little they save.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.license_templates import TEMPLATES

#: Words that make a line a candidate.
CUES = r"(?i)licen[cs]e|copyright|creative commons|free of charge|redistribut|permission to use|general public"
#: Lines before and after a cue that belong to its block; blocks that would touch are one.
NEAR_LINES = 4
#: Bytes of the pieces that are compressed; they are longer for wordings of more than half of it.
PIECE_BYTES = 400
#: Share of a wording's words that may be missing, added or replaced.
MAX_DIFFERENCE = 0.05
#: Parts of a wording that tell licenses apart; in these no word may be missing, added or replaced.
_TELLING = re.compile(r"\bgnu .*?public license\b|\b(?:version|v) [\d.]+(?!\S)")


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def _words(text: str) -> list[str]:
    """Lower-case words; version 2.0 is version 2."""
    return [word.removesuffix(".0") for word in re.findall(r"[^\W_]+(?:[-./][^\W_]+)*", text.lower())]


def telling_parts(wording: list[str]) -> list[int]:
    """For each word the number of the telling part that it belongs to, from 1, or 0."""
    text, parts = " ".join(wording), [0] * len(wording)
    for number, part in enumerate(_TELLING.finditer(text), 1):
        first, count = text.count(" ", 0, part.start()), part[0].count(" ") + 1
        parts[first:first + count] = [number] * count
    return parts


def word_differences(wording: list[str], block: list[str]) -> np.ndarray:
    """Fewest words to add, drop or replace to find ``wording`` in ``block``, for each number of block words it ends after.

    More than ``wording`` has if a telling part of it would have to change.
    """
    parts, never = telling_parts(wording), len(wording) + 1
    known = {word: i for i, word in enumerate(dict.fromkeys(wording))}
    codes = np.fromiter((known.get(word, -1) for word in block), np.int64, len(block))
    steps = np.arange(len(block) + 1)
    cost = np.zeros(len(block) + 1, np.int64)
    for word, part, following in zip(wording, parts, [*parts[1:], 0]):
        change = never if part else 1
        added = steps * (never if part and part == following else 1)
        replaced = np.append(cost[0] + change, np.minimum(cost[:-1] + change * (codes != known[word]), cost[1:] + change))
        cost = np.minimum.accumulate(replaced - added) + added
    return cost


def candidate_blocks(text: str) -> list[tuple[int, int, str]]:
    """First line, line count and text of every run of lines around license words."""
    lines = text.split("\n")
    blocks: list[list[int]] = []
    for i in (i for i, line in enumerate(lines) if re.search(CUES, line)):
        if blocks and i - NEAR_LINES <= blocks[-1][1]:
            blocks[-1][1] = i + NEAR_LINES + 1
        else:
            blocks.append([max(0, i - NEAR_LINES), i + NEAR_LINES + 1])
    return [(a, min(b, len(lines)) - a, "\n".join(lines[a:b])) for a, b in blocks]


class LicenseMatcher:
    """Ranks and confirms wordings for a block of text."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [_words(wording) for _, wording in templates]
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = [_plain(wording).encode() for _, wording in templates]
        self.knowing = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for known in self.known]

    def saved_bytes(self, i: int, data: bytes) -> int:
        """Most bytes that knowing wording ``i`` saves on a piece of ``data``; some piece holds each occurrence whole."""
        step = max(PIECE_BYTES // 2, len(self.known[i]))
        pieces = (data[at:at + 2 * step] for at in range(0, max(1, len(data) - step), step))
        return max(len(self.plain.compress(piece)) - len(self.knowing[i].compress(piece)) for piece in pieces)

    def matches(self, block: str) -> list[tuple[str, int, int]]:
        """License, bytes saved and differing words of each confirmed wording, the best of each license first."""
        data, words = _plain(block).encode(), _words(block)
        present, text = set(words), f" {' '.join(words)} "
        possible = [i for i, wording in enumerate(self.words) if len(set(wording) - present) <= MAX_DIFFERENCE * len(wording)]
        exact = {i for i in possible if f" {' '.join(self.words[i])} " in text}
        saved = {i: self.saved_bytes(i, data) for i in possible}
        taken = np.zeros(len(words), bool)
        found: dict[str, tuple[str, int, int]] = {}
        for i in sorted(possible, key=lambda i: (i not in exact, -saved[i])):
            size, differing = len(self.words[i]), word_differences(self.words[i], words)
            ends = np.flatnonzero(differing <= MAX_DIFFERENCE * size)
            starts, taken_before = np.maximum(ends - size, 0), np.append(0, np.cumsum(taken))
            free = 2 * (taken_before[ends] - taken_before[starts]) < size
            if i in exact or free.any():
                best = differing[ends if i in exact else ends[free]].min()
                found.setdefault(self.names[i], (self.names[i], saved[i], int(best)))
            for start, end in zip(starts[free], ends[free]):
                taken[start:end] = True
        return sorted(found.values(), key=lambda match: -match[1])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every license statement in the texts.

    Returns one row per candidate block and license confirmed in it: the id,
    ``first_line`` and ``n_lines`` of the block, ``license``, ``saved_bytes`` and
    ``differing_words``. A block in which no known wording is confirmed has one
    row with a null license, for review. Null texts and texts without license
    words have no row; repeated rows are reported each. Other columns are
    ignored; an empty table gives an empty result.
    """
    names = ["id", "first_line", "n_lines", "license", "saved_bytes", "differing_words"]

    def scan(batches):
        matcher = LicenseMatcher(templates)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for first, count, block in candidate_blocks(text.as_py()):
                    rows += [(key, first, count, *match) for match in matcher.matches(block) or [(None, None, None)]]
            columns = list(zip(*rows)) or [[]] * len(names)
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike(CUES))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, first_line long, n_lines long, license string, saved_bytes long, "
                                 "differing_words long").withColumnRenamed("id", id_col)
