"""Words of many texts as numpy arrays: where they lie, and 64-bit hashes of them.

Texts are handled in chunks of about a megabyte, so the arrays stay small
whatever the number of texts in a batch. A single longer text is one chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

CHUNK_BYTES = 1 << 20
#: Words up to this length are hashed together in numpy, longer ones one at a time.
LONG_WORD = 64
_EIGHT = np.uint64(8)


def chunks(texts: Iterable[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Lists of texts of about ``limit`` bytes together, in order; null becomes empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1]) + 1
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


class HashedWords:
    """The words of ``texts``. ``table`` maps each byte to itself, another byte, or a space (no word byte)."""

    def __init__(self, texts: list[bytes], table: bytes):
        self.joined = b" ".join(texts).translate(table) + b" " * 9
        data = np.frombuffer(self.joined, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], data != 32, [False])).view(np.int8)))
        self.start, stop = edges[::2], edges[1::2]
        self.length = stop - self.start
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        # Text i has the words from first[i] to before first[i + 1].
        self.first = np.searchsorted(self.start, np.append(0, np.cumsum(sizes)))

    def hashes(self, seed: int, words: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash of each word, or of the words at the given positions."""
        start, length = self.start[words], self.length[words]
        lanes = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        value = mix(length.astype(np.uint64) + np.uint64(seed))
        todo = np.flatnonzero(length <= LONG_WORD)
        for at in range(0, LONG_WORD, 8):
            todo = todo[length[todo] > at]
            if not len(todo):
                break
            unused = np.maximum(0, at + 8 - length[todo]).astype(np.uint64) * _EIGHT
            lane = (lanes[start[todo] + at] << unused) >> unused
            value[todo] = mix(value[todo] * np.uint64(3) ^ lane)
        for i in np.flatnonzero(length > LONG_WORD):
            value[i] = xxhash.xxh64_intdigest(self.joined[start[i]:start[i] + length[i]], seed)
        return value


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    value = np.full(count, width, np.uint64)
    for i in range(width):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mix(value)
