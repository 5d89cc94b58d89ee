"""One-permutation MinHash fingerprints of documents, in column expressions only.

Each run of five words is hashed once. The top bits of a hash choose a bin, and
every bin keeps its smallest hash. An empty bin borrows from a full one that it
finds by a fixed random search of its own, so two texts borrow alike. Of each
bin the lowest bits are stored; that two unlike bins agree in them by chance is
taken out of the likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.text_columns import ascii_lower

SHINGLE = 5
BINS = 256
BIN_BITS = BINS.bit_length() - 1
#: Bits stored of each bin: one hexadecimal digit.
CODE_BITS = 4
CODES_PER_LONG = 64 // CODE_BITS
#: Bins that an empty one tries before it ranks all full ones.
TRIES = 8
#: The largest hash of a bin marks it as empty.
EMPTY = (1 << (64 - BIN_BITS)) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(text: Column, width: int) -> Column:
    """A hash of every ``width`` consecutive words; of all words where there are fewer."""
    words = F.split(F.btrim(F.translate(ascii_lower(text), "\t\n\v\f\r", " " * 5)), " +")
    # Positions after the last word give null, which a hash passes over.
    return _let(words, lambda word: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(word) - width, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(width)])))


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, in the order of the bins; the mark ``EMPTY`` where there is none."""
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(
        b.cast("long"), 64 - BIN_BITS).bitwiseOR(F.lit(EMPTY)))
    return _let(F.sort_array(F.concat(hashes, marks)), lambda ordered: F.filter(
        ordered, lambda value, i: (i == 0) | (F.shiftright(value, 64 - BIN_BITS) != F.shiftright(
            F.get(ordered, i - 1), 64 - BIN_BITS))))


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(EMPTY)) == EMPTY


def _filled(bins: Column) -> Column:
    """``bins`` in which every empty one holds the value of a full one, picked at random by its own number."""
    def borrowed(values: Column, full: Column, b: Column) -> Column:
        tries = [F.get(values, F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(TRIES)]
        # Every full bin has a rank of its own for each empty one; the lowest would be the first found by further tries.
        ranked = F.array_min(F.transform(full, lambda value: F.struct(
            F.xxhash64(b, F.shiftright(value, 64 - BIN_BITS)).alias("rank"), value.alias("value"))))["value"]
        found = F.coalesce(*[F.when(~_is_empty(value), value) for value in tries], ranked)
        # Hashed with its new place, so that the stored bits of one value agree by chance in each bin anew.
        return F.xxhash64(found, b)

    return _let(bins, lambda values: _let(F.filter(values, lambda value: ~_is_empty(value)), lambda full: F.when(
        F.size(full) == BINS, values).otherwise(F.transform(
            values, lambda value, b: F.when(_is_empty(value), borrowed(values, full, b)).otherwise(value)))))


def fingerprint(text: Column, width: int = SHINGLE) -> Column:
    """The fingerprint of a text: 16 bins in each long, their lowest bits one after another.

    Words are split at ASCII white space, with A-Z in lower case. A text of
    fewer than ``width`` words is one run; null and blank texts are the empty run.
    """
    def packed(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(CODES_PER_LONG)), lambda first: F.aggregate(
            F.slice(values, first + 1, CODES_PER_LONG), F.lit(0).cast("long"), lambda code, value: F.shiftleft(
                code, CODE_BITS).bitwiseOR(value.bitwiseAND(F.lit((1 << CODE_BITS) - 1)))))

    return _let(_filled(_smallest_by_bin(_shingle_hashes(text, width))), packed)


def as_text(code: Column) -> Column:
    """A fingerprint in hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(code, lambda value: F.lpad(F.lower(F.hex(value)), 16, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common word runs (Jaccard similarity) of two texts, from their fingerprints."""
    lowest_bits = sum(1 << at for at in range(0, 60, CODE_BITS))

    def unlike(a: Column, b: Column) -> Column:
        """Codes of two longs that differ: of each, any differing bit is brought to the lowest place."""
        differing = a.bitwiseXOR(b)
        any_bit = differing
        for shift in range(1, CODE_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(differing, shift))
        return F.bit_count(any_bit.bitwiseAND(F.lit(lowest_bits | 1 << 60)))

    different = F.aggregate(F.zip_with(left, right, unlike), F.lit(0), lambda total, n: total + n)
    by_chance = 1 / (1 << CODE_BITS)
    return F.greatest(F.lit(0.0), 1 - different / F.lit(BINS * (1 - by_chance)))


def with_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; see :func:`fingerprint` for null and short texts.

    Every row keeps its place, repeated rows too, and a column called ``name``
    is replaced. Compare fingerprints with :func:`likeness`.
    """
    return docs.withColumn(name, fingerprint(F.col(text_col)))
