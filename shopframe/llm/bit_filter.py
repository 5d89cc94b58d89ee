"""Membership filters of a fixed size.

A filter is an array of 64-bit words with a bit set for every key of a table.
Its size is a constant, so it may be sent to every task whatever the size of
the table: when the table grows, more keys that are not in it pass, and the
join or hash that follows has more to do, but no key of the table is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bit_of(key: Column, words: int) -> Column:
    """The bit that stands for a bigint ``key`` in a filter of ``words`` words."""
    return F.pmod(key, F.lit(words * 64))


def filter_array(keys: DataFrame, words: int) -> DataFrame:
    """One row, column ``filter``: the filter over the non-null bigint column ``key``."""
    bit = bit_of(F.col("key"), words)
    bits = keys.where("key is not null").select(F.shiftright(bit, 6).alias("word"), (bit % 64).cast("int").alias("bit"))
    filled = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    every = keys.sparkSession.range(words).withColumnRenamed("id", "word")
    dense = every.join(filled, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return dense.agg(F.transform(ordered, lambda x: x["bits"]).alias("filter"))


def may_contain(filter_column: Column, key: Column, words: int) -> Column:
    """Whether ``key`` may be in the filter; never false for a key that is."""
    bit = bit_of(key, words)
    word = F.element_at(filter_column, (F.shiftright(bit, 6) + 1).cast("int"))
    return F.getbit(word, (bit % 64).cast("int")) == 1


class LocalFilter:
    """The same filter for numpy code inside tasks."""

    def __init__(self, keys: DataFrame, words: int):
        self.bits = np.array(filter_array(keys, words).first()[0], np.int64).view(np.uint64)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Element-wise test of int64 or uint64 ``keys``."""
        bit = keys.view(np.uint64) & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
