"""Repeatable pseudo-random values derived from a seed and a row key.

A sequential random generator gives different values when the data is split
differently. Hashing the seed with the key gives the same value for the same
key on any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_int(key: Column, seed: int = 42, low: int = 1, high: int = 10) -> Column:
    """An integer in ``[low, high]`` from the md5 of ``'<seed>:<key>'`` (``'<seed>'`` for a null key).

    The first 8 hex digits of the lower-case digest, read as an integer,
    are taken modulo the range width.
    """
    text = F.concat_ws(":", F.lit(str(seed)), key.cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + F.pmod(head, F.lit(high - low + 1))).cast("bigint")
