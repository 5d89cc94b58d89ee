"""Exact deduplication by progressive refinement.

Texts can only be equal if they have the same length and the same beginning,
so a first pass over the table counts (length, prefix hash) pairs. The pairs
that occur more than once set bits in a filter of fixed size, and a second
pass computes the full hash only for texts whose pair has its bit set. The
filter never misses a repeated pair; a false hit only costs one more hash.
Text itself is never shuffled: rows travel as id, length and hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.bit_filter import filter_array, may_contain
from shopframe.llm.text_columns import ascii_lower, stored_with_row_id

#: Characters of the text that the first hash covers.
PREFIX_CHARS = 64
#: 64-bit words of the filter: 2**16 words are 4 million bits in 512 KB, whatever the table's size.
FILTER_WORDS = 1 << 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z; the row with the largest id stays.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text in UTF-8). The digest is null for texts that no other can equal,
    unless ``digest_all`` asks for it everywhere.

    A null text counts as empty. A null id sorts below all others. When a text
    repeats under the same largest id, exactly one of these rows is kept. Other
    columns are ignored; an empty table gives an empty result.
    """
    text = ascii_lower(F.col(text_col))
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    prefix_hash = F.xxhash64(ascii_lower(F.substring(text_col, 1, PREFIX_CHARS)))
    keys = docs.select(n_bytes.alias("n_bytes"), prefix_hash.alias("prefix_hash"))
    repeated = keys.groupBy("n_bytes", "prefix_hash").count().where("count > 1")
    repeated = repeated.select(F.xxhash64("n_bytes", "prefix_hash").alias("key"))
    may_repeat = may_contain(filter_array(repeated, FILTER_WORDS).scalar(), F.xxhash64(n_bytes, prefix_hash), FILTER_WORDS)
    digest = F.sha2(text, 256)
    rows = stored_with_row_id(docs.select(
        F.col(id_col).alias("id"), n_bytes.alias("n_bytes"),
        (digest if digest_all else F.when(may_repeat, digest)).alias("text_sha256"),
        may_repeat.alias("may_repeat")))
    groups = (rows.where("may_repeat").groupBy("n_bytes", "text_sha256")
              .agg(F.max(F.struct("id", "row_id")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    joined = rows.join(groups, ["n_bytes", "text_sha256"], "left")
    alone = F.col("keeper").isNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keeper.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keeper.row_id") == F.col("row_id"))).alias("kept"),
        "text_sha256")
