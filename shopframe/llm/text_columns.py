"""Text expressions and table helpers shared by the training-data operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.session import checkpoint_root

#: A word: a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame) -> DataFrame:
    """``df`` cut from its lineage by a reliable checkpoint in the shared checkpoint folder.

    Rows keep the values they had when written (row ids, for example), also
    after an executor is lost. Only narrow rows should pass through here.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/{uuid.uuid4().hex}")
    return df.checkpoint(eager=True)


def stored_with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """:func:`stored` rows with a unique long ``name``, so repeated rows can be told apart."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))
