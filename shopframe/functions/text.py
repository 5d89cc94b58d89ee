"""Small text predicates and cleanups shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text: space, tab, line feed, carriage return, form feed, vertical tab.
EDGE_WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """The text without white space at either end; null stays null."""
    return F.btrim(_col(c), F.lit(EDGE_WHITESPACE))


def non_empty(c) -> Column:
    """True when the text is neither null nor exactly ''; a single space is not empty."""
    col = _col(c)
    return col.isNotNull() & (col != "")


def null_or_empty(c) -> Column:
    """True when the text is null or exactly ''."""
    col = _col(c)
    return col.isNull() | (col == "")
