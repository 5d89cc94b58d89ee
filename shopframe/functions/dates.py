"""Reading the raw order-date text.

Order dates arrive as text. Reports read a line's date as follows: strip edge
white space; if what remains is ``YYYY-MM-DD``, optionally followed by a space
or ``T`` and a time, that calendar date is the order date. Anything else
(``DD/MM/YYYY``, impossible dates such as ``2016-02-31``, empty text or null)
has no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopframe.functions.text import strip_edges

# Exactly an ISO date with nothing around it.
PLAIN_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(c) -> Column:
    """The calendar date reports read from raw order-date text, or null.

    The first ten characters of the trimmed text must be ``YYYY-MM-DD`` and
    either end the text or be followed by a space or ``T``; the strict
    parser then rejects impossible dates such as ``2016-02-31``.
    """
    text = strip_edges(c)
    head = F.substring(text, 1, 10)
    ends_well = (F.length(text) == 10) | F.substring(text, 11, 1).isin(" ", "T")
    return F.when(ends_well & head.rlike(PLAIN_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def month_of(date_col: Column) -> Column:
    """'YYYY-MM' of a date, null for a null date."""
    return F.date_format(date_col, "yyyy-MM")


def order_month(c) -> Column:
    """'YYYY-MM' of the order date read from raw text, or null."""
    return month_of(parse_order_date(c))


def is_plain_iso_date(c) -> Column:
    """True when the text is exactly a valid calendar date ``YYYY-MM-DD``."""
    col = _col(c)
    return F.coalesce(col.rlike(PLAIN_ISO_DATE) & F.try_to_date(col, "yyyy-MM-dd").isNotNull(), F.lit(False))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
