"""Data-quality audits and repair steps for the order-line table.

The audits count what the reports would otherwise silently absorb: missing
or empty keys, non-positive amounts, repeated lines, ids under several
spellings and order dates the reports cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType

from shopframe.functions.dates import is_plain_iso_date, month_of, parse_order_date, utc_date
from shopframe.functions.measures import count_when, share
from shopframe.functions.portions import in_portions
from shopframe.functions.text import null_or_empty

# Columns that identify a delivered line: every column except the arrival time.
LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "customer_id", "customer_name", "segment", "region",
    "product_id", "product_name", "category", "sub_category", "sales", "quantity", "discount", "profit",
]
# Equal lines agree on these. Lines of an order that travel together repeat each other, so a shuffle compresses them better.
ORDER_COLUMNS = ["order_id", "order_date", "customer_id"]


def reject_rules() -> list:
    """Quarantine rules in the order they are checked; the first broken rule is the reason."""
    return [
        ("null_row_id", F.col("row_id").isNull()),
        ("empty_order_id", F.col("order_id").isNull() | (F.col("order_id") == "")),
        ("empty_order_date", F.col("order_date").isNull() | (F.col("order_date") == "")),
        ("empty_customer_id", F.col("customer_id").isNull() | (F.col("customer_id") == "")),
        ("empty_product_id", F.col("product_id").isNull() | (F.col("product_id") == "")),
        ("null_sales", F.col("sales").isNull()),
        ("null_profit", F.col("profit").isNull()),
        ("nonpositive_sales", F.col("sales") <= 0),
        ("nonpositive_quantity", F.col("quantity") <= 0),
    ]


def duplicate_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` (order_id, product_id) pairs on more than one line, most frequent first."""
    return duplicate_lines_all(lines).drop("distinct_row_ids").orderBy(
        F.desc("line_occurrences"), F.asc_nulls_first("order_id"), F.asc_nulls_first("product_id")).limit(k)


def duplicate_lines_all(lines: DataFrame) -> DataFrame:
    """Every (order_id, product_id) pair on more than one line, with counts; no limit."""
    return lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("line_occurrences"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.sum("quantity").cast("bigint").alias("total_qty_for_product"),
    ).where(F.col("line_occurrences") > 1)


def completeness_columns() -> list[Column]:
    return [
        count_when(F.col("row_id").isNull()).alias("null_row_ids"),
        count_when(null_or_empty("order_id")).alias("empty_order_ids"),
        count_when(null_or_empty("order_date")).alias("empty_order_dates"),
        count_when(null_or_empty("customer_id")).alias("empty_customer_ids"),
        count_when(null_or_empty("product_id")).alias("empty_product_ids"),
        count_when(F.col("sales").isNull()).alias("null_sales"),
        count_when(F.col("profit").isNull()).alias("null_profits"),
    ]


def completeness_audit(lines: DataFrame) -> DataFrame:
    """Counts of null row ids, null-or-empty keys and null money; text is not trimmed."""
    return lines.agg(*completeness_columns())


def validity_columns() -> list[Column]:
    return [
        count_when(F.col("sales") <= 0).alias("zero_or_negative_sales"),
        count_when(F.col("quantity") <= 0).alias("zero_or_negative_quantity"),
    ]


def validity_audit(lines: DataFrame) -> DataFrame:
    """Counts of lines with sales <= 0 and with quantity <= 0; nulls are not invalid."""
    return lines.agg(*validity_columns())


def exact_duplicate_rows(lines: DataFrame) -> DataFrame:
    """Sets of rows equal in every column (nulls equal), with how many copies each has."""
    columns = LINE_COLUMNS + ["ingested_at"]
    return in_portions(lines, *ORDER_COLUMNS).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1).select("row_id", "order_id", "product_id", "ingested_at", "copies")


def redelivered_line_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line (all columns but ingested_at), keeping the first arrival.

    Grouping on the fifteen line columns treats nulls as equal. Most lines are
    delivered once, so they are grouped only after the shuffle.
    """
    return in_portions(lines, *ORDER_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


def customer_name_conflicts(lines: DataFrame) -> DataFrame:
    """Customer ids seen under two or more exact name spellings."""
    named = lines.where(~null_or_empty("customer_id") & F.col("customer_name").isNotNull())
    per_name = named.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("customer_name")).alias("names"),
        F.sum("n").alias("line_count"),
    )
    return grouped.where(F.col("name_count") >= 2)


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """Product ids seen under two or more product names or categories."""
    known = lines.where(~null_or_empty("product_id"))
    grouped = known.groupBy("product_id").agg(
        F.count_distinct("product_name").alias("name_count"),
        F.count_distinct("category").alias("category_count"),
    ).where((F.col("name_count") >= 2) | (F.col("category_count") >= 2))
    names = known.join(grouped.select("product_id"), "product_id", "left_semi").where(
        F.col("product_name").isNotNull()).select("product_id", "product_name").distinct().groupBy(
        "product_id").agg(F.array_sort(F.collect_list("product_name")).alias("names"))
    return grouped.join(names, "product_id", "left").select(
        "product_id", "name_count", "category_count",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
    )


def order_date_audit(lines: DataFrame) -> DataFrame:
    """Every order-date text that is not a plain ISO date, its line count and the date read from it."""
    odd = lines.where(~is_plain_iso_date("order_date"))
    return odd.groupBy("order_date").agg(F.count(F.lit(1)).alias("line_count")).select(
        "order_date", "line_count", parse_order_date("order_date").alias("parsed_date"))


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have one line, two lines and so on."""
    per_order = lines.where(~null_or_empty("order_id")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines_per_order"))
    return per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("order_count")).orderBy(
        "lines_per_order")


def late_arrival_report(lines: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per order month: lines, lines that arrived more than ``threshold_days`` late, and the worst delay."""
    day = parse_order_date("order_date")
    dated = lines.select(day.alias("day"), utc_date("ingested_at").alias("arrival")).where(
        F.col("day").isNotNull())
    delay = F.datediff("arrival", "day")
    grouped = dated.groupBy(month_of(F.col("day")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(delay > threshold_days).alias("late_line_count"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return grouped.withColumn("late_share", share(F.col("late_line_count"), F.col("line_count"))).orderBy(
        "order_month")


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """All columns plus ``reject_reason``: the first quarantine rule the row breaks, or null."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(reject_rules()):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return lines.withColumn("reject_reason", reason)


def _value_text(field) -> Column:
    """A column's value as text that is equal exactly when the values are equal."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        c = c + F.lit(0.0)
    if isinstance(field.dataType, TimestampType):
        c = F.unix_micros(c)  # local time repeats an hour when clocks go back
    return c.cast("string")


def sales_profile(lines: DataFrame) -> DataFrame:
    """Per column: type, null count, empty-string count, exact distinct count and row count.

    Each row is unpivoted into one (column position, value text) pair per
    column, and a single grouped aggregation over the pairs counts rows,
    nulls, empty strings and distinct values for every column in one pass.
    Only string columns can hold an empty text, so empty_count is 0 for the
    others. The pairs are combined map-side per (column, value) before the
    shuffle, so a value repeated in a third of the rows stays cheap.
    """
    fields = lines.schema.fields
    pairs = lines.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), _value_text(f).alias("value")) for i, f in enumerate(fields)
    ])).alias("pair")).select("pair.position", "pair.value")
    counts = pairs.groupBy("position").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_if(F.col("value") == "").alias("empty_count"),
        F.count_distinct("value").alias("distinct_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
    names = lines.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    return names.join(counts, "position", "left").select(
        "position", "column_name", "data_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("null_count", "empty_count", "distinct_count", "row_count")],
    ).orderBy("position")
