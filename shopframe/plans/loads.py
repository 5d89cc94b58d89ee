"""Load jobs that write tables: typed reporting load, quality gate, line dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.dates import month_of, parse_order_date
from shopframe.functions.text import strip_edges
from shopframe.operators import sales_audits as audits
from shopframe.session import work_path
from shopframe.sources.tables import ORDER_LINES_SCHEMA, order_lines

#: Columns that are the same on all lines of an order.
REPAIRABLE = ["order_date", "customer_id", "customer_name", "segment", "region"]

TYPED_SCHEMA = (
    "row_id bigint, order_id string, order_date date, raw_order_date string, customer_id string, "
    "customer_name string, segment string, region string, product_id string, product_name string, "
    "category string, sub_category string, sales decimal(18,4), quantity int, discount decimal(4,2), "
    "profit decimal(18,4), ingested_at timestamp, order_month string"
)


def typed_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a real ``order_date``, the raw text kept, and ``order_month``."""
    day = parse_order_date("order_date")
    others = [c for c in lines.columns if c not in ("row_id", "order_id", "order_date")]
    return lines.select("row_id", "order_id", day.alias("order_date"), F.col("order_date").alias("raw_order_date"),
                        *others).withColumn("order_month", month_of(F.col("order_date")))


def order_lines_typed_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed lines partitioned by order_month; undated lines go to the null partition."""
    target = output or work_path(spark, "order_lines_typed")
    typed = typed_order_lines(order_lines(spark, data_dir))
    typed.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").parquet(target)
    return spark.read.schema(TYPED_SCHEMA).parquet(target)


def order_lines_quality_gate(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split lines into the clean table ``<output>/outcome=accepted`` and the quarantine table
    ``<output>/outcome=quarantine`` in one pass; return all lines, each with ``reject_reason``.

    Every line gets the first quality rule it breaks (null when accepted) and
    both tables come from a single scan and a single write partitioned by the
    outcome; each task writes its own rows to both folders, so no shuffle is
    needed however lopsided the split is. The previous output is replaced.
    """
    target = output or work_path(spark, "order_lines_gate")
    gated = audits.with_reject_reason(order_lines(spark, data_dir))
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    gated.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(target)
    stored = spark.read.schema(ORDER_LINES_SCHEMA + ", reject_reason string, outcome string").parquet(target)
    return stored.drop("outcome")


def redelivered_line_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write one row per distinct line, keeping the first arrival, and return it."""
    target = output or work_path(spark, "order_lines_deduplicated")
    deduped = audits.redelivered_line_dedup(order_lines(spark, data_dir))
    deduped.write.mode("overwrite").parquet(target)
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(target)


def repair_lines(lines: DataFrame) -> DataFrame:
    """Fill a line's missing date, customer, segment and region from the other lines of its order.

    A value is filled only where all lines of the order that have one agree.
    Missing are unreadable dates and null or blank text; what cannot be filled
    becomes null. Null and blank order ids belong to no order.
    ``repaired_columns`` names what was filled. Lines combine before the shuffle
    to one row per order and partition.
    """
    present = lines.withColumns({"order_date": parse_order_date("order_date")} | {
        column: F.when(strip_edges(column) != "", F.col(column)) for column in REPAIRABLE if column != "order_date"})
    agreed = present.where(strip_edges("order_id") != "").groupBy(F.col("order_id").alias("_order")).agg(
        *[F.when(F.min(column) == F.max(column), F.min(column)).alias(f"_{column}") for column in REPAIRABLE])
    filled = [F.when(F.col(column).isNull() & F.col(f"_{column}").isNotNull(), F.lit(column)) for column in REPAIRABLE]
    return present.join(agreed, present["order_id"] == agreed["_order"], "left").select(
        *[F.coalesce(column, f"_{column}").alias(column) if column in REPAIRABLE else column for column in lines.columns],
        F.array_compact(F.array(*filled)).alias("repaired_columns"))


def order_lines_repair(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the lines with what their orders tell about missing values, replacing earlier output, and return them."""
    target = output or work_path(spark, "order_lines_repaired")
    repair_lines(order_lines(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
