"""The reporting mart: one customer table, one product table, and lines that agree with both on every name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.dates import parse_order_date
from shopframe.functions.text import strip_edges
from shopframe.operators.sales_audits import redelivered_line_dedup
from shopframe.session import remove_own_folder, work_path
from shopframe.sources.tables import ORDER_LINES_SCHEMA, order_lines

CUSTOMER_COLUMNS = ["customer_name", "segment"]
PRODUCT_COLUMNS = ["product_name", "category", "sub_category"]
MART_SCHEMA = ORDER_LINES_SCHEMA.replace("order_date string", "order_date date")


def usual_values(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key`` with the value that most of its lines hold in each column; ties go to the lowest.

    Null values don't count, and null or blank keys have no row. Lines combine
    before the shuffle to one row per key and partition.
    """
    return lines.where(strip_edges(key) != "").groupBy(key).agg(
        *[F.mode(column, deterministic=True).alias(column) for column in columns])


def with_usual_values(lines: DataFrame, usual: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``lines`` with the values of ``usual``; lines whose key has no row there keep their own."""
    chosen = usual.select(F.col(key).alias("_key"), F.struct(*columns).alias("_usual"))
    joined = lines.join(chosen, lines[key] == F.col("_key"), "left")
    return joined.withColumns({column: F.when(F.col("_key").isNull(), F.col(column)).otherwise(F.col(f"_usual.{column}"))
                               for column in columns}).drop("_key", "_usual")


def without_replaced(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``lines`` with ``columns`` only where ``key`` is null or blank; elsewhere the usual values take their place."""
    has_usual = F.coalesce(strip_edges(key) != "", F.lit(False))
    return lines.withColumns({column: F.when(~has_usual, F.col(column)) for column in columns})


def tidy_region(name: str) -> Column:
    """A region without edge spaces, its first character in upper case and the rest in lower case."""
    text = strip_edges(name)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, F.lit(2), F.length(text))))


def sales_mart_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write ``customers``, ``products`` and ``lines`` below ``output``, replacing earlier ones; return the lines.

    A line delivered more than once counts once, with its first arrival. Order
    dates become dates, null where they cannot be read.
    """
    target, merged_folder = output or work_path(spark, "sales_mart"), work_path(spark, "merged_lines", fresh=True)
    redelivered_line_dedup(order_lines(spark, data_dir)).write.parquet(merged_folder)
    merged = lines = spark.read.schema(ORDER_LINES_SCHEMA).parquet(merged_folder)
    tables = [("customers", "customer_id", CUSTOMER_COLUMNS), ("products", "product_id", PRODUCT_COLUMNS)]
    for _, key, columns in tables:
        # Names that are replaced anyway need not travel with the lines.
        lines = without_replaced(lines, key, columns)
    for table, key, columns in tables:
        usual_values(merged, key, columns).write.mode("overwrite").parquet(f"{target}/{table}")
        lines = with_usual_values(lines, spark.read.parquet(f"{target}/{table}"), key, columns)
    lines.select(*[{"order_date": parse_order_date("order_date"), "region": tidy_region("region")}.get(name, F.col(name)).alias(name)
                   for name in merged.columns]).write.mode("overwrite").parquet(f"{target}/lines")
    remove_own_folder(spark, merged_folder)
    return spark.read.schema(MART_SCHEMA).parquet(f"{target}/lines")
