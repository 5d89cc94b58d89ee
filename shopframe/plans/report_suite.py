"""The scheduled sales report suite: all nineteen report and audit statements in one job.

Each report is written as its own parquet table below the output folder
(replacing the previous run), and the job returns one row per report with
its name, row count and location. One-row summaries share a single pass over
the order-line table, and rankings of sub-categories read the stored
sub-category report; the others scan only the columns they need.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import sales_audits as audits
from shopframe.operators import sales_reports as reports
from shopframe.session import work_path
from shopframe.sources.tables import order_lines

SUITE = [
    ("record_count", reports.record_count),
    ("sample_rows", reports.sample_rows),
    ("dimension_cardinality", reports.dimension_cardinality),
    ("region_summary", reports.region_summary),
    ("category_summary", reports.category_summary),
    ("period_summary", reports.period_summary),
    ("high_value_summary", reports.high_value_summary),
    ("high_value_lines", reports.high_value_lines),
    ("category_performance", reports.category_performance),
    ("region_margin", reports.region_margin),
    ("subcategory_performance", reports.subcategory_performance),
    ("top_products", reports.top_products),
    ("top_subcategories", reports.top_subcategories),
    ("bottom_subcategories", reports.bottom_subcategories),
    ("monthly_trend", reports.monthly_trend),
    ("top_customers", reports.top_customers),
    ("duplicate_lines", audits.duplicate_lines),
    ("completeness_audit", audits.completeness_audit),
    ("validity_audit", audits.validity_audit),
]


#: One-row reports: all of them come from a single pass over the table.
ONE_ROW = {
    "record_count": lambda: reports.record_count_columns()[1],
    "region_summary": lambda: reports.region_summary_columns()[1],
    "category_summary": lambda: reports.category_summary_columns()[1],
    "period_summary": lambda: reports.period_summary_columns()[1],
    "high_value_summary": lambda: reports.high_value_summary_columns()[1],
    "completeness_audit": audits.completeness_columns,
    "validity_audit": audits.validity_columns,
}
#: Rankings of rows that an earlier report has stored.
FROM_SUBCATEGORIES = {"top_subcategories": reports.most_profitable, "bottom_subcategories": reports.least_profitable}


def sales_report_suite(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run and store every report; return (report, row_count, path) per report."""
    target = output or work_path(spark, "sales_reports")
    lines = order_lines(spark, data_dir)
    summaries = lines.agg(*[F.struct(*columns()).alias(name) for name, columns in ONE_ROW.items()]).checkpoint(eager=True)

    def made(name: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if name in ONE_ROW:
            return summaries.select(f"{name}.*")
        if name in FROM_SUBCATEGORIES:
            return FROM_SUBCATEGORIES[name](spark.read.parquet(f"{target}/subcategory_performance"))
        return report(lines)

    for name, report in SUITE:
        made(name, report).write.mode("overwrite").parquet(f"{target}/{name}")
    counts = [spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("report"), "row_count", F.lit(f"{target}/{name}").alias("path")) for name, _ in SUITE]
    return reduce(DataFrame.unionByName, counts)
