"""Access to the parquet tables a job works on.

Every job takes the folder that holds the tables as an argument, so the same
code runs on a laptop copy and on the full warehouse path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
PRODUCT_LISTINGS = "product_listings"
LISTING_FILES = "listing_files"

ORDER_LINES_SCHEMA = (
    "row_id bigint, order_id string, order_date string, customer_id string, customer_name string, "
    "segment string, region string, product_id string, product_name string, category string, "
    "sub_category string, sales decimal(18,4), quantity int, discount decimal(4,2), "
    "profit decimal(18,4), ingested_at timestamp"
)

PRODUCT_LISTINGS_SCHEMA = (
    "line_no bigint, product_id bigint, title string, rating double, ratings_count bigint, "
    "initial_price bigint, final_price bigint, category string, seller string"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact table: one row per order line, dirty as delivered."""
    return read_table(spark, data_dir, ORDER_LINES)


def product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue: one row per scraped listing, ``line_no`` is file order."""
    return read_table(spark, data_dir, PRODUCT_LISTINGS)


def listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue CSV exports, one row per file (``file_name``, ``content``)."""
    return read_table(spark, data_dir, LISTING_FILES)
