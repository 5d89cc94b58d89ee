"""Catalogue jobs over ``product_listings.parquet`` and ``listing_files.parquet``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.stats import exact_median
from shopframe.operators import catalogue_cleaning as cleaning
from shopframe.operators import catalogue_profiling as profiling
from shopframe.operators import catalogue_reports as summaries
from shopframe.operators import rating_model
from shopframe.session import remove_own_folder, work_path
from shopframe.sources import csv_files, export_types
from shopframe.sources import listing_exports as exports
from shopframe.sources.tables import PRODUCT_LISTINGS_SCHEMA, listing_files, product_listings

CLEANED_SCHEMA = ("product_id bigint, title string, rating double, ratings_count bigint, "
                  "initial_price bigint, category string, price bigint, quantity bigint, total_amount bigint")


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with missing ratings replaced by the exact median rating of the whole table."""
    return cleaning.fill_median(product_listings(spark, data_dir), "rating")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with missing ratings_count values replaced by 0."""
    return cleaning.fill_constant(product_listings(spark, data_dir), "ratings_count", 0)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows that have both a title and a list price."""
    return cleaning.drop_missing(product_listings(spark, data_dir))


def premium_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with rating >= 4.0 and list price above 1000."""
    return cleaning.premium_filter(product_listings(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no and the six catalogue columns the cleaned output keeps."""
    return cleaning.select_columns(product_listings(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first listing of each product in file order."""
    return cleaning.dedup_keep_first(product_listings(spark, data_dir))


def copy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no, initial_price and price, a copy of the list price."""
    listings = product_listings(spark, data_dir)
    return cleaning.copy_column(listings).select("line_no", "initial_price", "price")


def seeded_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no, product_id and the seeded quantity from 1 to 10 (seed 42)."""
    listings = product_listings(spark, data_dir)
    return cleaning.seeded_quantity(listings).select("line_no", "product_id", "quantity")


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no, price, seeded quantity and total amount of every listing."""
    listings = product_listings(spark, data_dir)
    derived = cleaning.derive_amounts(listings)
    return derived.select("line_no", "price", "quantity", "total_amount")


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no and rating, missing ratings filled with an approximate median."""
    return cleaning.approx_median_fill(product_listings(spark, data_dir)).select("line_no", "rating")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count (repeats included) and column count."""
    return profiling.table_shape(product_listings(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5 rows in file order (a per-partition top-n, not a full sort)."""
    return profiling.preview_rows(product_listings(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: position, type and count of present values."""
    return profiling.schema_profile(product_listings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column (NaN counts in floating-point columns)."""
    return profiling.null_counts(product_listings(spark, data_dir))


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the columns with at least one missing value."""
    return profiling.columns_with_nulls(product_listings(spark, data_dir))


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows minus distinct product ids, null ids counting as one value."""
    return profiling.duplicate_key_count(product_listings(spark, data_dir))


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: position, type, present and missing counts, and the row count."""
    return profiling.catalogue_profile(product_listings(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the catalogue after each cleaning stage."""
    return cleaning.cleaning_funnel(product_listings(spark, data_dir))


def clean_product_listings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the catalogue table and write the result as a parquet table, replacing earlier output."""
    target = output or work_path(spark, "cleaned_product_listings")
    cleaned = cleaning.clean_catalogue(product_listings(spark, data_dir), order_by="line_no")
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def premium_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of the cleaned catalogue: products, mean rating, price range, total amount."""
    cleaned = cleaning.clean_catalogue(product_listings(spark, data_dir), order_by="line_no")
    return summaries.premium_category_summary(cleaned)


def catalogue_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised category (edge spaces removed, lower case): counts, median rating, price range."""
    return summaries.catalogue_category_profile(product_listings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per rating value; null and NaN together form the null group."""
    return summaries.rating_distribution(product_listings(spark, data_dir))


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, products, mean rating and premium listings per power-of-ten price band."""
    return summaries.price_band_summary(product_listings(spark, data_dir))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand (title without edge spaces): listings, products, categories, mean rating."""
    return summaries.brand_summary(product_listings(spark, data_dir))


def seller_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's lowest prices against the lowest that other sellers ask for the same products."""
    return summaries.seller_price_comparison(product_listings(spark, data_dir))


def duplicate_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed at least twice, with the spread of their ratings and prices."""
    return summaries.duplicate_listing_report(product_listings(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its rating, missing ones filled by the model's prediction."""
    return rating_model.rating_prediction(product_listings(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the catalogue as CSV (replacing old output) and return it read back."""
    target = output or work_path(spark, "product_listings_csv")
    csv_files.write_csv(product_listings(spark, data_dir), target)
    return csv_files.read_csv(spark, target, PRODUCT_LISTINGS_SCHEMA)


def _unpacked_exports(spark: SparkSession, data_dir: str) -> str:
    folder = work_path(spark, "listing_exports", fresh=True)
    return exports.unpack_exports(listing_files(spark, data_dir), folder)


def _exported_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Parse the exports once into a work table; later stages read the table, not the CSV.

    Returns the table and the work folders made for it.
    """
    table = work_path(spark, "listing_records", fresh=True)
    unpacked = _unpacked_exports(spark, data_dir)
    exports.scan_exports(spark, unpacked).write.parquet(table)
    return spark.read.parquet(table), [unpacked, table]


def _from_exports(spark: SparkSession, data_dir: str, read: Callable[[str], DataFrame]) -> DataFrame:
    """The result of ``read`` over the unpacked exports, which are removed once it is checkpointed."""
    folder = _unpacked_exports(spark, data_dir)
    result = read(folder).checkpoint(eager=True)
    remove_own_folder(spark, folder)
    return result


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue exports as a typed table, one row per record."""
    return _from_exports(spark, data_dir, lambda folder: exports.scan_exports(spark, folder))


def listing_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records with the wrong field count or a present numeric field that is not a number."""
    return _from_exports(spark, data_dir, lambda folder: exports.parse_errors(exports.read_raw_records(spark, folder)))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: records, missing-value fields, CRLF line ends, byte-order mark and bytes."""
    files = listing_files(spark, data_dir)
    return _from_exports(spark, data_dir, lambda folder: exports.export_file_summary(
        files, exports.read_raw_records(spark, folder)))


def clean_product_catalogue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Exports in, cleaned catalogue CSV out, with the stage counts written beside it.

    File order is (file_name, record_no). The result is written as CSV with a
    header (replacing earlier output) and returned as read back.
    """
    target = output or work_path(spark, "cleaned_catalogue_csv")
    records, scratch = _exported_records(spark, data_dir)
    order = ["file_name", "record_no"]
    median = exact_median(records, "rating")
    cleaned = cleaning.clean_catalogue(records, order_by=order, median=median)
    csv_files.write_csv(cleaned, target)
    funnel = cleaning.cleaning_funnel(records.drop(*order), loaded_cols=len(exports.EXPORT_COLUMNS), median=median)
    funnel.write.mode("overwrite").parquet(f"{target}_funnel")
    for folder in scratch:
        remove_own_folder(spark, folder)
    return csv_files.read_csv(spark, target, CLEANED_SCHEMA)


def export_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file and column: the type that a reader without a schema would infer, and its missing fields."""
    folder = work_path(spark, "typed_exports", fresh=True)
    result = export_types.infer_export_types(spark, listing_files(spark, data_dir), folder).checkpoint(eager=True)
    remove_own_folder(spark, folder)
    return result


def catalogue_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring the catalogue up to date with the delivered exports and write it as a table, replacing earlier output."""
    target = output or work_path(spark, "refreshed_catalogue")
    records, scratch = _exported_records(spark, data_dir)
    cleaning.refresh_catalogue(product_listings(spark, data_dir), records).write.mode("overwrite").parquet(target)
    for folder in scratch:
        remove_own_folder(spark, folder)
    return spark.read.parquet(target)


def catalogue_handover_file(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned catalogue as one CSV file in catalogue order and return it read back, with ``record_no`` from 1."""
    target = output or f"{work_path(spark, 'catalogue_handover')}.csv"
    cleaned = cleaning.clean_catalogue(product_listings(spark, data_dir), order_by="line_no", keep_order=True)
    csv_files.write_csv_file(cleaned, target, order_by="line_no")
    # Records with line breaks keep Spark from splitting the file, so its rows are numbered in order.
    record_no = (F.monotonically_increasing_id() + 1).alias("record_no")
    return csv_files.read_csv(spark, target, CLEANED_SCHEMA).select(record_no, "*")
