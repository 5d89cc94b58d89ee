"""Streaming cleaning of catalogue exports as new files land.

The batch cleaning needs the median rating of all records, and the median
moves as files arrive; a record whose rating is missing passes the rating
filter exactly when the median is at least the bound. So each batch stores
only what the final answer can depend on:

* a histogram of present ratings (one row per distinct value), from which
  the exact median of everything seen is read; and
* per product, the first record in file order that passes with its own
  rating, and the first record with a missing rating that passes every
  other rule.

The cleaned catalogue is then: per product, the earlier of the two
candidates if the current median passes the bound, else the first one; the
missing rating becomes the median. Nothing is re-read when the median moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions.hashing import seeded_int
from shopframe.functions.stats import histogram_median
from shopframe.operators.catalogue_cleaning import CLEANED_COLUMNS
from shopframe.session import remove_own_folder, work_path
from shopframe.sources import listing_exports as exports
from shopframe.streaming.runner import read_partials, run_available, write_batch_partition

_CANDIDATE_SCHEMA = ("file_name string, record_no bigint, product_id bigint, title string, rating double, "
                     "ratings_count bigint, initial_price bigint, category string, kind string")


#: Bytes of export files per batch. Exports are small, so a fixed number of files would make very many batches.
BATCH_BYTES = 1 << 30


def export_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Export files landing below ``landing_dir`` (folders ``file_name=<name>``), each one row with its ``content``.

    A batch takes ``BATCH_BYTES`` of files, or ``files_per_batch`` files if given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema("content string, file_name string").option("wholetext", True)
            .option(*limit).text(landing_dir))


def streaming_catalogue_clean(spark: SparkSession, landing_dir: str, state_dir: str, min_rating: float = 4.0,
                              min_price: float = 1000, seed: int = 42, files_per_batch: int | None = None) -> DataFrame:
    """Process newly landed exports and return the cleaned catalogue of everything seen so far."""
    hist_path, cand_path = f"{state_dir}/rating_histogram", f"{state_dir}/candidates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Unpacked and parsed like any other exports, so mixed line ends and byte-order marks read the same.
        unpacked = exports.unpack_exports(batch, work_path(spark, "landed_exports", fresh=True))
        records = exports.scan_exports(spark, unpacked).persist()
        write_batch_partition(records.where(F.col("rating").isNotNull()).groupBy("rating").agg(
            F.count(F.lit(1)).alias("n")), hist_path, batch_id)
        eligible = records.where(F.col("title").isNotNull() & F.col("initial_price").isNotNull()
                                 & (F.col("initial_price") > F.lit(min_price)))
        kind = F.when(F.col("rating").isNull(), F.lit("missing")).when(
            F.col("rating") >= F.lit(min_rating), F.lit("rated"))
        firsts = eligible.withColumn("kind", kind).where(F.col("kind").isNotNull())
        order = Window.partitionBy("product_id", "kind").orderBy("file_name", "record_no")
        firsts = firsts.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1)
        write_batch_partition(firsts.select("file_name", "record_no", "product_id", "title", "rating",
                                            "ratings_count", "initial_price", "category", "kind"),
                              cand_path, batch_id)
        records.unpersist()
        remove_own_folder(spark, unpacked)

    run_available(export_stream(spark, landing_dir, files_per_batch), f"{state_dir}/checkpoint", handle)

    histogram = read_partials(spark, hist_path, "rating double, n bigint")
    merged = histogram.groupBy("rating").agg(F.sum("n").alias("n"))
    median = histogram_median(merged, [], "rating", "n").agg(F.max("median")).scalar()
    candidates = read_partials(spark, cand_path, _CANDIDATE_SCHEMA)
    usable = candidates.where((F.col("kind") == "rated") | (median >= F.lit(min_rating)))
    first = Window.partitionBy("product_id").orderBy("file_name", "record_no")
    chosen = usable.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    cleaned = chosen.select(
        "product_id", "title", F.coalesce(F.col("rating"), median).alias("rating"),
        F.coalesce(F.col("ratings_count"), F.lit(0).cast("bigint")).alias("ratings_count"),
        "initial_price", "category",
    ).withColumn("price", F.col("initial_price")).withColumn(
        "quantity", seeded_int(F.col("product_id"), seed=seed)).withColumn(
        "total_amount", F.col("price") * F.col("quantity"))
    return cleaned.select(*CLEANED_COLUMNS)
