"""Summaries of the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.measures import exact_mean, percent_of, share
from shopframe.functions.stats import grouped_exact_median, present
from shopframe.functions.text import strip_edges


def _exact_rating(c: str = "rating"):
    """Present rating as an exact decimal, so its mean does not depend on summation order."""
    return present(c).cast("decimal(12,6)")


def premium_category_summary(cleaned: DataFrame) -> DataFrame:
    """Per category of the cleaned catalogue: products, mean rating, price range, total amount."""
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        exact_mean(_exact_rating()).alias("avg_rating"),
        F.min("initial_price").alias("min_price"),
        F.max("initial_price").alias("max_price"),
        F.sum("total_amount").cast("bigint").alias("total_amount"),
    ).orderBy(F.asc_nulls_first("category"))


def catalogue_category_profile(listings: DataFrame) -> DataFrame:
    """Per normalised category (edge spaces removed, lower case): counts, median rating, price range."""
    normal = listings.withColumn("category", F.lower(strip_edges("category")))
    stats = normal.groupBy("category").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_if(present("rating").isNull()).alias("missing_rating_count"),
        F.min("initial_price").alias("min_price"),
        F.max("initial_price").alias("max_price"),
    )
    medians = grouped_exact_median(normal, ["category"], "rating").withColumnRenamed("median", "median_rating")
    joined = stats.join(medians, stats["category"].eqNullSafe(medians["category"]), "left").drop(
        medians["category"])
    return joined.select("category", "listing_count", "product_count", "missing_rating_count",
                         "median_rating", "min_price", "max_price").orderBy(F.asc_nulls_first("category"))


def rating_distribution(listings: DataFrame) -> DataFrame:
    """Listings per rating value; null and NaN together form the null group."""
    total = listings.select(F.count(F.lit(1))).scalar()
    grouped = listings.groupBy(present("rating").alias("rating")).agg(F.count(F.lit(1)).alias("listing_count"))
    return grouped.withColumn("share", share(F.col("listing_count"), total)).orderBy(F.asc_nulls_first("rating"))


def price_band(c: str = "initial_price"):
    """The largest power of ten not above the price (0 below 1, null for null), in exact integers."""
    p = F.col(c).cast("bigint")
    digits = F.length(p.cast("string"))
    return F.when(p.isNull(), F.lit(None).cast("bigint")).when(p < 1, F.lit(0).cast("bigint")).otherwise(
        F.pow(F.lit(10), digits - 1).cast("decimal(20,0)").cast("bigint"))


def price_band_summary(listings: DataFrame, min_rating: float = 4.0, min_price: float = 1000) -> DataFrame:
    """Listings, products, mean rating and premium listings per power-of-ten price band."""
    premium = (present("rating") >= F.lit(min_rating)) & (F.col("initial_price") > F.lit(min_price))
    return listings.groupBy(price_band().alias("band_low")).agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_distinct("product_id").alias("product_count"),
        exact_mean(_exact_rating()).alias("avg_rating"),
        F.count_if(premium).alias("premium_count"),
    ).orderBy(F.asc_nulls_first("band_low"))


def brand_summary(listings: DataFrame) -> DataFrame:
    """Per brand (title without edge spaces): listings, products, categories, mean rating."""
    branded = listings.where(F.col("title").isNotNull()).withColumn(
        "brand", strip_edges("title"))
    return branded.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("category").alias("category_count"),
        exact_mean(_exact_rating()).alias("avg_rating"),
    )


def duplicate_listing_report(listings: DataFrame) -> DataFrame:
    """Products listed at least twice, with the spread of their ratings and prices."""
    rating = present("rating")
    grouped = listings.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count_distinct("initial_price").alias("distinct_prices"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        F.min("initial_price").alias("min_price"),
        F.max("initial_price").alias("max_price"),
    )
    return grouped.where(F.col("listing_count") >= 2)


def seller_price_comparison(listings: DataFrame) -> DataFrame:
    """Each seller's lowest prices against the lowest that other sellers ask for the same products.

    Only the cheapest seller of a product has the second lowest offer as rival,
    all others have the lowest, so two small aggregates per product replace a
    comparison of all its sellers. Listings without product, seller or price are
    left out. The gap is null for sellers that share no product.
    """
    offers = listings.where("product_id is not null and seller is not null and final_price is not null").groupBy(
        "product_id", "seller").agg(F.min("final_price").alias("offer"))
    lowest = offers.groupBy("product_id").agg(F.min(F.struct("offer", "seller")).alias("lowest"))
    placed = offers.join(lowest, "product_id").withColumn("leads", F.col("seller") == F.col("lowest.seller"))
    second = placed.where(~F.col("leads")).groupBy("product_id").agg(F.min("offer").alias("second"))
    # A product without a second offer has one seller, who leads and gets no rival.
    rival = F.when(F.col("leads"), F.col("second")).otherwise(F.col("lowest.offer"))
    compared = placed.join(second, "product_id", "left").withColumn("rival", rival.cast("decimal(20,0)"))
    gap = F.when(F.col("rival").isNotNull(), F.col("offer") - F.col("rival"))
    return compared.groupBy("seller").agg(
        F.count(F.lit(1)).alias("product_count"), F.count("rival").alias("shared_count"),
        F.count_if(F.col("offer") <= F.col("rival")).alias("cheapest_count"),
        percent_of(F.sum(gap), F.sum("rival")).alias("price_gap_percentage"))
