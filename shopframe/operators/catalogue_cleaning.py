"""Cleaning steps for the product catalogue.

The steps are small DataFrame-to-DataFrame functions meant to be chained with
``DataFrame.transform``. File order is an explicit column (``line_no`` for the
catalogue table, ``(file_name, record_no)`` for CSV exports), because Spark
rows have no inherent position once the data is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.hashing import seeded_int
from shopframe.functions.stats import exact_median, present

# The six catalogue columns the cleaned output keeps, in their fixed order.
CATALOGUE_COLUMNS = ["product_id", "title", "rating", "ratings_count", "initial_price", "category"]
# The nine columns of the cleaned catalogue, in their fixed order.
CLEANED_COLUMNS = CATALOGUE_COLUMNS + ["price", "quantity", "total_amount"]


def _order_columns(order_by) -> list[Column]:
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return [F.asc_nulls_first(c) for c in cols]


def fill_median(df: DataFrame, column: str = "rating", median_of: DataFrame | None = None,
                median: Column | None = None) -> DataFrame:
    """Replace null and NaN in ``column`` by the exact median of its present values.

    The median is taken over ``median_of`` (default: ``df`` itself) before any
    row is dropped, and enters the plan as a scalar subquery; pass ``median``
    (from :func:`shopframe.functions.stats.exact_median`) to reuse one
    already computed.
    """
    m = median if median is not None else exact_median(median_of if median_of is not None else df, column)
    return df.withColumn(column, F.coalesce(present(column), m))


def fill_with(df: DataFrame, column: str, value: Column) -> DataFrame:
    """Replace null and NaN in ``column`` by ``value``; present values never change."""
    return df.withColumn(column, F.coalesce(present(column), value))


def fill_constant(df: DataFrame, column: str = "ratings_count", value=0) -> DataFrame:
    """Replace nulls in ``column`` by a constant, keeping the column's type."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def drop_missing(df: DataFrame, columns=("title", "initial_price")) -> DataFrame:
    """Drop rows in which any of ``columns`` is null; empty text is kept."""
    return df.dropna(how="any", subset=list(columns))


def premium_filter(df: DataFrame, min_rating: float = 4.0, min_price: float = 1000) -> DataFrame:
    """Keep rating >= ``min_rating`` (inclusive) and initial_price > ``min_price`` (strict).

    NaN and null ratings and null prices fail.
    """
    return df.where((present("rating") >= F.lit(min_rating)) & (F.col("initial_price") > F.lit(min_price)))


def select_columns(df: DataFrame, columns=tuple(CATALOGUE_COLUMNS), keep=("line_no",)) -> DataFrame:
    """Keep the order columns ``keep`` and then ``columns`` in the given order."""
    return df.select(*keep, *columns)


def dedup_keep_first(df: DataFrame, keys=("product_id",), order_by="line_no") -> DataFrame:
    """Keep the whole first row of each key in file order; null keys form one group.

    Spark plans ``row_number() == 1`` with a per-partition group limit before
    the shuffle, so every partition sends at most one row per key and a hot
    key costs no more than a cold one.
    """
    window = Window.partitionBy(*keys).orderBy(*_order_columns(order_by))
    return df.withColumn("_first", F.row_number().over(window)).where(F.col("_first") == 1).drop("_first")


def copy_column(df: DataFrame, source: str = "initial_price", target: str = "price") -> DataFrame:
    """Add ``target`` as a copy of ``source``; both stay."""
    return df.withColumn(target, F.col(source))


def seeded_quantity(df: DataFrame, key: str = "product_id", seed: int = 42, target: str = "quantity") -> DataFrame:
    """Add a repeatable quantity from 1 to 10 derived from ``seed`` and the key."""
    return df.withColumn(target, seeded_int(F.col(key), seed=seed))


def line_total(df: DataFrame, price: str = "price", quantity: str = "quantity",
               target: str = "total_amount") -> DataFrame:
    """Add ``price * quantity``, unrounded."""
    return df.withColumn(target, F.col(price) * F.col(quantity))


def approx_median_fill(df: DataFrame, column: str = "rating", relative_error: float = 0.001) -> DataFrame:
    """Fill null and NaN with an approximate median (Greenwald-Khanna sketch).

    ``percentile_approx`` merges bounded-size sketches, so the memory is fixed
    whatever the table size. The value is an element of the data whose rank is
    within ``relative_error * n`` of the middle.
    """
    accuracy = int(round(1 / relative_error))
    m = df.select(F.percentile_approx(present(column), 0.5, accuracy).alias("m")).scalar()
    return df.withColumn(column, F.coalesce(present(column), m))


def impute_and_filter(df: DataFrame, min_rating: float = 4.0, min_price: float = 1000,
                      median: Column | None = None) -> DataFrame:
    """The first cleaning stages: median fill, zero fill, drop rows missing title or price, filter."""
    return (df.transform(fill_median, "rating", None, median)
              .transform(fill_constant, "ratings_count", 0)
              .transform(drop_missing, ("title", "initial_price"))
              .transform(premium_filter, min_rating, min_price))


def derive_amounts(df: DataFrame, seed: int = 42) -> DataFrame:
    """Add price, seeded quantity and total amount."""
    return (df.transform(copy_column, "initial_price", "price")
              .transform(seeded_quantity, "product_id", seed)
              .transform(line_total))


def clean_catalogue(listings: DataFrame, order_by="line_no", seed: int = 42,
                    min_rating: float = 4.0, min_price: float = 1000, median: Column | None = None,
                    keep_order: bool = False) -> DataFrame:
    """The whole cleaning: one cleaned row per well-rated premium product.

    Stages, in order: the exact median of all present ratings fills missing
    ratings (taken before any row is dropped, so an imputed rating takes part
    in the filter); missing ratings_count becomes 0; rows missing title or
    initial_price are dropped; rating >= 4.0 and initial_price > 1000 are kept;
    the first row per product_id in file order survives; price, a seeded
    quantity and the total amount are added. ``keep_order`` puts the columns
    ``order_by`` in front of the cleaned ones.
    """
    keep = [order_by] if isinstance(order_by, str) else list(order_by)
    cleaned = (listings.transform(impute_and_filter, min_rating, min_price, median)
                       .transform(select_columns, CATALOGUE_COLUMNS, keep)
                       .transform(dedup_keep_first, ("product_id",), order_by)
                       .transform(derive_amounts, seed))
    return cleaned.select(*(keep if keep_order else []), *CLEANED_COLUMNS)


def cleaning_funnel(listings: DataFrame, min_rating: float = 4.0, min_price: float = 1000,
                    loaded_cols: int | None = None, median: Column | None = None) -> DataFrame:
    """Rows and columns after each cleaning stage, from one aggregate over the table.

    Each stage is a condition on the row (plus, for the last stage, a distinct
    count of product ids in which null is one value), so all four counts come
    from a single pass; only the median is a separate, small job.
    """
    m = median if median is not None else exact_median(listings, "rating")
    rating = F.coalesce(present("rating"), m)
    kept = F.col("title").isNotNull() & F.col("initial_price").isNotNull()
    passed = kept & (rating >= F.lit(min_rating)) & (F.col("initial_price") > F.lit(min_price))
    n_cols = loaded_cols if loaded_cols is not None else len(listings.columns)
    counts = listings.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(kept).alias("nulls_handled"),
        F.count_if(passed).alias("filtered"),
        F.count_distinct(F.when(passed, F.struct("product_id"))).alias("deduplicated"),
    )
    stages = [("loaded", n_cols), ("nulls_handled", n_cols),
              ("filtered", len(CATALOGUE_COLUMNS)), ("deduplicated", len(CATALOGUE_COLUMNS))]
    rows = F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("n_rows"),
                 F.lit(cols).cast("int").alias("n_cols"))
        for name, cols in stages
    ])
    return counts.select(F.inline(rows))


def refresh_catalogue(current: DataFrame, delivered: DataFrame, delivered_order=("file_name", "record_no"),
                      current_order: str | None = "line_no") -> DataFrame:
    """``current`` brought up to date with ``delivered`` listings: one row per product id found in either.

    The first row of a product counts on each side (``current_order`` None:
    every product has one row already), and a delivered row replaces the
    current one whole, missing values included. Rows without a product id are
    left out; a NaN rating becomes null. ``change`` says whether a product was
    'added', 'updated' or 'kept'.
    """
    values = ["title", "rating", "ratings_count", "initial_price", "final_price", "category", "seller"]

    def listed(df: DataFrame, order, name: str) -> DataFrame:
        rows = df.where(F.col("product_id").isNotNull())
        rows = dedup_keep_first(rows, order_by=order) if order else rows
        return rows.select("product_id", F.struct(*[(present(c) if c == "rating" else F.col(c)).alias(c) for c in values]).alias(name))

    both = listed(current, current_order, "old").join(listed(delivered, delivered_order, "new"), "product_id", "full")
    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").otherwise("updated")
    return both.select("product_id", F.when(F.col("new").isNotNull(), F.col("new")).otherwise(F.col("old")).alias("row"),
                       change.alias("change")).select("product_id", "row.*", "change")
