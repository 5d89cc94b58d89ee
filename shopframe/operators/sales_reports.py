"""Sales reports over the order-line table.

Every report reads order lines exactly as stored: repeated rows count each
time, text keys are compared exactly (case, spaces and Unicode form matter)
and a null key forms its own group. Money is summed exactly as decimal and
rounded half away from zero to 2 places at the end (see
``shopframe.functions.measures``).

Grouped reports aggregate with Spark's two-phase hash aggregation, so a hot
key (one customer with a tenth of all lines) is combined map-side before the
shuffle. Top-k reports end in ``orderBy(...).limit(k)``, which Spark runs as
a per-partition top-k rather than a full sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.dates import month_of, parse_order_date
from shopframe.functions.measures import exact_mean, money, percent_of, rounded, share
from shopframe.functions.portions import in_portions
from shopframe.functions.text import non_empty

SAMPLE_COLUMNS = ["row_id", "order_id", "order_date", "customer_name", "category", "sales", "profit"]


def _filtered(lines: DataFrame, where: Column, columns: list[Column]) -> DataFrame:
    return lines.where(where).agg(*columns)


def _of(where: Column, column: str) -> Column:
    """``column`` where the condition holds, so several filtered reports can share one pass."""
    return F.when(where, F.col(column))


def record_count_columns() -> tuple[Column, list[Column]]:
    return F.lit(True), [F.count(F.lit(1)).alias("total_records")]


def record_count(lines: DataFrame) -> DataFrame:
    """Number of order lines, repeats and rows with nulls included."""
    return _filtered(lines, *record_count_columns())


def sample_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` lines with their key fields; money as double, unrounded."""
    return lines.select(
        "row_id", "order_id", "order_date", "customer_name", "category",
        F.col("sales").cast("double").alias("sales"),
        F.col("profit").cast("double").alias("profit"),
    ).limit(n)


def dimension_cardinality(lines: DataFrame) -> DataFrame:
    """Exact distinct non-null counts of the five dimensions."""
    return lines.agg(
        F.count_distinct("category").alias("unique_categories"),
        F.count_distinct("sub_category").alias("unique_sub_categories"),
        F.count_distinct("region").alias("unique_regions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def region_summary_columns(region: str = "West") -> tuple[Column, list[Column]]:
    where = F.col("region") == region
    return where, [F.count_if(where).alias("west_region_count"), money(_of(where, "sales")).alias("west_region_sales")]


def region_summary(lines: DataFrame, region: str = "West") -> DataFrame:
    """Line count and total sales of one region, matched exactly."""
    return _filtered(lines, *region_summary_columns(region))


def category_summary_columns(category: str = "Technology") -> tuple[Column, list[Column]]:
    where = F.col("category") == category
    return where, [F.count_if(where).alias("tech_count"), money(_of(where, "sales")).alias("tech_sales"),
                   exact_mean(_of(where, "profit")).alias("tech_avg_profit")]


def category_summary(lines: DataFrame, category: str = "Technology") -> DataFrame:
    """Line count, total sales and mean line profit of one category."""
    return _filtered(lines, *category_summary_columns(category))


def period_summary_columns(start: str = "2017-01-01", end: str = "2017-12-31") -> tuple[Column, list[Column]]:
    where = parse_order_date("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return where, [F.count_if(where).alias("sales_count_2017"), money(_of(where, "sales")).alias("total_sales_2017")]


def period_summary(lines: DataFrame, start: str = "2017-01-01", end: str = "2017-12-31") -> DataFrame:
    """Line count and total sales for order dates within ``[start, end]``."""
    return _filtered(lines, *period_summary_columns(start, end))


def high_value_summary_columns(threshold: float = 1000) -> tuple[Column, list[Column]]:
    where = F.col("sales") > F.lit(Decimal(str(threshold)))
    return where, [F.count_if(where).alias("high_value_count"), money(_of(where, "sales")).alias("high_value_sales_total")]


def high_value_summary(lines: DataFrame, threshold: float = 1000) -> DataFrame:
    """Count and total of lines with sales strictly above ``threshold``."""
    return _filtered(lines, *high_value_summary_columns(threshold))


def high_value_lines(lines: DataFrame, region: str = "West", category: str = "Technology",
                     threshold: float = 500) -> DataFrame:
    """Every matching line, largest sales first, ties by row_id (nulls first)."""
    matched = lines.where(
        (F.col("region") == region) & (F.col("category") == category)
        & (F.col("sales") > F.lit(Decimal(str(threshold))))
    )
    return matched.orderBy(F.desc("sales"), F.asc_nulls_first("row_id")).select(
        "row_id", "order_id", "customer_name",
        F.col("sales").cast("double").alias("sales"),
        F.col("profit").cast("double").alias("profit"),
    )


def category_performance(lines: DataFrame) -> DataFrame:
    """Per category: lines, units, sales, profit and mean discount in percent."""
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_line_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        exact_mean("discount", scale_by=100).alias("avg_discount_percentage"),
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("category"))


def _margin_report(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_line_count"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        percent_of(F.sum("profit"), F.sum("sales")).alias("profit_margin_percentage"),
    )


def region_margin(lines: DataFrame) -> DataFrame:
    """Per region: lines, sales, profit and profit margin in percent."""
    return _margin_report(lines, ["region"]).orderBy(
        F.desc_nulls_last("total_sales"), F.asc_nulls_first("region"))


def subcategory_performance(lines: DataFrame) -> DataFrame:
    """Per (category, sub_category): sales, profit and units."""
    return lines.groupBy("category", "sub_category").agg(
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
    ).orderBy(F.asc_nulls_first("category"), F.desc_nulls_last("total_sales"),
              F.asc_nulls_first("sub_category"))


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (product_id, product_name, category) groups with the highest sales."""
    keys = ["product_id", "product_name", "category"]
    return lines.groupBy(*keys).agg(
        money("sales").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    ).orderBy(F.desc_nulls_last("total_sales"), *[F.asc_nulls_first(c) for c in keys]).limit(k)


def _subcategory_profit(lines: DataFrame) -> DataFrame:
    return lines.groupBy("sub_category", "category").agg(money("profit").alias("total_profit"))


def most_profitable(profits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (sub_category, category) rows with the highest ``total_profit``."""
    return profits.select("sub_category", "category", "total_profit").orderBy(
        F.desc_nulls_last("total_profit"), F.asc_nulls_first("sub_category"), F.asc_nulls_first("category")).limit(k)


def least_profitable(profits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (sub_category, category) rows with the lowest ``total_profit``."""
    return profits.select("sub_category", "category", "total_profit").orderBy(
        F.asc_nulls_first("total_profit"), F.asc_nulls_first("sub_category"), F.asc_nulls_first("category")).limit(k)


def top_subcategories(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sub-categories with the highest total profit."""
    return most_profitable(_subcategory_profit(lines), k)


def bottom_subcategories(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sub-categories with the lowest total profit, losing money or not."""
    return least_profitable(_subcategory_profit(lines), k)


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Per order month: sales, profit and distinct orders; the null month is one group."""
    return lines.groupBy(month_of(parse_order_date("order_date")).alias("order_month")).agg(
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("unique_orders"),
    ).orderBy(F.asc_nulls_first("order_month"))


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (customer_id, customer_name, segment) groups with the highest spend."""
    keys = ["customer_id", "customer_name", "segment"]
    return lines.groupBy(*keys).agg(
        money("sales").alias("total_spend"),
        money("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("total_orders"),
    ).orderBy(F.desc_nulls_last("total_spend"), *[F.asc_nulls_first(c) for c in keys]).limit(k)


def loss_making_subcategories(lines: DataFrame) -> DataFrame:
    """(category, sub_category) pairs whose exact profit sum is negative."""
    grouped = lines.groupBy("category", "sub_category").agg(
        F.sum("profit").alias("_profit"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        percent_of(F.sum("profit"), F.sum("sales")).alias("profit_margin_percentage"),
        F.count_if(F.col("profit") < 0).alias("loss_line_count"),
    )
    return grouped.where(F.col("_profit") < 0).drop("_profit").orderBy(
        F.asc("total_profit"), F.asc_nulls_first("category"), F.asc_nulls_first("sub_category"))


def segment_performance(lines: DataFrame) -> DataFrame:
    """Per segment: lines, distinct customers and orders, sales, profit and margin."""
    return lines.groupBy("segment").agg(
        F.count(F.lit(1)).alias("order_line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("order_id").alias("order_count"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        percent_of(F.sum("profit"), F.sum("sales")).alias("profit_margin_percentage"),
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("segment"))


def category_monthly_trend(lines: DataFrame) -> DataFrame:
    """Per (order month, category): lines, sales and profit."""
    return lines.groupBy(
        month_of(parse_order_date("order_date")).alias("order_month"), "category"
    ).agg(
        F.count(F.lit(1)).alias("order_line_count"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
    ).orderBy(F.asc_nulls_first("order_month"), F.asc_nulls_first("category"))


def region_category_matrix(lines: DataFrame) -> DataFrame:
    """Sales, profit and margin for every (region, category) pair that occurs."""
    return _margin_report(lines, ["region", "category"]).orderBy(
        F.asc_nulls_first("region"), F.asc_nulls_first("category"))


def yearly_summary(lines: DataFrame) -> DataFrame:
    """Per order year: lines, sales, profit and distinct orders."""
    return lines.groupBy(F.year(parse_order_date("order_date")).alias("order_year")).agg(
        F.count(F.lit(1)).alias("order_line_count"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("unique_orders"),
    ).orderBy(F.asc_nulls_first("order_year"))


def _monthly_sales(lines: DataFrame) -> DataFrame:
    """Exact sales sum per valid order month, keyed by the month's first day."""
    day = parse_order_date("order_date")
    return lines.where(day.isNotNull()).groupBy(F.trunc(day, "month").alias("month_start")).agg(
        F.sum("sales").alias("sales_sum"))


def month_over_month_growth(lines: DataFrame) -> DataFrame:
    """Monthly sales with the previous calendar month's sales and the growth in percent.

    The previous row in month order counts only when it is the calendar month
    just before; after a gap the previous value is null. The window runs over
    the monthly table, one row per month, after a single scan of the lines.
    """
    months = _monthly_sales(lines)
    in_order = Window.orderBy("month_start")
    prior_start = F.lag("month_start").over(in_order)
    prior_sum = F.lag("sales_sum").over(in_order)
    previous = F.when(prior_start == F.add_months(F.col("month_start"), -1), prior_sum)
    with_previous = months.withColumn("prev_sum", previous)
    return with_previous.select(
        month_of(F.col("month_start")).alias("order_month"),
        rounded(F.col("sales_sum")).alias("total_sales"),
        rounded(F.col("prev_sum")).alias("previous_sales"),
        percent_of(F.col("sales_sum") - F.col("prev_sum"), F.col("prev_sum")).alias("growth_percentage"),
    ).orderBy("order_month")


def cumulative_monthly_sales(lines: DataFrame) -> DataFrame:
    """Running exact sales total, month by month.

    The running sum is a window over the monthly table, whose size is the
    number of months in the data, not the number of lines.
    """
    months = _monthly_sales(lines)
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        month_of(F.col("month_start")).alias("order_month"),
        rounded(F.col("sales_sum")).alias("total_sales"),
        rounded(F.sum("sales_sum").over(running)).alias("cumulative_sales"),
    ).orderBy("order_month")


def top_products_per_category(lines: DataFrame, k: int = 3) -> DataFrame:
    """Within each category, the ``k`` products with the highest total sales.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per category in
    each partition before the shuffle, so a category with millions of
    products never meets in one task whole.
    """
    grouped = lines.where(F.col("category").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "category", "product_id").agg(money("sales").alias("total_sales"))
    order = Window.partitionBy("category").orderBy(F.desc_nulls_last("total_sales"), F.asc("product_id"))
    ranked = grouped.withColumn("sales_rank", F.row_number().over(order)).where(F.col("sales_rank") <= k)
    return ranked.select("category", "sales_rank", "product_id", "total_sales").orderBy("category", "sales_rank")


def top_customers_per_region(lines: DataFrame, k: int = 5) -> DataFrame:
    """Within each region, the ``k`` customers with the highest total spend."""
    grouped = lines.where(F.col("region").isNotNull() & non_empty("customer_id")).groupBy(
        "region", "customer_id").agg(
        money("sales").alias("total_spend"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    order = Window.partitionBy("region").orderBy(F.desc_nulls_last("total_spend"), F.asc("customer_id"))
    ranked = grouped.withColumn("spend_rank", F.row_number().over(order)).where(F.col("spend_rank") <= k)
    return ranked.select("region", "spend_rank", "customer_id", "total_spend", "total_orders").orderBy(
        "region", "spend_rank")


def customer_summary(lines: DataFrame) -> DataFrame:
    """One row per customer account: orders, lines, spend, profit, first and last order date."""
    day = parse_order_date("order_date")
    return lines.where(non_empty("customer_id")).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        money("sales").alias("total_spend"),
        money("profit").alias("total_profit"),
        F.min(day).alias("first_order_date"),
        F.max(day).alias("last_order_date"),
    )


def product_summary(lines: DataFrame) -> DataFrame:
    """One row per product: lines, units, sales, profit, distinct orders and customers.

    Lines are first combined per product and order, and customers per product
    and customer, so that the distinct values of a product never meet in one task.
    """
    named, rows = lines.where(non_empty("product_id")), lines.count()
    per_order = in_portions(named.select("product_id", "order_id", "quantity", "sales", "profit"), "product_id", "order_id",
                            rows=rows).groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in ("quantity", "sales", "profit")])
    customers = in_portions(named.select("product_id", "customer_id"), "product_id", "customer_id", rows=rows).distinct()
    return per_order.groupBy("product_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        F.count("order_id").alias("order_count"),
    ).join(customers.groupBy("product_id").agg(F.count("customer_id").alias("customer_count")), "product_id")


def discount_band_profitability(lines: DataFrame) -> DataFrame:
    """Per discount level: lines, sales, profit, margin and loss-making lines."""
    return lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("order_line_count"),
        money("sales").alias("total_sales"),
        money("profit").alias("total_profit"),
        percent_of(F.sum("profit"), F.sum("sales")).alias("profit_margin_percentage"),
        F.count_if(F.col("profit") < 0).alias("loss_line_count"),
    ).orderBy(F.asc_nulls_first("discount"))


def returns_by_category(lines: DataFrame) -> DataFrame:
    """Per category: return lines (negative sales or negative quantity), units and money returned.

    returned_units is the sum of -quantity over lines with negative
    quantity; returned_sales the exact sum of -sales over lines with
    negative sales, rounded to 2 places; return_share the return lines over
    all lines of the category, rounded to 4 places.
    """
    is_return = F.coalesce(F.col("sales") < 0, F.lit(False)) | F.coalesce(F.col("quantity") < 0, F.lit(False))
    grouped = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_line_count"),
        F.count_if(is_return).alias("return_lines"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).cast("bigint").alias(
            "returned_units"),
        money(F.when(F.col("sales") < 0, -F.col("sales"))).alias("returned_sales"),
    )
    return grouped.withColumn("return_share", share(F.col("return_lines"), F.col("order_line_count"))).orderBy(
        F.desc("return_lines"), F.asc_nulls_first("category"))
