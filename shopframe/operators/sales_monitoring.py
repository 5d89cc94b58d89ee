"""Watching the sales: unusual days, products classed by what they bring in, and what changes yearly sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.dates import parse_order_date
from shopframe.functions.measures import rounded
from shopframe.functions.ranking import row_number_within, running_total_within
from shopframe.functions.text import non_empty

_MONEY = "decimal(28,4)"


def daily_sales(lines: DataFrame) -> DataFrame:
    """Exact sales per category and day, 0 on days without any, from the first to the last order date of all lines.

    Lines without a readable order date are left out; a null category is one group.
    """
    dated = lines.select("category", parse_order_date("order_date").alias("order_date"), "sales").where(
        F.col("order_date").isNotNull())
    sold = dated.groupBy("category", "order_date").agg(F.sum("sales").cast(_MONEY).alias("sales")).checkpoint(eager=True)
    first, last = sold.agg(F.min("order_date"), F.max("order_date")).first()
    # Each category brings a zero for every day, so that no day is missing from the sums.
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    zeros = sold.select("category").distinct().select(
        "category", F.explode(days).alias("order_date"), F.lit(0).cast(_MONEY).alias("sales"))
    return sold.unionByName(zeros).groupBy("category", "order_date").agg(F.sum("sales").cast(_MONEY).alias("sales"))


def daily_sales_anomalies(lines: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Each category's daily sales against the ``days`` days before, flagged where far outside.

    ``deviation`` counts sample standard deviations from the mean of those
    days; it is null where all of them sold the same, and any other amount is
    then an anomaly. The first ``days`` days of the table have no row.
    """
    in_order = Window.partitionBy("category").orderBy("order_date")
    before = in_order.rowsBetween(-days, -1)
    known = daily_sales(lines).select(
        "*", F.row_number().over(in_order).alias("day_no"), F.sum("sales").over(before).cast(_MONEY).alias("total"),
        F.min("sales").over(before).alias("least"), F.max("sales").over(before).alias("most"),
        F.stddev_samp(F.col("sales").cast("double")).over(before).alias("spread")).where(F.col("day_no") > days)
    # Compared as sums, so that neither side is rounded.
    difference = F.col("sales") * days - F.col("total")
    deviation = F.when(F.col("least") != F.col("most"), difference.cast("double") / days / F.col("spread"))
    return known.select(
        "category", "order_date", rounded(F.col("sales")).alias("daily_sales"),
        rounded(F.col("total") / F.lit(Decimal(days))).alias("expected_sales"), deviation.alias("deviation"),
        F.coalesce(F.abs(deviation) > threshold, difference != 0).alias("is_anomaly"))


def product_abc_classes(lines: DataFrame, a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Every product with its place by total sales and its class by what the better-ranked products bring in.

    'A' while those hold less than ``a_share`` of all positive totals, 'B'
    below ``b_share``, else 'C'; products without a positive total are 'C'.
    Places and running totals are exact and made without one sorting task.
    """
    totals = lines.where(non_empty("product_id")).groupBy("product_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(_MONEY).alias("total"))
    order = [F.desc("total"), F.asc("product_id")]
    ranked = row_number_within(totals, order, name="sales_rank").withColumn(
        "gain", F.greatest("total", F.lit(0)).cast(_MONEY))
    running = running_total_within(ranked, order, "gain", name="reached").withColumn("reached", F.col("reached").cast(_MONEY))
    everything = ranked.agg(F.sum("gain").cast(_MONEY)).first()[0] or Decimal(0)
    whole, better = F.lit(everything).cast(_MONEY), F.col("reached") - F.col("gain")
    abc_class = (F.when(F.col("gain") == 0, "C").when(better < F.lit(everything * Decimal(a_share)), "A")
                 .when(better < F.lit(everything * Decimal(b_share)), "B").otherwise("C"))
    return running.select("product_id", rounded(F.col("total")).alias("total_sales"), F.col("sales_rank").cast("bigint"),
                          rounded(F.try_divide("reached", whole), 4).alias("cumulative_share"), abc_class.alias("abc_class"))


def sales_change_breakdown(lines: DataFrame) -> DataFrame:
    """Each category's change in sales from year to year, split into volume, price, new and lost products.

    Products sold in both years give a volume effect, at last year's price, and
    a price effect, on this year's units. Products without positive units in
    one of the years count as new with this year's sales and as lost with last
    year's. Before rounding the four effects add up to the change exactly.
    Lines without a readable order date are left out; a null category or
    product is a value like any other.
    """
    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    amounts = {"sales": "decimal(20,4)", "quantity": "decimal(12,0)"}
    yearly = lines.select("category", "product_id", F.year(parse_order_date("order_date")).alias("order_year"), *amounts).where(
        F.col("order_year").isNotNull()).groupBy("category", "product_id", "order_year").agg(
        *[total(column, kind) for column, kind in amounts.items()]).checkpoint(eager=True)
    first, last = yearly.agg(F.min("order_year"), F.max("order_year")).first()
    # Every product's year counts once as itself and once as the year before the next.
    before = yearly.select("category", "product_id", (F.col("order_year") + 1).alias("order_year"),
                           F.col("sales").alias("old_sales"), F.col("quantity").alias("old_quantity"))
    pairs = yearly.unionByName(before, allowMissingColumns=True).where(
        (F.col("order_year") > F.lit(first)) & (F.col("order_year") <= F.lit(last))).groupBy(
        "category", "product_id", "order_year").agg(
        *[total(prefix + column, kind) for prefix in ("", "old_") for column, kind in amounts.items()])
    sales, old_sales, units, old_units = map(F.col, ("sales", "old_sales", "quantity", "old_quantity"))
    stayed = (units > 0) & (old_units > 0)
    volume = F.when(stayed, old_sales * (units - old_units) / old_units)
    effects = {"previous_sales": old_sales, "total_sales": sales, "volume_effect": volume,
               "price_effect": F.when(stayed, sales - old_sales - volume),
               "new_effect": F.when(~stayed, sales), "lost_effect": F.when(~stayed, -old_sales)}
    return pairs.groupBy("category", "order_year").agg(
        *[rounded(F.coalesce(F.sum(effect), F.lit(0))).alias(name) for name, effect in effects.items()])
