"""Customer and product analytics: RFM scores, co-purchase pairs, clusters, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.dates import month_of, parse_order_date
from shopframe.functions.measures import money, share
from shopframe.functions.ranking import row_number_within
from shopframe.functions.text import non_empty


def customer_rfm_features(lines: DataFrame) -> DataFrame:
    """Per customer: days since the latest order (to the latest date overall), distinct orders, spend.

    Uses lines with a non-empty customer id and a readable order date.
    """
    dated = lines.select("customer_id", "order_id", "sales", parse_order_date("order_date").alias("day")).where(
        non_empty("customer_id") & F.col("day").isNotNull())
    latest_day = dated.select(F.max("day")).scalar()
    return dated.groupBy("customer_id").agg(
        F.datediff(latest_day, F.max("day")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        money("sales").alias("monetary"),
    )


def customer_rfm_segments(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 (worst) to 5 (best), in equal-count bands.

    A score is ``1 + floor(5 * (rank - 1) / n)``, rank being the position in
    ascending order of quality with ties broken by customer id. Ranks are
    exact and computed without gathering all customers in one task.
    """
    features = customer_rfm_features(lines).checkpoint(eager=True)
    total = features.select(F.count(F.lit(1))).scalar()
    worth = F.coalesce(F.col("monetary"), F.lit(0.0))
    scored = features.withColumn("_worth", worth)
    for column, order in [("r_score", [F.desc("recency_days"), F.asc("customer_id")]),
                          ("f_score", [F.asc("frequency"), F.asc("customer_id")]),
                          ("m_score", [F.asc("_worth"), F.asc("customer_id")])]:
        scored = row_number_within(scored, order, name="_rank")
        scored = scored.withColumn(column, (F.lit(1) + F.floor(F.lit(5) * (F.col("_rank") - 1) / total)).cast("int"))
        scored = scored.drop("_rank")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def product_pair_affinity(lines: DataFrame, min_orders: int = 2, slice_products: int = 500) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    The table is read once into distinct (order, product) pairs, so a product
    twice in one order counts once. Products in fewer than ``min_orders``
    orders cannot reach the bound with any partner and are dropped before the
    self-join. An order of more than ``slice_products`` products is dealt over as
    many keys as it fills, so its pairs are made in several tasks.
    """
    baskets = lines.where(non_empty("order_id") & non_empty("product_id")).select(
        "order_id", "product_id").distinct().checkpoint(eager=True)
    popular = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = baskets.join(popular, "product_id")
    large = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / slice_products).alias("n")).where("n > 1")
    kept = kept.join(large, "order_id", "left").withColumn("slices", F.coalesce("n", F.lit(1).cast("bigint")))
    a = kept.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("slices")).alias("slice"),
                    F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = kept.select("order_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"),
                    F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = a.join(b, ["order_id", "slice"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("pair_orders"), F.first("orders_a").alias("orders_a"),
        F.first("orders_b").alias("orders_b")).where(F.col("pair_orders") >= min_orders)


def customer_feature_vectors(lines: DataFrame) -> DataFrame:
    """Per customer: RFM columns plus ``features``, the log-scaled, standardised (r, f, m) vector."""
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = customer_rfm_features(lines).withColumn("_m", F.coalesce(F.col("monetary"), F.lit(0.0)))
    logged = features.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        (F.signum("_m") * F.log1p(F.abs("_m"))).alias("_s"),
    )
    assembled = VectorAssembler(inputCols=["_r", "_f", "_s"], outputCol="_raw").transform(logged)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    return scaler.transform(assembled).drop("_r", "_f", "_s", "_raw")


def customer_kmeans_segments(lines: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Clusters of customers with similar recency, frequency and spend (k-means on scaled features).

    Features are log-scaled and standardised so spend does not dominate;
    Spark ML's k-means|| initialisation and Lloyd iterations run distributed.
    The feature table (one row per customer) is checkpointed first, so the
    iterations do not re-aggregate the order lines.
    """
    from pyspark.ml.clustering import KMeans

    vectors = customer_feature_vectors(lines).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        "customer_id", F.col("cluster").cast("int").alias("cluster"), "recency_days", "frequency", "monetary")


def monthly_sales_forecast(lines: DataFrame, horizon: int = 3, history_end: str | None = None) -> DataFrame:
    """Next ``horizon`` months of sales per category: linear trend times a month-of-year factor.

    Per category, monthly sales are fitted with a least-squares line over the
    month index (``regr_slope``/``regr_intercept`` aggregates); the seasonal
    factor of a calendar month is the mean ratio of actual to trend in that
    month. All of it is grouped aggregation over the monthly table.
    ``history_end`` ('YYYY-MM-DD') ignores later orders, to back-test the
    forecast against months that are known.
    """
    day = parse_order_date("order_date")
    known = day.isNotNull() if history_end is None else day <= F.lit(history_end).cast("date")
    monthly = lines.where(known).groupBy(
        "category", F.trunc(day, "month").alias("month_start")).agg(F.sum("sales").cast("double").alias("sales"))
    indexed = monthly.withColumn("t", (F.year("month_start") * 12 + F.month("month_start")).cast("double"))
    trend = indexed.groupBy("category").agg(
        F.regr_slope("sales", "t").alias("slope"), F.regr_intercept("sales", "t").alias("intercept"),
        F.max("month_start").alias("last_month"), F.count(F.lit(1)).alias("history_months"))
    fitted = indexed.join(trend, indexed["category"].eqNullSafe(trend["category"])).drop(trend["category"])
    fitted = fitted.withColumn("fit", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("sales")))
    season = fitted.where(F.col("fit") > 0).groupBy("category", F.month("month_start").alias("moy")).agg(
        F.avg(F.col("sales") / F.col("fit")).alias("factor"))
    ahead = trend.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "month_start", F.add_months("last_month", F.col("step")))
    ahead = ahead.withColumn("t", (F.year("month_start") * 12 + F.month("month_start")).cast("double")).withColumn(
        "moy", F.month("month_start"))
    joined = ahead.join(season, ahead["category"].eqNullSafe(season["category"]) & (ahead["moy"] == season["moy"]),
                        "left").drop(season["category"]).drop(season["moy"])
    base = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.lit(0.0))
    forecast = F.greatest(F.lit(0.0), base * F.coalesce(F.col("factor"), F.lit(1.0)))
    return joined.select(
        "category", month_of(F.col("month_start")).alias("forecast_month"), F.col("step").cast("int").alias("step"),
        F.round(forecast, 2).alias("forecast_sales"), F.round(base, 2).alias("trend_sales"),
        F.round(F.coalesce(F.col("factor"), F.lit(1.0)), 4).alias("seasonal_factor"), "history_months",
    ).orderBy(F.asc_nulls_first("category"), "step")


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later.

    Uses lines with a non-empty customer id and a readable order date. A
    customer's cohort is the month of their first order; for every later
    month with at least one order, ``months_since_first`` counts calendar
    months from the cohort month. ``retention_rate`` is active customers over
    the cohort size, rounded to 4 places. Lines are first reduced to distinct
    (customer, month) pairs, so a customer with millions of lines costs one
    row per active month.
    """
    day = parse_order_date("order_date")
    active = lines.where(non_empty("customer_id") & day.isNotNull()).select(
        "customer_id", F.trunc(day, "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    joined = active.join(first, "customer_id")
    since = F.months_between("month", "cohort").cast("int")
    counts = joined.groupBy("cohort", since.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    result = counts.join(sizes, "cohort")
    return result.select(
        month_of(F.col("cohort")).alias("cohort_month"), "months_since_first", "active_customers", "cohort_size",
        share(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"),
    ).orderBy("cohort_month", "months_since_first")


def repeat_customer_rate(lines: DataFrame) -> DataFrame:
    """Per segment and order year: customers, customers with two or more distinct orders, and their share.

    Uses lines with a non-empty customer id and a readable order date;
    segments compare exactly and a null segment is one group. A customer
    counted under two segments (the id appears with both) counts in each.
    """
    day = parse_order_date("order_date")
    per_customer = lines.where(non_empty("customer_id") & day.isNotNull()).groupBy(
        "segment", F.year(day).alias("order_year"), "customer_id").agg(
        F.count_distinct("order_id").alias("orders"))
    grouped = per_customer.groupBy("segment", "order_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
    return grouped.withColumn(
        "repeat_rate", share(F.col("repeat_customers"), F.col("customers"))).orderBy(
        F.asc_nulls_first("segment"), "order_year")
