"""Reports stay exact when one key holds a third of all rows."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from shopframe.operators import approximate, catalogue_cleaning, sales_reports
from shopframe.operators.sql import expected_sql
from shopframe.sources.tables import order_lines, product_listings
from tests.compare import assert_same_rows
from tests.conftest import table_dir


def skewed_lines(spark):
    # Made-up skew: a third of the lines are moved to one customer and one product.
    lines = order_lines(spark, table_dir("odd"))
    hot = F.pmod(F.xxhash64("row_id", "order_id", "ingested_at"), F.lit(3)) == 0
    return (lines.withColumn("customer_id", F.when(hot, F.lit("CU-HOT")).otherwise(F.col("customer_id")))
                 .withColumn("product_id", F.when(hot, F.lit("PR-HOT")).otherwise(F.col("product_id"))))


def duck_with(df, name):
    con = duckdb.connect()
    con.register(name, df.toPandas())
    return con


def test_grouped_reports_with_a_hot_customer(spark):
    lines = skewed_lines(spark)
    assert lines.where(F.col("customer_id") == "CU-HOT").count() * 4 > lines.count()
    con = duck_with(lines, "order_lines")
    for name, report in [("customer_summary", sales_reports.customer_summary),
                         ("product_summary", sales_reports.product_summary),
                         ("top_customers", sales_reports.top_customers),
                         ("top_products_per_category", sales_reports.top_products_per_category)]:
        want = [tuple(r) for r in con.execute(expected_sql(name)).fetchall()]
        got = [tuple(r) for r in report(lines).collect()]
        assert_same_rows(got, want, tol=1e-6)


def test_first_listing_with_a_hot_product(spark):
    listings = product_listings(spark, table_dir("odd"))
    # Made-up skew: a third of the listings get the same product id.
    hot = listings.withColumn("product_id", F.when(F.col("line_no") % 3 == 0, F.lit(7)).otherwise(
        F.col("product_id")))
    kept = {r.product_id: r.line_no for r in first_listings(hot)}
    first_hot = hot.where(F.col("product_id") == 7).agg(F.min("line_no")).first()[0]
    assert kept[7] == first_hot
    assert len(kept) == hot.select(F.count_distinct(F.struct("product_id"))).first()[0]


def first_listings(df):
    return catalogue_cleaning.dedup_keep_first(df).select("product_id", "line_no").collect()


def test_sample_does_not_gather_a_stratum(spark, monkeypatch):
    numbered, plans = approximate.row_number_within, []

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return numbered(df, *args, **kwargs)

    monkeypatch.setattr(approximate, "row_number_within", noted)
    lines = spark.range(1000).select("id", F.when(F.col("id") >= 100, "large").alias("region"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = approximate.stratified_sample(lines, fraction=0.05).groupBy("region").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert dict(sample) == {"large": 45, None: 5}
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
