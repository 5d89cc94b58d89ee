"""Sales reports, audits, approximate and analytic jobs against hand-made rows and brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopframe.functions.dates import parse_order_date
from shopframe.functions.ranking import row_number_within
from shopframe.operators import customer_analytics, sales_audits, sales_reports
from shopframe.plans import loads, sales
from shopframe.sources.tables import ORDER_LINES_SCHEMA, order_lines
from tests.conftest import table_dir

D = Decimal


def edge_lines(spark):
    """Hand-made order lines: the bounds, case, empty text, null money and a rounding tie."""
    base = dict(customer_id="C1", customer_name="N", segment="S", product_name="PN", sub_category="SC",
                discount=D("0.10"), ingested_at=None)
    rows = [
        (1, "O1", "2017-01-01", "West", "Technology", "P1", D("1000.00"), 1, D("100.00")),
        (2, "O1", "2017-01-01", "West", "Technology", "P1", D("500.00"), 2, D("-50.00")),
        (3, "O2", "2017-12-31", "west", "Furniture", "P2", D("1000.01"), 1, D("10.00")),
        (4, "O3", "2018-01-01", "East", "Furniture", "P2", D("0.00"), 0, D("-5.00")),
        (5, "", "", "South", "Furniture", " ", None, None, None),
        (6, "O4", "2016-12-31", "North", "Furniture", "P3", D("1.005"), 1, D("1.005")),
    ]
    full = [(r[0], r[1], r[2], base["customer_id"], base["customer_name"], base["segment"], r[3], r[5],
             base["product_name"], r[4], base["sub_category"], r[6], r[7], base["discount"], r[8], None)
            for r in rows]
    return spark.createDataFrame(full, ORDER_LINES_SCHEMA)


def test_edge_reports(spark):
    lines = edge_lines(spark)
    assert tuple(sales_reports.region_summary(lines).first()) == (2, 1500.0)
    assert tuple(sales_reports.period_summary(lines).first()) == (3, 2500.01)
    assert tuple(sales_reports.high_value_summary(lines).first()) == (1, 1000.01)
    assert [r.row_id for r in sales_reports.high_value_lines(lines).collect()] == [1]
    margins = {r.region: r for r in sales_reports.region_margin(lines).collect()}
    assert margins["West"].profit_margin_percentage == 3.33
    assert margins["East"].profit_margin_percentage is None and margins["South"].profit_margin_percentage is None
    assert margins["North"].total_sales == 1.01
    months = sales_reports.monthly_trend(lines).collect()
    assert len(months) == 5 and months[0].order_month is None
    assert {r.order_month: r.unique_orders for r in months}["2017-01"] == 1
    assert [tuple(r) for r in sales_audits.duplicate_lines(lines).collect()] == [("O1", "P1", 2, 3)]
    assert tuple(sales_audits.completeness_audit(lines).first()) == (0, 1, 1, 0, 0, 1, 1)
    assert tuple(sales_audits.validity_audit(lines).first()) == (1, 1)


def test_empty_table(spark):
    # An empty table with the order-line schema.
    empty = spark.createDataFrame([], ORDER_LINES_SCHEMA)
    assert tuple(sales_reports.region_summary(empty).first()) == (0, None)
    assert tuple(sales_audits.completeness_audit(empty).first()) == (None,) * 7
    assert tuple(sales_audits.validity_audit(empty).first()) == (None, None)
    assert sales_reports.category_performance(empty).count() == 0


def test_order_date_reading(spark):
    # Made-up order-date texts in the layouts the reports must accept or reject.
    df = spark.createDataFrame([(" 2016-05-01",), ("2016-05-01 10:00:00",), ("2016-05-01T10:00",),
                                ("01/05/2016",), ("2016-02-31",), ("2016-13-01",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_order_date("d")).collect()]
    day = __import__("datetime").date(2016, 5, 1)
    assert got == [day, day, day, None, None, None, None, None]


def test_row_number_within_matches_window(spark):
    rng = random.Random(7)
    # Made-up rows with a skewed key: group "hot" holds half of them.
    rows = [("hot" if rng.random() < 0.5 else rng.choice(["a", "b", None]), rng.random(), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    got = row_number_within(df, [F.asc("v"), F.asc("id")], ["g"], name="rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


@pytest.fixture(scope="module")
def lines_pdf(spark):
    return order_lines(spark, table_dir("sf0.01")).toPandas()


def test_stratified_sample_sizes_and_repeatability(spark):
    lines = order_lines(spark, table_dir("odd"))
    sample = sales.stratified_line_sample(spark, table_dir("odd"))
    sizes = Counter(r.region for r in lines.select("region").collect())
    got = Counter(r.region for r in sample.select("region").collect())
    assert got == {k: -(-n // 100) for k, n in sizes.items()}
    assert sample.exceptAll(lines).count() == 0
    again = sales.stratified_line_sample(spark, table_dir("odd"))
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def test_approx_bounds(spark, lines_pdf):
    data = table_dir("sf0.01")
    approx = sales.approx_dimension_cardinality(spark, data).first()
    exact = sales.dimension_cardinality(spark, data).first()
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.05 * e
    ids = lines_pdf["product_id"].dropna()
    counts = ids.value_counts()
    n = len(ids)
    top = sales.approx_top_products(spark, data).collect()
    kth = counts.sort_values(ascending=False).iloc[19]
    for r in top:
        assert abs(r.estimated_lines - counts[r.product_id]) <= 0.001 * n
        assert counts[r.product_id] >= kth - 0.002 * n
    returned = {r.product_id for r in top}
    assert all(p in returned for p, c in counts.items() if c > kth + 0.002 * n)
    quantiles = sales.approx_sales_quantiles(spark, data).collect()
    for r in quantiles:
        group = lines_pdf[lines_pdf["category"].isna()] if r.category is None else \
            lines_pdf[lines_pdf["category"] == r.category]
        values = sorted(float(v) for v in group["sales"].dropna())
        assert r.line_count == len(values) and r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = q * len(values)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else 1e9) <= 0.01 * len(values) + 1


def test_rfm_matches_brute_force(spark, lines_pdf):
    got = {r.customer_id: r for r in sales.customer_rfm_segments(spark, table_dir("sf0.01")).collect()}
    df = lines_pdf[lines_pdf["customer_id"].notna() & (lines_pdf["customer_id"] != "")].copy()
    days = order_lines(spark, table_dir("sf0.01")).select(parse_order_date("order_date").alias("d")).toPandas()["d"]
    df["day"] = days[df.index]
    df = df[df["day"].notna()]
    ref = df["day"].max()
    per = {}
    for cid, g in df.groupby("customer_id"):
        spend = sum((v for v in g["sales"] if v is not None and v == v), D(0))
        per[cid] = ((ref - g["day"].max()).days, g["order_id"].dropna().nunique(),
                    float(spend.quantize(D("0.01"), rounding="ROUND_HALF_UP")))
    n = len(per)
    assert set(got) == set(per)
    orders = {"r": sorted(per, key=lambda c: (-per[c][0], c)), "f": sorted(per, key=lambda c: (per[c][1], c)),
              "m": sorted(per, key=lambda c: (per[c][2], c))}
    for key, order in orders.items():
        for rank, cid in enumerate(order, 1):
            assert getattr(got[cid], f"{key}_score") == 1 + (5 * (rank - 1)) // n
    for cid, (rec, freq, spend) in per.items():
        assert (got[cid].recency_days, got[cid].frequency, got[cid].monetary) == (rec, freq, spend)


def test_pair_affinity_matches_brute_force(spark, lines_pdf):
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in sales.product_pair_affinity(spark, table_dir("sf0.01")).collect()}
    df = lines_pdf[lines_pdf["order_id"].notna() & (lines_pdf["order_id"] != "")
                   & lines_pdf["product_id"].notna() & (lines_pdf["product_id"] != "")]
    baskets = df.groupby("order_id")["product_id"].apply(lambda s: sorted(set(s)))
    pair_orders, product_orders = Counter(), Counter()
    for items in baskets:
        product_orders.update(items)
        pair_orders.update(combinations(items, 2))
    want = {p: (c, product_orders[p[0]], product_orders[p[1]]) for p, c in pair_orders.items() if c >= 2}
    assert got == want
    dealt = customer_analytics.product_pair_affinity(order_lines(spark, table_dir("sf0.01")), slice_products=2)
    assert {(r.product_a, r.product_b): tuple(r)[2:] for r in dealt.collect()} == want


def test_quality_gate_and_loads(spark):
    data = table_dir("odd")
    lines = order_lines(spark, data)
    gated = loads.order_lines_quality_gate(spark, data)
    assert gated.count() == lines.count()
    reasons = Counter(r.reject_reason for r in gated.select("reject_reason").collect())
    assert reasons["null_row_id"] == lines.where(F.col("row_id").isNull()).count()
    assert reasons[None] == lines.where(
        F.col("row_id").isNotNull() & (F.col("order_id") != "") & (F.col("order_date") != "")
        & (F.col("customer_id") != "") & (F.col("product_id") != "") & F.col("sales").isNotNull()
        & F.col("profit").isNotNull() & (F.col("sales") > 0) & ~F.coalesce(F.col("quantity") <= 0, F.lit(False))
    ).count()
    typed = loads.order_lines_typed_load(spark, data)
    assert typed.count() == lines.count()
    assert typed.where(F.col("order_month").isNull()).count() == lines.where(
        parse_order_date("order_date").isNull()).count()
    deduped = loads.redelivered_line_dedup(spark, data)
    key = sales_audits.LINE_COLUMNS
    assert deduped.count() == lines.select(*key).distinct().count()
    assert deduped.groupBy(*key).count().where("count > 1").count() == 0


def test_analytics_shapes(spark):
    data = table_dir("sf0.01")
    clusters = sales.customer_kmeans_segments(spark, data)
    features = customer_analytics.customer_rfm_features(order_lines(spark, data))
    assert clusters.count() == features.count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(4))
    forecast = sales.monthly_sales_forecast(spark, data).collect()
    per_category = defaultdict(list)
    for r in forecast:
        per_category[r.category].append(r.step)
        assert r.forecast_sales >= 0
    assert all(sorted(v) == [1, 2, 3] for v in per_category.values())


def test_rating_model_beats_median_on_held_out(spark):
    from shopframe.operators import rating_model
    from shopframe.sources.tables import product_listings

    listings = product_listings(spark, table_dir("sf0.1")).where(
        F.col("rating").isNotNull() & ~F.isnan("rating"))
    train, test = listings.randomSplit([0.8, 0.2], seed=11)
    model, prior, keyed = rating_model.fit_rating_model(train)
    scored = rating_model.predict_ratings(test, model, prior, keyed)
    median = train.approxQuantile("rating", [0.5], 0.0)[0]
    errors = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("model"),
                        F.avg(F.abs(F.lit(median) - F.col("rating"))).alias("median")).first()
    assert errors.model < errors.median


def test_top_products_without_a_favourite(spark):
    lines = spark.range(20_000).select((F.col("id") % 5000).cast("string").alias("product_id"))
    assert [r.estimated_lines for r in sales.approximate.approx_top_products(lines).collect()] == [4] * 20


def test_cardinality_counts_empty_text(spark):
    lines = spark.createDataFrame([("", "a", "x", "1", None), ("a", "a", "x", "2", None), ("b", None, " x", "3", None)],
                                  "category string, sub_category string, region string, customer_id string, product_id string")
    got = sales.approximate.approx_dimension_cardinality(lines).first()
    assert [round(v) for v in got] == [3, 1, 2, 3, 0]


def test_percentages_round_exactly_at_every_size(spark):
    from shopframe.functions.measures import percent_of

    rows = [("0.0050", "1000.0000", 0.0), ("0.0500", "1000.0000", 0.01), ("-0.0500", "1000.0000", -0.01), ("1", "3", 33.33),
            ("900000000000000000000000", "900000000000000000000001", 100.0), ("1", "0", None), (None, "2", None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a string, b string").select(
        *[F.col(c).cast("decimal(28,4)").alias(c) for c in ("a", "b")])
    assert [r[0] for r in df.select(percent_of(F.col("a"), F.col("b"))).collect()] == [want for *_, want in rows]


def test_sample_rows_are_lines_of_the_table(spark):
    lines = order_lines(spark, table_dir("sf0.001"))
    got = [tuple(r) for r in sales_reports.sample_rows(lines).collect()]
    whole = lines.select(*sales_reports.SAMPLE_COLUMNS[:5], F.col("sales").cast("double"), F.col("profit").cast("double"))
    assert len(got) == 5 and set(got) <= {tuple(r) for r in whole.collect()}


def test_report_suite_stores_each_report(spark, work_dir):
    from shopframe.plans.report_suite import SUITE, sales_report_suite

    data = table_dir("sf0.001")
    stored = {r.report: r for r in sales_report_suite(spark, data).collect()}
    assert list(stored) == [name for name, _ in SUITE]
    for name, report in SUITE:
        if name != "sample_rows":
            want = report(order_lines(spark, data)).collect()
            got = spark.read.parquet(stored[name].path).collect()
            assert stored[name].row_count == len(want) and sorted(map(str, got)) == sorted(map(str, want))


def test_money_sums_do_not_depend_on_partitioning(spark):
    lines = order_lines(spark, table_dir("sf0.01"))
    one = sales_reports.region_margin(lines.repartition(1)).collect()
    many = sales_reports.region_margin(lines.repartition(17, "row_id")).collect()
    assert one == many
    assert sales_reports.category_performance(lines.repartition(1)).collect() == \
        sales_reports.category_performance(lines.repartition(23)).collect()


def test_growth_needs_the_calendar_month_before(spark):
    lines = edge_lines(spark).where(F.col("row_id").isin(1, 2, 3))
    # Made-up lines for March and April 2017, leaving February empty.
    extra = spark.createDataFrame(
        [(7, "O5", "2017-03-02", "C1", "N", "S", "West", "P1", "PN", "Technology", "SC", D("10.00"), 1, D("0.00"),
          D("1.00"), None),
         (8, "O6", "2017-04-01", "C1", "N", "S", "West", "P1", "PN", "Technology", "SC", D("15.00"), 1, D("0.00"),
          D("1.00"), None)], ORDER_LINES_SCHEMA)
    rows = {r.order_month: r for r in sales_reports.month_over_month_growth(lines.unionByName(extra)).collect()}
    assert rows["2017-01"].previous_sales is None
    assert rows["2017-03"].previous_sales is None and rows["2017-03"].growth_percentage is None
    assert rows["2017-04"].previous_sales == 10.0 and rows["2017-04"].growth_percentage == 50.0


@pytest.mark.parametrize("cut", ["2018-12-31", "2019-09-30"])
def test_forecast_beats_naive_on_held_out_months(spark, cut):
    lines = order_lines(spark, table_dir("sf0.1"))
    forecast = customer_analytics.monthly_sales_forecast(lines, 3, history_end=cut).where(
        F.col("category").isNotNull())
    day = parse_order_date("order_date")
    month = F.date_format(day, "yyyy-MM")
    actual = lines.where(day.isNotNull()).groupBy("category", month.alias("forecast_month")).agg(
        F.sum("sales").cast("double").alias("actual"))
    last = lines.where(month == cut[:7]).groupBy("category").agg(F.sum("sales").cast("double").alias("naive"))
    joined = forecast.join(actual, ["category", "forecast_month"]).join(last, "category")
    errors = joined.agg(
        F.avg(F.abs(F.col("forecast_sales") - F.col("actual")) / F.col("actual")).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("actual")) / F.col("actual")).alias("naive"),
        F.count(F.lit(1)).alias("n")).first()
    assert errors.n >= 3 * 7
    assert errors.model < errors.naive and errors.model < 0.15


def test_kmeans_clusters_beat_random_assignment(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator

    lines = order_lines(spark, table_dir("sf0.01"))
    vectors = customer_analytics.customer_feature_vectors(lines)
    clusters = customer_analytics.customer_kmeans_segments(lines).select("customer_id", "cluster")
    scored = vectors.join(clusters, "customer_id")
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    shuffled = scored.withColumn("cluster", (F.abs(F.xxhash64("customer_id")) % 4).cast("int"))
    assert evaluator.evaluate(scored) > 0.25 > evaluator.evaluate(shuffled)


def test_profile_tells_instants_apart_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = spark.createDataFrame([(1698539400,), (1698543000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert sales_audits.sales_profile(times).first().distinct_count == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
