"""Repair of order lines, the yearly sales breakdown and the seller comparison on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopframe.operators.catalogue_reports import seller_price_comparison
from shopframe.operators.sales_monitoring import sales_change_breakdown
from shopframe.plans.loads import REPAIRABLE, repair_lines
from shopframe.sources.tables import ORDER_LINES_SCHEMA, PRODUCT_LISTINGS_SCHEMA


def lines(spark, rows):
    names = [field.split()[0] for field in ORDER_LINES_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], ORDER_LINES_SCHEMA)


def test_missing_values_come_from_the_same_order_only(spark):
    rows = [dict(row_id=1, order_id="A", order_date="2017-03-01 10:00", customer_id="C1", region="West", segment="S"),
            dict(row_id=2, order_id="A", order_date="31/12/2017", customer_id=" ", region="East"),
            dict(row_id=3, order_id="A", order_date="2017-03-01"),
            dict(row_id=4, order_id=" ", customer_id="C2"), dict(row_id=5, order_id=" "), dict(row_id=6, region="West"), dict(row_id=7)]
    once = repair_lines(lines(spark, rows))
    got = {r.row_id: ([r[c] for c in REPAIRABLE], r.repaired_columns) for r in once.collect()}
    day = dt.date(2017, 3, 1)
    assert got == {1: ([day, "C1", None, "S", "West"], []),
                   2: ([day, "C1", None, "S", "East"], ["order_date", "customer_id", "segment"]),
                   3: ([day, "C1", None, "S", None], ["customer_id", "segment"]),  # the order has two regions
                   4: ([None, "C2", None, None, None], []), 5: ([None] * 5, []),
                   6: ([None, None, None, None, "West"], []), 7: ([None] * 5, [])}
    again = repair_lines(once.drop("repaired_columns").withColumn("order_date", once["order_date"].cast("string")))
    assert {r.row_id: ([r[c] for c in REPAIRABLE], r.repaired_columns) for r in again.collect()} == {
        key: (values, []) for key, (values, _) in got.items()}


def test_effects_explain_the_change(spark):
    sold = [("P", 2016, 10, 2), ("P", 2017, 18, 3), ("gone", 2016, 7, 1), ("new", 2017, 5, 1), (None, 2017, 1, None), ("late", 2019, 4, 1)]
    rows = [dict(category="K", product_id=p, order_date=f"{y}-05-01", sales=Decimal(s), quantity=q) for p, y, s, q in sold]
    got = [tuple(r) for r in sales_change_breakdown(lines(spark, rows)).orderBy("order_year").collect()]
    assert got == [("K", 2017, 17.0, 24.0, 5.0, 3.0, 6.0, -7.0), ("K", 2018, 24.0, 0.0, 0.0, 0.0, 0.0, -24.0),
                   ("K", 2019, 0.0, 4.0, 0.0, 0.0, 4.0, 0.0)]
    assert sales_change_breakdown(lines(spark, [])).collect() == []


def test_sellers_meet_the_best_price_of_others(spark):
    offers = [(1, "a", 10), (1, "a", 12), (1, "b", 10), (1, "c", 15), (2, "a", 8), (2, "b", 10), (3, "d", 5), (None, "d", 1), (3, None, 1)]
    rows = [(i, p, "t", None, None, None, price, "k", seller) for i, (p, seller, price) in enumerate(offers)]
    got = {r.seller: tuple(r)[1:] for r in seller_price_comparison(spark.createDataFrame(rows, PRODUCT_LISTINGS_SCHEMA)).collect()}
    assert got == {"a": (2, 2, 2, -10.0), "b": (2, 2, 1, 11.11), "c": (1, 1, 0, 50.0), "d": (1, 0, 0, None)}
