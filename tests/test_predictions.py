"""Recommendations and churn probabilities: what they promise on made-up orders, and how good they are on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopframe.functions.dates import parse_order_date
from shopframe.operators.churn_model import customer_churn_prediction
from shopframe.sources.tables import order_lines

COLUMNS = "customer_id string, product_id string, order_date string"


def test_churn_outcomes_and_no_look_ahead(spark, sf001):
    lines = order_lines(spark, sf001).select("customer_id", "order_date")
    as_of = dt.date(2018, 12, 31)
    before = lines.where(parse_order_date("order_date") <= F.lit(as_of))
    whole, cut = ({row.customer_id: row for row in customer_churn_prediction(rows, as_of=as_of).collect()} for rows in (lines, before))
    assert {i: row.churn_probability for i, row in whole.items()} == pytest.approx({i: row.churn_probability for i, row in cut.items()}, abs=1e-9)
    assert all(row.churned is None for row in cut.values())
    days = [(row.customer_id, row.day) for row in lines.select("customer_id", parse_order_date("order_date").alias("day")).collect()
            if row.customer_id and row.day]
    known = {customer for customer, day in days if day <= as_of}
    back = {customer for customer, day in days if as_of < day <= as_of + dt.timedelta(180)}
    assert {i: row.churned for i, row in whole.items()} == {i: i not in back for i in known}


def test_churn_probabilities_tell_customers_apart(spark, sf001):
    rows = customer_churn_prediction(order_lines(spark, sf001)).collect()
    churned = sum(row.churned for row in rows) / len(rows)
    error = sum((row.churn_probability - row.churned) ** 2 for row in rows) / len(rows)
    assert len(rows) >= 500 and error <= 0.95 * churned * (1 - churned)


def test_churn_with_little_history(spark):
    rows = [("a", "p", "2020-01-01"), ("a", "p", "2020-02-01"), ("b", "p", "2020-01-05"), ("", "p", "2020-01-05"), ("c", "p", "x")]
    frame = spark.createDataFrame(rows, COLUMNS)
    found = customer_churn_prediction(frame, window=20).collect()
    assert {row.customer_id: row.churned for row in found} == {"a": False, "b": True}
    assert all(0 <= row.churn_probability <= 1 for row in found)
    assert customer_churn_prediction(frame.limit(0)).collect() == []
