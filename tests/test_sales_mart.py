"""The reporting mart on made-up lines: majority names, ties, merged deliveries and blank ids."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shopframe.plans.sales_mart import sales_mart_load, without_replaced
from shopframe.sources.tables import ORDER_LINES_SCHEMA


def test_tables_agree_on_every_name(spark, work_dir):
    rows = [  # customer_id, customer_name, segment, region, product_id, product_name, row_id
        ("c", "Ann", "S1", " wEST ", "p", "Pen", 1), ("c", "ann", "S1", "", "p", "Pen", 2), ("c", None, "S2", None, "p", "Cup", 3),
        ("c", "Zoe", None, "x", "q", None, 4), ("c", "Zoe", None, "x", "q", None, 4), ("C", "Other", "S3", "éast", " ", "own", 5),
        (" ", "own", "own", "a", None, "own too", 6), (None, "mine", None, "b", "p", "Cup", 7), ("c", "é", None, "x", "q", None, 8)]
    lines = spark.createDataFrame(
        [(i, "o", " 2020-02-29 10:00", c, name, segment, region, p, product, "k", "s", None, 1, None, None, None)
         for c, name, segment, region, p, product, i in rows], ORDER_LINES_SCHEMA).withColumn(
        "ingested_at", F.timestamp_seconds(F.monotonically_increasing_id()))
    data, target = (tempfile.mkdtemp(dir=work_dir.replace("file:", "")) for _ in range(2))
    lines.write.parquet(os.path.join(data, "order_lines.parquet"))
    for _ in range(2):
        got = {row.row_id: row for row in sales_mart_load(spark, data, output=target).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8]
    # The repeated line 4 counts once, so all four names have one line each and the lowest wins.
    assert {got[i].customer_name for i in (1, 2, 3, 4, 8)} == {"Ann"}
    assert {got[i].segment for i in (1, 2, 3, 4, 8)} == {"S1"}
    assert {got[i].product_name for i in (1, 2, 3, 7)} == {"Cup"}
    assert (got[5].customer_name, got[5].product_name, got[6].customer_name, got[6].product_name, got[7].customer_name) == (
        "Other", "own", "own", "own too", "mine")
    assert [got[i].region for i in (1, 2, 3, 5)] == ["West", "", None, "Éast"]
    assert str(got[1].order_date) == "2020-02-29"
    customers, products = (spark.read.parquet(os.path.join(target, name)) for name in ("customers", "products"))
    assert {tuple(row) for row in customers.collect()} == {("c", "Ann", "S1"), ("C", "Other", "S3")}
    assert {tuple(row) for row in products.collect()} == {("p", "Cup", "k", "s"), ("q", None, "k", "s")}


def test_replaced_names_do_not_travel(spark):
    lines = spark.createDataFrame([("c", "Ann"), (" ", "own"), (None, "mine")], "customer_id string, customer_name string")
    assert {tuple(row) for row in without_replaced(lines, "customer_id", ["customer_name"]).collect()} == {
        ("c", None), (" ", "own"), (None, "mine")}
