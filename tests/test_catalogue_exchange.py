"""Catalogue data that comes in and goes out: inferred export types, the refreshed catalogue and the handover file."""

from __future__ import annotations

import csv
import io
import math
import os
import re
import tempfile
from collections import defaultdict

import pytest

from shopframe.operators.catalogue_cleaning import refresh_catalogue
from shopframe.plans import catalogue
from shopframe.sources import csv_files
from shopframe.sources.export_types import infer_export_types
from shopframe.sources.tables import PRODUCT_LISTINGS_SCHEMA, listing_files, product_listings
from tests.conftest import table_dir

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def scratch(work_dir: str, name: str) -> str:
    return os.path.join(tempfile.mkdtemp(dir=work_dir.replace("file:", "")), name)


def inferred(values: list[str]) -> str:
    values = [value.strip(" \t\n\r\f\v") for value in values]
    whole = [re.fullmatch(r"[+-]?\d+", value, re.ASCII) for value in values]
    if any(number and not -2**63 <= int(number[0]) < 2**63 for number in whole):
        return "string"
    if values and all(whole):
        return "bigint"
    return "double" if all(NUMBER.fullmatch(value) for value in values) else "string"


def expected_types(content: str) -> list[tuple]:
    """Types of one export, parsed by Python's csv module."""
    header, *records = [record for record in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if record]
    rows = []
    for i, name in enumerate(header):
        fields = [record[i] if i < len(record) else "" for record in records]
        values = [field for field in fields if field not in csv_files.DEFAULT_MISSING_TOKENS]
        rows.append((i + 1, name, inferred(values), len(values), len(fields) - len(values)))
    return rows


def by_file(rows) -> dict[str, list[tuple]]:
    found = defaultdict(list)
    for row in rows:
        found[row.file_name].append(tuple(row)[1:])
    return {name: sorted(columns) for name, columns in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_types_of_all_exports(spark, folder):
    data = table_dir(folder)
    want = {row.file_name: expected_types(row.content) for row in listing_files(spark, data).collect()}
    assert by_file(catalogue.export_type_inference(spark, data).collect()) == want


def test_types_with_any_header(spark, work_dir):
    # Made-up exports: other headers, quoted names, short and long records, mixed line ends and odd numbers.
    files = {
        "a.csv": "a,b,c\n1,1.5,x\r\n2,,\n-3,2e3,7\r\n",
        "b.csv": '﻿"n, or\nm",only\r\n" 12 ",9223372036854775808\r\n+5,1.0\r\n',
        "c.csv": "head,er\n",
        "d.csv": 'x,,"q""q"\n1\n2,NA,.5,extra\n<NA>,"",5.\n',
        "e.csv": "one\n1499.0\n\n12",
        "f.csv": "n,big\n9223372036854775807,1e400\n-9223372036854775808,nan\n",
    }
    frame = spark.createDataFrame(list(files.items()), "file_name string, content string")
    found = by_file(infer_export_types(spark, frame, scratch(work_dir, "typed")).collect())
    assert found == {name: expected_types(content) for name, content in files.items()}
    assert infer_export_types(spark, frame.limit(0), scratch(work_dir, "typed")).collect() == []


def test_refreshed_catalogue(spark, work_dir):
    data = table_dir("sf0.01")
    rows = {row.product_id: row for row in catalogue.catalogue_refresh(spark, data).collect()}
    plain = lambda row: tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)
    names = ["product_id", "title", "rating", "ratings_count", "initial_price", "final_price", "category", "seller"]
    old, new = {}, {}
    for row in product_listings(spark, data).orderBy("line_no").select(names).collect():
        old.setdefault(row.product_id, plain(row))
    exported = catalogue.csv_scan(spark, data)
    for row in exported.orderBy("file_name", "record_no").select(names).collect():
        new.setdefault(row.product_id, plain(row))
    del old[None], new[None]
    want = {i: (*new.get(i, old.get(i)), "updated" if i in old and i in new else "added" if i in new else "kept") for i in old | new}
    assert {i: tuple(row) for i, row in rows.items()} == want and {row[-1] for row in want.values()} == {"added", "updated", "kept"}
    once = spark.createDataFrame(list(rows.values()), PRODUCT_LISTINGS_SCHEMA.removeprefix("line_no bigint, ") + ", change string")
    again = refresh_catalogue(once, exported, current_order=None)
    assert {row.product_id: tuple(row)[:-1] for row in again.collect()} == {i: row[:-1] for i, row in want.items()}


def test_handover_file(spark, work_dir):
    data, target = table_dir("sf0.01"), scratch(work_dir, "catalogue.csv")
    for _ in range(2):
        rows = catalogue.catalogue_handover_file(spark, data, output=target).collect()
    assert [name for name in os.listdir(os.path.dirname(target)) if not name.startswith(".")] == ["catalogue.csv"]
    assert [row.record_no for row in rows] == list(range(1, len(rows) + 1))
    place = {}
    for row in product_listings(spark, data).orderBy("line_no").collect():
        # The median, which stands for missing ratings, is above 4.
        if row.rating is None or not row.rating < 4:
            place.setdefault((row.product_id, row.title, row.initial_price, row.category), row.line_no)
    places = [place[row.product_id, row.title, row.initial_price, row.category] for row in rows]
    assert len(places) > 100 and places == sorted(places)
    cleaned = catalogue.clean_product_listings(spark, data, output=scratch(work_dir, "cleaned")).collect()
    assert sorted(map(repr, (tuple(row)[1:] for row in rows))) == sorted(map(repr, map(tuple, cleaned)))
    with open(target, newline="") as file:
        records = list(csv.reader(file))
    assert records[0] == catalogue.cleaning.CLEANED_COLUMNS and len(records) == len(rows) + 1


def test_empty_tables_keep_their_header(spark, work_dir):
    empty = spark.createDataFrame([], "id int, `a,b` string")
    folder, file = scratch(work_dir, "empty"), scratch(work_dir, "empty.csv")
    csv_files.write_csv(empty, folder)
    csv_files.write_csv_file(empty, file, order_by="id")
    assert [row.value for row in spark.read.text(folder).collect()] == ['id,"a,b"']
    with open(file) as written:
        assert written.read() == '"a,b"\n'


def test_every_file_has_a_header_whatever_the_session_limits(spark, work_dir):
    folder = scratch(work_dir, "limited")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        csv_files.write_csv(spark.range(20, numPartitions=2).toDF("id"), folder)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert csv_files.read_csv(spark, folder, "id long").count() == 20
