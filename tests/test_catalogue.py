"""Catalogue cleaning, profiling and CSV jobs against hand-made tables and brute-force versions."""

from __future__ import annotations

import csv
import hashlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopframe.operators import catalogue_cleaning as cleaning
from shopframe.operators import catalogue_profiling as profiling
from shopframe.plans import catalogue
from shopframe.sources import csv_files
from shopframe.sources import listing_exports as exports
from shopframe.sources.tables import PRODUCT_LISTINGS_SCHEMA, listing_files, product_listings
from tests.conftest import table_dir

EDGE_SCHEMA = ("line_no bigint, product_id bigint, title string, rating double, ratings_count bigint, "
               "initial_price bigint, category string")
# Hand-made catalogue rows covering the bounds, stage order and null keys.
EDGE_ROWS = [
    (1, 1, "A1", 3.9, 10, 2000, "x"),      # fails the rating bound
    (2, 1, "A2", 4.5, 11, 2100, "x"),      # kept: first qualifying row of product 1
    (3, 1, "A3", 4.8, 12, 2200, "x"),      # duplicate
    (4, 2, "B", None, None, 1500, "y"),    # kept with the median rating and count 0
    (5, 3, "C", 4.0, 5, 1001, "y"),        # rating bound is inclusive
    (6, 4, "D", 4.0, 5, 1000, "y"),        # price bound is strict
    (7, 5, None, 5.0, 7, 3000, "z"),       # dropped, but counts toward the median
    (8, 6, "F", 5.0, 8, None, "z"),        # dropped, but counts toward the median
    (9, None, "G", 4.1, 1, 1200, "z"),     # kept: first null key
    (10, None, "H", 4.2, 2, 1300, "z"),    # duplicate of the null key
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def test_edge_funnel_and_stage_order(edge):
    funnel = {r.stage: (r.n_rows, r.n_cols) for r in cleaning.cleaning_funnel(edge, loaded_cols=7).collect()}
    assert funnel == {"loaded": (10, 7), "nulls_handled": (8, 7), "filtered": (6, 6), "deduplicated": (4, 6)}
    cleaned = {r.product_id: r for r in cleaning.clean_catalogue(edge).collect()}
    assert sorted(cleaned, key=lambda k: (k is not None, k)) == [None, 1, 2, 3]
    assert cleaned[1].title == "A2"
    assert cleaned[2].rating == pytest.approx(4.2) and cleaned[2].ratings_count == 0
    assert cleaned[None].title == "G"
    filtered = edge.transform(cleaning.impute_and_filter)
    assert profiling.duplicate_key_count(filtered).first()[0] == 2


def test_median_even_count_and_all_missing(spark):
    # Made-up ratings: an even count with a null and a NaN, then a column with none present.
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 9.0), (5, None), (6, float("nan"))],
                               "line_no bigint, rating double")
    filled = {r.line_no: r.rating for r in cleaning.fill_median(df).collect()}
    assert filled[5] == 3.0 and filled[6] == 3.0 and filled[1] == 1.0
    empty = spark.createDataFrame([(1, None), (2, float("nan"))], "line_no bigint, rating double")
    assert [r.rating for r in cleaning.fill_median(empty).collect()] == [None, None]


def test_dedup_does_not_depend_on_partitioning(spark):
    listings = product_listings(spark, table_dir("sf0.01"))
    one = cleaning.dedup_keep_first(listings.repartition(1))
    many = cleaning.dedup_keep_first(listings.repartition(13, "line_no"))
    assert sorted(one.select("line_no").collect()) == sorted(many.select("line_no").collect())
    distinct_ids = listings.select(F.count_distinct(F.struct("product_id"))).first()[0]
    assert one.count() == distinct_ids


def test_seeded_quantity_matches_md5(spark):
    rows = catalogue.seeded_quantity(spark, table_dir("odd")).collect()
    for r in rows[:500]:
        text = "42" if r.product_id is None else f"42:{r.product_id}"
        assert r.quantity == 1 + int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 10
    assert {r.quantity for r in rows} <= set(range(1, 11))


def _python_records(files):
    """Brute-force parse of every export with Python's csv module."""
    out = {}
    for f in files:
        text = f.content[1:] if f.content.startswith("﻿") else f.content
        records = list(csv.reader(io.StringIO(text, newline="")))
        for i, rec in enumerate(records[1:], 1):
            out[(f.file_name, i)] = rec
    return out


def _typed_value(text, kind):
    if text in exports.MISSING_TOKENS:
        return None
    if kind == "int":
        return int(float(text))
    if kind == "double":
        return float(text)
    return text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_python_csv(spark, folder):
    data = table_dir(folder)
    got = {(r.file_name, r.record_no): r for r in catalogue.csv_scan(spark, data).collect()}
    want = _python_records(listing_files(spark, data).collect())
    assert set(got) == set(want)
    kinds = ["int", "str", "double", "int", "int", "int", "str", "str"]
    for key, rec in want.items():
        expected = [_typed_value(v, k) for v, k in zip(rec, kinds)]
        row = got[key]
        assert [row[c] for c in exports.EXPORT_COLUMNS] == expected, key


def test_parse_errors_and_file_summary(spark, work_dir):
    # Made-up export files: one sound, one with a short record, a bad number and CRLF ends with a BOM.
    files = spark.createDataFrame([
        ("a.csv", "product_id,title,rating,ratings_count,initial_price,final_price,category,seller\n"
                  '1,"T, one",4.5,3,1499.0,1000,c,s\n2,"multi\nline",NA,,10,9,c,s\n'),
        ("b.csv", "﻿product_id,title,rating,ratings_count,initial_price,final_price,category,seller\r\n"
                  "3,T,4.1,2,100,90,c\r\n4,T,four,2,100,90,c,s\r\n5,T,4.0,x1,100,90,c,s"),
    ], "file_name string, content string")
    folder = exports.unpack_exports(files, os.path.join(tempfile.mkdtemp(dir=work_dir.replace("file:", "")), "exports"))
    raw = exports.read_raw_records(spark, folder)
    errors = {(r.file_name, r.record_no): r.error for r in exports.parse_errors(raw).collect()}
    assert errors == {("b.csv", 1): "field_count", ("b.csv", 2): "bad_number", ("b.csv", 3): "bad_number"}
    typed = {(r.file_name, r.record_no): r for r in exports.type_records(raw).collect()}
    assert typed[("a.csv", 1)].initial_price == 1499 and typed[("a.csv", 1)].title == "T, one"
    assert typed[("a.csv", 2)].title == "multi\nline" and typed[("a.csv", 2)].rating is None
    summary = {r.file_name: r for r in exports.export_file_summary(files, raw).collect()}
    assert (summary["a.csv"].record_count, summary["a.csv"].crlf, summary["a.csv"].has_bom) == (2, False, False)
    assert (summary["b.csv"].record_count, summary["b.csv"].crlf, summary["b.csv"].has_bom) == (3, True, True)
    assert summary["a.csv"].missing_fields == 2
    assert summary["b.csv"].bytes == len(files.collect()[1].content.encode())


def test_clean_product_catalogue_matches_brute_force(spark):
    data = table_dir("sf0.01")
    got = {r.product_id: tuple(r) for r in catalogue.clean_product_catalogue(spark, data).collect()}
    records = _python_records(listing_files(spark, data).collect())
    kinds = ["int", "str", "double", "int", "int", "int", "str", "str"]
    rows = [(key, [_typed_value(v, k) for v, k in zip(rec, kinds)]) for key, rec in sorted(records.items())]
    ratings = sorted(r[2] for _, r in rows if r[2] is not None)
    n = len(ratings)
    median = (ratings[(n - 1) // 2] + ratings[n // 2]) / 2
    seen, want = set(), {}
    for _, r in rows:
        pid, title, rating, count, price, _, cat, _ = r
        rating = median if rating is None else rating
        if title is None or price is None or not (rating >= 4.0 and price > 1000) or pid in seen:
            continue
        seen.add(pid)
        text = "42" if pid is None else f"42:{pid}"
        q = 1 + int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 10
        want[pid] = (pid, title, rating, count or 0, price, cat, price, q, price * q)
    assert got == want


def test_csv_export_round_trip(spark, work_dir):
    data = table_dir("odd")
    target = os.path.join(work_dir.replace("file:", ""), "export-test")
    listings = product_listings(spark, data)
    csv_files.write_csv(listings.limit(10), target)
    back = catalogue.csv_export(spark, data, output=target)
    want = listings.withColumn("rating", F.nanvl("rating", F.lit(None).cast("double")))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert csv_files.read_csv(spark, target, PRODUCT_LISTINGS_SCHEMA).count() == listings.count()


def test_profiles_agree(spark):
    listings = product_listings(spark, table_dir("odd"))
    profile = {r.column_name: r for r in profiling.catalogue_profile(listings).collect()}
    n = listings.count()
    assert all(r.non_null_count + r.missing_count == n for r in profile.values())
    assert [r.column_name for r in sorted(profile.values(), key=lambda r: r.position)] == listings.columns
    assert profile["rating"].missing_count == listings.where(F.col("rating").isNull() | F.isnan("rating")).count()


def test_read_csv_inferred_types_and_order(spark, work_dir):
    # Made-up CSV files with NA tokens, a quoted comma, a quoted line break and integers written as 1.0.
    folder = os.path.join(work_dir.replace("file:", ""), "inferred")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write('id,name,score,price\r\n1,"x, y",4.5,10.0\r\n2,"multi\nline",NA,20\r\n3,plain,N/A,\r\n')
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("id,name,score,price\n4,z,3,5\n")
    df = csv_files.read_csv_inferred(spark, folder)
    types = dict(df.dtypes)
    assert (types["id"], types["name"], types["score"], types["price"]) == ("bigint", "string", "double", "bigint")
    rows = df.orderBy("src_order.file", "src_order.position").collect()
    assert [r.id for r in rows] == [1, 2, 3, 4]
    assert rows[0].name == "x, y" and rows[1].name == "multi\nline" and rows[1].score is None
    assert rows[2].price is None and rows[0].price == 10


def test_exports_read_from_plain_files(spark, work_dir):
    # Made-up export files stored as plain files, not unpacked from a table.
    folder = os.path.join(work_dir.replace("file:", ""), "plain-exports", "000")
    os.makedirs(folder, exist_ok=True)
    header = ",".join(exports.EXPORT_COLUMNS)
    with open(os.path.join(folder, "listing-1.csv"), "w", newline="") as f:
        f.write(f"{header}\r\n7,A,4.2,3,1200,1100,c,s\r\n8,B,NA,,1300,1200,c,s\r\n")
    records = exports.scan_exports(spark, os.path.dirname(folder), unpacked=False).collect()
    assert [(r.record_no, r.product_id, r.rating) for r in records] == [(1, 7, 4.2), (2, 8, None)]
    assert records[0].file_name.endswith("000/listing-1.csv")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_file_summary_matches_python(spark, folder):
    data = table_dir(folder)
    got = {r.file_name: r for r in catalogue.export_file_summary(spark, data).collect()}
    files = listing_files(spark, data).collect()
    assert set(got) == {f.file_name for f in files}
    for f in files:
        text = f.content[1:] if f.content.startswith("﻿") else f.content
        records = list(csv.reader(io.StringIO(text, newline="")))[1:]
        row = got[f.file_name]
        assert row.record_count == len(records)
        assert row.missing_fields == sum(v in exports.MISSING_TOKENS for rec in records for v in rec)
        assert row.has_bom == f.content.startswith("﻿")
        assert row.crlf == ("\r\n" in "".join(f.content.split('"')[::2]))
        assert row.bytes == len(f.content.encode("utf-8"))


def test_exact_median_of_continuous_values_matches_numpy(spark):
    import numpy as np
    from shopframe.functions.stats import exact_median_frame, grouped_exact_median

    # Made-up continuous values, nearly all distinct, with a skewed group holding half of them.
    rng = np.random.default_rng(3)
    values = rng.normal(100, 25, 4001).round(3)
    groups = ["hot" if i % 2 == 0 else f"g{i % 7}" for i in range(len(values))]
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)], "g string, v double")
    assert exact_median_frame(df, "v").first()[0] == pytest.approx(float(np.median(values)))
    got = {r.g: r.median for r in grouped_exact_median(df, ["g"], "v").collect()}
    for g in set(groups):
        want = float(np.median([v for x, v in zip(groups, values) if x == g]))
        assert got[g] == pytest.approx(want)


def test_doubles_are_written_without_exponents(spark):
    # Made-up values that Spark would otherwise print in exponent form.
    df = spark.createDataFrame([(1, 12345678.5), (2, 0.00012), (3, 4.1), (4, float("nan")), (5, None), (6, -2.5e9), (7, 1e-20),
                                (8, 0.00012345678901234567), (9, 1e21), (10, -1.5e300), (11, 12345678901.25), (12, 0.0)],
                               "id int, v double")
    got = {r.id: r.t for r in df.select("id", csv_files.plain_decimal_text(F.col("v")).alias("t")).collect()}
    assert got == {1: "12345678.5", 2: "0.00012", 3: "4.1", 4: None, 5: None, 6: "-2500000000", 7: "0." + "0" * 19 + "1",
                   8: "0.00012345678901234567", 9: "1" + "0" * 21, 10: "-15" + "0" * 299, 11: "12345678901.25", 12: "0.0"}


def test_mixed_line_ends_are_no_part_of_values(spark, work_dir):
    # Made-up exports: a header ending in LF with CRLF records, and CRLF only inside a quoted field.
    header = ",".join(exports.EXPORT_COLUMNS)
    files = spark.createDataFrame([("m.csv", f"{header}\n1,A,4.5,3,1499,1000,c,s\r\n2,B,4.5,3,1499,1000,c,t\r\n"),
                                   ("q.csv", f'{header}\n1,"A\r\nB",4.5,3,1499,1000,c,s\n')], "file_name string, content string")
    folder = exports.unpack_exports(files, os.path.join(tempfile.mkdtemp(dir=work_dir.replace("file:", "")), "exports"))
    raw = exports.read_raw_records(spark, folder)
    rows = exports.type_records(raw).orderBy("file_name", "record_no").collect()
    assert [(r.title, r.seller) for r in rows][:2] == [("A", "s"), ("B", "t")] and len(rows) == 3
    assert {r.file_name: r.crlf for r in exports.export_file_summary(files, raw).collect()} == {"m.csv": True, "q.csv": False}


def test_written_fields_are_quoted_where_needed(spark, work_dir):
    # Made-up text with every character that needs quotes.
    texts = [" edge", "edge ", "a,b", 'say "x"', "two\nlines", "", None, "plain", "\ttab"]
    df = spark.createDataFrame([(i, t, -i) for i, t in enumerate(texts)], "id int, t string, place int")
    target = os.path.join(work_dir.replace("file:", ""), "quoted.csv")
    csv_files.write_csv_file(df, target, order_by="place")
    with open(target, newline="") as f:
        lines = f.read()
    assert lines == ('id,t\n8,"\ttab"\n7,plain\n6,\n5,""\n4,"two\nlines"\n3,"say ""x"""\n2,"a,b"\n1,"edge "\n0," edge"\n')
    back = csv_files.read_csv(spark, target, "id int, t string").orderBy("id").collect()
    assert [r.t for r in back] == texts


def test_inferred_types_lose_no_value(spark, work_dir):
    # Made-up values: an integer beyond bigint, and further ways to write a missing value.
    folder = os.path.join(work_dir.replace("file:", ""), "inferred-large")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("big,n\n99999999999999999999,1\n5,NULL\n6,#N/A\n7,nan\n8,<NA>\n")
    df = csv_files.read_csv_inferred(spark, folder)
    assert dict(df.dtypes)["big"] == "string" and dict(df.dtypes)["n"] == "bigint"
    assert [(r.big, r.n) for r in df.orderBy("src_order.position").collect()][:2] == [("99999999999999999999", 1), ("5", None)]
