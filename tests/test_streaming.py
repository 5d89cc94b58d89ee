"""Streaming jobs: stop after part of the arrivals, resume, and end equal to the batch report."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopframe.operators import catalogue_cleaning, sales_audits, sales_reports
from shopframe.session import list_folders
from shopframe.sources import listing_exports
from shopframe.sources.tables import listing_files, order_lines
from shopframe.streaming import catalogue_stream, order_streams
from tests.compare import assert_same_rows
from tests.conftest import table_dir


def land_by_quarter(lines, folder, quarters):
    """Write the given arrival quarters as separate files, oldest first."""
    for q in quarters:
        part = lines.where(F.date_format("ingested_at", "yyyy-Q") == q).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/q={q}")


@pytest.fixture(scope="module")
def arrivals(spark, work_dir):
    lines = order_lines(spark, table_dir("sf0.001"))
    quarters = sorted(r[0] for r in lines.select(F.date_format("ingested_at", "yyyy-Q")).distinct().collect())
    return lines, quarters


def run_with_restart(spark, work_dir, arrivals, job):
    lines, quarters = arrivals
    root = tempfile.mkdtemp(prefix="stream-", dir=work_dir.replace("file:", ""))
    half = len(quarters) // 2
    state = f"file://{root}/state"
    land_by_quarter(lines, f"{root}/landing", quarters[:half])
    job(spark, f"{root}/landing", state, files_per_batch=3)
    land_by_quarter(lines, f"{root}/landing", quarters[half:])
    return job(spark, f"{root}/landing", state, files_per_batch=2)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_trend_stream(spark, work_dir, arrivals):
    got = run_with_restart(spark, work_dir, arrivals, order_streams.streaming_monthly_trend)
    assert rows(got) == rows(sales_reports.monthly_trend(arrivals[0]))


def test_region_totals_stream(spark, work_dir, arrivals):
    got = run_with_restart(spark, work_dir, arrivals, order_streams.streaming_region_totals)
    want = arrivals[0].groupBy("region").agg(
        F.count(F.lit(1)), F.round(F.sum("sales"), 2).cast("double"), F.round(F.sum("profit"), 2).cast("double"),
        F.max("ingested_at"))
    assert_same_rows(rows(got), rows(want))


def test_quality_counts_stream(spark, work_dir, arrivals):
    got = run_with_restart(spark, work_dir, arrivals, order_streams.streaming_quality_counts)
    lines = sales_audits.with_reject_reason(arrivals[0])
    total = sum(r.line_count for r in got.collect())
    assert total == arrivals[0].count()
    incomplete = lines.where(F.col("reject_reason").isNotNull() & ~F.col("reject_reason").startswith("nonpositive"))
    assert sum(r.incomplete_lines for r in got.collect()) == incomplete.count()
    assert sum(r.invalid_lines for r in got.collect()) == lines.where("sales <= 0 or quantity <= 0").count()


def test_high_value_lines_stream(spark, work_dir, arrivals):
    got = run_with_restart(spark, work_dir, arrivals, order_streams.streaming_high_value_lines)
    want = sales_reports.high_value_lines(arrivals[0])
    assert sorted(rows(got.drop("ingested_at")), key=str) == sorted(rows(want), key=str)


def test_customer_spend_stream(spark, work_dir, arrivals):
    got = run_with_restart(spark, work_dir, arrivals, order_streams.streaming_customer_spend)
    summary = sales_reports.customer_summary(arrivals[0]).select("customer_id", "total_spend", "order_count",
                                                                 "line_count")
    assert_same_rows(rows(got), rows(summary))


def late_lines_by_day(lines):
    day, arrival = sales_reports.parse_order_date("order_date"), F.to_date("ingested_at")
    on_time = F.datediff(arrival, day) <= 7
    return lines.groupBy(day.alias("order_date")).agg(
        F.count_if(on_time), F.round(F.sum(F.when(on_time, F.col("sales"))), 2).cast("double"),
        F.count_if(~on_time)).where("order_date is not null").orderBy("order_date")


def test_late_line_report_stream(spark, work_dir, arrivals):
    got = run_with_restart(spark, work_dir, arrivals, order_streams.streaming_late_line_report)
    assert rows(got) == rows(late_lines_by_day(arrivals[0]))


def test_days_are_closed_once(spark, work_dir, arrivals):
    lines, quarters = arrivals
    root = tempfile.mkdtemp(prefix="stream-", dir=work_dir.replace("file:", ""))
    closed = []
    for part in (quarters[:4], quarters[4:6]):
        land_by_quarter(lines, f"{root}/landing", part)
        order_streams.streaming_late_line_report(spark, f"{root}/landing", f"{root}/state")
        closed.append([r.order_date for r in order_streams.closed_order_dates(spark, f"{root}/state").collect()])
    seen = lines.where(F.date_format("ingested_at", "yyyy-Q").isin(quarters[:6]))
    latest = seen.select(F.to_date(F.max("ingested_at"))).first()[0]
    due = {r.order_date for r in late_lines_by_day(seen).collect() if (latest - r.order_date).days > 7}
    assert set(closed[0]) < set(closed[1]) == due and len(closed[1]) == len(due)
    # An on-time line for a closed day that lands late is still counted.
    late = lines.where(F.date_format("ingested_at", "yyyy-Q") == quarters[0]).limit(50)
    late.write.parquet(f"{root}/landing/q=again")
    got = order_streams.streaming_late_line_report(spark, f"{root}/landing", f"{root}/state")
    written = spark.read.parquet(f"{root}/landing").drop("q")
    assert rows(got) == rows(late_lines_by_day(written))


def test_earlier_copy_that_lands_later_wins(spark, work_dir, arrivals):
    lines = arrivals[0].limit(40)
    root = tempfile.mkdtemp(prefix="stream-", dir=work_dir.replace("file:", ""))
    for name, days in (("a", 0), ("b", 30), ("c", -30)):
        moved = lines.withColumn("ingested_at", F.col("ingested_at") + F.make_interval(days=F.lit(days)))
        moved.write.parquet(f"{root}/landing/part={name}")
        got = order_streams.incremental_order_lines_load(spark, f"{root}/landing", f"{root}/state")
    want = sales_audits.redelivered_line_dedup(moved)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_load_stream(spark, work_dir, arrivals):
    got = run_with_restart(spark, work_dir, arrivals, order_streams.incremental_order_lines_load)
    want = sales_audits.redelivered_line_dedup(arrivals[0])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_catalogue_stream_equals_batch(spark, work_dir):
    data = table_dir("sf0.01")
    # Two made-up exports that mix line ends.
    line = "{0},Brand {0},4.9,10,{0},{0},c,s"
    mixed = [(f"exports/{name}.csv", ",".join(listing_exports.EXPORT_COLUMNS) + first + "\r\n".join(map(line.format, ids)) + last)
             for name, first, last, ids in (("000/m", "\n", "\n", range(90001, 90009)), ("999/m", "\r\n", "\n1\n", range(90005, 90012)))]
    files = listing_files(spark, data).unionByName(spark.createDataFrame(mixed, "file_name string, content string"))
    names = sorted(r[0] for r in files.select("file_name").collect())
    root = tempfile.mkdtemp(prefix="catalogue-", dir=work_dir.replace("file:", ""))
    half = len(names) // 2
    files.where(F.col("file_name").isin(names[:half])).write.partitionBy("file_name").text(f"{root}/landing")
    catalogue_stream.streaming_catalogue_clean(spark, f"{root}/landing", f"{root}/state", files_per_batch=3)
    files.where(F.col("file_name").isin(names[half:])).write.mode("append").partitionBy("file_name").text(
        f"{root}/landing")
    got = catalogue_stream.streaming_catalogue_clean(spark, f"{root}/landing", f"{root}/state", files_per_batch=2)
    records = listing_exports.scan_exports(
        spark, listing_exports.unpack_exports(files, f"{root}/all"))
    records = spark.createDataFrame(records.collect(), records.schema)
    want = catalogue_cleaning.clean_catalogue(records, order_by=["file_name", "record_no"])
    assert want.where("product_id between 90001 and 90011").count() == 11
    assert sorted(rows(got), key=str) == sorted(rows(want), key=str)


def test_many_small_exports_are_one_batch(spark, work_dir):
    root = tempfile.mkdtemp(prefix="exports-", dir=work_dir.replace("file:", ""))
    text = F.concat(F.lit(",".join(listing_exports.EXPORT_COLUMNS) + "\n"), F.col("id"), F.lit(",Brand,4.5,1,2000,2000,c,s"))
    spark.range(101, numPartitions=1).select(F.concat(F.lit("e"), "id").alias("file_name"), text.alias("content")).write.partitionBy(
        "file_name").text(f"{root}/landing")
    assert catalogue_stream.streaming_catalogue_clean(spark, f"{root}/landing", f"{root}/state").count() == 101
    assert len(list_folders(spark, f"{root}/state/candidates/batch_id=*")) == 1
