"""Streaming reports over arriving order lines.

Every function takes the landing folder and a state folder (checkpoints and
sinks live below it), processes all lines that have landed, and returns the
report as it stands. Running it again after more files land continues from
the saved progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.dates import month_of, parse_order_date, utc_date
from shopframe.functions.measures import rounded
from shopframe.functions.text import non_empty
from shopframe.operators import sales_audits as audits
from shopframe.sources.tables import ORDER_LINES_SCHEMA
from shopframe.streaming.runner import (MergedTable, order_line_stream, read_partials, run_available,
                                        write_batch_partition)


#: Key ranges that customer tables are kept in.
CUSTOMER_PARTS = 64


def _summed(keys: list[str], *sums: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rows of the same ``keys`` by adding up the ``sums`` columns."""
    return lambda rows: rows.groupBy("part", *keys).agg(*[F.sum(c).alias(c) for c in sums])


def streaming_monthly_trend(spark: SparkSession, landing_dir: str, state_dir: str,
                            files_per_batch: int = 100) -> DataFrame:
    """Monthly sales, profit and distinct orders, kept current as lines (late ones included) arrive.

    A batch updates only the months it has lines of: their sums, and their
    distinct orders. Late lines update their month, and batch boundaries do not
    matter.
    """
    sums = MergedTable(spark, f"{state_dir}/month_sums",
                       "order_month string, sales decimal(28,4), profit decimal(28,4)")
    orders = MergedTable(spark, f"{state_dir}/month_orders", "order_month string, order_id string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        month = month_of(parse_order_date("order_date"))
        lines = batch.select(month.alias("order_month"), F.coalesce(month, F.lit("none")).alias("part"),
                             "order_id", "sales", "profit").persist()
        merge = _summed(["order_month"], "sales", "profit")
        sums.update(merge(lines), batch_id, merge)
        orders.update(lines.where(F.col("order_id").isNotNull()).select("order_month", "order_id", "part"),
                      batch_id, DataFrame.distinct)
        lines.unpersist()

    run_available(order_line_stream(spark, landing_dir, files_per_batch), f"{state_dir}/checkpoint", handle)
    counts = orders.read().groupBy(F.col("order_month").alias("month")).agg(F.count(F.lit(1)).alias("unique_orders"))
    months = sums.read()
    joined = months.join(counts, months["order_month"].eqNullSafe(counts["month"]), "left")
    return joined.select("order_month", rounded(F.col("sales")).alias("total_sales"),
                         rounded(F.col("profit")).alias("total_profit"),
                         F.coalesce("unique_orders", F.lit(0)).cast("bigint").alias("unique_orders")).orderBy(
        F.asc_nulls_first("order_month"))


def streaming_region_totals(spark: SparkSession, landing_dir: str, state_dir: str,
                            files_per_batch: int = 100) -> DataFrame:
    """Running line count, sales, profit and latest arrival per region.

    A stateful streaming aggregation keeps exact decimal sums per region in
    the checkpointed state store; after each batch the full totals table is
    written as that batch's version of the sink, and the report reads the
    newest version.
    """
    sink = f"{state_dir}/region_totals"
    totals = order_line_stream(spark, landing_dir, files_per_batch).groupBy("region").agg(
        F.count(F.lit(1)).alias("order_line_count"), F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"), F.max("ingested_at").alias("last_ingested_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, sink, batch_id)

    run_available(totals, f"{state_dir}/checkpoint", handle, output_mode="complete")
    versions = read_partials(spark, sink, "region string, order_line_count bigint, sales decimal(28,4), "
                                          "profit decimal(28,4), last_ingested_at timestamp")
    latest = versions.where(F.col("batch_id") == versions.select(F.max("batch_id")).scalar())
    return latest.select("region", "order_line_count", rounded(F.col("sales")).alias("total_sales"),
                         rounded(F.col("profit")).alias("total_profit"), "last_ingested_at")


def streaming_quality_counts(spark: SparkSession, landing_dir: str, state_dir: str,
                             files_per_batch: int = 100) -> DataFrame:
    """Per arrival day (UTC date of ingested_at): lines, incomplete lines and invalid lines."""
    path = f"{state_dir}/quality_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        gated = audits.with_reject_reason(batch)
        incomplete = F.col("reject_reason").isin(
            "null_row_id", "empty_order_id", "empty_order_date", "empty_customer_id", "empty_product_id",
            "null_sales", "null_profit")
        invalid = (F.col("sales") <= 0) | (F.col("quantity") <= 0)
        counts = gated.groupBy(utc_date("ingested_at").alias("arrival_date")).agg(
            F.count(F.lit(1)).alias("line_count"), F.count_if(incomplete).alias("incomplete_lines"),
            F.count_if(F.coalesce(invalid, F.lit(False))).alias("invalid_lines"))
        write_batch_partition(counts, path, batch_id)

    run_available(order_line_stream(spark, landing_dir, files_per_batch), f"{state_dir}/checkpoint", handle)
    partials = read_partials(spark, path, "arrival_date date, line_count bigint, incomplete_lines bigint, "
                                          "invalid_lines bigint")
    return partials.groupBy("arrival_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("line_count", "incomplete_lines", "invalid_lines")]).orderBy(
        "arrival_date")


def streaming_high_value_lines(spark: SparkSession, landing_dir: str, state_dir: str, region: str = "West",
                               category: str = "Technology", threshold: float = 500,
                               files_per_batch: int = 100) -> DataFrame:
    """Each matching line once per arrival, appended through the exactly-once file sink."""
    from decimal import Decimal

    sink = f"{state_dir}/high_value_lines"
    matches = order_line_stream(spark, landing_dir, files_per_batch).where(
        (F.col("region") == region) & (F.col("category") == category)
        & (F.col("sales") > F.lit(Decimal(str(threshold))))
    ).select("row_id", "order_id", "customer_name", F.col("sales").cast("double").alias("sales"),
             F.col("profit").cast("double").alias("profit"), "ingested_at")
    run_available(matches, f"{state_dir}/checkpoint", sink_path=sink)
    return spark.read.schema("row_id bigint, order_id string, customer_name string, sales double, "
                             "profit double, ingested_at timestamp").parquet(sink)


def streaming_customer_spend(spark: SparkSession, landing_dir: str, state_dir: str,
                             files_per_batch: int = 100) -> DataFrame:
    """Total spend, distinct orders and lines per customer account, kept current as lines arrive.

    The customer table ``<state_dir>/customers`` holds one row per customer.
    A batch updates its customers there: it adds its sums and the number of
    orders not seen before. Customers are kept in ``CUSTOMER_PARTS`` key ranges;
    ranges without lines in the batch stay untouched.
    """
    customers = MergedTable(spark, f"{state_dir}/customers",
                            "customer_id string, sales decimal(28,4), orders bigint, lines bigint")
    orders = MergedTable(spark, f"{state_dir}/customer_orders", "customer_id string, order_id string, first_batch bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(non_empty("customer_id")).select(
            "customer_id", "order_id", "sales",
            F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_PARTS)).cast("string").alias("part")).persist()
        pairs = lines.where(F.col("order_id").isNotNull()).select(
            "customer_id", "order_id", F.lit(batch_id).cast("bigint").alias("first_batch"), "part")
        orders.update(pairs, batch_id, lambda rows: rows.groupBy("part", "customer_id", "order_id").agg(
            F.min("first_batch").alias("first_batch")))
        new_orders = orders.read_parts(pairs).where(F.col("first_batch") == batch_id).select(
            "customer_id", F.lit(None).cast("decimal(18,4)").alias("sales"), F.lit(1).alias("orders"),
            F.lit(0).alias("lines"), "part")
        bought = lines.select("customer_id", "sales", F.lit(0).alias("orders"), F.lit(1).alias("lines"), "part")
        merge = _summed(["customer_id"], "sales", "orders", "lines")
        customers.update(merge(bought.unionByName(new_orders)), batch_id, merge)
        lines.unpersist()

    run_available(order_line_stream(spark, landing_dir, files_per_batch), f"{state_dir}/checkpoint", handle)
    return customers.read().select("customer_id", rounded(F.col("sales")).alias("total_spend"),
                                   F.col("orders").alias("total_orders"), F.col("lines").alias("line_count"))


def streaming_late_line_report(spark: SparkSession, landing_dir: str, state_dir: str, max_days: int = 7,
                               files_per_batch: int = 100) -> DataFrame:
    """Daily on-time sales by order date; lines arriving more than ``max_days`` late are only counted.

    Whether a line is on time depends only on its own order date and arrival
    time. Once the latest arrival lies more than ``max_days`` after a day, no
    further on-time line is due: its totals are closed, that is written once to
    ``<state_dir>/closed_days`` and read from there later on. Should a file with
    on-time lines for a closed day still land, they are added on top.
    """
    path, closed_path = f"{state_dir}/daily", f"{state_dir}/closed_days"
    totals = "order_date date, on_time_lines bigint, on_time_sales decimal(28,4), late_lines bigint"
    names = ["on_time_lines", "on_time_sales", "late_lines"]

    def daily() -> DataFrame:
        """Closed totals, and what batches have written about each day since it was closed."""
        closed = read_partials(spark, closed_path, totals)
        through = closed.select(F.col("order_date").alias("day"), F.col("batch_id").alias("through"))
        since = read_partials(spark, path, totals).join(through, F.col("order_date") == F.col("day"), "left").where(
            F.col("through").isNull() | (F.col("batch_id") > F.col("through")))
        return closed.select("order_date", *names).unionByName(since.select("order_date", *names))

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(parse_order_date("order_date").alias("order_date"),
                             utc_date("ingested_at").alias("arrival"), "sales").persist()
        on_time = F.datediff("arrival", "order_date") <= max_days
        write_batch_partition(dated.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
            F.count_if(on_time).alias("on_time_lines"), F.sum(F.when(on_time, F.col("sales"))).alias("on_time_sales"),
            F.count_if(~on_time).alias("late_lines")), path, batch_id)
        latest = dated.agg(F.max("arrival")).first()[0]
        dated.unpersist()
        # A repeated batch closes the same days again, from the same partial totals.
        closed_before = read_partials(spark, closed_path, totals).where(F.col("batch_id") < batch_id)
        due = read_partials(spark, path, totals).where(
            (F.col("batch_id") <= batch_id) & (F.date_add("order_date", max_days) < F.lit(latest)))
        write_batch_partition(due.join(closed_before, "order_date", "left_anti").groupBy("order_date").agg(
            *[F.sum(c).cast(due.schema[c].dataType).alias(c) for c in names]), closed_path, batch_id)

    run_available(order_line_stream(spark, landing_dir, files_per_batch), f"{state_dir}/checkpoint", handle)
    return daily().groupBy("order_date").agg(
        F.sum("on_time_lines").alias("on_time_lines"), rounded(F.sum("on_time_sales")).alias("on_time_sales"),
        F.sum("late_lines").alias("late_lines")).orderBy("order_date")


def closed_order_dates(spark: SparkSession, state_dir: str) -> DataFrame:
    """Order dates whose totals :func:`streaming_late_line_report` has closed."""
    return read_partials(spark, f"{state_dir}/closed_days", "order_date date").select("order_date")


def incremental_order_lines_load(spark: SparkSession, landing_dir: str, state_dir: str,
                                 files_per_batch: int = 100) -> DataFrame:
    """Keep each delivered line once in the target table, with its earliest arrival.

    Copies of a line share their order date, so the target is kept in parts by
    order month, and a batch reads and writes only the months of its lines.
    The earliest arrival wins in whatever order copies land.
    """
    columns = audits.LINE_COLUMNS
    target = MergedTable(spark, f"{state_dir}/order_lines", ORDER_LINES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(month_of(parse_order_date("order_date")), F.lit("none"))
        target.update(batch.withColumn("part", month), batch_id, lambda rows: rows.groupBy("part", *columns).agg(
            F.min("ingested_at").alias("ingested_at")))

    run_available(order_line_stream(spark, landing_dir, files_per_batch), f"{state_dir}/checkpoint", handle)
    return target.read().select(*columns, "ingested_at")
