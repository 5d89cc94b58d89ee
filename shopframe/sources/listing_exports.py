"""Catalogue CSV exports: unpacking, reading, typing and auditing them.

Exports are CSV files with the header
``product_id,title,rating,ratings_count,initial_price,final_price,category,seller``,
RFC 4180 quoting (doubled quotes, quoted fields may hold commas, line breaks
and edge spaces), LF or CRLF line ends and an optional byte-order mark.

They are read with Spark's own CSV reader in multi-line mode: each file is one
split, parsed in order, so ``monotonically_increasing_id`` within a file
follows record order and gives the record position. When the exports are
held as a table of (file_name, content) rows, :func:`unpack_exports` writes
them out as files first; each row becomes one file in its own folder
``file_name=<name>``, which the reader turns back into the ``file_name``
column. Export files stored as plain files below a folder are named by
their path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header of every catalogue export, in file order.
EXPORT_COLUMNS = ["product_id", "title", "rating", "ratings_count", "initial_price", "final_price",
                  "category", "seller"]
INTEGER_COLUMNS = ["product_id", "ratings_count", "initial_price", "final_price"]
DOUBLE_COLUMNS = ["rating"]
# Field texts that mean "missing" in the exports.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN", "n/a", "None"]

_CORRUPT = "_corrupt_record"
# An integer, optionally written with a zero fraction such as 1499.0.
INTEGER_TEXT = r"^([+-]?\d+)(?:\.0*)?$"
# A plain decimal number, optionally with an exponent.
NUMBER_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def plain_line_ends(content: Column) -> Column:
    """``content`` with every CRLF outside quoted fields turned into LF."""
    # Splitting at the quotes puts what is outside quoted fields at the even places.
    parts = F.transform(F.split(content, '"', -1), lambda part, place: F.when(
        place % 2 == 0, F.replace(part, F.lit("\r\n"), F.lit("\n"))).otherwise(part))
    return F.array_join(parts, '"')


def unpack_exports(files: DataFrame, folder: str) -> str:
    """Write each (file_name, content) row as one file below a new ``folder``; returns ``folder``.

    Line ends become LF, since the reader expects one kind per file and
    exports mix them. The folder must not exist yet; nothing already stored is
    replaced.
    """
    files.select("file_name", plain_line_ends(F.col("content")).alias("content")).write.mode("errorifexists").partitionBy("file_name").text(folder)
    return folder


def read_raw_records(spark: SparkSession, folder: str, unpacked: bool = True) -> DataFrame:
    """Parse every export below ``folder`` into raw text records.

    ``unpacked`` folders come from :func:`unpack_exports` (one
    ``file_name=<name>`` folder per export); otherwise every file below
    ``folder`` is an export and its path is its name. Columns: file_name,
    record_no (1-based position after the header), the eight header fields as
    text exactly as parsed (null for an unquoted empty field) and
    ``bad_field_count``, true when the record does not have exactly eight
    fields. A bad record never fails the read.
    """
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS) + f", {_CORRUPT} string"
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT))
    if unpacked:
        named = reader.schema(schema + ", file_name string").csv(folder)
    else:
        named = reader.schema(schema).option("recursiveFileLookup", True).csv(folder).withColumn(
            "file_name", F.col("_metadata.file_path"))
    positioned = named.withColumn("_pos", F.monotonically_increasing_id())
    in_file = Window.partitionBy("file_name").orderBy("_pos")
    return positioned.select(
        "file_name", F.row_number().over(in_file).cast("bigint").alias("record_no"), *EXPORT_COLUMNS,
        F.col(_CORRUPT).isNotNull().alias("bad_field_count"))


def is_missing(c: Column) -> Column:
    """True for null or any of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def _integer(c: str) -> Column:
    text = F.when(~is_missing(F.col(c)), F.col(c))
    return F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("bigint")


def _double(c: str) -> Column:
    text = F.when(~is_missing(F.col(c)) & F.col(c).rlike(NUMBER_TEXT), F.col(c))
    return text.try_cast("double")


def type_records(raw: DataFrame) -> DataFrame:
    """Typed catalogue records: tokens become null, integers accept a ``.0`` fraction."""
    text = [F.when(~is_missing(F.col(c)), F.col(c)).alias(c) for c in ("title", "category", "seller")]
    typed = raw.select(
        "file_name", "record_no",
        _integer("product_id").alias("product_id"), text[0],
        _double("rating").alias("rating"),
        _integer("ratings_count").alias("ratings_count"),
        _integer("initial_price").alias("initial_price"),
        _integer("final_price").alias("final_price"),
        text[1], text[2],
    )
    return typed


def scan_exports(spark: SparkSession, folder: str, unpacked: bool = True) -> DataFrame:
    """Read a folder of exports into the typed table, one row per record."""
    return type_records(read_raw_records(spark, folder, unpacked))


def parse_errors(raw: DataFrame) -> DataFrame:
    """Records with the wrong field count, or a present numeric field that is not a number."""
    bad_number = F.lit(False)
    for c in INTEGER_COLUMNS:
        bad_number = bad_number | (~is_missing(F.col(c)) & ~F.col(c).rlike(INTEGER_TEXT))
    for c in DOUBLE_COLUMNS:
        bad_number = bad_number | (~is_missing(F.col(c)) & ~F.col(c).rlike(NUMBER_TEXT))
    error = F.when(F.col("bad_field_count"), F.lit("field_count")).when(bad_number, F.lit("bad_number"))
    return raw.select("file_name", "record_no", error.alias("error")).where(F.col("error").isNotNull())


def export_file_summary(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per export file: records, missing-value fields, CRLF line ends outside quoted fields, byte-order mark, bytes."""
    missing = sum((F.when(is_missing(F.col(c)), 1).otherwise(0) for c in EXPORT_COLUMNS), F.lit(0))
    per_file = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(missing).cast("bigint").alias("missing_fields"))
    unquoted = F.regexp_replace("content", r'"[^"]*"', "")
    described = files.select(
        "file_name",
        F.coalesce(unquoted.contains("\r\n"), F.lit(False)).alias("crlf"),
        F.col("content").startswith(F.lit("﻿")).alias("has_bom"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    )
    joined = described.join(per_file, "file_name", "left")
    return joined.select(
        "file_name", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("missing_fields", F.lit(0)).cast("bigint").alias("missing_fields"),
        "crlf", "has_bom", "bytes",
    ).orderBy("file_name")
