"""Column types of CSV exports with arbitrary headers, as a reader without a schema would infer them.

All exports are parsed in one scan by Spark's CSV reader, with as many text
columns as the widest header has. The headers themselves are taken from the
start of each file's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.text import strip_edges
from shopframe.sources.csv_files import DEFAULT_MISSING_TOKENS
from shopframe.sources.listing_exports import NUMBER_TEXT, plain_line_ends, unpack_exports

WHOLE_NUMBER = r"^[+-]?\d+$"
BYTE_ORDER_MARK = "﻿"
#: The first record: quoted parts, which may hold line breaks, and anything else up to a line end.
FIRST_RECORD = r'^(?:"[^"]*+"|[^"\n]++)*+'
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _plain_text(content: Column) -> Column:
    """File text with LF line ends, and without a byte-order mark and blank lines at its start."""
    return F.regexp_replace(plain_line_ends(content), f"^{BYTE_ORDER_MARK}?\n*", "")


def export_headers(files: DataFrame) -> DataFrame:
    """``file_name``, ``header`` (the first record) and ``width``, its number of fields; files without a header are left out."""
    header = F.regexp_extract("content", FIRST_RECORD, 0)
    commas = F.regexp_count(F.regexp_replace("header", '"[^"]*"', ""), F.lit(","))
    return files.select("file_name", header.alias("header")).where("header != ''").withColumn("width", commas + 1)


def _columns(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(width))


def infer_export_types(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """One row per (file_name, content) file and header column: its type and how many fields are missing.

    ``folder`` is a new folder for the unpacked files. Fields that short
    records lack, and the usual texts for missing values, are missing and never
    change a type. The others make a column bigint if all are whole numbers that
    fit, else double if all are numbers and no whole number is too large, else
    string; edge white space is ignored. A column without values is double.
    """
    plain = files.select("file_name", _plain_text(F.col("content")).alias("content"))
    headers = export_headers(plain)
    widest = headers.agg(F.max("width")).first()[0] or 1
    names = F.from_csv("header", F.lit(_columns(widest)), {**CSV_OPTIONS, "header": "false"})
    named = headers.select("file_name", F.posexplode(F.slice(
        F.array(*[F.coalesce(names[f"c{i}"], F.lit("")) for i in range(widest)]), F.lit(1), F.col("width"))).alias("position", "column_name"))

    unpack_exports(plain, folder)
    records = spark.read.schema(f"{_columns(widest)}, file_name string").options(**CSV_OPTIONS).csv(folder)
    fields = records.select("file_name", F.posexplode(F.array(*[f"c{i}" for i in range(widest)])).alias("position", "field"))
    value = strip_edges(F.when(~F.col("field").isin(*DEFAULT_MISSING_TOKENS), F.col("field")))
    fits = value.try_cast("bigint").isNotNull()
    counted = fields.groupBy("file_name", "position").agg(
        F.count(value).alias("value_count"), F.count_if(value.isNull()).alias("missing_count"),
        F.count_if(value.rlike(WHOLE_NUMBER) & fits).alias("whole_numbers"),
        F.count_if(value.rlike(NUMBER_TEXT) & (~value.rlike(WHOLE_NUMBER) | fits)).alias("numbers"))
    values = F.coalesce("value_count", F.lit(0))
    inferred = (F.when((values > 0) & (F.col("whole_numbers") == values), "bigint")
                .when((values == 0) | (F.col("numbers") == values), "double").otherwise("string"))
    return named.join(counted, ["file_name", "position"], "left").select(
        "file_name", (F.col("position") + 1).alias("position"), "column_name", inferred.alias("inferred_type"),
        values.alias("value_count"), F.coalesce("missing_count", F.lit(0)).alias("missing_count"))
