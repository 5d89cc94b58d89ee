"""Writing tables as CSV and reading them back.

Output is CSV with one header line, comma separator and double-quote quoting
with doubled quotes. A null is an empty unquoted field and an empty string a
quoted empty field, so the two stay apart on the way back. Floating-point
values are written in plain decimal notation. Writing replaces whatever was at
the target before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from shopframe.session import concatenate_files, list_folders, remove_own_folder, replace_file, work_path

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # Stands for an unquoted empty field, so that a quoted one can be read as empty text.
    "nullValue": "\u0001",
    "emptyValue": "",
}


def plain_decimal_text(c: Column) -> Column:
    """A double as plain decimal text (no exponent) with all its digits; NaN and null become null."""
    value = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    text = value.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, "0")
    fraction = F.substring(digits, exponent + 2, F.length(digits))
    large = F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), fraction))
    plain = F.concat(F.when(value < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)


def _field_text(field: StructField) -> Column:
    """A value as it stands in the file: null as nothing, text quoted where it must or would lose its edge spaces."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = plain_decimal_text(value)
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]|^\s|\s$|^$'), quoted).otherwise(text), F.lit(""))


def _header(fields: list[StructField]) -> str:
    return ",".join(f.name if not set(f.name) & set('",\r\n') else '"' + f.name.replace('"', '""') + '"' for f in fields)


def _line(fields: list[StructField]) -> Column:
    return F.concat_ws(",", *[_field_text(field) for field in fields]).alias("line")


def _write_lines(lines: DataFrame, path: str) -> None:
    """Write one file per partition, whatever limit the session sets on the rows of a file."""
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV files with a header each and no index column, replacing old output."""
    fields = df.schema.fields
    line = _line(fields)
    # The first row of each partition, and so of each file, brings the header along.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    _write_lines(df.select(F.when(first, F.concat(F.lit(_header(fields) + "\n"), line)).otherwise(line).alias("line")), path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        _write_lines(spark.range(1, numPartitions=1).select(F.lit(_header(fields)).alias("line")), path)
    return path


def write_csv_file(df: DataFrame, path: str, order_by: str) -> str:
    """Write ``df`` as the one CSV file ``path``, its rows in the order of the column ``order_by``, which is not written.

    Spark sorts and writes the lines in parts, in parallel. These are then
    copied one after another into a file beside ``path``, a buffer at a time,
    which takes the place of an earlier ``path`` only when it is complete.
    """
    spark = df.sparkSession
    fields = [field for field in df.schema.fields if field.name != order_by]
    parts, unfinished = work_path(spark, "csv_parts", fresh=True), f"{path}.{uuid.uuid4().hex[:12]}.unfinished"
    _write_lines(df.orderBy(order_by).select(_line(fields)), f"{parts}/rows")
    _write_lines(spark.range(1, numPartitions=1).select(F.lit(_header(fields)).alias("line")), f"{parts}/header")
    # Parts are numbered in sorting order, with at least five digits.
    rows = sorted(list_folders(spark, f"{parts}/rows/part-*"), key=lambda name: int(name.rsplit("/part-", 1)[1].split("-")[0]))
    concatenate_files(spark, [*list_folders(spark, f"{parts}/header/part-*"), *rows], unfinished)
    replace_file(spark, unfinished, path)
    remove_own_folder(spark, parts)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a known schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


# Field texts read as missing by default.
DEFAULT_MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
_INTEGER_TEXT = r"^([+-]?\d+)(?:\.0*)?$"
_NUMBER_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def read_csv_inferred(spark: SparkSession, path: str, missing_tokens=tuple(DEFAULT_MISSING_TOKENS),
                      multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header into typed columns, keeping source order.

    Every field is read as text (quotes doubled, quoted line breaks allowed
    when ``multi_line``), the missing-value tokens become null, and each
    column gets the narrowest of bigint, double or string that holds all its
    present values (whole numbers beyond bigint stay text, as a double would
    round them); the choice is made in one aggregate pass over the data.
    ``src_order`` (file path, then position in the file) restores file order
    for first-row rules; drop it before export.
    """
    raw = (spark.read.option("header", True).option("multiLine", multi_line)
           .option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    columns = raw.columns
    nulled = raw.select(*[F.when(~F.col(f"`{c}`").isin(*missing_tokens), F.col(f"`{c}`")).alias(c)
                          for c in columns],
                        F.struct(F.col("_metadata.file_path").alias("file"),
                                 F.monotonically_increasing_id().alias("position")).alias("src_order"))
    checks = []
    for i, c in enumerate(columns):
        value = F.col(f"`{c}`")
        integer = F.regexp_extract(value, _INTEGER_TEXT, 1)
        too_large = (integer != "") & integer.try_cast("bigint").isNull()
        checks.append(F.count_if(value.isNotNull() & ((integer == "") | too_large)).alias(f"_i{i}"))
        checks.append(F.count_if(value.isNotNull() & (~value.rlike(_NUMBER_TEXT) | too_large)).alias(f"_d{i}"))
    type_checks = nulled.agg(*checks).first()
    typed = []
    for i, c in enumerate(columns):
        value = F.col(f"`{c}`")
        if type_checks[f"_i{i}"] == 0:
            typed.append(F.regexp_extract(value, _INTEGER_TEXT, 1).try_cast("bigint").alias(c))
        elif type_checks[f"_d{i}"] == 0:
            typed.append(value.try_cast("double").alias(c))
        else:
            typed.append(value.alias(c))
    return nulled.select(*typed, "src_order")
