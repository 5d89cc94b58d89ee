"""Profiles of a table: shape, first rows, schema, missing values, repeated keys.

Each profile is one aggregate over the input, so it reads the table once
whatever the number of columns; the wide result is turned into one row per
column with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(field):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_cols"))


def preview_rows(df: DataFrame, n: int = 5, order_by: str = "line_no") -> DataFrame:
    """The first ``n`` rows in file order (a per-partition top-n, not a full sort)."""
    return df.orderBy(F.asc_nulls_first(order_by)).limit(n)


def catalogue_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, present and missing counts, and the row count.

    NaN counts as missing in floating-point columns.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.col("_rows") - F.col(f"_m{i}")).alias("non_null_count"),
            F.col(f"_m{i}").alias("missing_count"), F.col("_rows").alias("row_count"),
        ) for i, f in enumerate(fields)
    ])
    return wide.select(F.inline(rows))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type and count of present values."""
    return catalogue_profile(df).select("position", "column_name", "data_type", "non_null_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts in floating-point columns)."""
    return catalogue_profile(df).select("column_name", F.col("missing_count").alias("null_count"))


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Only the columns with at least one missing value."""
    return null_counts(df).where(F.col("null_count") > 0)


def duplicate_key_count(df: DataFrame, keys=("product_id",)) -> DataFrame:
    """Rows minus distinct keys, null keys counting as one value."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("duplicate_count"))
