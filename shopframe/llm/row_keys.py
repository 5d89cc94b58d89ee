"""A lasting identity for table rows, for operators that judge rows apart from their wide columns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.session import work_path

#: Names of the two key columns.
ROW_KEY = ["_row_file", "_row_number"]


def with_row_key(df: DataFrame) -> DataFrame:
    """Add the columns ``ROW_KEY``, which tell any two rows apart and never change between scans.

    They name a row's place in its Parquet file, so several passes over a table
    can be joined without storing or shuffling its text first. A table that is
    not read straight from Parquet files is written to the shared work folder
    and read back; the caller may remove that folder when the job is done.
    """
    key = [F.xxhash64("_metadata.file_path").alias(ROW_KEY[0]), F.col("_metadata.row_index").alias(ROW_KEY[1])]
    try:
        return df.select("*", *key)
    except AnalysisException:
        path = work_path(df.sparkSession, "rows", fresh=True)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select("*", *key)
