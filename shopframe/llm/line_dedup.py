"""Removal of repeated lines by overlapping three-line windows.

A single line may repeat by chance or by design; three lines in a row rarely
do. Every three consecutive lines are hashed, windows that occur more than once
in the whole table are found by grouping, and all but the first occurrence
count as copies. The lines that copied windows cover are merged into runs and
cut out. Only hashes and line numbers are grouped and joined, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.llm.row_keys import ROW_KEY, with_row_key

WINDOW_LINES = 3
_EDGE_SPACE = " \t\r\x0b\x0c"


def _windows(lines: Column) -> Column:
    """An array with the hashes of every three consecutive lines, null where all three are blank."""
    keys = F.transform(lines, lambda line: F.xxhash64(F.trim(line, F.lit(_EDGE_SPACE))))
    blank = F.xxhash64(F.lit(""))
    shifted = [F.slice(keys, 1 + i, F.greatest(F.size(lines) - (WINDOW_LINES - 1), F.lit(0))) for i in range(WINDOW_LINES)]
    zipped = F.arrays_zip(*[column.alias(f"l{i}") for i, column in enumerate(shifted)])

    def hashed(window: Column) -> Column:
        parts = [window[f"l{i}"] for i in range(WINDOW_LINES)]
        some_text = F.greatest(*[(part != blank).cast("int") for part in parts]) == 1
        return F.when(some_text, F.struct(F.xxhash64(*parts).alias("a"), F.hash(*reversed(parts)).alias("b")))

    return F.transform(zipped, hashed)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          report: str = "line_report") -> DataFrame:
    """Cut lines out of texts that lie in a repeat of three lines seen earlier.

    Earlier means a smaller id, or a smaller line number in the same text. Lines
    are compared without white space at their ends; three blank lines are no
    repeat. Returns the table's own columns with the text shortened, and
    ``report``, a struct of ``n_lines``, ``n_removed`` and ``n_runs``.

    Null texts stay null and texts of fewer than three lines stay whole. Null
    ids come first. Of repeated rows, one keeps its lines. A column already
    called ``report`` is replaced; an empty table gives an empty result.
    """
    rows = with_row_key(docs.drop(report))
    lines = F.split(F.col(text_col).cast("string"), "\n", -1)
    place = F.struct(F.col("id"), *ROW_KEY, "line")
    windows = (rows.select(F.col(id_col).alias("id"), *ROW_KEY, F.posexplode(_windows(lines)).alias("line", "window"))
               .where("window is not null").select("window.a", "window.b", "id", *ROW_KEY, "line"))
    first = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    copies = windows.join(first.drop("times"), ["a", "b"]).where(~place.eqNullSafe(F.col("first")))

    in_text = Window.partitionBy(*ROW_KEY).orderBy("line")
    apart = F.col("line") > F.lag("line").over(in_text) + WINDOW_LINES
    runs = copies.select(*ROW_KEY, "line", F.when(apart, 1).otherwise(0).alias("apart"))
    runs = runs.withColumn("run", F.sum("apart").over(in_text)).groupBy(*ROW_KEY, "run").agg(
        F.min("line").alias("start"), (F.max("line") + WINDOW_LINES).alias("stop"))
    per_text = runs.groupBy(*ROW_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_runs"))

    marked = rows.join(per_text, ROW_KEY, "left")
    keep = F.arrays_zip(F.concat(F.array(F.lit(0)), F.col("_runs.stop")).alias("start"),
                        F.concat(F.col("_runs.start"), F.array(F.size(lines))).alias("stop"))
    marked = marked.withColumn("_lines", lines).withColumn("_keep", keep)
    kept = F.flatten(F.transform("_keep", lambda k: F.slice("_lines", k["start"] + 1, k["stop"] - k["start"])))
    removed = F.aggregate("_runs", F.lit(0), lambda total, run: total + run["stop"] - run["start"])
    count = lambda value: F.coalesce(value, F.lit(0)).cast("long")
    own = [F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias(text_col)
           if name == text_col else F.col(name) for name in docs.columns if name != report]
    return marked.select(*own, F.struct(
        count(F.when(F.col(text_col).isNotNull(), F.size("_lines"))).alias("n_lines"), count(removed).alias("n_removed"),
        count(F.when(F.col("_runs").isNotNull(), F.size("_runs"))).alias("n_runs")).alias(report))
