"""From raw documents to a training mix.

Toxic documents go first, then lines copied from earlier documents, all but one
of each group of near copies, and documents that hold passages of a benchmark.
What is left is mixed to the target weights of its sources. Every stage is a
function of ``(spark, docs, data_dir)`` and works on all its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import decontamination, line_dedup, simhash_dedup, source_mixing, toxicity
from shopframe.llm.row_keys import ROW_KEY, with_row_key
from shopframe.session import remove_own_folder, work_path
from shopframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.column(F.col("text")) < toxicity.THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out runs of lines copied from earlier documents, and drop documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs).where("line_report.n_removed = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    rows = with_row_key(docs)
    grouped = simhash_dedup.near_duplicates(rows.withColumn("_key", F.struct("doc_id", *ROW_KEY)), id_col="_key")
    kept = grouped.where(F.col("_key").eqNullSafe(F.col("component_id"))).select(*[f"_key.{name}" for name in ROW_KEY])
    return rows.join(kept, ROW_KEY, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a run of ten words with a benchmark item."""
    rows = with_row_key(docs)
    found = decontamination.find_contamination(rows.withColumn("_key", F.struct(*ROW_KEY)),
                                               read_table(spark, data_dir, "benchmark"), id_col="_key")
    return rows.join(found.where("contaminated").select("_key.*"), ROW_KEY, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add to each document its ``size`` in words and the words that the mix takes from it."""
    rows = with_row_key(docs)
    taken = source_mixing.mix_sources(rows, keep=ROW_KEY).select(*ROW_KEY, "size", "target", "taken")
    own = [name for name in docs.columns if name not in ("size", "target", "taken")]
    return rows.select(*own, *ROW_KEY).join(taken, ROW_KEY).drop(*ROW_KEY)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written to the shared work folder and read again."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        folder = work_path(spark, "corpus_pipeline", name.replace(" ", "_"), fresh=True)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_own_folder(spark, before)
        before = folder
    return docs
