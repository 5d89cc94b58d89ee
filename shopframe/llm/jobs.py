"""Training-data jobs of ``(spark, data_dir)``: read the tables, apply one operator, report per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import (decontamination, exact_dedup, license_scan, line_dedup, ppm_scoring, repeated_strings,
                           simhash_dedup, source_mixing, token_alignment, toxicity, warc_archive)
from shopframe.llm.text_columns import stored
from shopframe.session import work_path
from shopframe.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``: which row stays, group size and digest."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), digest_all=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` to the default source weights takes from each."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of all ``documents``."""
    return simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all ``documents`` that lie in passages shared with ``benchmark`` items."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def in_fold(doc_id: str, folds: int, fold: int = 2):
    """Whether a row's id falls into one of ``folds`` repeatable parts of the table."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all ``documents`` under a PPM model that has not seen a seventh of them."""
    return ppm_scoring.score_texts(read_table(spark, data_dir, "documents"), in_fold("doc_id", 7))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without strings of 400 bytes that occur elsewhere too."""
    left = repeated_strings.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    n_bytes = F.octet_length("kept") + F.col("n_removed")
    return left.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` without a fourth of the ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(in_fold("doc_id", 4), F.lit(False))
    score = toxicity.fit_toxicity(docs, labels.where(~held_out)).column(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in all ``documents``."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` to WARC archives in the shared work folder and report what they hold."""
    pages, folder = read_table(spark, data_dir, "pages"), work_path(spark, "page_archives", fresh=True)
    warc_archive.write_archives(pages, folder)
    records = stored(warc_archive.read_archives(spark, folder, payloads=False).drop("url").withColumn(
        "page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)))
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("response_page"))
    return records.join(responses, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("response_page").alias("refers_to"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all ``documents`` that repeat three or more earlier ones in a row, and a digest of what is left."""
    cut = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "line_report.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer lie over each other in all ``documents``.

    The tokenizer files lie in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"),
                                        os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model"))
