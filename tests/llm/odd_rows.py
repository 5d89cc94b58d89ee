"""Small made-up tables with nulls, blank and long texts, repeated rows and columns with clashing names."""

from __future__ import annotations

EXTRA = "lang string, source string, n_chars long, id long, size int, text_md5 string, fingerprint long, row_id string, file int"


def documents(spark, texts: list[tuple[int | None, str | None]], partitions: int = 3):
    rows = [(i, t, None, "s1" if i else None, 0, 7, 1, "x", 5, "y", 2) for i, t in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(partitions)


def odd_texts() -> list[tuple[int | None, str | None]]:
    long = " ".join(f"word{i % 911}" for i in range(30_000))
    texts = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "One Two"), (6, long), (7, long), (7, long),
             (8, "Été 中文 \U0001f600 x\x00y"), (None, "null id here"), (None, "null id here"), (9, "one")]
    return texts + [(10 + i, "Same text for many rows, with a few words more.") for i in range(20)]
