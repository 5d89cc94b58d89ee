from __future__ import annotations

import random

from shopframe.llm.line_dedup import remove_repeated_lines
from tests.llm.odd_rows import documents, odd_texts


def brute_force(texts):
    """Texts by ascending id, with the lines of all but the first of equal three-line windows removed."""
    seen, result = set(), []
    for i, text in texts:
        lines = (text or "").split("\n")
        covered = set()
        for at in range(len(lines) - 2):
            window = tuple(line.strip(" \t\r\x0b\x0c") for line in lines[at:at + 3])
            if any(window):
                if window in seen:
                    covered.update(range(at, at + 3))
                seen.add(window)
        kept = None if text is None else "\n".join(line for at, line in enumerate(lines) if at not in covered)
        result.append((i, kept, 0 if text is None else len(lines), len(covered)))
    return result


def test_matches_brute_force(spark):
    random.seed(6)
    lines = [f"line {i}" for i in range(12)] + ["", " ", "é \t"]
    texts = [(i, "\n".join(random.choices(lines, k=random.randint(0, 14)))) for i in range(80)]
    texts += [(100, None), (101, "\n\n\n\n"), (102, "a\n" * 50), (103, texts[3][1]), (104, "x\ny")]
    got = remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.line_report.n_lines, r.line_report.n_removed) for r in got] == brute_force(texts)


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark, odd_texts() + [(60, "a\nb\nc"), (60, "a\nb\nc")])
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "line_report"]
    assert sorted(r.text for r in got.where("doc_id = 60").collect()) == ["", "a\nb\nc"]
    assert got.count() == docs.count()
    assert remove_repeated_lines(documents(spark, [])).collect() == []
