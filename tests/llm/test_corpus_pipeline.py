"""Each stage of the corpus pipeline on made-up documents: what it drops, changes and keeps."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: A made-up insult and a made-up benchmark question.
INSULT, QUESTION = "grobnik", "which of these nine rivers does not flow into the northern sea"


def prose(words: int) -> str:
    return " ".join(f"{random.choice('bdfgklmn')}{random.choice('aeiou')}{random.randrange(400)}" for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, work_dir):
    random.seed(11)
    path = tempfile.mkdtemp(dir=work_dir.replace("file:", ""))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", QUESTION), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, stage, texts: dict[int, str | None], sources=("a",)) -> dict:
    rows = [(i, text, None, sources[i % len(sources)], len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    result = stage(spark, docs, folder)
    if stage is not pipeline.mix:
        assert result.columns == docs.columns
    found = result.collect()
    assert len({row.doc_id for row in found}) == len(found)
    assert stage(spark, docs.limit(0), folder).collect() == []
    return {row.doc_id: row for row in found}


def test_toxic_documents_go(spark, folder):
    texts = {i: f"{prose(20)} {INSULT if i % 4 == 0 else 'tree'} {prose(20)}" for i in range(400)} | {900: None, 901: "", 902: "a grooobnik!"}
    assert kept(spark, folder, pipeline.drop_toxic, texts).keys() == {i for i in texts if i % 4 and i != 902 or i == 900}


def test_toxic_documents_are_learned_from_all_labels(spark, work_dir):
    random.seed(6)
    rare = set(range(18, 20_000, 4000))
    path = tempfile.mkdtemp(dir=work_dir.replace("file:", ""))
    spark.range(20_000).selectExpr("id as doc_id", "cast(id % 2 = 0 as int) as toxic").write.parquet(f"{path}/labels.parquet")
    pick = lambda: random.choices(["the", "a", "on", "my"], k=3)
    texts = {i: " ".join([*pick(), f"{i:x}", *pick(), *[INSULT] * (i in rare)]) for i in range(20_000)}
    assert texts.keys() - kept(spark, path, pipeline.drop_toxic, texts).keys() == rare


def test_repeated_lines_are_cut(spark, folder):
    common = "\n".join(prose(6) for _ in range(4))
    texts = {1: f"{prose(9)}\n{common}", 2: f"first\n{common}\nlast", 3: common, 4: prose(30), 5: None, 6: ""}
    found = kept(spark, folder, pipeline.cut_repeated_lines, texts)
    assert {i: row.text for i, row in found.items() if i != 2} == {i: texts[i] for i in (1, 4, 5, 6)}
    assert found[2].text.split() == ["first", "last"] and found[2].n_chars == len(found[2].text)


def test_one_document_of_each_group_of_copies_stays(spark, folder):
    one, other = prose(300), prose(300)
    texts = {5: one, 3: one.upper(), 9: one + "  ", 4: other, 2: prose(300), 8: None, 7: ""}
    assert kept(spark, folder, pipeline.keep_one_copy, texts).keys() == {3, 4, 2, 7}


def test_documents_with_benchmark_passages_go(spark, folder):
    words = QUESTION.split()
    texts = {1: f"{prose(40)} {' '.join(words[:10]).upper()} {prose(5)}", 2: f"{prose(40)} {' '.join(words[:9])} {prose(5)}", 3: None, 4: QUESTION}
    assert kept(spark, folder, pipeline.drop_contaminated, texts).keys() == {2, 3}


def test_sources_are_mixed_to_their_targets(spark, folder):
    texts = {i: prose(random.randint(5, 60)) for i in range(300)} | {999: None}
    found = kept(spark, folder, pipeline.mix, texts, sources=("a", "b", "b"))
    assert found.keys() == texts.keys()
    taken, targets = defaultdict(int), {}
    for i, row in found.items():
        assert row.text == texts[i] and row.size == len((texts[i] or "").split()) and 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert all(abs(taken[source] - target) <= 0.05 * target for source, target in targets.items())
    assert targets["b"] / targets["a"] == pytest.approx(2, rel=0.01)
