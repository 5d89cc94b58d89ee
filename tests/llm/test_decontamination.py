from __future__ import annotations

import random
import re

from shopframe.llm.decontamination import find_contamination
from tests.llm.odd_rows import documents, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        size = min(10, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_matches_brute_force(spark):
    random.seed(8)
    vocabulary = ["the", "of", "Été", "x1", "run", "a", "中文字", "verylongword" * 9]
    make = lambda n: " ".join(random.choices(vocabulary, k=n))
    items = [(i, make(random.randint(10, 40))) for i in range(30)]
    items += [(100, "short one"), (101, "One"), (102, "the of the of, the"), (103, ""), (104, None), (3, items[3][1]), (105, items[0][1])]
    texts = odd_texts() + [(200 + i, make(random.randint(0, 300))) for i in range(60)]
    texts += [(300 + i, make(5) + "." + items[i][1].upper() + "-" + make(12)) for i in range(30)]
    texts += [(400, "a short-one, again"), (401, "short"), (402, items[0][1][: len(items[0][1]) // 2])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = find_contamination(documents(spark, texts), benchmark).collect()
    key = lambda row: (str(row[0]), row[1:])
    want = [(i, *brute_force(t, items)) for i, t in texts]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in got), key=key) == sorted(want, key=key)
    assert all(r.contaminated == (r.n_hit > 0) and r.n_items == len(r.items) for r in got)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert find_contamination(documents(spark, []), nothing).collect() == []
    assert {r.n_hit for r in find_contamination(documents(spark, odd_texts()), nothing).collect()} == {0}
