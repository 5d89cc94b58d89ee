from __future__ import annotations

import hashlib
from collections import Counter

from shopframe.llm.exact_dedup import exact_duplicates
from tests.llm.odd_rows import documents, odd_texts


def plain(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_groups_match_brute_force(spark):
    texts = odd_texts() + [(50, "ÉTÉ À LA MER"), (51, "ÉtÉ À la mer"), (52, "été à la mer")]
    got = exact_duplicates(documents(spark, texts), digest_all=True).collect()
    sizes = Counter(plain(t) for _, t in texts)
    largest = {}
    for i, t in texts:
        largest[plain(t)] = max(largest.get(plain(t), -1), -1 if i is None else i)
    want = Counter((i, None if largest[plain(t)] == -1 else largest[plain(t)], sizes[plain(t)],
                    hashlib.sha256(plain(t)).hexdigest()) for i, t in texts)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert kept == Counter(dict.fromkeys((hashlib.sha256(t).hexdigest() for t in sizes), 1))


def test_full_hash_only_where_another_text_may_be_equal(spark):
    docs = documents(spark, [(1, "abc"), (2, "abd"), (3, "abcd"), (4, "abc")])
    hashed = {r.doc_id for r in exact_duplicates(docs).collect() if r.text_sha256}
    assert hashed == {1, 4}


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
