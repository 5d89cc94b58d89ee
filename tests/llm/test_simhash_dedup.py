from __future__ import annotations

import random

import numpy as np
import xxhash

from shopframe.llm.simhash_dedup import close_fingerprints, fingerprint, near_duplicates
from shopframe.llm.components import connected_components
from tests.llm.odd_rows import documents, odd_texts


def simple_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes: dict[int, int], max_bits: int = 2) -> dict[int, int]:
    """Smallest reachable key of each key, by comparing all pairs."""
    root = dict.fromkeys(codes)
    for start in sorted(codes):
        if root[start] is None:
            todo = [start]
            while todo:
                node = todo.pop()
                if root[node] is None:
                    root[node] = start
                    todo += [n for n in codes if root[n] is None and (codes[n] ^ codes[node]).bit_count() <= max_bits]
    return root


def test_fingerprint_matches_its_definition():
    for _, text in odd_texts():
        assert fingerprint((text or "").encode()) == simple_fingerprint(text)


def test_groups_match_all_pairs(spark):
    random.seed(4)
    codes = [random.getrandbits(64) for _ in range(60)]
    for code in codes[:25]:
        for _ in range(random.randint(1, 12)):
            code ^= sum(1 << bit for bit in random.sample(range(64), random.randint(1, 3)))
            codes.append(code)
    codes += [0, 1, 3, (1 << 64) - 1, (1 << 64) - 2] + [codes[0] ^ (1 << a | 1 << b) for a in range(30) for b in range(a)]
    signed = np.array(sorted(set(codes)), np.uint64).view(np.int64).tolist()
    links = close_fingerprints(spark.createDataFrame([(c,) for c in signed], "fingerprint long").repartition(4))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = components({c: c & (1 << 64) - 1 for c in signed})
    assert {c: roots.get(c, c) for c in signed} == want


def test_odd_rows(spark):
    texts = odd_texts()
    rows = near_duplicates(documents(spark, texts)).collect()
    codes = {i: simple_fingerprint(t) for i, t in texts if i is not None}
    want = components(codes)
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), r.component_id) == (codes[r.doc_id], want[r.doc_id])
    assert near_duplicates(documents(spark, [])).collect() == []
