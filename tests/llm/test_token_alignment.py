from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopframe.llm.token_alignment import align_tokens, byte_of_character
from tests.llm.odd_rows import documents, odd_texts

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (A_FILE, B_FILE)]


def encoded(texts: list[str | None], files: list[str]) -> list[tuple[list, list]]:
    """(id, first byte, end byte) of all tokens of both tokenizers, each text encoded whole."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet, result = byte_of_character(), []
    for text in texts:
        sides = []
        for side in (0, 1) if text else ():
            if side == 0:
                ids = a.encode(" " + text, add_special_tokens=False).ids
                parts = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids]
            else:
                ids = b.encode(text)
                parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                         else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
            at, tokens = 0, []
            for i, part in zip(ids, parts):
                tokens.append((i, at, at + len(part)))
                at += len(part)
            sides.append(tokens if b"".join(parts) == (" " + text).encode() else None)
        result.append(([], []) if not sides or None in sides else tuple(sides))
    return result


def expected(texts: list[str | None], files: list[str]) -> list[tuple]:
    tokens = encoded(texts, files)
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    counts = Counter(link for found in links for link in found)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    rows = []
    for (a, b), found in zip(tokens, links):
        groups, ends = [], sorted({e for _, _, e in a} & {e for _, _, e in b})
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), len(found), sum(counts[link] == best[link[1]] for link in found),
                     sum(counts[link] for link in found), digest))
    return rows


def strange_texts() -> list[str]:
    """Made-up texts of pieces that tokenizers treat in special ways."""
    random.seed(7)
    pieces = [" ", "  ", "\n", "\t", " ", "▁", "don't", "<|endoftext|>", "<s>", "<0x41>", "中文", "été",
              "\U00013080", "\U0001f469‍\U0001f4bb", "é", "1234", "...", "word", " word", "x\x00", "\x1c", "　", "\r\n"]
    few = [piece for piece in pieces if piece != "▁"]
    return ["".join(random.choices(random.choice((pieces, few, few)), k=random.randint(1, 12))) for _ in range(400)]


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_matches_texts_encoded_whole(spark, files, frequent):
    texts = [text for _, text in odd_texts() if len(text or "") < 1000] + strange_texts()
    got = align_tokens(documents(spark, list(enumerate(texts))), *files, frequent=frequent).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in got] == expected(texts, files)
    assert any(row.n_a == 0 for row in got) and sum(row.n_a > 0 for row in got) > 200


def test_odd_rows(spark, files):
    texts = odd_texts()
    got = align_tokens(documents(spark, texts), *files).collect()
    assert Counter(row.doc_id for row in got) == Counter(i for i, _ in texts)
    assert len({tuple(row)[1:] for row in got if row.doc_id == 7}) == 1
    assert align_tokens(documents(spark, []), *files).collect() == []
