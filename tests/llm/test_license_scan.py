from __future__ import annotations

import random

from shopframe.llm.license_scan import LicenseMatcher, find_licenses, word_differences
from shopframe.llm.license_templates import TEMPLATES
from tests.llm.odd_rows import documents, odd_texts


def test_every_wording_is_found_inside_other_text(spark):
    around = "Some text about the sea.\n" * 12
    texts = [(i, around + wording.upper().replace(" ", "\n", 3) + "\n" + around) for i, (_, wording) in enumerate(TEMPLATES)]
    found = {}
    for r in find_licenses(documents(spark, texts)).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert all(TEMPLATES[i][0] in found[i] for i, _ in texts)
    cc = {i: found[i] for i, (name, wording) in enumerate(TEMPLATES) if wording.startswith("Licensed under CC")}
    assert all(names == {TEMPLATES[i][0]} for i, names in cc.items())


def test_wordings_are_found_in_long_lines(spark):
    random.seed(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    prose = lambda n: " ".join("".join(random.choices(letters, k=random.randint(2, 9))) for _ in range(n))
    texts = [(i, f"{prose(1500)} {wording} {prose(1500)}") for i, (_, wording) in enumerate(TEMPLATES)]
    found = {(r.doc_id, r.license) for r in find_licenses(documents(spark, texts)).collect()}
    assert {(i, name) for i, (name, _) in enumerate(TEMPLATES)} <= found


def test_no_wording_is_taken_for_another_license():
    matcher = LicenseMatcher(TEMPLATES)
    assert [{match[0] for match in matcher.matches(wording)} for _, wording in TEMPLATES] == [{name} for name, _ in TEMPLATES]


def test_only_words_that_do_not_tell_licenses_apart_may_differ():
    matcher = LicenseMatcher(TEMPLATES)
    notice = next(wording for name, wording in TEMPLATES if name == "GPL-3.0" and "program" in wording)
    names = lambda old, new: [match[0] for match in matcher.matches(notice.replace(old, new))]
    assert names("This program", "Seaweed") == names("version 3", "version 3.0") == ["GPL-3.0"]
    assert names("version 3", "version 7") == names("GNU General", "GNU Greater General") == names("version 3 ", "") == []


def test_altered_wording_is_reported_without_license(spark):
    texts = [(1, "This work is licensed under the GNU General Public License, version 7."), (2, "The driver lost his licence."),
             (3, "Released under the MIT License."), (3, "Released under the MIT License.")]
    got = [(r.doc_id, r.license) for r in find_licenses(documents(spark, texts + odd_texts())).orderBy("doc_id").collect()]
    assert got == [(1, None), (2, None), (3, "MIT"), (3, "MIT")]
    assert find_licenses(documents(spark, [])).collect() == []


def test_a_passage_goes_to_the_wording_that_saves_most(monkeypatch):
    # Made-up wordings: the second differs from the first in one word, the text from both.
    first = ("Anyone may copy share change and sell this work in whole or in part without asking as long as every copy names "
             "its authors and carries this license and nobody may hold them to account for any loss that comes from its use")
    second = first.replace("sell", "rent")
    matcher = LicenseMatcher([("First", first), ("Second", second)])
    names = lambda text: [match[0] for match in matcher.matches(text)]
    assert names(second.replace("asking", "payment")) == ["Second"]
    assert names(first.replace("asking", "payment")) == ["First"]
    assert names(second) == ["Second"] and names(first) == ["First"]
    assert sorted(names(f"{first}\n{second}")) == ["First", "Second"]
    monkeypatch.setattr(matcher, "saved_bytes", lambda i, data: 0)
    assert names(second.replace("asking", "payment")) == ["First"]


def test_word_differences():
    fewest = lambda block: word_differences("a b c d".split(), block.split()).min()
    assert fewest("x a b c d y") == 0
    assert fewest("a b x c d") == 1
    assert fewest("a c d") == 1
    assert fewest("") == 4
