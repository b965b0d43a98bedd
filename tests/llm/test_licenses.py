"""Licence scan against a word-by-word search, and rule order by hand."""

from __future__ import annotations

import random
import re

from strata.llm import licenses
from tests.llm.rows import ODD, documents


def plain(text: str | None):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_a_plain_search(spark):
    r = random.Random(6)
    parts = ["GNU", "General", "public", "license", "LICENSE,", "Apache", "cc", "CC-BY", "by", "mit", "é", "İ", "2.0", "version", "x"]
    texts = {i: "".join(r.choice(parts) + r.choice([" ", "-", "\n", "", ". "]) for _ in range(r.randrange(80))) for i in range(500)} | ODD
    got = licenses.with_licenses(documents(spark, texts)).select("doc_id", "_licenses.*").collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain(texts[row.doc_id]), texts[row.doc_id]
        assert 0 <= row.score <= 1 and set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_priorities_and_containment(spark):
    rows = {
        1: "Licensed under the Apache License, Version 2.0.",
        2: "Licensed under CC BY-NC 4.0.",
        3: "// SPDX-License-Identifier: GPL-3.0-or-later",
        4: "the GNU Lesser General Public License v2.1 applies",
        5: "komm mit, according to all",
        6: None,
    }
    got = {r[0]: (r[1], r[2], r[3]) for r in licenses.with_licenses(documents(spark, rows)).select("doc_id", "_licenses.labels", "_licenses.score", "_licenses.detections.label").collect()}
    assert got == {
        1: ("apache,apache-2.0", 0.9, ["apache-2.0"]),
        2: ("cc-by,cc-by-nc-4.0", 0.8, ["cc-by-nc-4.0"]),
        3: ("gpl-3.0", 1.0, ["gpl-3.0"]),
        4: ("lgpl-2.1", 0.9, ["lgpl-2.1"]),
        5: ("", 0.0, []),
        6: ("", 0.0, []),
    }
    assert licenses.with_licenses(documents(spark, [])).count() == 0


def test_there_are_hundreds_of_distinct_rules():
    rules = licenses.signature_rules()
    assert len({(r.pattern.pattern, r.label) for r in rules}) == len(rules) > 200
