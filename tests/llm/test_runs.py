"""Repeated stretches of words against a search of every period from every word."""

from __future__ import annotations

import random

from strata.llm.runs import collapse_runs
from tests.llm.rows import ODD, documents


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words: list[str]) -> str:
    gone = {i for s, n, p in _runs(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts() -> dict[int, str]:
    pick = random.Random(5)
    texts = {}
    for i in range(300):
        words = [pick.choice("abcdé"[: pick.randint(1, 5)]) for _ in range(pick.randint(0, 90))]
        if i % 2 and words:
            period = pick.randint(1, len(words) // 3 + 1)
            words = words[:3] + [words[3 + k % period] if 3 + k % period < len(words) else "a" for k in range(len(words) - 3)]
        texts[i] = pick.choice([" ", "\n", " \t"]).join(words)
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = _texts()
    rows = collapse_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert sum(len(r.runs) for r in rows) > 100
    for r in rows:
        words = texts[r.doc_id].split()
        assert [tuple(run) for run in r.runs] == _runs(words)
        assert r.collapsed == _collapsed(words)


def test_odd_texts_and_columns(spark):
    docs = documents(spark, [*ODD.items(), (903, "a a a a a a a"), (903, None)]).selectExpr("*", "text as id", "1 as runs", "2 as collapsed")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(ODD) + 2
    by_id = {r.doc_id: r for r in rows if r.doc_id != 903}
    assert by_id[900].runs == [] and by_id[900].collapsed == "" == by_id[902].collapsed
    assert [tuple(r) for r in by_id[904].runs] == [(0, 30_000, 1)] and by_id[904].collapsed == "long"
    assert by_id[905].collapsed == ODD[905]
    assert sorted(r.collapsed for r in rows if r.doc_id == 903) == ["", "a", "one"]


def test_empty_table(spark):
    assert collapse_runs(documents(spark, {1: "a"}).where("false")).count() == 0
