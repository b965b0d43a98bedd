"""Groups of overlapping documents against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from strata.llm import overlaps
from tests.llm.rows import ODD, documents


def _expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            shared = len(sets[a] & sets[b])
            if 185 * shared >= 85 * (len(sets[a]) + len(sets[b])):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def _edited(pick: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        at = pick.randrange(len(words))
        words[at : at + 1] = pick.choice([[], [str(pick.random())], [words[at].upper(), "new"]])
    return " ".join(words)


def _corpus(copies: int) -> dict[int, str | None]:
    pick = random.Random(3)
    texts: list[str | None] = [" ".join(str(pick.randrange(400)) for _ in range(pick.choice([1, 3, 4, 8, 30, 200]))) for _ in range(150)]
    for size in (2, 5, 40, copies):
        base = [str(pick.randrange(10_000)) for _ in range(pick.choice([40, 120]))]
        texts += [_edited(pick, base, pick.randrange(6)) for _ in range(size)]
        texts += [" ".join(base)] * 3
    passage = [str(k) for k in range(60)]  # many unrelated texts quote it
    texts += [" ".join([*passage, *(str(pick.random()) for _ in range(pick.randrange(40)))]) for _ in range(60)]
    pick.shuffle(texts)
    return dict(enumerate(texts)) | ODD


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(overlaps, "BLOCK_ROWS", block_rows)
    texts = _corpus(200)
    rows = overlaps.overlap_groups(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _expected(texts)


def test_repeated_and_null_ids(spark):
    a, b = " ".join(map(str, range(50))), " ".join(map(str, range(1, 51)))
    docs = documents(spark, [(5, a), (5, a), (5, "other text of few words"), (7, b), (0, a), (0, "alone in the world today")])
    docs = docs.selectExpr("nullif(doc_id, 0) as doc_id", "text", "text as id", "1 as row", "2 as n")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in overlaps.overlap_groups(docs).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5), (7, 5)]


def test_empty_table(spark):
    assert overlaps.overlap_groups(documents(spark, {1: "a"}).where("false")).count() == 0
