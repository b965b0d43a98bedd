"""Removal of repeated word windows against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm import repeats
from tests.llm.rows import ODD, documents


def plain(texts, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen, out = set(), {}
    for i in sorted(words):
        own = [tuple(words[i][k : k + window]) for k in range(len(words[i]) - window + 1)]
        gone = {k + j for k, w in enumerate(own) if w in seen for j in range(window)}
        seen.update(own)
        out[i] = (" ".join(w for k, w in enumerate(words[i]) if k not in gone), len(words[i]), len(gone))
    return out


def made(seed, vocabulary):
    r = random.Random(seed)
    word = lambda: f"w{r.randrange(vocabulary)}"
    passages = [[word() for _ in range(r.choice([49, 50, 51, 70, 200]))] for _ in range(12)]
    texts = {}
    for i in range(90):
        words = []
        for _ in range(r.randrange(4)):
            passage = list(r.choice(passages))
            if r.random() < 0.4:
                passage[r.randrange(len(passage))] = word()
            words += passage[r.randrange(5) :] + [word() for _ in range(r.randrange(30))]
        texts[i] = " ".join(words)
    texts[90] = texts[3]
    return texts


@pytest.mark.parametrize("seed, vocabulary", [(1, 5000), (2, 3)])
def test_removed_words_match_a_plain_search(spark, seed, vocabulary):
    texts = made(seed, vocabulary) | {k: v for k, v in ODD.items() if k != 904} | {950: "again " * 300, 951: "again " * 80}
    docs = documents(spark, texts).withColumn("id", repeats.F.lit(1)).withColumn("ranges", repeats.F.lit("x"))
    got = {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()}
    want = plain(texts, 50)
    assert got == want
    assert sum(w[2] for w in want.values()) > 2000


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
