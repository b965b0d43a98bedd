"""Near-duplicate groups against all pairs, signatures against the exact similarity."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import near_duplicates as near
from strata.llm.components import connected_components
from strata.llm.words import blocks
from tests.llm.rows import ODD, documents


def bag(text):
    words = (text or "").split()
    return Counter(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else Counter([tuple(words)] if words else [])


def similarity(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def plain_groups(texts):
    group = {i: i for i in texts}
    ids = sorted(texts)
    for i in ids:
        for j in ids:
            if i < j and similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def made(seed=8):
    r = random.Random(seed)
    texts, n = {}, 0
    for size in (3, 12, 60, 200, 900):
        for copies in (1, 2, 12):
            original = [f"w{r.randrange(400)}" for _ in range(size)]
            for c in range(copies):
                words = list(original)
                for _ in range(r.choice([0, 1, 2]) * size // 100 if c else 0):
                    words[r.randrange(size)] = f"new{r.randrange(99)}"
                texts[n] = (" " if c % 2 else "\n").join(words)
                n += 1
    return texts


def test_groups_match_all_pairs(spark):
    texts = made() | {k: v for k, v in ODD.items() if k != 906}
    got = {r[0]: r[1] for r in near.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == plain_groups(texts)


def drifting(step, seed=2):
    """Families whose texts differ from their first text or, with ``step``, from the one before by a few words."""
    r = random.Random(seed)
    texts = {}
    for family in range(3):
        first = words = [f"f{family}w{i}" for i in range(200)]
        for _ in range(60):
            words = list(words if step else first)
            for _ in range(r.randrange(2, 7)):
                words[r.randrange(200)] = f"n{r.randrange(10**6)}"
            texts[len(texts)] = " ".join(words)
    return texts


@pytest.mark.parametrize("step", [False, True])
def test_links_between_texts_that_are_far_from_the_hub(spark, step):
    texts = drifting(step)
    got = {r[0]: r[1] for r in near.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == plain_groups(texts)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [(1, "a b c d e f"), (2, "a  b c d e\nf"), (3, None), (4, None), (5, "other"), (5, "other")])
    docs = docs.withColumn("group_id", near.F.lit("own")).withColumn("id", near.F.lit(0))
    kept = near.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 5]
    assert near.near_duplicate_groups(documents(spark, [])).count() == 0


def test_signatures_estimate_weighted_similarity():
    a = "x y z " * 30 + " ".join(f"a{i}" for i in range(100))
    b = "x y z " * 20 + " ".join(f"a{i}" for i in range(80))
    block = next(blocks(pa.array([a, b, ""])))
    signature = near.dart_signatures(*near.shingles_of(block), 3, 4000)
    assert abs(np.mean(signature[0] == signature[1]) - similarity(a, b)) < 0.04
    assert (signature[2] == near._NONE).all()


def test_components_of_chains_and_stars(spark):
    r = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 50) for i in range(30)]
    links = [(b, a) if r.random() < 0.5 else (a, b) for a, b in chain + star] + [(7, 7), (300, 300)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 0 for i in [*range(30), 50]}


def test_links_are_named_after_their_use(spark):
    groups = near.near_duplicate_groups(documents(spark, {1: "one text", 2: "another text"}))
    assert groups.columns == ["doc_id", "group_id", "grouping_links"]
