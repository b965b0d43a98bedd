"""Leaked benchmark items against an exhaustive comparison."""

from __future__ import annotations

import math
import random
import re

from strata.llm import contamination as leak
from tests.llm.rows import ODD, documents


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_an_exhaustive_comparison(spark):
    r = random.Random(9)
    word = lambda: f"w{r.randrange(3000)}"
    items = {i: [word() for _ in range(r.choice([4, 5, 8, 20, 60, 150]))] for i in range(40)} | {40: None, 41: []}
    texts = {}
    for i in range(150):
        words = [word() for _ in range(r.choice([0, 30, 300, 3000]))]
        if i % 2:
            item = list(items[r.randrange(40)])
            for _ in range(r.randrange(3)):
                item[r.randrange(len(item))] = word()
            at = r.randrange(len(words) + 1)
            words[at:at] = item[r.randrange(1 + len(item) // 4) :]
        texts[i] = r.choice([" ", ", ", "\n"]).join(words).title()
    texts |= {k: v for k, v in ODD.items() if k != 904}
    rows = [(i, None if w is None else " ".join(w)) for i, w in items.items()]
    benchmark = spark.createDataFrame(rows + rows[:5], "item_id long, text string")
    got = {(x.doc_id, x.item_id): (x.n_found, x.n_shingles) for x in leak.leaked_items(documents(spark, texts), benchmark).collect()}
    want = {}
    for d, t in texts.items():
        has = shingles(t)
        for i, w in items.items():
            own = shingles(" ".join(w or []))
            if own and len(own & has) >= math.ceil(0.8 * len(own)):
                want[d, i] = (len(own & has), len(own))
    assert got == want and len(want) > 25

    docs = documents(spark, texts).withColumn("id", leak.F.lit(0)).withColumn("hash", leak.F.lit(0))
    clean = leak.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {x.doc_id for x in clean.collect()} == set(texts) - {d for d, _ in want}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert leak.leaked_items(documents(spark, []), benchmark).count() == 0
    assert leak.leaked_items(documents(spark, {1: "a b c d e f"}), benchmark.limit(0)).count() == 0
    assert [x.doc_id for x in leak.drop_leaks(documents(spark, {1: "a b c d e f", 2: "b"}), benchmark).collect()] == [2]
