"""Quality measurements against a word-by-word count, policies and ablations by hand."""

from __future__ import annotations

import random
import re

from strata.llm import quality
from strata.llm.words import blocks
from tests.llm.rows import ODD, documents


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else set(range(len(words)))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def texts() -> dict[int, str | None]:
    r = random.Random(4)
    made = {i: "".join(r.choice(["a", "bé", "c#", "漢", "!"]) + r.choice([" ", " ", "\n", "\t", " \n"]) for _ in range(r.randrange(90))) for i in range(60)}
    return made | ODD


def test_measurements_match_a_plain_count(spark):
    rows = texts()
    got = {r[0]: tuple(r[1:6]) for r in quality.rule_ledger(documents(spark, rows)).select("doc_id", *[f"_ledger.{m}" for m in quality.MEASURES[:5]]).collect()}
    assert got == {i: counted(t) for i, t in rows.items()}


def test_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = {1: good, 2: "too short", 3: " ".join(f"w{i}#" for i in range(80)), 4: "again and again " * 40, 5: "#!! " * 3, 6: None}
    docs = documents(spark, rows).withColumn("_ledger", quality.F.lit("kept"))
    kept = quality.keep_passing(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1]
    assert {r.doc_id for r in quality.keep_passing(docs, "base").collect()} == {1, 3}
    ledger = quality.rule_ledger(documents(spark, rows)).select("_ledger.failed")
    by_rule = {r[0]: (r[1], r[2]) for r in quality.ablation(ledger, "v1").collect()}
    assert by_rule == {"few_words": (3, 2), "repeated_words": (1, 1), "symbols": (2, 1), "repeated_lines": (0, 0)}


def test_empty_table(spark):
    assert quality.keep_passing(documents(spark, [])).count() == 0


def test_blocks_keep_every_text():
    import pyarrow as pa

    column = pa.array(["a b", None, "", "c" * 50, "d e f"])[1:]
    got = [b.data[b.offsets[i] : b.offsets[i + 1]].tobytes().decode() for b in blocks(column, 4) for i in range(len(b))]
    assert got == ["", "", "c" * 50, "d e f"]
