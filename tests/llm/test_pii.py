"""Personal data against the plain patterns, and other forms found after training.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np

from strata.llm import pii
from strata.llm.semicrf import SemiMarkovCRF, segments
from tests.llm.rows import ODD, documents


def plain(text: str | None):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return found


def test_sure_spans_match_plain_patterns():
    r = random.Random(7)
    parts = ["a", "b.c", "@", "@x.org", "1", "25", "300", ".", "-", " ", "+4", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "é", "²", "\n"]
    some = 0
    for _ in range(4000):
        text = "".join(r.choices(parts, k=r.randrange(30)))
        assert pii.sure_spans(text) == plain(text), text
        some += len(plain(text))
    assert some > 1000


def snippets(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 8)))
    made = {
        0: lambda: f"{word()}.{r.randint(1, 99)}@{word()}.example.org",
        1: lambda: f"+{r.randint(1, 9)} ({r.randint(200, 999)}) {r.randint(200, 999)}-{r.randint(1000, 9999)}",
        2: lambda: f"{r.randint(1900, 2100)} {word()} {r.randint(10, 99)}",
        3: lambda: f"{r.randint(1, 255)}.{r.randint(0, 255)}.{r.randint(0, 255)}.{r.randint(0, 255)}",
    }
    return [" ".join([word(), word(), word(), made[i % 4](), word(), word()]) for i in range(n)]


def test_other_forms_are_found_on_held_out_text():
    field = pii.train(snippets(400, 1))
    hits = wrong = 0
    for text in snippets(200, 2):
        sure = pii.sure_spans(text)
        wrong += len(pii.added_spans(text, field, sure))
        for other, want in pii._altered(text, [s for s in sure if s[2] in ("email", "phone")])[:1]:
            if want:
                hits += pii.added_spans(other, field, pii.sure_spans(other)) == want
    assert hits >= 90 and wrong <= 2, (hits, wrong)


def test_probabilities_match_enumeration():
    text = "a1 b2@c 3"
    s = segments(text)
    field = SemiMarkovCRF(("x", "y"))
    field.weights = np.random.default_rng(3).normal(size=field.weights.shape) / 3
    scores = field._scores(s)
    total, by = 0.0, {}

    def walk(at, chosen, score):
        nonlocal total
        if at == s.tokens:
            weight = math.exp(score)
            total += weight
            for c in chosen:
                by[c] = by.get(c, 0) + weight
            return
        walk(at + 1, chosen, score)
        for k in range(len(s.places)):
            if s.first[k] == at:
                for kind in range(2):
                    walk(s.end[k], [*chosen, (kind, k)], score + scores[kind, k])

    walk(0, [], 0.0)
    got = field._probabilities(s)
    assert all(abs(got[c] - w / total) < 1e-9 for c, w in by.items())


def test_report_over_odd_rows(spark):
    texts = ODD | dict(enumerate(snippets(60, 3)))
    got = pii.with_pii(documents(spark, texts)).select("doc_id", "_pii.*").collect()
    assert len(got) == len(texts)
    for row in got:
        want = plain(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(pii.join_spans(want).encode()).hexdigest()
        assert {(a, b, k) for a, b, k in want} <= {tuple(e) for e in row.entities}
    assert pii.with_pii(documents(spark, [])).count() == 0
