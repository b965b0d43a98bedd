"""Packing: the tokenizer's own ids come back, sequences are gapless and few."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from strata.llm import packing
from tests.llm.rows import ODD, documents


def check(rows, texts, capacity, tokenizer):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for i, parts in by_doc.items():
        want = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        parts.sort(key=lambda r: r.piece)
        assert [x for r in parts for x in r.ids] == want
        assert [r.start for r in parts] == list(range(0, len(want), capacity))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in parts)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_round_trip_and_gapless_sequences(spark):
    r = random.Random(2)
    words = ["The", "it's", "naïve", "x1234", "é", "<|endoftext|>", "ΣΑΣ", "The,", "ÉTÉ.", "end.", "a.,", "\x1c", "a b", "don't!", "", "\t\r\n"]
    texts = {i: " ".join(r.choices(words, k=r.randrange(70))) for i in range(80)} | ODD
    source = packing.read_tokenizer()
    got = packing.pack(documents(spark, texts), source, 64, with_ids=True).collect()
    n = check(got, texts, 64, Tokenizer.from_str(source))
    assert n <= 1 + sum(len(x.ids) for x in got) / 64 * 1.02


def test_plan_uses_the_fewest_sequences_of_small_cases():
    def fewest(items, capacity):
        best = len(items)

        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(items):
                best = len(bins)
                return
            for b in range(len(bins)):
                if bins[b] + items[i] <= capacity:
                    place(i + 1, [*bins[:b], bins[b] + items[i], *bins[b + 1 :]])
            place(i + 1, [*bins, items[i]])

        place(0, [])
        return best

    r = random.Random(3)
    more = 0
    for _ in range(60):
        items = sorted((r.randint(1, 20) for _ in range(9)), reverse=True)
        histogram = {x: items.count(x) for x in items}
        plan = packing.plan_sequences(histogram, 20)
        assert all(sum(f) <= 20 for f, _ in plan)
        assert sorted((x for f, n in plan for x in f * n), reverse=True) == items
        more += sum(n for _, n in plan) - fewest(items, 20)
    assert more <= 3


def test_empty_table_and_repeated_rows(spark):
    source = packing.read_tokenizer()
    assert packing.pack(documents(spark, []), source).count() == 0
    got = packing.pack(documents(spark, [(1, "same"), (1, "same")]), source).collect()
    assert len({(r.sequence_id, r.offset) for r in got}) == 2


def test_thousands_of_empty_texts_share_sequences(spark):
    texts = {i: "" if i % 2 else None for i in range(5000)}
    rows = packing.pack(documents(spark, texts), packing.read_tokenizer(), 2048, with_ids=True).collect()
    assert check(rows, texts, 2048, Tokenizer.from_str(packing.read_tokenizer())) == 3


def test_search_leaves_branches_that_cannot_waste_less():
    # All pieces together leave 1000 tokens empty, so the first filling is the best and no other needs a look.
    lengths = list(range(40, 0, -1))
    counts = dict.fromkeys(lengths, 1)
    looked_up = []

    class Counts(dict):
        def get(self, *key):
            looked_up.append(key)
            return super().get(*key)

    assert packing.complete_bin(sum(lengths) + 1000, Counts(counts), lengths) == lengths
    assert len(looked_up) <= len(lengths) + 1  # the empty filling is one too
