"""The conversation trie against one built turn by turn.  The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from strata.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, int] = {}
    leaves: dict[tuple, int] = {}
    saved: dict[tuple, int] = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            above = node[:depth]
            leaves[above] = leaves.get(above, 0) + (node not in children)
            saved[above] = saved.get(above, 0) + ((len(ids) - 1) * len(node[-1][1]) if node else 0)
    ends = {n: ",".join(str(i) for i in ids if len(conversations[i]) == len(n)) for n, ids in members.items()}
    return {
        (ids[0], len(n), members[n[:-1]][0] if n else None, len(ids), children.get(n, 0), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, ids in members.items()
    }


def _conversations(count: int) -> dict[int, list[tuple[str, str]]]:
    pick = random.Random(11)
    popular = [("user", f"question {k}") for k in range(20)]
    made = {}
    for i in range(count):
        start = popular[: pick.choice([0, 1, 3, 20, 20])] if i % 3 else []
        made[i * 7] = start + [(pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "é", ""])) for _ in range(pick.randrange(5))]
    return made


@pytest.mark.parametrize("container", [4096, 10])
def test_trie_equals_a_plain_one(spark, monkeypatch, container):
    monkeypatch.setattr(turn_trie, "CONTAINER_TURNS", container)
    made = _conversations(300)
    rows = [(c, t or None, role or None, text or None) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 as node", "2 as head", "3 as depth")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = [tuple(r) for r in turn_trie.conversation_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(made)


def test_repeated_turns_and_missing_ids(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 5, "user", "hi"), (None, 0, "user", "hi")], SCHEMA)
    got = {tuple(r) for r in turn_trie.conversation_trie(turns).collect()}
    assert got == plain_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")]})


def test_empty_table(spark):
    assert turn_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
