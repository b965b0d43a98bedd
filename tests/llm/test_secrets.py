"""Secret scan against the plain patterns.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from strata.llm import secrets
from tests.llm.rows import ODD, documents

ASSIGN = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    found = [(*m.span(), "assign") for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[0], secrets.ORDER[s[2]]))


def test_base_spans_match_plain_patterns(spark):
    r = random.Random(5)
    parts = ["password", "PassWD", "secret", "toKen", "api_key", "APIKEY", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12", "0123abcd", "deadbeef", "İ", "ſecret", "toKen=", "é", "\n", "longvalue+/="]
    texts = {i: "".join(r.choices(parts, k=r.randrange(60))) for i in range(400)} | ODD | {500: "password=secret:abcdefghijklmnop"}
    got = secrets.with_secrets(documents(spark, texts)).select("doc_id", "_secrets.*").collect()
    assert len(got) == len(texts)
    for row in got:
        want = plain(texts[row.doc_id])
        assert [tuple(s) for s in row.secrets if s.kind in secrets.BASE_KINDS] == want
        assert row.base_sha256 == hashlib.sha256(secrets.join_spans(want).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == k for s in want) for k in secrets.BASE_KINDS]


def test_checksummed_tokens(spark):
    body = "a1B2" * 7 + "zz"
    right, wrong = f"ghp_{body}{secrets.base62_crc(body)}", f"ghp_{body}000000"
    rows = {1: f"x {right} y", 2: f"x {wrong} y", 3: f"npm_{body}{secrets.base62_crc(body)}"}
    got = {r.doc_id: r.spans for r in secrets.with_secrets(documents(spark, rows)).select("doc_id", "_secrets.spans").collect()}
    assert got == {1: "hosting:2:42", 2: "", 3: "package:0:40"}
    assert secrets.with_secrets(documents(spark, [])).count() == 0
