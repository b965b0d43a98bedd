"""Find secrets in texts: keyword prefilter, anchored patterns near hits, embedded checksums.

One Aho-Corasick pass over a text finds the keywords that a secret can start
with.  Only there is the pattern of that kind tried, anchored at the hit.
Tokens that carry their own checksum are reported only if it is right, so
look-alikes don't count.

Matches of one kind don't overlap.  A match that fails its kind's condition is
dropped, and the search for that kind goes on after it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """Keywords in lower case, the pattern from the keyword on, and the condition a match must meet."""

    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    holds: Callable[[re.Match[str]], bool]


_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62_crc(text: str) -> str:
    """CRC-32 of ``text`` as six base-62 digits."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


# Base kinds in their order, then the kinds whose tokens end in a checksum of the part before it.
BASE_KINDS = ("assign", "access", "hex")
KINDS = {
    "assign": Kind(
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 12,
    ),
    "access": Kind(("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hosting": Kind(
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
        lambda m: base62_crc(m[1]) == m[2],
    ),
    "package": Kind(
        ("npm_",),
        re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
        lambda m: base62_crc(m[1]) == m[2],
    ),
}
ORDER = {kind: i for i, kind in enumerate([*BASE_KINDS, *(k for k in KINDS if k not in BASE_KINDS)])}

_HEX = re.compile(r"[0-9a-f]{16,}")  # a whole run, as every match starts where the one before ended

Span = tuple[int, int, str]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for name, kind in KINDS.items():
        for keyword in kind.keywords:
            found.add_word(keyword, (name, len(keyword)))
    found.make_automaton()
    return found


def secret_spans(text: str, keywords: ahocorasick.Automaton) -> list[Span]:
    """Start, end and kind of every secret, in code points, by start and then by kind."""
    spans = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    searched = dict.fromkeys(KINDS, 0)
    # Lower case of ASCII letters only: other letters may change their length or turn into ASCII.
    lowered = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, (name, length) in keywords.iter(lowered):
        start = last + 1 - length
        if start >= searched[name] and (m := KINDS[name].pattern.match(text, start)):
            searched[name] = m.end()
            if KINDS[name].holds(m):
                spans.append((start, m.end(), name))
    return sorted(spans, key=lambda s: (s[0], ORDER[s[2]]))


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(text: Column) -> Column:
    """Struct of ``secrets``, an array of (start, end, kind), and the digest columns of the report."""
    result = "secrets array<struct<start: int, end: int, kind: string>>, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    @F.arrow_udf(result)
    def found(texts: pa.Array) -> pa.Array:
        keywords, rows = _automaton(), []
        for value in texts:
            spans = secret_spans(value.as_py() or "", keywords)
            base = [s for s in spans if s[2] in BASE_KINDS]
            row = {f"n_{k}": sum(s[2] == k for s in base) for k in BASE_KINDS}
            rows.append(row | {
                "secrets": [{"start": a, "end": b, "kind": k} for a, b, k in spans],
                "base_sha256": hashlib.sha256(join_spans(base).encode()).hexdigest(),
                "spans": join_spans(spans),
            })
        place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        fields = [("secrets", pa.list_(place)), *((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()), ("spans", pa.string())]
        return pa.array(rows, pa.struct(fields))

    return found(text.cast("string"))


def with_secrets(docs: DataFrame, text: str = "text", into: str = "_secrets") -> DataFrame:
    """``docs`` with the struct of :func:`find_secrets` in column ``into``; a null text has no secrets."""
    return docs.withColumn(into, find_secrets(F.col(f"`{text}`")))


def secret_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of the ``documents`` table, with counts per kind and their places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_secrets(docs).select("doc_id", *[f"_secrets.{c}" for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")])
