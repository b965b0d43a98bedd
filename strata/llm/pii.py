"""Find personal data: sure patterns, and a semi-Markov field for the less regular forms.

Electronic addresses, network addresses, payment cards and phone numbers in
their standard forms are found by pattern and checked (byte range, check digit,
number of digits).  People also write them in other ways, such as
``name (at) example.org`` or a phone number without its plus sign.  For those
a semi-Markov conditional random field is trained on a bounded sample of the
corpus: the sure matches in it are the labels, and each is also shown in
altered forms.  The field then reads the surroundings of every at sign and
number in every text and adds what doesn't overlap a sure match.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import hashed_share
from strata.llm.semicrf import SemiMarkovCRF, luhn

KINDS = ("email", "ip", "card", "phone")
TRAINING_SNIPPETS = 1200  # of the corpus, each of SNIPPET_CHARS characters, for the field's weights
SNIPPET_CHARS = 120
DOCUMENTS_PER_SNIPPET = 10  # that are searched for them
MARGIN = 3.0  # log odds by which an added span must beat plain text

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Matches start at the first digit of a number: one before it would have been part of the match or of the one before.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AREA = re.compile(r"@|[\[(]at[\])]|[0-9]{2}")

Span = tuple[int, int, str]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def sure_spans(text: str) -> list[Span]:
    """Standard forms as (start, end, kind), by kind and then by start; matches of a kind don't overlap."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, m.end(), "email"))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if m.end() - m.start() < 40 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _areas(text: str) -> list[tuple[int, int]]:
    """Surroundings of every at sign and number; near ones form one area."""
    areas: list[tuple[int, int]] = []
    for m in _AREA.finditer(text):
        start, end = max(0, m.start() - 40), m.end() + 40
        if areas and start <= areas[-1][1]:
            areas[-1] = (areas[-1][0], end)
        else:
            areas.append((start, end))
    return areas


def added_spans(text: str, field: SemiMarkovCRF, sure: list[Span]) -> list[Span]:
    """What the field finds beside the sure spans."""
    found = []
    taken = sorted((a, b) for a, b, _ in sure)
    for start, end in _areas(text):
        for a, b, kind in field.entities(text[start:end], MARGIN):
            a, b = a + start, b + start
            if not any(x < b and a < y for x, y in taken):
                found.append((a, b, kind))
    return found


def _altered(text: str, spans: list[Span]) -> list[tuple[str, list[Span]]]:
    """The labelled text with its spans written in other common ways."""
    ways = {"email": (("@", " (at) "), ("@", " [at] ")), "phone": (("+", ""), ("+", "00"))}
    out = []
    for way in range(2):
        new, labels, at = "", [], 0
        for a, b, kind in sorted(spans):
            old, to = ways.get(kind, ((" ", "-"), ("-", " ")))[way]
            new += text[at:a]
            labels.append((len(new), len(new) + len(changed := text[a:b].replace(old, to)), kind))
            new, at = new + changed, b
        out.append((new + text[at:], labels))
    return out


def training_snippets(docs: DataFrame, text: str = "text", rows: int = TRAINING_SNIPPETS) -> list[str]:
    """Up to ``rows`` short passages around at signs, plus signs and numbers of some documents."""
    docs = hashed_share(docs.select(F.col(f"`{text}`").cast("string").alias("text")), "text", DOCUMENTS_PER_SNIPPET * rows)
    t = F.col("text")
    places = [F.locate("@", t), F.locate("+", t), F.regexp_instr(t, F.lit("[0-9]{4}")), F.regexp_instr(t, F.lit("[0-9][.][0-9]"))]
    start = F.explode(F.array_distinct(F.array(*places)))
    cut = docs.select("text", start.alias("place")).where("place > 0")
    snippet = F.expr(f"substring(text, greatest(1, place - {SNIPPET_CHARS // 2}), {SNIPPET_CHARS})")
    return sorted(r.snippet for r in cut.select(snippet.alias("snippet")).distinct().limit(rows).collect())


def train(snippets: list[str]) -> SemiMarkovCRF:
    """A field that knows the sure spans of ``snippets`` and their altered forms."""
    examples = []
    for text in dict.fromkeys(snippets):
        spans: list[Span] = []
        for span in sorted(sure_spans(text), key=lambda s: s[0] - s[1]):
            if not any(a < span[1] and span[0] < b for a, b, _ in spans):
                spans.append(span)
        examples.append((text, sorted(spans)))
        if spans:
            examples += _altered(text, spans)
    return SemiMarkovCRF(KINDS).fit(examples)


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (KINDS.index(s[2]), s[0])))


def find_pii(text: Column, field: SemiMarkovCRF) -> Column:
    """Struct of ``entities``, an array of (start, end, kind), and the digest columns of the report."""
    result = "entities array<struct<start: int, end: int, kind: string>>, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    @F.arrow_udf(result)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            content = value.as_py() or ""
            sure = sure_spans(content)
            spans = sure + added_spans(content, field, sure)
            rows.append({f"n_{k}": sum(s[2] == k for s in sure) for k in KINDS} | {
                "entities": [{"start": a, "end": b, "kind": k} for a, b, k in spans],
                "base_sha256": hashlib.sha256(join_spans(sure).encode()).hexdigest(),
                "spans": join_spans(spans),
            })
        place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        counts = [(f"n_{k}", pa.int64()) for k in KINDS]
        return pa.array(rows, pa.struct([("entities", pa.list_(place)), *counts, ("base_sha256", pa.string()), ("spans", pa.string())]))

    return found(text.cast("string"))


def with_pii(docs: DataFrame, text: str = "text", into: str = "_pii") -> DataFrame:
    """``docs`` with the struct of :func:`find_pii` in column ``into``; a null text has no personal data."""
    return docs.withColumn(into, find_pii(F.col(f"`{text}`"), train(training_snippets(docs, text))))


def pii_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every row of the ``documents`` table, with counts per kind and their places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_pii(docs).select("doc_id", *[f"_pii.{c}" for c in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")])
