"""Find licence notices: ordered signature rules behind a keyword prefilter.

Texts are compared as words of ASCII letters (in lower case), digits and any
non-ASCII characters.  An Aho-Corasick pass finds the texts that hold one of
the trigger words at all; only those are split into words.  There, a second
pass finds where a rule can start, and the rules of that start are tried in
place.  Rules have a priority: an identifier tag counts more than a named
version, and that more than a bare name.  A detection inside the interval of
another one of at least its priority is suppressed.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import Block, blocks

# Phrases whose places are always reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licences with versions: identifier, full name, versions.
VERSIONED = (
    ("gpl", "gnu general public license", "1.0 2.0 3.0"),
    ("lgpl", "gnu lesser general public license", "2.0 2.1 3.0"),
    ("agpl", "gnu affero general public license", "1.0 3.0"),
    ("gfdl", "gnu free documentation license", "1.1 1.2 1.3"),
    ("apache", "apache license", "1.0 1.1 2.0"),
    ("mpl", "mozilla public license", "1.0 1.1 2.0"),
    ("epl", "eclipse public license", "1.0 2.0"),
    ("eupl", "european union public licence", "1.0 1.1 1.2"),
    ("cddl", "common development and distribution license", "1.0 1.1"),
    ("afl", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software license", "1.0 1.1 2.0 2.1 3.0"),
    ("artistic", "artistic license", "1.0 2.0"),
    ("bsl", "boost software license", "1.0"),
    ("cecill", "cecill free software license agreement", "1.0 1.1 2.0 2.1"),
    ("ofl", "sil open font license", "1.0 1.1"),
    ("odbl", "open database license", "1.0"),
    ("lppl", "latex project public license", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope public license", "1.1 2.0 2.1"),
)
CREATIVE_COMMONS = ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
_ELEMENTS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s"}

# Licences without versions: identifier, full name.
UNVERSIONED = (
    ("mit", "mit license"),
    ("isc", "isc license"),
    ("zlib", "zlib license"),
    ("unlicense", "the unlicense"),
    ("0bsd", "zero clause bsd license"),
    ("bsd-2-clause", "bsd 2 clause license"),
    ("bsd-3-clause", "bsd 3 clause license"),
    ("bsd-4-clause", "bsd 4 clause license"),
    ("postgresql", "postgresql license"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("ms-pl", "microsoft public license"),
    ("cc0-1.0", "creative commons zero"),
)

TAG, NAMED_VERSION, SHORT_VERSION, NAME = 4, 3, 2, 1
SCORES = {TAG: 1.0, NAMED_VERSION: 0.9, SHORT_VERSION: 0.8, NAME: 0.6}


class Rule(NamedTuple):
    start: str  # the literal words that the pattern begins with
    pattern: re.Pattern[str]
    priority: int
    label: str


def _rule(start: str, rest: str, priority: int, label: str) -> Rule:
    return Rule(start, re.compile(re.escape(start) + rest + r"(?= )"), priority, label)


def signature_rules() -> list[Rule]:
    """All rules over words joined by single spaces, some hundreds, highest priority first."""
    rules = []

    def tag(label: str) -> None:
        words = " ".join(re.findall("[a-z0-9]+", label))
        rules.append(_rule("spdx license identifier", f" {words}", TAG, label))

    for short, name, versions in VERSIONED:
        rules.append(_rule(name, "", NAME, short))
        for version in versions.split():
            major, minor = version.split(".")
            number = f"(?: as published by the free software foundation)?(?: either)?(?: version)? v?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}")
            label = f"{short}-{version}"
            tag(label)
            rules.append(_rule(name, number, NAMED_VERSION, label))
            rules.append(_rule(short, f"(?: license)?(?: version)? ?v?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}"), SHORT_VERSION, label))
    for kind in CREATIVE_COMMONS:
        label = f"cc-{kind.replace(' ', '-')}"
        name = " ".join(_ELEMENTS[e] for e in kind.split())
        rules.append(_rule(f"cc {kind}", "", NAME, label))
        rules.append(_rule("creative commons", f" {name}", NAME, label))
        for version in CREATIVE_COMMONS_VERSIONS.split():
            number = " " + version.replace(".", " ")
            tag(f"{label}-{version}")
            rules.append(_rule("creative commons", f" {name}(?: license)?{number}", NAMED_VERSION, f"{label}-{version}"))
            rules.append(_rule(f"cc {kind}", number, SHORT_VERSION, f"{label}-{version}"))
    for label, name in UNVERSIONED:
        tag(label)
        rules.append(_rule(name, "", NAME, label))
    return sorted(rules, key=lambda r: -r.priority)


# Every phrase and rule start holds one of these; "cc" only counts as a whole word.
TRIGGERS = ("license", "licence", "spdx", "creative commons", "creative", "cc", *(short for short, _, _ in VERSIONED))

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_WORD = np.ones(256, bool)
_IN_WORD[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


class Scanner:
    """The prefilter and the rules, ready to scan texts."""

    def __init__(self) -> None:
        self.triggers = ahocorasick.Automaton()
        for trigger in TRIGGERS:
            self.triggers.add_word(trigger, len(trigger))
        self.triggers.make_automaton()
        by_start: dict[str, list[Rule]] = {}
        for rule in signature_rules():
            by_start.setdefault(f" {rule.start}", []).append(rule)
        self.starts = ahocorasick.Automaton()
        for start in {*by_start, *(f" {p} " for p in PHRASES)}:
            self.starts.add_word(start, (len(start), by_start.get(start, []), PHRASES.get(start[1:-1]) if start[-1] == " " else None))
        self.starts.make_automaton()

    def triggered(self, lowered: str) -> bool:
        """Whether a whole word of the text starts with a trigger."""
        for last, length in self.triggers.iter(lowered):
            before = lowered[last - length] if last >= length else " "
            if not _WORD.match(before):
                return True
        return False

    def scan(self, lowered: str) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, str]]]:
        """Phrase places (first word, label) and surviving detections (first word, end, priority, label)."""
        joined = f" {' '.join(_WORD.findall(lowered))} "
        phrases, found = [], []
        counted, word = 0, 0
        for at, rules, label in sorted(((last + 1 - n, r, p) for last, (n, r, p) in self.starts.iter(joined)), key=lambda x: x[0]):
            word += joined.count(" ", counted, at)
            counted = at
            if label:
                phrases.append((word, label))
            for rule in rules:
                if m := rule.pattern.match(joined, at + 1):
                    found.append((word, word + m[0].count(" ") + 1, rule.priority, rule.label))
        return phrases, suppress(found)


def suppress(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Drop detections that lie within another one of the same or a higher priority."""
    kept, furthest = [], dict.fromkeys(SCORES, 0)  # by priority, the end of what that priority or a higher one covers
    for start, end, priority, label in sorted(set(found), key=lambda d: (d[0], -d[1], -d[2], d[3])):
        if end > furthest[priority]:
            kept.append((start, end, priority, label))
            for p in furthest:
                if p <= priority:
                    furthest[p] = max(furthest[p], end)
    return kept


def _count_words(block: Block) -> np.ndarray:
    inside = _IN_WORD[block.data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]
    start[first] = inside[first]
    return np.diff(np.concatenate([[0], np.cumsum(start)])[block.offsets])


def find_licenses(text: Column) -> Column:
    """Struct of the detections and their summary for a text; a null text has none."""
    places = "detections array<struct<first_word: long, end_word: long, priority: int, label: string>>"

    @F.arrow_udf(f"{places}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def found(texts: pa.Array) -> pa.Array:
        scanner, rows = Scanner(), []
        for block in blocks(texts):
            for i, n_words in enumerate(_count_words(block).tolist()):
                lowered = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().lower().decode()
                phrases, kept = scanner.scan(lowered) if scanner.triggered(lowered) else ([], [])
                base = {label for _, label in phrases}
                rows.append({
                    "detections": [{"first_word": a, "end_word": b, "priority": p, "label": name} for a, b, p, name in kept],
                    "n_words": n_words,
                    "n_base": len(phrases),
                    "first_word": phrases[0][0] if phrases else None,
                    "last_word": phrases[-1][0] if phrases else None,
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {d[3] for d in kept})),
                    "score": max((SCORES[d[2]] for d in kept), default=SCORES[NAME] if base else 0.0),
                })
        place = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("priority", pa.int32()), ("label", pa.string())])
        counts = [(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")]
        return pa.array(rows, pa.struct([("detections", pa.list_(place)), *counts, ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]))

    return found(text.cast("string"))


def with_licenses(docs: DataFrame, text: str = "text", into: str = "_licenses") -> DataFrame:
    """``docs`` with the struct of :func:`find_licenses` in column ``into``."""
    return docs.withColumn(into, find_licenses(F.col(f"`{text}`")))


def license_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return with_licenses(docs).select("doc_id", *[f"_licenses.{c}" for c in columns])
