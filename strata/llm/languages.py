"""Tell the language of web pages by fusing text, markup, address and host evidence.

Each page gets the probability of every language by Bayes' rule from

* its visible text, under byte-trigram models trained on a bounded sample of
  labelled documents,
* the language that its markup declares, which is often wrong or missing,
* the suffix of its host name, and
* the other pages of its host.  A host with few pages leans on its domain, and
  a domain with few pages on the whole corpus.

How far declarations, suffixes and hosts can be trusted is counted over all
pages, each weighted by what its text says.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.sampling import hashed_share
from strata.llm.words import blocks
from strata.operators.joins import lookup_join

TRAINING_DOCUMENTS = 2000  # labelled documents of at most TRAINING_CHARS characters that the text models are fitted on
TRAINING_CHARS = 20_000
BUCKETS = 1 << 16
SMOOTHING = 5.0  # pages that the level above counts as
TEXT_WEIGHT = 0.2  # neighbouring trigrams repeat each other's evidence

_BLOCK_TAG = re.compile(r"(?i)<(/?)(?:script|style)\b[^<>]*>")
_TAG = re.compile(r"<[^<>]*>|&#?\w{1,10};")
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def visible_text(html: str) -> str:
    """Text of a page without tags, scripts, styles and entities."""
    parts = _BLOCK_TAG.split(html)  # text and, between texts, "/" or "" for a closing or an opening tag
    return " ".join(_TAG.sub(" ", text) for text, before in zip(parts[::2], ["/", *parts[1::2]], strict=True) if before == "/")


def _trigrams(texts: pa.Array):
    """Per block: number of its first text, text and bucket of each trigram, and the number of texts."""
    for block in blocks(texts):
        codes = _LOWER[block.data]
        size = np.diff(block.offsets)
        text = np.repeat(np.arange(len(block)), size)
        whole = np.flatnonzero(text[:-2] == text[2:]) if len(text) > 2 else np.zeros(0, int)
        keys = (codes[whole] << 16 | codes[whole + 1] << 8 | codes[whole + 2]) * np.uint32(2654435761)
        yield text[whole], keys >> np.uint32(16), len(block)


def train(docs: DataFrame, rows: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of trigrams, from labelled documents chosen by their hash."""
    some = hashed_share(docs.select("lang", "text"), "text", 2 * rows)
    sample = some.where(f"lang is not null and length(text) between 1 and {TRAINING_CHARS}").distinct().limit(rows).collect()
    languages = sorted({r.lang for r in sample})
    counts = np.full((len(languages), BUCKETS), 0.5)
    for i, language in enumerate(languages):
        for _, bucket, _ in _trigrams(pa.array([r.text for r in sample if r.lang == language])):
            counts[i] += np.bincount(bucket, minlength=BUCKETS)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _text_evidence(html: Column, model: np.ndarray) -> Column:
    """Probability of each language given the text alone; equal ones for a page without text."""
    shared = model

    @F.arrow_udf("array<double>")
    def made(pages: pa.Array) -> pa.Array:
        texts = pa.array([visible_text(p.as_py() or "") for p in pages], pa.string())
        found = [np.zeros((0, len(shared)))]
        for text, bucket, n in _trigrams(texts):
            logs = np.stack([np.bincount(text, weights=row[bucket], minlength=n) for row in shared], axis=1) * TEXT_WEIGHT
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            found.append(odds / odds.sum(axis=1, keepdims=True))
        values = np.concatenate(found)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(shared)), pa.array(values.ravel()))

    return made(html.cast("string"))


def _counted(pages: DataFrame, key: str, n: int, into: str) -> DataFrame:
    """Expected pages of each language by ``key``, as an array."""
    sums = pages.groupBy(F.col(key).alias(f"_{key}")).agg(*[F.sum(F.get("text_odds", F.lit(i))).alias(f"n{i}") for i in range(n)])
    return sums.select(f"_{key}", F.array(*[f"n{i}" for i in range(n)]).alias(into))


def identify_languages(pages: DataFrame, docs: DataFrame, page_id: str = "page_id") -> DataFrame:
    """``(page_id, language, probability, text_language, declared)`` for each row of ``pages``.

    ``pages`` has the columns ``url`` and ``html``, and ``docs`` the labelled
    texts, ``lang`` and ``text``.  A page without text or address is judged by
    what is left.  Without labelled texts the language is null.
    """
    languages, model = train(docs)
    n = len(languages)
    columns = [F.col(f"`{page_id}`").alias("id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")]
    source = pages.select(*columns)
    if not n:
        return source.select(F.col("id").alias(page_id), *[F.lit(None).cast(t).alias(c) for c, t in (("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"))])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    seen = source.select("id", host.alias("host"), declared.alias("declared"), _text_evidence(F.col("html"), model).alias("text_odds"))
    seen = seen.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    seen = stored(seen, "page-evidence")

    evidence = seen
    for key in ("declared", "suffix", "domain", "host"):
        evidence = lookup_join(evidence, stored(_counted(seen, key, n, f"by_{key}"), f"pages-by-{key}"), key, f"_{key}")
    total = seen.agg(*[F.coalesce(F.sum(F.get("text_odds", F.lit(i))), F.lit(0.0)) for i in range(n)]).first()
    pages_seen = sum(total)

    # The page's own share is taken out of each count, so that it isn't its own witness.
    def others(key: str, i: int) -> Column:
        return F.greatest(F.get(f"by_{key}", F.lit(i)) - F.get("text_odds", F.lit(i)), F.lit(0.0))

    def size(key: str) -> Column:
        return sum((others(key, j) for j in range(n)), F.lit(0.0))

    scores = []
    for i in range(n):
        overall = (total[i] + 1) / (pages_seen + n)
        by_domain = (others("domain", i) + SMOOTHING * overall) / (size("domain") + SMOOTHING)
        by_host = (others("host", i) + SMOOTHING * by_domain) / (size("host") + SMOOTHING)
        told = F.lit(1.0)
        for key in ("declared", "suffix"):  # how much likelier the sign is with this language than without regard to it
            share = (others(key, i) + SMOOTHING * overall) / (size(key) + SMOOTHING)
            told = told * F.when(F.col(key) == "", 1.0).otherwise(share / overall)
        scores.append(F.get("text_odds", F.lit(i)) * by_host * told)
    best = F.array_max(F.array(*[F.struct(s.alias("score"), F.lit(name).alias("name")) for s, name in zip(scores, languages, strict=True)]))
    by_text = F.array_max(F.array(*[F.struct(F.get("text_odds", F.lit(i)).alias("score"), F.lit(name).alias("name")) for i, name in enumerate(languages)]))
    return evidence.select("id", best.alias("best"), sum(scores, F.lit(0.0)).alias("all"), by_text.alias("by_text"), "declared").select(
        F.col("id").alias(page_id),
        F.col("best.name").alias("language"),
        F.try_divide("best.score", "all").alias("probability"),
        F.col("by_text.name").alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared"),
    )


def page_languages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of the ``pages`` table, with text models from the ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{folder}/pages.parquet"), spark.read.parquet(f"{folder}/documents.parquet"))
