"""Quality rules: a ledger of failure bits per document, judged by versioned policies.

Every rule is evaluated once per document and leaves one bit and the
measurements it looked at.  A policy is a set of rules.  Applying it, comparing
two versions or leaving a rule out only needs bitwise operations on the stored
ledger, not another look at the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import Block, blocks, inside_texts, mix, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks")

# Rule name to its failing condition over the measurements; the position is the bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_marks > n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80  # bytes of a code point after its first


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[place] > 1


def _measure_block(block: Block) -> dict[str, np.ndarray]:
    words, at = np.diff(block.word_offsets), block.word_offsets
    start, end = block.word_bounds
    letters = np.concatenate([[0], np.cumsum(~_CONTINUATION[block.data])])
    chars = np.concatenate([[0], np.cumsum(letters[end] - letters[start])])

    text_of_word = np.repeat(np.arange(len(block), dtype=np.uint64), words)
    windows = np.flatnonzero(inside_texts(at, 3))
    keys = window_hashes(block.word_hashes, 3)[windows] ^ mix(text_of_word[windows] + np.uint64(1))
    again = windows[_repeated(keys)]
    covered = np.zeros(len(start), bool)
    for i in range(3):
        covered[again + i] = True

    line_start, line_end, line_text = block.lines
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_key = block.hash_stretches(line_start[filled], line_end[filled]) ^ mix(line_text[filled].astype(np.uint64) + np.uint64(1))
    earlier = np.ones(len(line_key), bool)
    earlier[np.unique(line_key, return_index=True)[1]] = False
    n = len(block)
    return {
        "n_words": words,
        "word_chars": np.diff(chars[at]),
        "n_symbols": _per_text(_SYMBOLS[block.data], block.offsets),
        "n_dup_lines": np.bincount(line_text[filled][earlier], minlength=n),
        "n_repeat_words": _per_text(covered, at),
        "n_lines": np.bincount(line_text[filled], minlength=n),
        "n_marks": _per_text(_MARKS[block.data], block.offsets),
    }


def measure(text: Column) -> Column:
    """Struct of the measurements of a text; a null text measures 0 throughout."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        parts = [_measure_block(b) for b in blocks(texts)]
        columns = [np.concatenate([np.zeros(0, np.int64), *(p[m] for p in parts)]).astype(np.int64) for m in MEASURES]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    return measured(text.cast("string"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "_ledger") -> DataFrame:
    """``docs`` with a struct column ``ledger``: the measurements and ``failed``, one bit per failed rule."""
    measured = docs.withColumn(ledger, measure(F.col(f"`{text}`")))
    m = F.col(f"`{ledger}`")
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        for name in MEASURES:
            condition = condition.replace(name, f"`{ledger}`.{name}")
        bits = bits + F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0))
    return measured.withColumn(ledger, m.withField("failed", bits))


def passes(failed: Column, policy: str) -> Column:
    """Whether failure bits hold none of the rules of ``policy``."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(failed: DataFrame, policy: str, bits: str = "failed") -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents only it rejects.

    Documents are first counted per combination of bits, at most two to the
    number of rules, so the work after that does not depend on their number.
    """
    mask = policy_mask(policy)
    counts = failed.groupBy(F.col(bits).bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if mask >> i & 1])
    return (
        counts.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_only_by_rule"),
        )
    )


def keep_passing(docs: DataFrame, policy: str = "v2", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, with their columns unchanged.

    Null and empty texts have no words and are rejected for that.
    """
    ledger = "_ledger"
    while ledger in docs.columns:
        ledger = f"_{ledger}"
    return rule_ledger(docs, text, ledger).where(passes(F.col(f"`{ledger}`.failed"), policy)).drop(ledger)


def quality_report_from_tables(spark: SparkSession, folder: str, policy: str = "v2") -> DataFrame:
    """Measurements, failure bits and verdict of every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    m = F.col("_ledger")
    return rule_ledger(docs).select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(m["failed"], "base")).alias("base_failed"),
        passes(m["failed"], policy).alias("kept"),
        m["failed"].alias("failed_rules"),
    )
