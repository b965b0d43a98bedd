"""Find people registered more than once, despite misspelt or missing details.

Every detail of a pair of records is compared: equal, close, different or missing.
How much a finding says depends on how often it occurs between two records of one
person (``m``) and between two of different people (``u``).  ``u`` is measured on
pairs of records picked without regard to their details.  ``m`` is not known, as
nobody has marked the duplicates: it is learned by expectation maximisation, which
alternates between how likely each pair is one person and what such pairs look
like.  Equal values count by their own frequency, so a shared rare name says more
than a shared common one.

Only pairs that agree in two telling details are compared at all: first name and
birth date, last name and birth date, or, where a birth date is missing, both
names, gender and country.  Learning needs just the number of pairs per
combination of findings, a table whose size doesn't depend on the records.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.sizes import stored_once
from strata.plans.gold import UNKNOWN

DETAILS = ("first_name", "last_name", "gender", "birthdate", "country")
EQUAL, CLOSE, DIFFERENT, MISSING = range(4)
ROUNDS = 200
NEIGHBOURHOOD = 100_000  # records sorted together to pick pairs of strangers
LEAST_SHARE = 1e-6  # no finding is taken for impossible


def _finding(detail: str) -> Column:
    a, b = F.col(f"a.{detail}"), F.col(f"b.{detail}")
    close = F.lit(False)
    if detail.endswith("name"):
        shorter, longer = F.least(F.length(a), F.length(b)), F.greatest(F.length(a), F.length(b))
        initial = (shorter == 1) & (longer > 1) & (F.substring(a, 1, 1) == F.substring(b, 1, 1))
        close = initial | ((shorter >= 4) & (F.levenshtein(a, b, 2) >= 0))
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(close, CLOSE).otherwise(DIFFERENT).alias(detail)


def _with_shares(records: DataFrame) -> DataFrame:
    """Known details only, each with the share of records that have the same value."""
    known = records.select("record_id", *[F.nullif(F.col(d), F.lit(UNKNOWN)).alias(d) if d in ("gender", "country") else F.col(d) for d in DETAILS])
    total = known.count()
    for detail in DETAILS:
        counts = known.where(F.col(detail).isNotNull()).groupBy(F.col(detail).alias("value")).agg((F.count(F.lit(1)) / total).alias(f"{detail}_share"))
        known = known.join(counts, F.col(detail) == F.col("value"), "left").drop("value")
    return stored_once(known, "linkage-records")


def _candidates(records: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of records that agree in telling details, each once."""
    a = records.select(F.struct("*").alias("a"))
    b = records.select(F.struct("*").alias("b"))

    def agree(*details: str) -> Column:
        return reduce(Column.__and__, [F.col(f"a.{d}") == F.col(f"b.{d}") for d in details])

    apart = F.col("a.record_id") < F.col("b.record_id")
    by_first = a.join(b, agree("first_name", "birthdate") & apart)
    by_last = a.join(b, agree("last_name", "birthdate") & apart & ~F.col("a.first_name").eqNullSafe(F.col("b.first_name")))
    # Here b is the record without a birth date; of two such records the later one.
    undated = b.where("b.birthdate is null")
    by_names = a.join(undated, agree("first_name", "last_name", "gender", "country") & (F.col("a.birthdate").isNotNull() | apart))
    return by_first.union(by_last).union(by_names)


def _shares(patterns: DataFrame) -> dict[tuple[int, ...], int]:
    """Number of pairs per combination of findings: at most four to the power of the number of details."""
    return {tuple(r[d] for d in DETAILS): r["pairs"] for r in patterns.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("pairs")).collect()}


def _levels(weights: dict[tuple[int, ...], float]) -> list[list[float]]:
    """Per detail, the share of each finding among the known ones; a missing value says nothing."""
    levels = []
    for k in range(len(DETAILS)):
        sums = [sum(w for p, w in weights.items() if p[k] == level) for level in (EQUAL, CLOSE, DIFFERENT)]
        known = sum(sums) or 1.0
        levels.append([*(max(s / known, LEAST_SHARE) for s in sums), 1.0])
    return levels


def learn_weights(patterns: dict[tuple[int, ...], int], strangers: dict[tuple[int, ...], int], records: int) -> tuple[float, list[list[float]], list[list[float]]]:
    """``(odds, m, u)``: the odds that any two records are one person, and the share of each finding in both cases."""
    u = _levels(strangers)
    m = [[0.9, 0.08, 0.02, 1.0] for _ in DETAILS]
    all_pairs = max(records * (records - 1) / 2, 1.0)
    prior = min(max(records / all_pairs / 10, 1e-15), 0.5)
    for _ in range(ROUNDS):
        same = {}
        for pattern, pairs in patterns.items():
            odds = prior / (1 - prior) * math.prod(m[k][level] / u[k][level] for k, level in enumerate(pattern))
            same[pattern] = pairs * odds / (1 + odds)
        new_prior = min(max(sum(same.values()) / all_pairs, 1e-15), 0.5)
        m, moved = _levels(same), abs(new_prior / prior - 1)
        prior = new_prior
        if moved < 1e-6:
            break
    return prior / (1 - prior), m, u


def duplicate_records(records: DataFrame) -> DataFrame:
    """``(record_a, record_b, match_probability)`` of pairs that are more likely one person than two.

    ``records`` has ``record_id`` (unique) and the details.  NULL and ``n/a`` are missing.
    """
    known = _with_shares(records)
    total = known.count()
    pairs = stored_once(_candidates(known).select(
        F.least("a.record_id", "b.record_id").alias("record_a"), F.greatest("a.record_id", "b.record_id").alias("record_b"),
        *[_finding(d) for d in DETAILS], *[F.col(f"a.{d}_share").alias(f"{d}_share") for d in DETAILS],
    ), "linkage-pairs")
    # Each record and its neighbour in the order of a hash: pairs that have nothing to do with the details.
    mixed = Window.partitionBy(F.pmod(F.xxhash64("record_id"), F.lit(1 + total // NEIGHBOURHOOD))).orderBy(F.xxhash64("record_id", F.lit(1)))
    strangers = known.select(F.struct(*DETAILS).alias("a"), F.lag(F.struct(*DETAILS)).over(mixed).alias("b")).where("b is not null")
    odds, m, u = learn_weights(_shares(pairs), _shares(strangers.select(*[_finding(d) for d in DETAILS])), total)

    def weight(k: int, detail: str) -> Column:
        by_level = F.array(*[F.lit(math.log(m[k][level] / u[k][level])) for level in range(4)])
        own = F.lit(math.log(m[k][EQUAL])) - F.log(f"{detail}_share")
        return F.when(F.col(detail) == EQUAL, own).otherwise(F.get(by_level, detail))

    log_odds = reduce(Column.__add__, [weight(k, d) for k, d in enumerate(DETAILS)], F.lit(math.log(odds)))
    scored = pairs.select("record_a", "record_b", (1 / (1 + F.exp(-log_odds))).alias("match_probability"))
    return scored.where("match_probability > 0.5")
