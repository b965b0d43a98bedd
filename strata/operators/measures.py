"""Grouped measures and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_by(df: DataFrame, dims: Sequence[str], measure: Column, name: str, descending: bool = True) -> DataFrame:
    """One row per distinct ``dims`` (NULL is a group) with ``measure`` as ``name``,
    presented by the measure (descending by default, NULLs last)."""
    out = df.groupBy(*dims).agg(measure.alias(name))
    order = F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()
    return out.orderBy(order, *[F.col(d).asc_nulls_first() for d in dims])


def top_n(df: DataFrame, n: int, by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``by``.  Spark plans this as a per-partition
    top-N followed by a merge of at most ``n`` rows per partition."""
    return df.orderBy(*by).limit(n)
