"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def hashed_share(df: DataFrame, column: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``column``, or all if there are fewer.

    Every task drops the rest where it reads it, so what is collected later
    does not grow with the number of tasks.
    """
    limit = min(_STEPS, _STEPS * rows // max(1, df.count()) + 1)
    return df.where(F.pmod(F.xxhash64(column), F.lit(_STEPS)) < limit)
