"""Validity ranges of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def close_validity(keys: Sequence[str], start: Column, ties: Sequence[Column]) -> Column:
    """End date of a version: the next version's start date minus one day.

    Versions are ordered by ``start`` then ``ties`` within ``keys``; the last
    version gets NULL (it is current).  NULL keys form one group, as in any
    Spark window partition.
    """
    w = Window.partitionBy(*keys).orderBy(start, *ties)
    return F.date_sub(F.lead(start.cast("date")).over(w), 1)
