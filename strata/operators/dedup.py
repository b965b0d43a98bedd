"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Drop rows with a NULL key and keep the first row per key by ``order``.

    ``order`` must decide ties completely (for example newest date first, then
    the remaining columns), so the result does not depend on partitioning.
    Spark plans ``row_number() == 1`` as a window group limit that already
    keeps one row per key inside each map task, so a key holding a large share
    of the rows is cut down before the shuffle.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.where(not_null)
        .withColumn("_keep_rank", F.row_number().over(w))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )
