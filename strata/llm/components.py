"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so later steps don't recompute it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every node that has a link; a component is named by its smallest node.

    Alternates two steps that tie neighbours to ever smaller nodes until each
    component is one star.  Nodes with very many links are handled by partial
    aggregation and joins; no neighbourhood is gathered.  Links to null and of
    a node to itself are ignored.
    """
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    current = stored(links.where(f"`{a}` <> `{b}`").select(high, low).distinct(), "links")
    sign = (F.count(F.lit(1)), F.sum(F.xxhash64("high", "low") % F.lit(1 << 31)))
    before = None
    while (now := tuple(current.agg(*sign).first())) != before and now[0]:
        before = now
        current = stored(_small_star(_large_star(current)), "links")
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.toDF("node", "component").union(roots)
