"""Lookup joins of a large table to a dimension, sized and skew-aware.

The dimension is broadcast only when its measured size is under a bound.
Beyond it the join shuffles both sides, and two kinds of hot keys are split
so that no single task receives a large share of the big side:

* NULL keys never match; they are spread over ``salts`` partitions by a
  deterministic hash of the row instead of all hashing to one partition.
* Keys that would fill half of an average shuffle partition or more are
  salted on the big side, over as many parts as their share of the rows asks
  for, and only the matching dimension rows are replicated once per part.
  Their shares are counted on a sample of the big side, so there are at most
  twice as many as partitions.  The sample only decides how to split keys;
  every row is joined.  A big side whose keys don't repeat, such as one
  grouped by the key, needs no search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from strata.operators.sizes import row_count

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


# Per-value widths Spark assumes when it estimates plan sizes; strings are 20.
_WIDTHS = {"string": 20, "long": 8, "integer": 4, "date": 4, "timestamp": 8, "timestamp_ntz": 8,
           "boolean": 1, "double": 8, "decimal": 16, "short": 2, "byte": 1, "float": 4}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough in-memory size of ``df``, which has ``rows`` rows; elements of lists are counted, as lists can be of any length."""
    width = sum(_WIDTHS.get(f.dataType.typeName(), 32) for f in df.schema.fields) + 8
    lists = {f.name: _WIDTHS.get(f.dataType.elementType.typeName(), 32) for f in df.schema.fields if isinstance(f.dataType, ArrayType)}
    if not lists:
        return rows * width
    elements = df.agg(*[F.coalesce(F.sum(F.coalesce(F.size(F.col(f"`{name}`")), F.lit(0))), F.lit(0)) * size for name, size in lists.items()]).first()
    return rows * width + sum(elements)


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Keys of ``df`` that hold much of its rows, for one or several key columns.

    The columns are counted together in one pass over a sample, when a join
    first asks.  Joins of a table derived from ``df`` can share the result.
    """

    def __init__(self, df: DataFrame, keys: list[str], sample_fraction: float = 0.05):
        self.df, self.keys, self.sample_fraction = df.select(*keys), keys, sample_fraction

    @cached_property
    def _parts(self) -> dict[str, list[tuple]]:
        sample = self.df.sample(fraction=self.sample_fraction, seed=17) if self.sample_fraction < 1 else self.df
        partitions = _partitions(self.df)
        counts = sample.groupingSets([[k] for k in self.keys] + [[]], *self.keys).agg(
            F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_without")
        )
        rows = counts.orderBy(F.desc("_n")).limit((2 * partitions + 1) * len(self.keys) + 1).collect()
        everything = 2 ** len(self.keys) - 1
        total = max((r["_n"] for r in rows if r["_without"] == everything), default=0)
        found: dict[str, list[tuple]] = {k: [] for k in self.keys}
        for row in rows:
            for i, key in enumerate(self.keys):
                if row["_without"] == everything - 2 ** (len(self.keys) - 1 - i) and row[key] is not None:
                    filled = row["_n"] / total * partitions  # average partitions that the key would fill
                    if filled >= 0.5:
                        found[key].append((row[key], math.ceil(2 * filled)))
        return found

    def of(self, key: str) -> DataFrame:
        """``(_hot_key, _parts)``: each hot value of ``key`` and over how many parts to spread it."""
        schema = StructType([StructField("_hot_key", self.df.schema[key].dataType), StructField("_parts", IntegerType())])
        return self.df.sparkSession.createDataFrame(self._parts[key], schema)


def lookup_join(
    big: DataFrame,
    dim: DataFrame,
    big_key: str,
    dim_key: str,
    how: str = "left",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    sample_fraction: float = 0.05,
    hot: HotKeys | None = None,
    keys_repeat: bool = True,
) -> DataFrame:
    """``big`` joined to ``dim`` on ``big[big_key] == dim[dim_key]`` (exact).

    ``dim`` should be cheap to count (a checkpointed or stored table).  Its
    columns are appended; ``how`` is ``'left'`` or ``'inner'``.  The result
    has the rows and columns of the plain join.  ``hot`` gives hot keys found
    elsewhere, and ``keys_repeat=False`` says that there can be none.
    """
    return lookup_joins(big, big_key, [(dim, dim_key)], how, broadcast_max_rows, sample_fraction, hot, keys_repeat)


def lookup_joins(
    big: DataFrame,
    big_key: str,
    dims: Sequence[tuple[DataFrame, str]],
    how: str = "left",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    sample_fraction: float = 0.05,
    hot: HotKeys | None = None,
    keys_repeat: bool = True,
) -> DataFrame:
    """``lookup_join`` to several dimensions, each given with its key, by the same key of ``big``.

    However many of them are too large to broadcast, ``big`` is searched for hot keys and shuffled only once.
    """
    joined, key, salt = big, big[big_key], None
    for dim, dim_key in dims:
        if big_key == dim_key:
            raise ValueError("rename one side so the join keys have distinct names")
        dim_rows = row_count(dim)
        if dim_rows <= broadcast_max_rows and estimated_bytes(dim, dim_rows) <= BROADCAST_MAX_BYTES:
            joined = joined.join(F.broadcast(dim), key == dim[dim_key], how)
            continue
        if not keys_repeat:
            joined = joined.join(dim, key == dim[dim_key], how)
            continue
        if salt is None:
            hot_keys = F.broadcast((hot or HotKeys(big, [big_key], sample_fraction)).of(big_key))
            row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
            parts = F.when(key.isNull(), F.lit(_partitions(big))).otherwise(F.coalesce("_parts", F.lit(1)))
            joined = joined.join(hot_keys, key == hot_keys["_hot_key"], "left").withColumn("_salt", F.pmod(row_hash, parts)).drop("_hot_key", "_parts")
            salt = joined["_salt"]
        salted_dim = (
            dim.join(hot_keys, dim[dim_key] == hot_keys["_hot_key"], "left")
            .withColumn("_dim_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
            .drop("_hot_key", "_parts")
        )
        joined = joined.join(salted_dim, (key == salted_dim[dim_key]) & (salt == salted_dim["_dim_salt"]), how).drop("_dim_salt")
    return joined.drop("_salt")
