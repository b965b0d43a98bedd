"""Dense surrogate keys 1..N in a global order, without a single-task sort.

A global ``row_number()`` moves every row into one partition.  Instead the
rows are range-partitioned and sorted by the key order, each row is tagged
with ``monotonically_increasing_id`` (partition index in the upper bits, row
index in the lower bits), and the tagged rows are written once as a table
under the session's shared checkpoint folder, so the tags are fixed even if
tasks are retried or executors are lost later.  Row counts per partition
(one row per partition, so the list is bounded by the partition count) give
running offsets; they are brought to the driver once and embedded in the
plan as a literal array, so reading the keyed table is a projection of the
tag table with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sizes import remember_rows
from strata.session import new_run_dir

_ROW_BITS = 33


def dense_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Prepend ``name`` numbering the rows 1..N by ``order``.

    ``order`` should decide ties completely so the numbering is reproducible;
    rows that are equal in every ordering column are interchangeable.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "dense-key")
    df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    sizes = dict(
        tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int")) if offsets else F.lit(0)
    numbered = tagged.select((offset.cast("long") + local + 1).alias(name), *[F.col(f"`{c}`") for c in df.columns])
    remember_rows(numbered, running)
    return numbered
