"""Data-quality primitives.  Each returns the offending rows (or a profile
to read), so an empty result is a pass and the rows say what to fix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.sizes import stored_once


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(key).isNull() | (F.col("occurrences") > 1))
    )


def melt(df: DataFrame, table_name: str, cols: Sequence[str], value_name: str = "value") -> DataFrame:
    """Rows of (table_name, column_name, value), one per input row and column,
    read in a single scan of ``df``."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value_name)) for c in cols])
    return df.select(F.lit(table_name).alias("table_name"), F.explode(entries).alias("_e")).select(
        "table_name", "_e.column_name", f"_e.{value_name}"
    )


def value_counts(melted: DataFrame, value_name: str = "value") -> DataFrame:
    """Occurrences per (table_name, column_name, value), NULL being a value."""
    return melted.groupBy("table_name", "column_name", value_name).agg(F.count(F.lit(1)).alias("occurrences"))


def check_whitespace(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Values with leading or trailing spaces, counted per column and value."""
    melted = melt(df, table_name, cols)
    return value_counts(melted.where(F.col("value") != F.trim(F.col("value"))))


def check_date_order(df: DataFrame, earlier: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``earlier`` date falls after any of the ``later`` dates; NULLs pass."""
    cond = None
    for c in later:
        e = F.col(earlier) > F.col(c)
        cond = e if cond is None else cond | e
    return df.where(cond)


def breaks_sales_rule(sales: Column, qty: Column, price: Column) -> Column:
    """sales ≠ quantity × price, or any of the three is NULL or not positive."""
    return (
        sales.isNull()
        | qty.isNull()
        | price.isNull()
        | (sales <= 0)
        | (qty <= 0)
        | (price <= 0)
        | (sales.cast("long") != qty.cast("long") * price.cast("long"))
    )


def audit_code_mapping(df: DataFrame, table_name: str, col: str, rule) -> DataFrame:
    """Distinct pairs of raw value and the value ``rule`` standardises it to."""
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit(col).alias("column_name"),
        F.col(col).alias("raw_value"),
        rule(F.col(col)).alias("clean_value"),
    ).distinct()


def key_coverage(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, matched: bool = False) -> DataFrame:
    """Rows of ``child`` whose key matches no ``parent`` key exactly (NULL
    keys included), or, with ``matched``, the rows that do match.

    The parent side is reduced to its distinct keys, which are stored, as the
    join counts them first and ``parent`` may be costly.  The skew-aware lookup
    join keeps NULL or hot child keys out of one task.
    """
    keys = (
        parent.select(F.col(parent_key).alias("_cover_key"))
        .where(F.col("_cover_key").isNotNull())
        .distinct()
    )
    keys = stored_once(keys, "covered-keys").withColumn("_cover_hit", F.lit(True))
    joined = lookup_join(child, keys, child_key, "_cover_key")
    hit = F.col("_cover_hit").isNotNull()
    return joined.where(hit if matched else ~hit).drop("_cover_key", "_cover_hit")


def check_join_fanout(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Keys that occur on more than one row (NULL counted as a value)."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return out.withColumnRenamed(key, name) if name else out


def failing_counts(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: its name, failing row count and whether it passed."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(name).alias("check_name"), "failing_rows")
        for name, df in checks.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)
