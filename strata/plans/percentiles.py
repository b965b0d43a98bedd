"""Typical and high order values over any span of months, from stored monthly summaries.

A month's summary is a quantile sketch of its order values, a few kilobytes
whatever the number of orders.  Sketches of several months merge to one for the
whole span, so no sale is read again.  An answer for 90% is a value that between
89% and 91% of the orders don't exceed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sizes import stored_once
from strata.plans.silver import silver_sales_from_tables

SKETCH_SIZE = 800  # keeps the error in rank well below one percentage point
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_order_values(sales: DataFrame) -> DataFrame:
    """``(order_month, orders, order_values)``: one summary per month of the orders that began in it.

    ``sales`` are silver sales.  Orders without any amount or any date are left out.
    """
    orders = sales.where("sls_ord_num is not null").groupBy("sls_ord_num").agg(F.sum("sls_sales").alias("value"), F.min("sls_order_dt").alias("day"))
    valued = orders.where("value is not null and day is not null")
    sketch = F.expr(f"kll_sketch_agg_bigint(value, {SKETCH_SIZE})")
    return valued.groupBy(F.trunc("day", "month").alias("order_month")).agg(F.count(F.lit(1)).alias("orders"), sketch.alias("order_values"))


def _answers(summaries: DataFrame, *by: str) -> DataFrame:
    merged = summaries.groupBy(*by).agg(F.sum("orders").alias("orders"), F.expr("kll_merge_agg_bigint(order_values)").alias("merged"))
    return merged.select(*by, "orders", *[F.expr(f"kll_sketch_get_quantile_bigint(merged, {share}D)").alias(name) for name, share in SHARES.items()])


def spend_between(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Orders and order values of one span of months, both ends included; no row if it has no orders."""
    inside = summaries.where(F.col("order_month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    return _answers(inside).where("orders > 0")


def spend_percentiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each month with orders, the order values of the ``months`` months that end with it."""
    spans = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("order_month", k))
    counted = summaries.select(F.explode(spans).alias("until"), "orders", "order_values")
    ends = summaries.select(F.col("order_month").alias("until"))
    return _answers(counted.join(ends, "until"), "until").withColumnRenamed("until", "order_month").orderBy("order_month")


def spend_percentiles_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    summaries = stored_once(monthly_order_values(silver_sales_from_tables(spark, source_dir)), "monthly-order-values")
    return spend_percentiles(summaries)
