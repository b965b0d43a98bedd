"""Monthly sales per category for the coming year.

Each category's months are smoothed exponentially on a log scale: a level, a
damped trend and one seasonal value per calendar month follow every new month by
a share of the miss.  A grid of shares is tried.  At each month the shares with
the smallest misses *so far* give the forecasts, so a forecast for a past month
never knows what came after.  These past forecasts show how far off the model is
for each number of months ahead, which gives the range around the new ones, and
how it compares with simply repeating the same month of last year.

Sales are summed per product and month before the product names are joined.
What is left has a row per category and month, and a category's months are one
short array that Spark's own functions fold over.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF
from strata.operators import lookup_join
from strata.operators.sizes import stored_once
from strata.plans.warehouse import Warehouse

YEAR = 12
FIRST_MONTH = "1990-01-01"  # older dates are taken for errors
LEVEL_GAINS, TREND_GAINS, SEASON_GAINS, DAMPINGS = (0.1, 0.3, 0.6), (0.0, 0.05, 0.2), (0.0, 0.1, 0.3), (0.9, 0.97)
LEAST_HISTORY = 2 * YEAR  # months before the first forecast that is compared with what happened
RANGE = (0.1, 0.9)

_NEXT_STATE = """named_struct(
    'level', s.level + damping * s.trend + level_gain * miss,
    'trend', damping * s.trend + trend_gain * miss,
    'season', array_append(slice(s.season, 2, 11), s.season[0] + season_gain * miss),
    'missed', s.missed + if(s.month < 12, 0D, abs(miss)),
    'month', s.month + 1)"""
_STATES = f"""aggregate(logs,
    array(named_struct('level', logs[0], 'trend', 0D, 'season', array_repeat(0D, 12), 'missed', 0D, 'month', 0)),
    (past, now) -> array_append(past, transform(array(element_at(past, -1)), s ->
        transform(array(now - s.level - damping * s.trend - s.season[0]), miss -> {_NEXT_STATE})[0])[0]))"""


def monthly_category_sales(fact: DataFrame, products: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """``(category, order_month, sales)`` of the months before ``as_of`` that have sales."""
    month = F.trunc("order_date", "month")
    dated = fact.where((F.col("order_date") >= F.lit(FIRST_MONTH).cast("date")) & (month < F.trunc(F.lit(as_of).cast("date"), "month")))
    per_product = dated.groupBy(F.col("product_key").alias("_pk"), month.alias("order_month")).agg(F.sum("sales_amount").alias("sales"))
    named = lookup_join(per_product, products.select("product_key", "category"), "_pk", "product_key")
    return named.groupBy("category", "order_month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))


def _forecasts(monthly: DataFrame) -> DataFrame:
    """Forecasts from each month on, with what happened where that is known.

    ``monthly`` has a small number of rows; months without a row count as 0.
    """
    monthly = stored_once(monthly, "monthly-category-sales")
    last = F.lit(monthly.agg(F.max("order_month")).first()[0]).cast("date")
    series = monthly.groupBy("category").agg(F.min("order_month").alias("first"), F.map_from_entries(F.collect_list(F.struct("order_month", "sales"))).alias("known"))
    series = series.withColumn("months", F.sequence("first", last, F.expr("interval 1 month")))
    sales = F.transform("months", lambda m: F.coalesce(F.element_at("known", m), F.lit(0)).cast("double"))
    series = series.select("category", "months", sales.alias("sales")).withColumn("logs", F.transform("sales", lambda v: F.log1p(F.greatest(v, F.lit(0.0)))))

    names = ("level_gain", "trend_gain", "season_gain", "damping")
    grid = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, g)]) for g in product(LEVEL_GAINS, TREND_GAINS, SEASON_GAINS, DAMPINGS)])
    tried = series.withColumn("shares", F.explode(grid)).select("*", "shares.*")
    states = tried.select("category", "shares", F.explode(F.expr(_STATES)).alias("state")).where("state.month > 0")
    best = states.groupBy("category", F.col("state.month").alias("seen")).agg(F.min_by(F.struct("state", "shares.damping"), F.struct("state.missed", "shares")).alias("b"))

    ahead = best.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(YEAR))))
    damping = F.col("b.damping")
    trend = F.col("b.state.trend") * damping * (1 - F.pow(damping, F.col("ahead"))) / (1 - damping)
    log = F.col("b.state.level") + trend + F.get("b.state.season", F.col("ahead") - 1)
    joined = ahead.select(F.col("category").alias("c"), "seen", "ahead", log.alias("log")).join(series, F.col("c").eqNullSafe(F.col("category")))
    at = F.col("seen") + F.col("ahead") - 1
    return joined.where((F.col("seen") >= LEAST_HISTORY) | (F.col("seen") == F.size("sales"))).select(
        "category", "ahead", "log", F.greatest(F.expm1("log"), F.lit(0.0)).alias("forecast"), (F.col("seen") == F.size("sales")).alias("is_new"),
        F.add_months(last, F.col("ahead")).alias("forecast_month"), F.get("sales", at).alias("happened"), F.get("logs", at).alias("log_happened"),
        F.when(at >= YEAR, F.get("sales", at - YEAR)).alias("last_year"),
    )


def _shares_missed() -> list:
    known = F.sum("happened")
    return [(F.sum(F.abs(F.col(c) - F.col("happened"))) / known).alias(name) for c, name in (("forecast", "forecast_error"), ("last_year", "last_year_error"))]


def forecast_backtest(monthly: DataFrame) -> DataFrame:
    """Per category, the share of sales by which past forecasts missed, and by which last year's months would have."""
    return _forecasts(monthly).where("happened is not null").groupBy("category").agg(*_shares_missed())


def sales_forecast(monthly: DataFrame) -> DataFrame:
    """Expected sales of each category in the twelve months after the last one.

    Four out of five past forecasts as many months ahead fell into the range from
    ``low_sales`` to ``high_sales``.  Range and errors are NULL for categories
    with less than two years of history.
    """
    made = stored_once(_forecasts(monthly), "category-forecasts")
    missed = F.col("log_happened") - F.col("log")
    past = made.where("happened is not null")
    spread = past.groupBy(F.col("category").alias("c"), F.col("ahead").alias("a")).agg(*[F.percentile(missed, F.lit(p)).alias(n) for p, n in zip(RANGE, ("low", "high"))])
    errors = past.groupBy(F.col("category").alias("e")).agg(*_shares_missed())
    new = made.where("is_new").join(spread, F.col("category").eqNullSafe(F.col("c")) & (F.col("ahead") == F.col("a")), "left")
    new = new.join(errors, F.col("category").eqNullSafe(F.col("e")), "left")

    def amount(log):
        return F.when(log.isNotNull(), F.round(F.greatest(F.expm1(log), F.lit(0.0)))).cast("long")

    return new.select(
        "category", "forecast_month", amount(F.col("log")).alias("forecast_sales"),
        amount(F.col("log") + F.col("low")).alias("low_sales"), amount(F.col("log") + F.col("high")).alias("high_sales"),
        "forecast_error", "last_year_error",
    ).orderBy("category", "forecast_month")


def sales_forecast_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return sales_forecast(monthly_category_sales(w.sales_lines, w.dim_products, w.as_of))
