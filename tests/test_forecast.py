"""Forecasts of series with a known future, and against last year's months on the given sales."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import forecast
from strata.plans.warehouse import Warehouse, with_layers
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

MONTHLY_SQL = """
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date >= DATE '1990-01-01' AND f.order_date < DATE '2025-01-01' GROUP BY 1, 2
"""


def _month(k: int) -> dt.date:
    return dt.date(2015 + k // 12, k % 12 + 1, 1)


def _series(spark, **series):
    rows = [(name, _month(k), int(v(k))) for name, v in series.items() for k in range(96) if v(k)]
    return spark.createDataFrame([(None if c == "none" else c, m, v) for c, m, v in rows], "category string, order_month date, sales long")


def test_known_patterns_go_on(spark):
    def seasonal(k):
        return (100_000 + 1_000 * k) * (1.5 if k % 12 == 11 else 0.9)

    monthly = _series(spark, seasonal=seasonal, none=lambda k: 5_000, closed=lambda k: 800 if k < 50 else 0, young=lambda k: 70 if k > 90 else 0)
    rows = forecast.sales_forecast(monthly).collect()
    assert len(rows) == 4 * 12
    got = {(r.category, r.forecast_month): r for r in rows}
    for k in range(96, 108):
        assert got["seasonal", _month(k)].forecast_sales == pytest.approx(seasonal(k), rel=0.06)
        assert got[None, _month(k)].forecast_sales == pytest.approx(5_000, rel=0.001)
        assert got["closed", _month(k)].forecast_sales <= 8
        young = got["young", _month(k)]
        assert young.forecast_sales == pytest.approx(70, rel=0.05) and young.low_sales is None and young.forecast_error is None


def test_beats_last_year_on_the_given_sales(spark):
    w = Warehouse(spark, data_dir("sf0.01"))
    monthly = forecast.monthly_category_sales(w.fact_sales, w.dim_products)
    rows = forecast.forecast_backtest(monthly).where("category is not null").collect()
    assert len(rows) >= 4
    assert all(r.forecast_error < r.last_year_error for r in rows), rows


def test_monthly_sales_match_statement(spark, any_dir):
    w = Warehouse(spark, any_dir)
    assert_same_rows(forecast.monthly_category_sales(w.fact_sales, w.dim_products), duck_for(any_dir), with_layers(MONTHLY_SQL))
    assert forecast.sales_forecast_from_tables(spark, any_dir).count() > 0


def test_no_sales_give_no_forecast(spark):
    assert forecast.sales_forecast(_series(spark, a=lambda k: 1).where("false")).count() == 0
