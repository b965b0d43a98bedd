"""Exploration and analytics queries against their SQL statements."""

from __future__ import annotations

import pytest

from strata.plans import analytics, explore
from strata.plans.warehouse import Warehouse, with_layers
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

CASES = {
    "customer_countries": (explore.customer_countries, ("c",), explore.CUSTOMER_COUNTRIES_SQL),
    "product_hierarchy": (explore.product_hierarchy, ("p",), explore.PRODUCT_HIERARCHY_SQL),
    "order_date_range": (explore.order_date_range, ("f",), explore.ORDER_DATE_RANGE_SQL),
    "customer_age_range": (explore.customer_age_range, ("c",), explore.CUSTOMER_AGE_RANGE_SQL),
    "headline_measures": (explore.headline_measures, ("f", "p", "c"), explore.HEADLINE_MEASURES_SQL),
    "kpi_report": (explore.kpi_report, ("f", "p", "c"), explore.KPI_REPORT_SQL),
    "customers_by_country": (explore.customers_by_country, ("c",), explore.CUSTOMERS_BY_COUNTRY_SQL),
    "customers_by_gender": (explore.customers_by_gender, ("c",), explore.CUSTOMERS_BY_GENDER_SQL),
    "products_by_category": (explore.products_by_category, ("p",), explore.PRODUCTS_BY_CATEGORY_SQL),
    "avg_cost_by_category": (explore.avg_cost_by_category, ("p",), explore.AVG_COST_BY_CATEGORY_SQL),
    "revenue_by_category": (explore.revenue_by_category, ("f", "p"), explore.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_customer": (explore.revenue_by_customer, ("f", "c"), explore.REVENUE_BY_CUSTOMER_SQL),
    "items_by_country": (explore.items_by_country, ("f", "c"), explore.ITEMS_BY_COUNTRY_SQL),
    "top_products": (explore.top_products, ("f", "p"), explore.TOP_PRODUCTS_SQL),
    "ranked_products": (explore.ranked_products, ("f", "p"), explore.RANKED_PRODUCTS_SQL),
    "bottom_products": (explore.bottom_products, ("f", "p"), explore.BOTTOM_PRODUCTS_SQL),
    "top_customers": (explore.top_customers, ("f", "c"), explore.TOP_CUSTOMERS_SQL),
    "least_active_customers": (explore.least_active_customers, ("f", "c"), explore.LEAST_ACTIVE_CUSTOMERS_SQL),
    "monthly_sales": (analytics.monthly_sales, ("f",), analytics.MONTHLY_SALES_SQL),
    "running_sales": (analytics.running_sales, ("f",), analytics.RUNNING_SALES_SQL),
    "product_performance": (analytics.product_performance, ("f", "p"), analytics.PRODUCT_PERFORMANCE_SQL),
    "category_share": (analytics.category_share, ("f", "p"), analytics.CATEGORY_SHARE_SQL),
    "cost_segments": (analytics.cost_segments, ("p",), analytics.COST_SEGMENTS_SQL),
    "customer_segments": (analytics.customer_segments, ("f",), analytics.CUSTOMER_SEGMENTS_SQL),
}

# Queries whose statement fixes the row order; the rest are compared as sets.
ORDERED = {"product_hierarchy", "monthly_sales", "running_sales", "product_performance"}


@pytest.fixture(scope="module")
def layers(spark, any_dir):
    w = Warehouse(spark, any_dir)
    return {"f": w.fact_sales, "p": w.dim_products, "c": w.dim_customers}, duck_for(any_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(layers, name):
    frames, con = layers
    fn, args, sql = CASES[name]
    df = fn(*[frames[a] for a in args])
    assert_same_rows(df, con, with_layers(sql), ordered=name in ORDERED)


def test_approx_counts_within_bound(layers):
    frames, con = layers
    exact = {(r[0], r[1]): r[3] for r in duck_rows(con, with_layers(analytics.MONTHLY_SALES_SQL))}
    got = {(r[0], r[1]): r[2] for r in spark_rows(analytics.approx_monthly_customers(frames["f"]))}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v, (k, got[k], v)


def test_approx_product_reach(layers):
    frames, con = layers
    sql = with_layers(
        "SELECT product_key, count(*) AS n, count(DISTINCT customer_key) AS d FROM fact_sales "
        "WHERE product_key IS NOT NULL GROUP BY product_key"
    )
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(con, sql)}
    got = {r[0]: (r[1], r[2]) for r in spark_rows(analytics.approx_product_reach(frames["f"]))}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.1 * d, (k, got[k], d)


def test_profile_tables_matches_statement(spark, any_dir):
    df = explore.profile_tables_from_tables(spark, any_dir)
    assert df.count() == 36
    assert_same_rows(df, duck_for(any_dir), explore.PROFILE_TABLES_SQL)


def test_product_price_history_matches_statement(spark, any_dir):
    w = Warehouse(spark, any_dir)
    got = analytics.product_price_history(w.silver_sales, w.silver_products)
    assert_same_rows(got, duck_for(any_dir), with_layers(analytics.PRODUCT_PRICE_HISTORY_SQL))
    assert got.count() > 0
