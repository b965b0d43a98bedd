"""Data-quality checks against their SQL statements, on clean and odd rows."""

from __future__ import annotations

import pytest

from strata.plans import quality
from strata.plans.warehouse import Warehouse, with_layers
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

CHECKS = {
    "customer_key_check": quality.CUSTOMER_KEY_CHECK_SQL,
    "product_key_check": quality.PRODUCT_KEY_CHECK_SQL,
    "untrimmed_values": quality.UNTRIMMED_VALUES_SQL,
    "value_domains": quality.VALUE_DOMAINS_SQL,
    "product_cost_check": quality.PRODUCT_COST_CHECK_SQL,
    "product_date_order_check": quality.PRODUCT_DATE_ORDER_CHECK_SQL,
    "sales_date_order_check": quality.SALES_DATE_ORDER_CHECK_SQL,
    "invalid_int_dates": quality.INVALID_INT_DATES_SQL,
    "birthdate_range_check": quality.BIRTHDATE_RANGE_CHECK_SQL,
    "sales_rule_check": quality.SALES_RULE_CHECK_SQL,
    "code_mapping_audit": quality.CODE_MAPPING_AUDIT_SQL,
    "sales_repair_audit": quality.SALES_REPAIR_AUDIT_SQL,
    "customer_join_fanout": quality.CUSTOMER_JOIN_FANOUT_SQL,
    "product_join_fanout": quality.PRODUCT_JOIN_FANOUT_SQL,
    "gender_conflicts": quality.GENDER_CONFLICTS_SQL,
    "uncategorized_products": quality.UNCATEGORIZED_PRODUCTS_SQL,
    "orphan_sales_products": quality.ORPHAN_SALES_PRODUCTS_SQL,
    "orphan_sales_customers": quality.ORPHAN_SALES_CUSTOMERS_SQL,
    "orphan_erp_customers": quality.ORPHAN_ERP_CUSTOMERS_SQL,
    "fact_integrity_check": quality.FACT_INTEGRITY_CHECK_SQL,
    "unsold_products": quality.UNSOLD_PRODUCTS_SQL,
}


@pytest.fixture(scope="module")
def wh(spark, any_dir):
    return Warehouse(spark, any_dir), duck_for(any_dir)


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_check_matches_statement(wh, name):
    w, con = wh
    df = getattr(quality, name)(w)
    sql = CHECKS[name]
    if name == "gender_conflicts":
        # Sorted only by two of three columns: compare as a multiset and check the order separately.
        rows = spark_rows(df)
        keys = [(r[0] is not None, r[0] or "", r[1] is not None, r[1] or "") for r in rows]
        assert keys == sorted(keys)
    assert_same_rows(df, con, with_layers(sql))


def test_scorecard_counts_every_check(wh):
    w, con = wh
    card = {r[0]: (r[1], r[2]) for r in spark_rows(quality.quality_scorecard(w))}
    assert set(card) == set(quality.SCORECARD_CHECKS)
    for name in quality.SCORECARD_CHECKS:
        n = len(duck_rows(con, with_layers(CHECKS[name])))
        assert card[name] == (n, n == 0), name


def test_checks_find_planted_defects(wh):
    w, _ = wh
    card = {r[0]: r[1] for r in spark_rows(quality.quality_scorecard(w))}
    for name in ("customer_key_check", "invalid_int_dates", "sales_rule_check", "orphan_sales_products"):
        assert card[name] > 0, name


def test_cleaning_effect_agrees_with_the_scorecard(spark, any_dir):
    effect = {r.check_name: (r.raw_failures, r.clean_failures) for r in quality.cleaning_effect_from_tables(spark, any_dir).collect()}
    score = {r.check_name: r.failing_rows for r in quality.quality_scorecard_from_tables(spark, any_dir).collect()}
    assert len(effect) == 8 and effect["customer_key_check"][1] == 0
    for check in quality.LAYER_CHECKS[:6]:
        assert effect[check][0] == score[check]
    for check in quality.LAYER_CHECKS[6:]:
        assert effect[check][1] == score[check]
    assert effect["untrimmed_values"][1] < effect["untrimmed_values"][0]


def test_only_unmatched_sales_are_looked_up(spark):
    sales = spark.createDataFrame([(1, "p", 1), (2, "p", 9), (3, "x", 1), (4, None, 1), (5, "p", None), (5, "p", None)], "line int, product string, customer long")
    products = spark.createDataFrame([("p",), (None,)], "number string")
    customers = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    found = quality._with_unknown(sales, [("product", products, "number"), ("customer", customers, "id")])
    assert sorted(r.line for r in found.collect()) == [2, 3, 4, 5, 5]
