"""Reports against their SQL statements, or rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import reports
from strata.plans.warehouse import with_layers
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize(
    "query, sql",
    [
        (reports.customer_cohorts_from_tables, with_layers(reports.CUSTOMER_COHORTS_SQL)),
        (reports.product_report_from_tables, with_layers(reports.PRODUCT_REPORT_SQL)),
        (reports.product_margin_from_tables, with_layers(reports.PRODUCT_MARGIN_SQL)),
        (reports.sales_cube_from_tables, with_layers(reports.SALES_CUBE_SQL)),
        (reports.repeat_purchase_curve_from_tables, with_layers(reports.REPEAT_PURCHASE_CURVE_SQL)),
        (reports.products_bought_together_from_tables, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ],
)
def test_report_matches_statement(spark, any_dir, query, sql):
    assert_same_rows(query(spark, any_dir), duck_for(any_dir), sql)


def day(month, number=1):
    return dt.date(2024, month, number)


def test_cohorts_by_hand(spark):
    rows = [(1, day(1)), (1, day(1, 9)), (1, day(3)), (2, day(1, 5)), (3, day(3)), (None, day(1)), (4, None)]
    got = reports.customer_cohorts(spark.createDataFrame(rows, "customer_key long, order_date date")).collect()
    assert [tuple(r) for r in got] == [(day(1), day(1), 0, 2, 2), (day(1), day(3), 2, 2, 1), (day(3), day(3), 0, 1, 1)]


def test_monthly_shares_by_hand(spark):
    fact = spark.createDataFrame([(1, day(1), 1), (2, day(1), 2), (9, day(1), 5), (1, day(2), None), (1, None, 7)], "product_key long, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_key long, category string")
    got = [tuple(r) for r in reports.category_monthly_share(fact, products).collect()]
    assert got == [(day(1), None, 5, 8, "62.5%"), (day(1), "A", 1, 8, "12.5%"), (day(1), "B", 2, 8, "25%"), (day(2), "A", None, None, "%")]


def test_customer_history_by_hand(spark):
    schema = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
    rows = [
        (1, "k", "Ana", "Lee", "S", "F", day(1)), (1, "k", " Ana", "Lee ", "s", "F", day(2)), (1, "k", "Ana", "Ng", "M", "F", day(3)),
        (1, "k", "Ana", "Ng", "M", "F", day(3)), (1, "k", "Ana", "Lee", "S", "F", None), (2, "j", None, None, None, None, None), (None, "x", "a", "b", "S", "F", day(1)),
    ]
    got = sorted((r.cst_id, r.cst_lastname, r.valid_from, r.valid_to, r.is_current) for r in reports.customer_history(spark.createDataFrame(rows, schema)).collect() if r.cst_id == 1)
    assert [g[1:] for g in got] == [("Lee", None, day(2, 29), False), ("Ng", day(3), None, True)]


def test_customer_history_ends_in_the_clean_customers(spark, any_dir):
    from strata.plans.silver import silver_customers_from_tables

    columns = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    current = reports.customer_history_from_tables(spark, any_dir).where("is_current").select(columns)
    clean = silver_customers_from_tables(spark, any_dir).select(columns)
    assert current.count() == clean.count() and current.exceptAll(clean).count() == 0


def test_repeat_purchases_by_hand(spark):
    """Customers 1 and 2 return after 2 and 5 days; 3 and 4 haven't, after 3 and 9 days."""
    rows = [(1, day(1)), (1, day(1)), (1, day(1, 3)), (1, day(1, 4)), (2, day(1)), (2, day(1, 6)), (3, day(1, 7)), (4, day(1)), (None, day(1, 30)), (4, None), (5, day(1, 10))]
    got = reports.repeat_purchase_curve(spark.createDataFrame(rows, "customer_key long, order_date date")).collect()
    assert [tuple(r)[:3] for r in got] == [(2, 4, 1), (5, 2, 1)]
    assert [r.returned_share for r in got] == pytest.approx([1 / 4, 1 - 3 / 4 * 1 / 2])


def test_cube_by_hand_without_copied_lines(spark):
    fact = spark.createDataFrame(
        [(1, 1, "a", day(1), 10, 1), (1, 2, "a", day(1), 5, 1), (2, 1, "b", None, 7, 2), (None, 9, None, day(1), None, 1)],
        "customer_key long, product_key long, order_number string, order_date date, sales_amount int, quantity int",
    )
    customers = spark.createDataFrame([(1, "X"), (2, None)], "customer_key long, country string")
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_key long, category string")
    cube = reports.sales_cube(fact, customers, products)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert got[True, True, True, None, None, None] == (22, 5, 2, 2)
    assert got[False, True, True, None, None, None] == (7, 3, 1, 1)  # an unknown country, not all of them
    assert got[False, True, True, "X", None, None] == (15, 2, 1, 1)  # one order over two categories
    assert got[False, False, False, None, None, day(1)] == (None, 1, 0, 0)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
