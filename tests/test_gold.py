"""Silver, gold and the customer report against their SQL statements."""

from __future__ import annotations

import pytest

from strata.plans import gold
from strata.plans.warehouse import Warehouse, with_layers
from tests.compare import assert_same_rows
from tests.conftest import duck_for

SILVER = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "silver_categories",
]


@pytest.fixture(scope="module")
def warehouses(spark, any_dir):
    return Warehouse(spark, any_dir), duck_for(any_dir)


@pytest.mark.parametrize("name", SILVER)
def test_silver_tables(warehouses, name):
    w, con = warehouses
    assert_same_rows(getattr(w, name), con, with_layers(f"SELECT * FROM {name}"))


def test_dim_customers(warehouses):
    w, con = warehouses
    assert_same_rows(w.dim_customers, con, with_layers(gold.DIM_CUSTOMERS_SQL))


def test_dim_products(warehouses):
    w, con = warehouses
    assert_same_rows(w.dim_products, con, with_layers(gold.DIM_PRODUCTS_SQL))


def test_fact_sales(warehouses):
    w, con = warehouses
    assert_same_rows(w.fact_sales, con, with_layers(gold.FACT_SALES_SQL))


def test_customer_report(warehouses):
    w, con = warehouses
    assert_same_rows(w.report_customers, con, with_layers(gold.CUSTOMER_REPORT_SQL))


def test_dense_keys_are_one_to_n(warehouses):
    w, _ = warehouses
    for df, key in ((w.dim_customers, "customer_key"), (w.dim_products, "product_key")):
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_sales_lines_count_as_often_as_in_the_fact_but_look_up_few_customers(spark, monkeypatch):
    day = "date'2024-01-01'"
    sales = spark.sql(f"select concat('o', id) sls_ord_num, 'p' sls_prd_key, nullif(id % 6, 5) sls_cust_id, {day} sls_order_dt, {day} sls_ship_dt, {day} sls_due_dt, int(id) sls_sales, 1 sls_quantity, int(id) sls_price from range(30)")
    products = spark.sql("select 1L product_key, 'p' product_number")
    # Customer 2 has three rows, customer 4 none, and one row has no id.
    customers = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 2), (5, 2), (6, 3), (7, None)], "customer_key long, customer_id long")
    fact = gold.fact_sales(sales, products, customers)
    looked_up, whole = [], gold.fact_sales
    monkeypatch.setattr(gold, "fact_sales", lambda s, p, c: looked_up.extend(r.customer_id for r in c.collect()) or whole(s, p, c))
    lines = gold.sales_lines(sales, products, customers)
    assert sorted(map(str, lines.collect())) == sorted(map(str, fact.drop("customer_key").collect())) and lines.count() == 40
    assert looked_up == [2, 2, 2]
