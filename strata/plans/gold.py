"""Gold layer: a star schema of customers, products and sales, and the
per-customer report.

Surrogate keys are dense (1..N) and follow a total order, so they are
reproducible from the same silver data.  The fact keeps every sales line:
lines whose product or customer is unknown keep a NULL key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import AS_OF
from strata.functions import int_div, month_diff, year_diff
from strata.operators import dense_key, lookup_join
from strata.operators.joins import HotKeys, lookup_joins
from strata.operators.sizes import stored_once

UNKNOWN = "n/a"

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "country",
    "birthdate",
    "create_date",
)

DIM_PRODUCT_COLUMNS = (
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)


def prefer_source(primary, fallback, unknown: str = UNKNOWN):
    """The master system's value unless it is unknown or NULL, then the
    fallback's, then ``unknown``."""
    return F.coalesce(F.nullif(primary, F.lit(unknown)), fallback, F.lit(unknown))


def enriched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations on the
    exact CRM key.  Repeated ERP ids multiply rows, as in the dimension."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    return lookup_joins(customers, "cst_key", [(demo, "_demo_cid"), (loc, "_loc_cid")])


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, country and fallback gender, not numbered."""
    return enriched_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("cntry").alias("country"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension: the customer rows keyed 1..N by customer id then the other columns."""
    rows = customer_rows(customers, demographics, locations)
    return dense_key(rows, [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open validity) with category, subcategory and maintenance, not numbered."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    return lookup_join(current, cats, "cat_id", "_cat_id").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: the product rows keyed 1..N by start date, product
    number, then the other columns."""
    rows = product_rows(products, categories)
    order = ["start_date", "product_number"] + [c for c in DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_number")]
    keyed = dense_key(rows, [F.col(c).asc_nulls_first() for c in order], "product_key")
    return keyed.select("product_key", *DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sales fact: every silver sales line with the surrogate keys of its
    current product version and its customer (NULL when unknown).  ``keep``
    names further columns of ``sales`` to pass on."""
    hot = HotKeys(sales, ["sls_prd_key", "sls_cust_id"])
    with_product = lookup_join(
        sales, products.select("product_key", "product_number"), "sls_prd_key", "product_number", hot=hot
    )
    with_customer = lookup_join(
        with_product, customers.select("customer_key", "customer_id"), "sls_cust_id", "customer_id", hot=hot
    )
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *keep,
    )


def sales_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales fact without customer keys, for questions that don't tell customers apart.

    Such questions only need to know which customers have several rows in the
    dimension, because their lines count as often.  Few do, so the sales
    needn't be shuffled to look them up.
    """
    rows = customers.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    several = stored_once(rows.where("_rows > 1"), "repeated-customers")
    each = several.select("customer_id", F.explode(F.sequence(F.lit(1), "_rows")).alias("customer_key"))
    return fact_sales(sales, products, each).drop("customer_key")


def age_group(age):
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("Above 50")
    )


def value_segment(lifespan, spending):
    """VIP: at least 12 months of history and over 5000 spent; Regular: at
    least 12 months and at most 5000; anything else, NULLs included, NEW."""
    return (
        F.when((lifespan >= 12) & (spending > 5000), "VIP")
        .when((lifespan >= 12) & (spending <= 5000), "Regular")
        .otherwise("NEW")
    )


def customer_report(fact: DataFrame, customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per-customer KPIs over dated sales: orders, sales, quantity, products,
    recency, lifespan, age group and value segment.  Unmatched sales form one
    row with a NULL key.

    The fact is aggregated per customer key before the dimension is joined,
    so the join sees one row per customer instead of one per sales line.
    """
    as_of_date = F.lit(as_of).cast("date")
    per_customer = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.col("customer_key").alias("_ck"))
        .agg(
            F.count_distinct("order_number").alias("total_orders"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("product_key").alias("total_products"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    names = customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    joined = lookup_join(per_customer, names, "_ck", "customer_key", keys_repeat=False)
    age = year_diff(F.col("birthdate"), as_of_date)
    lifespan = month_diff(F.col("first_order_date"), F.col("last_order_date"))
    total_sales = F.col("total_sales")
    return joined.select(
        F.col("_ck").alias("customer_key"),
        "customer_number",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))).alias(
            "customer_name"
        ),
        age.alias("age"),
        age_group(age).alias("age_group"),
        value_segment(lifespan, total_sales).alias("customer_segment"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "last_order_date",
        month_diff(F.col("last_order_date"), as_of_date).alias("recency"),
        lifespan.alias("lifespan"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("long"))
        .otherwise(int_div(total_sales, F.col("total_orders")))
        .alias("avg_order_value"),
        F.when(lifespan == 0, total_sales).otherwise(int_div(total_sales, lifespan)).alias("avg_monthly_spend"),
    )


# SQL statements of the gold tables and the customer report, written against
# the layer names of ``strata.plans.warehouse.LAYERS_SQL``.
DIM_CUSTOMERS_SQL = "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = "SELECT * FROM dim_products"
FACT_SALES_SQL = "SELECT * FROM fact_sales"

CUSTOMER_REPORT_SQL = """
, report_base AS (
  SELECT f.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate,
         f.order_number, f.sales_amount, f.quantity, f.product_key, f.order_date
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL
), report_agg AS (
  SELECT customer_key, customer_number, first_name, last_name, birthdate,
         count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
         sum(quantity) AS total_quantity, count(DISTINCT product_key) AS total_products,
         min(order_date) AS first_order, max(order_date) AS last_order_date
  FROM report_base GROUP BY customer_key, customer_number, first_name, last_name, birthdate
), report_kpi AS (
  SELECT *, CAST(2025 - year(birthdate) AS INTEGER) AS age,
         CAST(12 * (year(last_order_date) - year(first_order)) + month(last_order_date) - month(first_order) AS INTEGER) AS lifespan
  FROM report_agg
)
SELECT customer_key, customer_number,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE 'Above 50' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'NEW' END AS customer_segment,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity, CAST(total_products AS BIGINT) AS total_products,
       last_order_date,
       CAST(12 * (2025 - year(last_order_date)) + 1 - month(last_order_date) AS INTEGER) AS recency,
       lifespan,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
       CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_spend
FROM report_kpi
"""
