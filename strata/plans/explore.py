"""Exploration, magnitude and ranking queries over the gold layer.

Additive measures are summed per surrogate key on the fact first and only
then joined to the dimension for its attributes, so the join sees one row
per key rather than one per sales line, and the sum is the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import AS_OF
from strata.functions import int_avg, year_diff
from strata.operators import lookup_join, measure_by, top_n
from strata.plans.warehouse import Warehouse
from strata.sources.raw import BRONZE_SCHEMAS, FEED_TABLES, SALES_FEED_LINES_SCHEMA

PROFILED_TABLES = FEED_TABLES + ("sales_feed_lines",)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, Spark type, row count and NULL count.

    Each table is scanned once: a single aggregation counts its rows and the
    non-NULL values of every column, and the one-row result is unpivoted.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("ordinal_position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_c{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), "_rows", F.explode(entries).alias("e")).select(
                "table_name",
                "e.column_name",
                "e.ordinal_position",
                "e.data_type",
                F.col("_rows").alias("row_count"),
                (F.col("_rows") - F.col("e.non_null")).alias("null_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_countries(customers: DataFrame) -> DataFrame:
    """Distinct countries of the customer dimension, NULL included."""
    return customers.select("country").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name), sorted, NULL first."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the calendar years between them."""
    return fact.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    ).select("*", year_diff(F.col("first_order_date"), F.col("last_order_date")).alias("order_range_years"))


def customer_age_range(customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Youngest (latest birth date) and oldest customer with ages as of ``as_of``."""
    as_of_date = F.lit(as_of).cast("date")
    return customers.agg(F.max("birthdate").alias("youngest"), F.min("birthdate").alias("oldest")).select(
        "youngest",
        year_diff(F.col("youngest"), as_of_date).alias("youngest_age"),
        "oldest",
        year_diff(F.col("oldest"), as_of_date).alias("oldest_age"),
    )


_FACT_MEASURES = ("total_sales", "total_quantity", "avg_price", "total_order_lines", "total_orders", "ordering_customers")
_PRODUCT_MEASURES = ("total_products", "distinct_products")
_CUSTOMER_MEASURES = ("total_customers", "distinct_customers")


def headline_measures(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Ten headline measures in one row.

    Each table is aggregated to a single row; the three rows are stacked with
    NULLs in the other tables' columns and collapsed with ``max``, which
    avoids joining them.
    """
    f = fact.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        int_avg(F.col("price")).alias("avg_price"),
        F.count("order_number").alias("total_order_lines"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("ordering_customers"),
    )
    p = products.agg(
        F.count("product_key").alias("total_products"), F.count_distinct("product_key").alias("distinct_products")
    )
    c = customers.agg(
        F.count("customer_key").alias("total_customers"), F.count_distinct("customer_key").alias("distinct_customers")
    )
    stacked = f.unionByName(p, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    names = _FACT_MEASURES + _PRODUCT_MEASURES + _CUSTOMER_MEASURES
    return stacked.agg(*[F.max(n).cast("long").alias(n) for n in names])


def kpi_report(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Six key measures as (measure_name, measure_value) rows."""
    h = headline_measures(fact, products, customers)
    pairs = [
        ("Total Sales", "total_sales"),
        ("Total Quantity", "total_quantity"),
        ("Average Price", "avg_price"),
        ("Total Nr. Orders", "total_orders"),
        ("Total Nr. Products", "total_products"),
        ("Total Nr. Customers", "total_customers"),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("measure_name"), F.col(c).alias("measure_value")) for n, c in pairs])
    return h.select(F.explode(rows).alias("m")).select("m.measure_name", "m.measure_value")


def customers_by_country(customers: DataFrame) -> DataFrame:
    return measure_by(customers, ["country"], F.count("customer_key"), "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return measure_by(customers, ["gender"], F.count("customer_key"), "total_customers", descending=False)


def products_by_category(products: DataFrame) -> DataFrame:
    return measure_by(products, ["category"], F.count("product_key"), "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    return measure_by(products, ["category"], int_avg(F.col("cost")), "avg_costs")


def _per_product(fact: DataFrame, products: DataFrame, attrs: list[str], measures: dict) -> DataFrame:
    """Fact measures summed per product key, then joined to product attributes."""
    pre = fact.groupBy(F.col("product_key").alias("_pk")).agg(*[m.alias(n) for n, m in measures.items()])
    return lookup_join(pre, products.select("product_key", *attrs), "_pk", "product_key", keys_repeat=False)


def _per_customer(fact: DataFrame, customers: DataFrame, attrs: list[str], measures: dict) -> DataFrame:
    """Fact measures aggregated per customer key, then joined to customer attributes."""
    pre = fact.groupBy(F.col("customer_key").alias("_ck")).agg(*[m.alias(n) for n, m in measures.items()])
    joined = lookup_join(pre, customers.select("customer_key", *attrs), "_ck", "customer_key", keys_repeat=False)
    return joined.drop("customer_key").withColumnRenamed("_ck", "customer_key")


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per = _per_product(fact, products, ["category"], {"_rev": F.sum("sales_amount")})
    return measure_by(per, ["category"], F.sum("_rev"), "total_revenue")


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per = _per_customer(fact, customers, ["first_name", "last_name"], {"total_revenue": F.sum("sales_amount")})
    return per.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per = _per_customer(fact, customers, ["country"], {"_qty": F.sum("quantity")})
    return measure_by(per, ["country"], F.sum("_qty"), "total_items_sold")


def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name (equal names merge; unknown products are NULL)."""
    per = _per_product(fact, products, ["product_name"], {"_rev": F.sum("sales_amount")})
    return per.groupBy("product_name").agg(F.sum("_rev").alias("total_revenue"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    return top_n(
        revenue_by_product_name(fact, products),
        n,
        [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()],
    )


def ranked_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` product names with a rank that never ties.  Spark keeps at
    most ``n`` rows per partition before the single-partition window."""
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
    ranked = revenue_by_product_name(fact, products).withColumn("rank_products", F.row_number().over(w))
    return ranked.where(F.col("rank_products") <= n)


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    return top_n(
        revenue_by_product_name(fact, products),
        n,
        [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
    )


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    per = _per_customer(fact, customers, ["first_name", "last_name"], {"total_revenue": F.sum("sales_amount")})
    return top_n(
        per.select("customer_key", "first_name", "last_name", "total_revenue"),
        n,
        [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()],
    )


def least_active_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    per = _per_customer(fact, customers, ["first_name", "last_name"], {"total_orders": F.count_distinct("order_number")})
    return top_n(
        per.select("customer_key", "first_name", "last_name", "total_orders"),
        n,
        [F.col("total_orders").asc_nulls_first(), F.col("customer_key").asc_nulls_first()],
    )


# Query entry points over a folder of raw tables.


def profile_tables_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the raw tables as they are stored, not as they are declared."""
    return profile_tables({t: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet") for t in PROFILED_TABLES})


def customer_countries_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_countries(Warehouse(spark, source_dir).customers)


def product_hierarchy_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_hierarchy(Warehouse(spark, source_dir).products)


def order_date_range_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_date_range(Warehouse(spark, source_dir).fact_sales)


def customer_age_range_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_age_range(Warehouse(spark, source_dir).customers)


def headline_measures_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return headline_measures(w.fact_sales, w.dim_products, w.dim_customers)


def kpi_report_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return kpi_report(w.fact_sales, w.dim_products, w.dim_customers)


def customers_by_country_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_by_country(Warehouse(spark, source_dir).customers)


def customers_by_gender_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_by_gender(Warehouse(spark, source_dir).customers)


def products_by_category_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_by_category(Warehouse(spark, source_dir).products)


def avg_cost_by_category_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_cost_by_category(Warehouse(spark, source_dir).products)


def revenue_by_category_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return revenue_by_category(w.sales_lines, w.dim_products)


def revenue_by_customer_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return revenue_by_customer(w.fact_sales, w.dim_customers)


def items_by_country_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return items_by_country(w.fact_sales, w.dim_customers)


def top_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return top_products(w.sales_lines, w.dim_products)


def ranked_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return ranked_products(w.sales_lines, w.dim_products)


def bottom_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return bottom_products(w.sales_lines, w.dim_products)


def top_customers_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return top_customers(w.fact_sales, w.dim_customers)


def least_active_customers_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return least_active_customers(w.fact_sales, w.dim_customers)


# SQL statements of the queries above, over the layer names of LAYERS_SQL.
CUSTOMER_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"
PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category ASC NULLS FIRST, subcategory ASC NULLS FIRST, product_name ASC NULLS FIRST
"""
ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_years
FROM fact_sales
"""
CUSTOMER_AGE_RANGE_SQL = """
SELECT max(birthdate) AS youngest, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age,
       min(birthdate) AS oldest, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age
FROM dim_customers
"""
HEADLINE_MEASURES_SQL = """
SELECT CAST(f.total_sales AS BIGINT) AS total_sales, CAST(f.total_quantity AS BIGINT) AS total_quantity,
       CAST(f.avg_price AS BIGINT) AS avg_price, CAST(f.total_order_lines AS BIGINT) AS total_order_lines,
       CAST(f.total_orders AS BIGINT) AS total_orders, CAST(f.ordering_customers AS BIGINT) AS ordering_customers,
       CAST(p.total_products AS BIGINT) AS total_products, CAST(p.distinct_products AS BIGINT) AS distinct_products,
       CAST(c.total_customers AS BIGINT) AS total_customers, CAST(c.distinct_customers AS BIGINT) AS distinct_customers
FROM (SELECT sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
             sum(price) // nullif(count(price), 0) AS avg_price, count(order_number) AS total_order_lines,
             count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS ordering_customers
      FROM fact_sales) f,
     (SELECT count(product_key) AS total_products, count(DISTINCT product_key) AS distinct_products FROM dim_products) p,
     (SELECT count(customer_key) AS total_customers, count(DISTINCT customer_key) AS distinct_customers FROM dim_customers) c
"""
KPI_REPORT_SQL = """
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) // nullif(count(price), 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Nr. Orders', CAST(count(DISTINCT order_number) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Nr. Products', CAST(count(product_key) AS BIGINT) FROM dim_products
UNION ALL SELECT 'Total Nr. Customers', CAST(count(customer_key) AS BIGINT) FROM dim_customers
"""
CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, CAST(count(customer_key) AS BIGINT) AS total_customers FROM dim_customers
GROUP BY country ORDER BY total_customers DESC, country ASC NULLS FIRST
"""
CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, CAST(count(customer_key) AS BIGINT) AS total_customers FROM dim_customers
GROUP BY gender ORDER BY total_customers ASC, gender ASC NULLS FIRST
"""
PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, CAST(count(product_key) AS BIGINT) AS total_products FROM dim_products
GROUP BY category ORDER BY total_products DESC, category ASC NULLS FIRST
"""
AVG_COST_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(cost) // nullif(count(cost), 0) AS BIGINT) AS avg_costs FROM dim_products
GROUP BY category ORDER BY avg_costs DESC NULLS LAST, category ASC NULLS FIRST
"""
REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST, p.category ASC NULLS FIRST
"""
REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, c.customer_key ASC NULLS FIRST
"""
ITEMS_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_items_sold
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_items_sold DESC NULLS LAST, c.country ASC NULLS FIRST
"""
_PRODUCT_REVENUE = """
, product_revenue AS (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_name)
"""
TOP_PRODUCTS_SQL = _PRODUCT_REVENUE + """
SELECT product_name, total_revenue FROM product_revenue
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5
"""
RANKED_PRODUCTS_SQL = _PRODUCT_REVENUE + """
SELECT * FROM (
  SELECT product_name, total_revenue,
         CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER) AS rank_products
  FROM product_revenue) WHERE rank_products <= 5
"""
BOTTOM_PRODUCTS_SQL = _PRODUCT_REVENUE + """
SELECT product_name, total_revenue FROM product_revenue
ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
"""
TOP_CUSTOMERS_SQL = REVENUE_BY_CUSTOMER_SQL + " LIMIT 10"
LEAST_ACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_orders ASC, c.customer_key ASC NULLS FIRST LIMIT 3
"""


def _profile_statement() -> str:
    schemas = dict(BRONZE_SCHEMAS, sales_feed_lines=SALES_FEED_LINES_SCHEMA)
    spark_names = {"BIGINT": "bigint", "INT": "int", "STRING": "string", "DATE": "date", "TIMESTAMP_NTZ": "timestamp_ntz"}
    parts = []
    for table in PROFILED_TABLES:
        for pos, field in enumerate(schemas[table].split(","), start=1):
            col, kind = field.split()
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, {pos} AS ordinal_position, "
                f"'{spark_names[kind]}' AS data_type, count(*) AS row_count, count(*) - count({col}) AS null_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


# Column profile of the raw tables, stated against their declared schemas.
PROFILE_TABLES_SQL = _profile_statement()
