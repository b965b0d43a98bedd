"""Trend, performance, share and segmentation queries over the gold layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import int_avg, int_div, month_diff, percent_text
from strata.operators import lookup_join
from strata.plans.gold import value_segment
from strata.plans.warehouse import Warehouse

# Relative standard deviation of the HyperLogLog++ sketches behind the
# approximate distinct counts: 4096 registers per group, about 1.6% typical
# error, so a 10% bound is more than six standard errors away.
APPROX_RSD = 0.02


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per calendar month of order."""
    return (
        _dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("order_year", "order_month")
    )


def running_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and the cumulative integer average
    of the monthly integer average prices.  The window runs over one row per
    month, after aggregation."""
    monthly = (
        _dated(fact)
        .groupBy(F.trunc("order_date", "month").alias("order_date"))
        .agg(F.sum("sales_amount").alias("total_sales"), int_avg(F.col("price")).alias("_month_price"))
    )
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(w).alias("running_total"),
        int_div(F.sum("_month_price").over(w), F.count("_month_price").over(w)).alias("moving_average_price"),
    ).orderBy("order_date")


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against the name's average year and its
    previous selling year."""
    pre = (
        _dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), F.col("product_key").alias("_pk"))
        .agg(F.sum("sales_amount").alias("_sales"))
    )
    named = lookup_join(pre, products.select("product_key", "product_name"), "_pk", "product_key")
    yearly = named.groupBy("order_year", "product_name").agg(F.sum("_sales").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    avg_sales = int_div(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name))
    prev = F.lag("current_sales").over(by_name.orderBy("order_year"))
    step = yearly.select("order_year", "product_name", "current_sales", avg_sales.alias("avg_sales"), prev.alias("previous_year_sales"))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_prev = F.col("current_sales") - F.col("previous_year_sales")
    return step.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "previous_year_sales",
        diff_prev.alias("diff_previous_year"),
        F.when(diff_prev > 0, "Increase").when(diff_prev < 0, "Decrease").otherwise("No Change").alias(
            "previous_year_change"
        ),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and its share of all sales as text like '33.33%'."""
    pre = fact.groupBy(F.col("product_key").alias("_pk")).agg(F.sum("sales_amount").alias("_sales"))
    named = lookup_join(pre, products.select("product_key", "category"), "_pk", "product_key", keys_repeat=False)
    per_cat = named.groupBy("category").agg(F.sum("_sales").alias("total_sales"))
    overall = F.sum("total_sales").over(Window.partitionBy())
    return (
        per_cat.select("category", "total_sales", overall.alias("overall_sales"))
        .select("*", percent_text(F.col("total_sales"), F.col("overall_sales")).alias("percentage_of_total"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def cost_band(cost):
    """First matching band: under 100, 100-500, 500-1000, above 1000."""
    return (
        F.when(cost < 100, "Below 100")
        .when(cost.between(100, 500), "100-500")
        .when(cost.between(500, 1000), "500-1000")
        .otherwise("Above 1000")
    )


def cost_segments(products: DataFrame) -> DataFrame:
    return (
        products.groupBy(cost_band(F.col("cost")).alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.col("total_products").desc(), "cost_range")
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per value segment.  Every fact key exists in the customer
    dimension exactly once, so the per-customer figures come from the fact
    alone; the unmatched (NULL key) group gets a segment but is not counted."""
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("_spending"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    seg = value_segment(month_diff(F.col("_first"), F.col("_last")), F.col("_spending"))
    return (
        per_customer.groupBy(seg.alias("customer_segment"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "customer_segment")
    )


def approx_monthly_customers(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct customers per order month from mergeable sketches,
    which combine map-side, so no customer list is shuffled."""
    return (
        _dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))
        .orderBy("order_year", "order_month")
    )


def approx_product_reach(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact sales lines and estimated distinct customers per product.

    Both aggregates combine partially inside each map task, so a product
    holding a large share of the lines sends one small sketch per task
    through the shuffle instead of its rows.
    """
    return (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
        )
    )


def product_price_history(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product version that sold inside its validity range: order lines,
    quantity and average price (integer, truncated) of the clean sales lines
    whose order date falls between the version's start and end (open end for
    the current version).

    The range condition is applied after an equi-join on the product number
    (a product has only a few versions), using the skew-aware lookup join,
    so a product holding a large share of the lines is salted, not funnelled
    into one task.
    """
    versions = products.select(
        F.col("prd_key").alias("_version_key"), "prd_id", "prd_start_dt", "prd_end_dt"
    )
    lines = sales.where(F.col("sls_order_dt").isNotNull()).select("sls_prd_key", "sls_order_dt", "sls_quantity", "sls_price")
    inside = lookup_join(lines, versions, "sls_prd_key", "_version_key", how="inner").where(
        (F.col("sls_order_dt") >= F.col("prd_start_dt"))
        & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt")))
    )
    return (
        inside.groupBy(F.col("sls_prd_key").alias("product_number"), "prd_id", "prd_start_dt", "prd_end_dt")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.sum("sls_quantity").alias("total_quantity"),
            int_avg(F.col("sls_price")).alias("avg_price"),
        )
        .orderBy("product_number", "prd_start_dt", "prd_id")
    )


# Query entry points over a folder of raw tables.


def monthly_sales_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales(Warehouse(spark, source_dir).fact_sales)


def running_sales_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_sales(Warehouse(spark, source_dir).sales_lines)


def product_performance_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return product_performance(w.sales_lines, w.dim_products)


def category_share_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return category_share(w.sales_lines, w.dim_products)


def cost_segments_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_segments(Warehouse(spark, source_dir).products)


def customer_segments_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(Warehouse(spark, source_dir).fact_sales)


def approx_monthly_customers_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_monthly_customers(Warehouse(spark, source_dir).fact_sales)


def product_price_history_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return product_price_history(w.silver_sales, w.silver_products)


def approx_product_reach_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_product_reach(Warehouse(spark, source_dir).fact_sales)


# SQL statements of the exact queries above, over the layer names of LAYERS_SQL.
MONTHLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""
RUNNING_SALES_SQL = """
, months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, sum(sales_amount) AS total_sales,
         sum(price) // nullif(count(price), 0) AS month_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sum(total_sales) OVER w AS BIGINT) AS running_total,
       CAST(sum(month_price) OVER w // nullif(count(month_price) OVER w, 0) AS BIGINT) AS moving_average_price
FROM months
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date
"""
PRODUCT_PERFORMANCE_SQL = """
, yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name, sum(f.sales_amount) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT *, sum(current_sales) OVER (PARTITION BY product_name) // nullif(count(current_sales) OVER (PARTITION BY product_name), 0) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales
  FROM yearly)
SELECT order_year, product_name, CAST(current_sales AS BIGINT) AS current_sales, CAST(avg_sales AS BIGINT) AS avg_sales,
       CAST(current_sales - avg_sales AS BIGINT) AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       CAST(previous_year_sales AS BIGINT) AS previous_year_sales,
       CAST(current_sales - previous_year_sales AS BIGINT) AS diff_previous_year,
       CASE WHEN current_sales - previous_year_sales > 0 THEN 'Increase'
            WHEN current_sales - previous_year_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS previous_year_change
FROM steps ORDER BY product_name ASC NULLS FIRST, order_year
"""
CATEGORY_SHARE_SQL = """
, cats AS (
  SELECT p.category, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category),
shares AS (
  SELECT category, total_sales, sum(total_sales) OVER () AS overall_sales FROM cats),
hundredths AS (
  SELECT *, CASE WHEN (total_sales < 0) <> (overall_sales < 0) THEN -1 ELSE 1 END
            * ((20000 * abs(CAST(total_sales AS HUGEINT)) + abs(overall_sales)) // nullif(2 * abs(CAST(overall_sales AS HUGEINT)), 0)) AS h
  FROM shares)
SELECT category, CAST(total_sales AS BIGINT) AS total_sales, CAST(overall_sales AS BIGINT) AS overall_sales,
       coalesce(CASE WHEN h < 0 THEN '-' ELSE '' END || CAST(abs(h) // 100 AS VARCHAR)
                || CASE WHEN abs(h) % 100 = 0 THEN ''
                        ELSE '.' || rtrim(lpad(CAST(abs(h) % 100 AS VARCHAR), 2, '0'), '0') END, '') || '%' AS percentage_of_total
FROM hundredths ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
"""
COST_SEGMENTS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       CAST(count(product_key) AS BIGINT) AS total_products
FROM dim_products GROUP BY 1 ORDER BY total_products DESC, cost_range
"""
CUSTOMER_SEGMENTS_SQL = """
, per_customer AS (
  SELECT c.customer_key, sum(f.sales_amount) AS total_spending,
         12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date)) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.customer_key)
SELECT CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'NEW' END AS customer_segment,
       CAST(count(customer_key) AS BIGINT) AS total_customers
FROM per_customer GROUP BY 1 ORDER BY total_customers DESC, customer_segment
"""
PRODUCT_PRICE_HISTORY_SQL = """
SELECT s.sls_prd_key AS product_number, p.prd_id, p.prd_start_dt, p.prd_end_dt,
       count(*) AS order_lines, CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(s.sls_price) // nullif(count(s.sls_price), 0) AS BIGINT) AS avg_price
FROM silver_sales s JOIN silver_products p ON s.sls_prd_key = p.prd_key
WHERE s.sls_order_dt IS NOT NULL AND s.sls_order_dt >= p.prd_start_dt
  AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
GROUP BY 1, 2, 3, 4 ORDER BY 1, 3, 2
"""
