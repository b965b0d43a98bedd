"""Reports on products, baskets and customers over time.

Sales are summed per product, customer, day or month before anything is
joined to them, so the joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import AS_OF
from strata.functions import CRM_GENDER_CODES, MARITAL_CODES, int_div, map_codes, month_diff, percent_text
from strata.operators import lookup_join
from strata.operators.sizes import stored_once
from strata.plans.warehouse import Warehouse
from strata.sources.raw import read_table


def _month(date: str):
    return F.trunc(date, "month")


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Retention: customers by the month of their first dated order, and how many ordered in each month since."""
    known = fact.where("order_date is not null and customer_key is not null")
    months = known.select("customer_key", _month("order_date").alias("order_month")).distinct()
    first = F.min("order_month").over(Window.partitionBy("customer_key"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers"))
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "order_month", month_diff(F.col("cohort_month"), F.col("order_month")).alias("months_since_first"),
        size.alias("cohort_size"), "active_customers",
    ).orderBy("cohort_month", "order_month")


def repeat_purchase_curve(fact: DataFrame) -> DataFrame:
    """How many days pass before new customers order again.

    Customers who haven't returned yet count as waiting until the last day of the
    data, and only for the days they have waited so far (a Kaplan-Meier estimate).
    """
    days = fact.where("order_date is not null and customer_key is not null").select("customer_key", "order_date").distinct()
    days = stored_once(days, "order-days")
    last = F.lit(days.agg(F.max("order_date")).first()[0]).cast("date")
    nth = F.row_number().over(Window.partitionBy("customer_key").orderBy("order_date"))
    firsts = days.withColumn("nth", nth).where("nth <= 2").groupBy("customer_key").agg(F.min("order_date").alias("first"), F.max(F.when(F.col("nth") == 2, F.col("order_date"))).alias("second"))
    waits = firsts.select(
        F.date_diff(F.coalesce("second", last), "first").alias("days"), F.col("second").isNotNull().alias("came_back")
    )
    # From here on there is a row per number of days.
    per = waits.groupBy("days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("came_back").alias("returned"))
    per = per.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.desc("days")))).where("returned > 0")
    still_waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return per.select("days", "at_risk", "returned", (1 - still_waiting).alias("returned_share"))


def category_monthly_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales per month and their share of the month, to follow shifts in the mix."""
    dated = fact.where("order_date is not null")
    per = dated.groupBy(_month("order_date").alias("order_month"), F.col("product_key").alias("_pk")).agg(F.sum("sales_amount").alias("_sales"))
    named = lookup_join(per, products.select("product_key", "category"), "_pk", "product_key")
    monthly = named.groupBy("order_month", "category").agg(F.sum("_sales").alias("total_sales"))
    total = F.sum("total_sales").over(Window.partitionBy("order_month"))
    return monthly.withColumn("month_sales", total).select(
        "*", percent_text(F.col("total_sales"), F.col("month_sales")).alias("percentage_of_month")
    ).orderBy("order_month", "category")


def product_report(fact: DataFrame, products: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Orders, buyers, sales, recency, lifespan and average revenue of every product with a dated sale."""
    per = fact.where("order_date is not null").groupBy(F.col("product_key").alias("_pk")).agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
    )
    attributes = products.select("product_key", "product_number", "product_name", "category", "subcategory", "cost")
    joined = lookup_join(per, attributes, "_pk", "product_key", keys_repeat=False).withColumn("lifespan", month_diff(F.col("_first"), F.col("last_order_date")))
    sales, orders, lifespan = F.col("total_sales"), F.col("total_orders"), F.col("lifespan")
    return joined.select(
        F.col("_pk").alias("product_key"), "product_number", "product_name", "category", "subcategory", "cost",
        "total_orders", "total_customers", "total_sales", "total_quantity", "last_order_date",
        month_diff(F.col("last_order_date"), F.lit(as_of).cast("date")).alias("recency"), "lifespan",
        F.when(orders == 0, F.lit(0).cast("long")).otherwise(int_div(sales, orders)).alias("avg_order_revenue"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).alias("avg_monthly_revenue"),
    )


def product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross profit per year and product, each sale at the cost of the version that was valid on its day.

    ``sales`` and ``products`` are silver tables.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.where("sls_order_dt is not null").groupBy(F.col("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.sum("sls_sales").alias("sales"), F.sum(F.when(costed, F.col("sls_sales"))).alias("costed"), F.sum(F.when(costed, F.col("sls_quantity"))).alias("units")
    )
    versions = products.select(F.col("prd_key").alias("_key"), "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost")
    in_range = (F.col("prd_start_dt") <= F.col("day")) & (F.col("prd_end_dt").isNull() | (F.col("day") <= F.col("prd_end_dt")))
    version = F.max(F.when(in_range, F.struct("prd_start_dt", "prd_id", "prd_cost")))
    priced = lookup_join(days, versions, "product_number", "_key").groupBy("product_number", "day", "sales", "costed", "units").agg(version.alias("version"))
    valid = F.col("version").isNotNull()
    return priced.groupBy(F.year("day").alias("order_year"), "product_number").agg(
        F.sum("sales").alias("total_sales"),
        F.sum(F.when(valid, F.col("costed"))).alias("costed_sales"),
        F.sum(F.when(valid, F.col("units") * F.col("version.prd_cost"))).alias("total_cost"),
    ).withColumn("gross_profit", F.col("costed_sales") - F.col("total_cost"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products in the same order: how often, and how much more often than by chance."""
    baskets = sales.where("sls_ord_num is not null and sls_prd_key is not null").select(F.col("sls_ord_num").alias("o"), F.col("sls_prd_key").alias("p")).distinct()
    per_order = baskets.groupBy("o").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    orders = per_order.count()
    pairs = per_order.where(F.size("ps") > 1).select("ps", F.posexplode("ps").alias("i", "product_a"))
    pairs = pairs.select("product_a", F.explode(F.expr("slice(ps, i + 2, size(ps))")).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    each = baskets.groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    both = counted.join(each.toDF("product_a", "orders_a"), "product_a").join(each.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * F.lit(orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, orders and customers for every combination and roll-up of country, category and month.

    The ``all_`` columns tell a total over a column from its unknown values, both
    of which are NULL there.  Orders and customers are counted anew for each
    roll-up, as one order may span several categories.  Lines aren't copied for
    that: each order and each customer is gathered once, with the totals it counts in.
    """
    levels, flags = ("country", "category", "order_month"), ("all_countries", "all_categories", "all_months")
    lines = fact.select(F.col("customer_key").alias("_ck"), F.col("product_key").alias("_pk"), "order_number", _month("order_date").alias("order_month"), "sales_amount", "quantity")
    placed = lookup_join(lines, products.select("product_key", "category"), "_pk", "product_key")
    placed = lookup_join(placed, customers.select("customer_key", "country"), "_ck", "customer_key")
    placed = stored_once(placed.select("_ck", "order_number", *levels, "sales_amount", "quantity"), "placed-sales")

    # One row per combination that occurs, then one for each total that it is part of.
    cells = stored_once(placed.groupBy(*levels).agg(F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_quantity")), "sales-cells")
    rolled = [F.struct(*[F.lit(bool(i >> k & 1)).alias(f) for k, f in enumerate(flags)], *[(F.lit(None) if i >> k & 1 else F.col(c)).cast(cells.schema[c].dataType).alias(c) for k, c in enumerate(levels)]) for i in range(8)]
    parts = cells.select(F.struct(*levels).alias("cell"), "_sales", "_quantity", F.explode(F.array(*rolled)).alias("total"))
    sums = parts.groupBy("total").agg(F.sum("_sales").alias("total_sales"), F.sum("_quantity").alias("total_quantity"))
    totals = stored_once(sums.withColumn("id", F.monotonically_increasing_id()), "sales-totals")
    counted_in = parts.join(totals.select("total", "id"), "total").groupBy("cell").agg(F.collect_list("id").alias("ids"))
    counted_in = stored_once(counted_in.select(*[F.col(f"cell.{c}").alias(f"_{c}") for c in levels], "ids"), "sales-cell-totals")

    def distinct(key: str, name: str) -> DataFrame:
        """``(id, name)``: how many values of ``key`` each total has."""
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels]
        seen = placed.where(F.col(key).isNotNull()).join(counted_in, same).groupBy(key).agg(F.collect_set("ids").alias("ids"))
        return seen.select(F.explode(F.array_distinct(F.flatten("ids"))).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias(name))

    counts = totals.join(distinct("order_number", "total_orders"), "id", "left").join(distinct("_ck", "total_customers"), "id", "left")
    return counts.select("total.*", "total_sales", "total_quantity", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total_orders", "total_customers")])


def customer_history(crm_cust_info: DataFrame) -> DataFrame:
    """Versions of each CRM customer with their validity; an unchanged record starts no new version."""
    raw = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    dated = Window.partitionBy("cst_id", "cst_create_date").orderBy(*[F.col(c).asc_nulls_first() for c in raw])
    rows = crm_cust_info.where("cst_id is not null").withColumn("_n", F.row_number().over(dated)).where("_n = 1").select(
        F.col("cst_id").cast("long").alias("cst_id"), "cst_key", F.trim("cst_firstname").alias("cst_firstname"), F.trim("cst_lastname").alias("cst_lastname"),
        map_codes(F.col("cst_marital_status"), MARITAL_CODES).alias("cst_marital_status"), map_codes(F.col("cst_gndr"), CRM_GENDER_CODES).alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from"),
    )
    in_order = Window.partitionBy("cst_id").orderBy(F.col("valid_from").asc_nulls_first())
    state = F.struct(*raw)
    changed = rows.withColumn("_before", F.lag(state).over(in_order)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)).drop("_before")
    return changed.select(
        "*", F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"), F.lead(F.lit(1)).over(in_order).isNull().alias("is_current")
    )


def customer_cohorts_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohorts(Warehouse(spark, source_dir).fact_sales)


def repeat_purchase_curve_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_curve(Warehouse(spark, source_dir).fact_sales)


def category_monthly_share_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return category_monthly_share(w.sales_lines, w.dim_products)


def product_report_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return product_report(w.fact_sales, w.dim_products)


def product_margin_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return product_margin(w.silver_sales, w.silver_products)


def products_bought_together_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, source_dir, "crm_sales_details"))


def sales_cube_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return sales_cube(w.fact_sales, w.dim_customers, w.dim_products)


def customer_history_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history(read_table(spark, source_dir, "crm_cust_info"))


# The reports as SQL statements, using the layer names of LAYERS_SQL.
CUSTOMER_COHORTS_SQL = """
, m AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS om FROM fact_sales
        WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
c AS (SELECT customer_key, min(om) AS cm FROM m GROUP BY customer_key),
s AS (SELECT cm, count(*) AS n FROM c GROUP BY cm)
SELECT c.cm AS cohort_month, m.om AS order_month,
       CAST(12 * (year(m.om) - year(c.cm)) + month(m.om) - month(c.cm) AS INTEGER) AS months_since_first,
       any_value(s.n) AS cohort_size, count(*) AS active_customers
FROM m JOIN c USING (customer_key) JOIN s ON s.cm = c.cm GROUP BY c.cm, m.om
"""
PRODUCT_REPORT_SQL = """
, a AS (
  SELECT product_key, count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         min(order_date) AS f, max(order_date) AS l
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY product_key),
b AS (SELECT *, CAST(12 * (year(l) - year(f)) + month(l) - month(f) AS INTEGER) AS lifespan FROM a)
SELECT b.product_key, p.product_number, p.product_name, p.category, p.subcategory, p.cost, total_orders, total_customers,
       total_sales, total_quantity, l AS last_order_date, CAST(12 * (2025 - year(l)) + 1 - month(l) AS INTEGER) AS recency, lifespan,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS avg_monthly_revenue
FROM b LEFT JOIN dim_products p ON b.product_key = p.product_key
"""
PRODUCT_MARGIN_SQL = """
, l AS (SELECT row_number() OVER () AS id, * FROM silver_sales WHERE sls_order_dt IS NOT NULL),
v AS (SELECT l.id, p.prd_cost, row_number() OVER (PARTITION BY l.id ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST, p.prd_cost DESC) AS rn
      FROM l JOIN silver_products p ON p.prd_key = l.sls_prd_key AND p.prd_start_dt <= l.sls_order_dt
      AND (p.prd_end_dt IS NULL OR l.sls_order_dt <= p.prd_end_dt)),
j AS (SELECT l.*, v.prd_cost, v.id IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed
      FROM l LEFT JOIN v ON v.id = l.id AND v.rn = 1),
g AS (SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, sls_prd_key AS product_number, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
             CAST(sum(CASE WHEN costed THEN sls_sales END) AS BIGINT) AS costed_sales,
             CAST(sum(CASE WHEN costed THEN CAST(sls_quantity AS BIGINT) * prd_cost END) AS BIGINT) AS total_cost
      FROM j GROUP BY 1, 2)
SELECT *, costed_sales - total_cost AS gross_profit FROM g
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p), t AS (SELECT count(DISTINCT o) AS n FROM b),
c AS (SELECT x.p AS a, y.p AS b, count(*) AS k FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY x.p, y.p)
SELECT c.a AS product_a, c.b AS product_b, c.k AS orders_together, na.n AS orders_a, nb.n AS orders_b,
       CAST(c.k AS DOUBLE) * t.n / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM c JOIN n na ON na.p = c.a JOIN n nb ON nb.p = c.b, t
"""
SALES_CUBE_SQL = """
, l AS (SELECT c.country, p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, f.*
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key LEFT JOIN dim_products p ON f.product_key = p.product_key)
SELECT grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories, grouping(order_month) = 1 AS all_months,
       country, category, order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM l GROUP BY CUBE (country, category, order_month)
"""
REPEAT_PURCHASE_CURVE_SQL = """
, d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT *, lead(order_date) OVER w AS second, row_number() OVER w AS k FROM d WINDOW w AS (PARTITION BY customer_key ORDER BY order_date)),
t AS (SELECT coalesce(second, (SELECT max(order_date) FROM d)) - order_date AS days, second IS NOT NULL AS came_back FROM n WHERE k = 1),
r AS (SELECT days, (SELECT count(*) FROM t o WHERE o.days >= t.days) AS at_risk, count(*) AS returned FROM t WHERE came_back GROUP BY days)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share FROM r
"""
