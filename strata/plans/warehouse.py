"""The warehouse's layers over one set of raw tables.

``Warehouse`` reads the six raw feeds (as stored Parquet tables or given
DataFrames) and derives silver and gold lazily.  Dimensions are materialised
once when first used, because their dense keys must not change between the
fact and the queries that read both.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF, LOADED_AT
from strata.plans import gold, silver
from strata.sources.raw import FEED_TABLES, read_table
from strata.sources.store import TableStore


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        bronze: dict[str, DataFrame] | None = None,
        as_of: str = AS_OF,
        loaded_at: str = LOADED_AT,
        silver_tables: dict[str, DataFrame] | None = None,
        gold_tables: dict[str, DataFrame] | None = None,
    ):
        if source_dir is None and bronze is None and silver_tables is None and gold_tables is None:
            raise ValueError("give a source folder, bronze, silver or gold DataFrames")
        self.spark = spark
        self.source_dir = source_dir
        self._bronze = dict(bronze or {})
        self._silver = dict(silver_tables or {})
        # Published gold tables, when given, are used as they are.
        for name, df in (gold_tables or {}).items():
            self.__dict__[name] = df
        self.as_of = as_of
        self.loaded_at = loaded_at

    @classmethod
    def from_store(cls, spark: SparkSession, warehouse_dir: str, as_of: str = AS_OF) -> "Warehouse":
        """The current published tables of a warehouse folder: bronze, silver
        and gold are read from their stored versions, nothing is rebuilt."""
        current = {(r.layer, r.table_name): r.path for r in TableStore(spark, warehouse_dir).current().collect()}

        def pick(layer: str) -> dict[str, DataFrame]:
            return {t: spark.read.parquet(p) for (lay, t), p in current.items() if lay == layer}

        return cls(
            spark,
            bronze=pick("bronze"),
            silver_tables=pick("silver"),
            gold_tables=pick("gold"),
            as_of=as_of,
        )

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            if name not in FEED_TABLES and name != "sales_feed_lines":
                raise KeyError(name)
            self._bronze[name] = read_table(self.spark, self.source_dir, name)
        return self._bronze[name]

    def silver(self, name: str) -> DataFrame:
        """The silver table of the bronze table ``name`` (given, or cleaned from bronze)."""
        if name in self._silver:
            return self._silver[name]
        return silver.silver_table(name, self.bronze(name), self.as_of, self.loaded_at)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self.silver("crm_cust_info")

    @cached_property
    def silver_products(self) -> DataFrame:
        return self.silver("crm_prd_info")

    @cached_property
    def silver_sales(self) -> DataFrame:
        return self.silver("crm_sales_details")

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return self.silver("erp_cust_az12")

    @cached_property
    def silver_locations(self) -> DataFrame:
        return self.silver("erp_loc_a101")

    @cached_property
    def silver_categories(self) -> DataFrame:
        return self.silver("erp_px_cat_g1v2")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver_customers, self.silver_demographics, self.silver_locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products, self.silver_categories)

    @property
    def customers(self) -> DataFrame:
        """The customer dimension for questions about customers alone: its keys
        are unique, but not dense, so nothing is sorted or written for them."""
        if "dim_customers" in self.__dict__:
            return self.dim_customers
        rows = gold.customer_rows(self.silver_customers, self.silver_demographics, self.silver_locations)
        return rows.withColumn("customer_key", F.monotonically_increasing_id())

    @property
    def products(self) -> DataFrame:
        """The product dimension for questions about products alone, likewise."""
        if "dim_products" in self.__dict__:
            return self.dim_products
        return gold.product_rows(self.silver_products, self.silver_categories).withColumn("product_key", F.monotonically_increasing_id())

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver_sales, self.dim_products, self.dim_customers)

    @property
    def sales_lines(self) -> DataFrame:
        """The sales fact for questions that don't tell customers apart: as many rows, but no customer key."""
        if "fact_sales" in self.__dict__:
            return self.fact_sales.drop("customer_key")
        return gold.sales_lines(self.silver_sales, self.dim_products, self.customers)

    @cached_property
    def report_customers(self) -> DataFrame:
        return gold.customer_report(self.fact_sales, self.dim_customers, self.as_of)


# Query entry points over a folder of raw tables.


def dim_customers_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_customers


def dim_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_products


def fact_sales_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_sales


def customer_report_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship per-customer report built from the raw tables in ``source_dir``."""
    return Warehouse(spark, source_dir).report_customers


# The silver and gold layers stated in SQL over the raw tables (registered as
# views under their table names).  Query statements below and in the other
# plan modules are written against these names and prefixed by
# ``with_layers``; tests run them in DuckDB to check the DataFrame plans.
LAYERS_SQL = """
silver_customers AS (
  SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL)
  WHERE rn = 1
),
silver_products AS (
  SELECT CAST(prd_id AS BIGINT) AS prd_id,
         replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         rtrim(substr(prd_key, 7), ' ') AS prd_key,
         prd_nm,
         CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
              PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) - 1 AS DATE) AS prd_end_dt,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM crm_prd_info
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
         CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CASE WHEN sls_sales IS NULL OR sls_sales < 0
                   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              THEN TRY_CAST(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
              ELSE sls_sales END AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN TRY_CAST(CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0) AS INTEGER)
              ELSE sls_price END AS sls_price,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM crm_sales_details
),
silver_demographics AS (
  SELECT rtrim(CASE WHEN lower(substr(cid, 1, 3)) = 'nas' THEN substr(cid, 4) ELSE cid END, ' ') AS cid,
         CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT rtrim(replace(cid, '-', ''), ' ') AS cid,
         CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              ELSE trim(cntry, ' ') END AS cntry,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
),
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, l.cntry AS country,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
              first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, marital_status ASC NULLS FIRST,
              gender ASC NULLS FIRST, country ASC NULLS FIRST, birthdate ASC NULLS FIRST,
              create_date ASC NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customer_rows
),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories k ON p.cat_id = k.id
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
              product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
              category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
              cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_key, *
  FROM product_rows
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""


def with_layers(body: str) -> str:
    """Prefix a query statement with the silver and gold layer definitions."""
    return "WITH " + LAYERS_SQL.strip() + "\n" + body.strip() + "\n"
