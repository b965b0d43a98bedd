"""Data-quality checks of the warehouse, on raw, silver and gold data.

Checks return offending rows, so an empty result is a pass.  Profiles
(value domains, code mappings, gender conflicts, repair audits) return rows
to review.  ``quality_scorecard`` runs every check and counts its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF
from strata.functions import COUNTRY_CODES, ERP_GENDER_CODES, map_codes, parse_int_date, repair_amount, repair_price
from strata.operators.checks import (
    audit_code_mapping,
    breaks_sales_rule,
    check_date_order,
    check_join_fanout,
    check_primary_key,
    check_whitespace,
    failing_counts,
    key_coverage,
    melt,
    value_counts,
)
from strata.operators.joins import lookup_join
from strata.operators.sizes import stored_once
from strata.plans import gold
from strata.plans.gold import enriched_customers, prefer_source
from strata.plans.warehouse import Warehouse
from strata.session import new_run_dir
from strata.sources.raw import FEED_TABLES

INT_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
INT_DATE_RANGE = (19900101, 20300101)
OLDEST_BIRTHDATE = "1920-01-01"

# Raw text columns the warehouse trims or joins on.
TRIMMED_COLUMNS = {
    "crm_cust_info": ("cst_firstname", "cst_lastname"),
    "crm_prd_info": ("prd_nm", "prd_key"),
    "crm_sales_details": ("sls_prd_key",),
    "erp_px_cat_g1v2": ("cat", "subcat", "maintenance"),
}

# Low-cardinality code columns reviewed by value_domains.
CODE_COLUMNS = {
    "crm_cust_info": ("cst_marital_status", "cst_gndr"),
    "crm_prd_info": ("prd_line",),
    "erp_px_cat_g1v2": ("maintenance",),
    "erp_loc_a101": ("cntry",),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def customer_key_check(w: Warehouse) -> DataFrame:
    return check_primary_key(w.bronze("crm_cust_info"), "cst_id")


def product_key_check(w: Warehouse) -> DataFrame:
    return check_primary_key(w.bronze("crm_prd_info"), "prd_id")


def untrimmed_values(w: Warehouse) -> DataFrame:
    return _union([check_whitespace(w.bronze(t), t, cols) for t, cols in TRIMMED_COLUMNS.items()])


def value_domains(w: Warehouse) -> DataFrame:
    frames = [value_counts(melt(w.bronze(t), t, cols)) for t, cols in CODE_COLUMNS.items()]
    frames.append(value_counts(melt(w.customers, "dim_customers", ["gender"])))
    return _union(frames)


def product_cost_check(w: Warehouse) -> DataFrame:
    p = w.bronze("crm_prd_info")
    return p.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_id", "prd_key", "prd_cost")


def product_date_order_check(w: Warehouse) -> DataFrame:
    return w.bronze("crm_prd_info").where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def sales_date_order_check(w: Warehouse) -> DataFrame:
    s = w.silver_sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")
    return check_date_order(s, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def invalid_int_dates(w: Warehouse) -> DataFrame:
    """Integer dates that are ≤ 0, not eight characters, outside the expected
    range or impossible, counted per column and value (0 shown as NULL)."""
    lo, hi = INT_DATE_RANGE

    def bad(entry) -> Column:
        v = entry["raw"]
        return v.isNotNull() & ((v <= 0) | (F.length(v.cast("string")) != 8) | ~v.between(lo, hi) | parse_int_date(v).isNull())

    # Only bad values become rows of their own.
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in INT_DATE_COLUMNS])
    found = w.bronze("crm_sales_details").select(F.explode(F.filter(entries, bad)).alias("e"))
    return found.groupBy("e.column_name", F.nullif("e.raw", F.lit(0)).alias("bad_value")).agg(F.count(F.lit(1)).alias("occurrences"))


def birthdate_range_check(w: Warehouse, as_of: str = AS_OF) -> DataFrame:
    b = F.col("bdate")
    return (
        w.bronze("erp_cust_az12")
        .where((b < F.lit(OLDEST_BIRTHDATE).cast("date")) | (b > F.lit(as_of).cast("date")))
        .select("bdate")
        .distinct()
    )


def sales_rule_check(w: Warehouse) -> DataFrame:
    s = w.silver_sales
    return (
        s.where(breaks_sales_rule(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")))
        .select("sls_sales", "sls_quantity", "sls_price")
        .distinct()
    )


def code_mapping_audit(w: Warehouse) -> DataFrame:
    return audit_code_mapping(
        w.bronze("erp_cust_az12"), "erp_cust_az12", "gen", lambda c: map_codes(c, ERP_GENDER_CODES)
    ).unionByName(
        audit_code_mapping(
            w.bronze("erp_loc_a101"), "erp_loc_a101", "cntry", lambda c: map_codes(c, COUNTRY_CODES, keep_unknown=True)
        )
    )


def sales_repair_audit(w: Warehouse) -> DataFrame:
    raw = w.bronze("crm_sales_details")
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return raw.where(breaks_sales_rule(sales, qty, price)).select(
        "sls_ord_num",
        "sls_prd_key",
        sales.alias("old_sls_sales"),
        "sls_quantity",
        price.alias("old_sls_price"),
        repair_amount(sales, qty, price).alias("new_sls_sales"),
        repair_price(sales, qty, price).alias("new_sls_price"),
    )


def customer_join_fanout(w: Warehouse) -> DataFrame:
    joined = enriched_customers(w.silver_customers, w.silver_demographics, w.silver_locations)
    return check_join_fanout(joined.select("cst_id"), "cst_id", "customer_id")


def product_join_fanout(w: Warehouse) -> DataFrame:
    return check_join_fanout(w.products.select("product_number"), "product_number")


def gender_conflicts(w: Warehouse) -> DataFrame:
    joined = enriched_customers(w.silver_customers, w.silver_demographics, w.silver_locations)
    return joined.select(
        F.col("cst_gndr").alias("crm_gender"),
        F.col("gen").alias("erp_gender"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
    ).orderBy(F.col("crm_gender").asc_nulls_first(), F.col("erp_gender").asc_nulls_first())


def uncategorized_products(w: Warehouse) -> DataFrame:
    p = w.silver_products.select("prd_id", "cat_id", "prd_key")
    return key_coverage(p, w.silver_categories, "cat_id", "id")


def orphan_sales_products(w: Warehouse) -> DataFrame:
    s = w.silver_sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    return key_coverage(s, w.silver_products, "sls_prd_key", "prd_key")


def orphan_sales_customers(w: Warehouse) -> DataFrame:
    s = w.silver_sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    return key_coverage(s, w.silver_customers, "sls_cust_id", "cst_id")


def orphan_erp_customers(w: Warehouse) -> DataFrame:
    parts = []
    for table, df in (("erp_cust_az12", w.silver_demographics), ("erp_loc_a101", w.silver_locations)):
        rows = df.select(F.lit(table).alias("table_name"), "cid")
        parts.append(key_coverage(rows, w.silver_customers, "cid", "cst_key"))
    return _union(parts)


def _with_unknown(sales: DataFrame, lookups: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """The ``sales`` lines that have no match in at least one dimension, given as (key, dimension, its key)."""
    unknown, flagged = F.lit(False), sales
    for i, (key, dim, dim_key) in enumerate(lookups):
        used = sales.select(F.col(key).alias(f"_unknown{i}")).where(F.col(key).isNotNull()).distinct()
        missing = stored_once(used.join(dim.select(dim_key), F.col(f"_unknown{i}") == F.col(dim_key), "left_anti"), "unknown-keys")
        flagged = lookup_join(flagged, missing, key, f"_unknown{i}")
        unknown = unknown | F.col(key).isNull() | F.col(f"_unknown{i}").isNotNull()
    return flagged.where(unknown).select(*sales.columns)


def fact_integrity_check(w: Warehouse) -> DataFrame:
    """Fact rows without a customer or product.

    Few lines lack one, so these are found by their keys alone, and only they are looked up.
    """
    if "fact_sales" in w.__dict__:
        return w.fact_sales.where(F.col("customer_key").isNull() | F.col("product_key").isNull())
    lookups = [("sls_prd_key", w.dim_products, "product_number"), ("sls_cust_id", w.dim_customers, "customer_id")]
    suspects = stored_once(_with_unknown(w.silver_sales, lookups), "unmatched-sales")
    return gold.fact_sales(suspects, w.dim_products, w.dim_customers)


def unsold_products(w: Warehouse) -> DataFrame:
    p = w.dim_products.select("product_key", "product_number", "product_name")
    sold = w.fact_sales.select(F.col("product_key").alias("_sold_key"))
    return key_coverage(p, sold, "product_key", "_sold_key")


SCORECARD_CHECKS = {
    "customer_key_check": customer_key_check,
    "product_key_check": product_key_check,
    "untrimmed_values": untrimmed_values,
    "product_cost_check": product_cost_check,
    "product_date_order_check": product_date_order_check,
    "sales_date_order_check": sales_date_order_check,
    "invalid_int_dates": invalid_int_dates,
    "birthdate_range_check": birthdate_range_check,
    "sales_rule_check": sales_rule_check,
    "customer_join_fanout": customer_join_fanout,
    "product_join_fanout": product_join_fanout,
    "uncategorized_products": uncategorized_products,
    "orphan_sales_products": orphan_sales_products,
    "orphan_sales_customers": orphan_sales_customers,
    "orphan_erp_customers": orphan_erp_customers,
    "fact_integrity_check": fact_integrity_check,
    "unsold_products": unsold_products,
}


def quality_scorecard(w: Warehouse) -> DataFrame:
    """Failing row count of every check, one row per check.

    The fact's keys, which several checks need, are computed once and stored.
    """
    path = new_run_dir(w.spark, "fact-keys")
    w.fact_sales.select("customer_key", "product_key").write.parquet(path)
    keyed = copy(w)
    keyed.fact_sales = w.spark.read.parquet(path)
    return failing_counts({name: check(keyed) for name, check in SCORECARD_CHECKS.items()})


# Checks whose columns have the same names before and after cleaning.
LAYER_CHECKS = (
    "customer_key_check",
    "product_key_check",
    "untrimmed_values",
    "product_cost_check",
    "product_date_order_check",
    "birthdate_range_check",
    "sales_date_order_check",
    "sales_rule_check",
)


def cleaning_effect(w: Warehouse) -> DataFrame:
    """Failing rows per check in the raw tables and in silver, to confirm what cleaning fixed.

    Checks read some tables as raw and some as clean, so each run gets the
    tables of one layer as both.
    """
    counts = []
    for layer, name in ((w.bronze, "raw_failures"), (w.silver, "clean_failures")):
        tables = {t: layer(t) for t in FEED_TABLES}
        one_layer = Warehouse(w.spark, bronze=tables, silver_tables=tables, as_of=w.as_of)
        found = failing_counts({check: SCORECARD_CHECKS[check](one_layer) for check in LAYER_CHECKS})
        counts.append(found.select("check_name", F.col("failing_rows").alias(name)))
    return counts[0].join(counts[1], "check_name")


# Query entry points over a folder of raw tables.


def customer_key_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_key_check(Warehouse(spark, source_dir))


def product_key_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_key_check(Warehouse(spark, source_dir))


def untrimmed_values_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return untrimmed_values(Warehouse(spark, source_dir))


def value_domains_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_domains(Warehouse(spark, source_dir))


def product_cost_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_check(Warehouse(spark, source_dir))


def product_date_order_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_date_order_check(Warehouse(spark, source_dir))


def sales_date_order_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_date_order_check(Warehouse(spark, source_dir))


def invalid_int_dates_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_int_dates(Warehouse(spark, source_dir))


def birthdate_range_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return birthdate_range_check(Warehouse(spark, source_dir))


def sales_rule_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rule_check(Warehouse(spark, source_dir))


def code_mapping_audit_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_mapping_audit(Warehouse(spark, source_dir))


def sales_repair_audit_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_repair_audit(Warehouse(spark, source_dir))


def customer_join_fanout_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_join_fanout(Warehouse(spark, source_dir))


def product_join_fanout_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_join_fanout(Warehouse(spark, source_dir))


def gender_conflicts_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_conflicts(Warehouse(spark, source_dir))


def uncategorized_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return uncategorized_products(Warehouse(spark, source_dir))


def orphan_sales_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_sales_products(Warehouse(spark, source_dir))


def orphan_sales_customers_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_sales_customers(Warehouse(spark, source_dir))


def orphan_erp_customers_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_erp_customers(Warehouse(spark, source_dir))


def fact_integrity_check_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_integrity_check(Warehouse(spark, source_dir))


def unsold_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return unsold_products(Warehouse(spark, source_dir))


def quality_scorecard_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_scorecard(Warehouse(spark, source_dir))


# SQL statements of the checks.  Raw tables are read under their own names;
# silver and gold names come from LAYERS_SQL.
CUSTOMER_KEY_CHECK_SQL = """
SELECT cst_id, count(*) AS occurrences FROM crm_cust_info GROUP BY cst_id
HAVING cst_id IS NULL OR count(*) > 1
"""
PRODUCT_KEY_CHECK_SQL = """
SELECT prd_id, count(*) AS occurrences FROM crm_prd_info GROUP BY prd_id
HAVING prd_id IS NULL OR count(*) > 1
"""
UNTRIMMED_VALUES_SQL = """
SELECT table_name, column_name, value, count(*) AS occurrences FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM crm_sales_details
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2) melted
WHERE value <> trim(value, ' ') GROUP BY ALL
"""
VALUE_DOMAINS_SQL = """
SELECT table_name, column_name, value, count(*) AS occurrences FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'dim_customers', 'gender', gender FROM dim_customers) melted
GROUP BY ALL
"""
PRODUCT_COST_CHECK_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"
PRODUCT_DATE_ORDER_CHECK_SQL = "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"
SALES_DATE_ORDER_CHECK_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""
INVALID_INT_DATES_SQL = """
SELECT column_name, nullif(v, 0) AS bad_value, count(*) AS occurrences FROM (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS v FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details) melted
WHERE v IS NOT NULL AND (v <= 0 OR length(CAST(v AS VARCHAR)) <> 8 OR v NOT BETWEEN 19900101 AND 20300101
                         OR try_strptime(CAST(v AS VARCHAR), '%Y%m%d') IS NULL)
GROUP BY ALL
"""
BIRTHDATE_RANGE_CHECK_SQL = """
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1920-01-01' OR bdate > DATE '2025-01-01'
"""
SALES_RULE_CHECK_SQL = """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
"""
CODE_MAPPING_AUDIT_SQL = """
SELECT DISTINCT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS raw_value,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS clean_value
FROM erp_cust_az12
UNION ALL
SELECT DISTINCT 'erp_loc_a101', 'cntry', cntry,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a' ELSE trim(cntry, ' ') END
FROM erp_loc_a101
"""
SALES_REPAIR_AUDIT_SQL = """
SELECT r.sls_ord_num, r.sls_prd_key, r.sls_sales AS old_sls_sales, r.sls_quantity, r.sls_price AS old_sls_price,
       CASE WHEN r.sls_sales IS NULL OR r.sls_sales < 0
                 OR CAST(r.sls_sales AS BIGINT) <> CAST(r.sls_quantity AS BIGINT) * abs(CAST(r.sls_price AS BIGINT))
            THEN TRY_CAST(CAST(r.sls_quantity AS BIGINT) * abs(CAST(r.sls_price AS BIGINT)) AS INTEGER)
            ELSE r.sls_sales END AS new_sls_sales,
       CASE WHEN r.sls_price IS NULL OR r.sls_price <= 0
            THEN TRY_CAST(CAST(r.sls_sales AS BIGINT) // nullif(CAST(r.sls_quantity AS BIGINT), 0) AS INTEGER)
            ELSE r.sls_price END AS new_sls_price
FROM crm_sales_details r
WHERE r.sls_sales IS NULL OR r.sls_quantity IS NULL OR r.sls_price IS NULL
   OR r.sls_sales <= 0 OR r.sls_quantity <= 0 OR r.sls_price <= 0
   OR CAST(r.sls_sales AS BIGINT) <> CAST(r.sls_quantity AS BIGINT) * r.sls_price
"""
_ENRICHED = """
(SELECT c.cst_id, c.cst_gndr, d.gen FROM silver_customers c
 LEFT JOIN silver_demographics d ON c.cst_key = d.cid
 LEFT JOIN silver_locations l ON c.cst_key = l.cid) enriched
"""
CUSTOMER_JOIN_FANOUT_SQL = (
    "SELECT cst_id AS customer_id, count(*) AS occurrences FROM" + _ENRICHED + "GROUP BY cst_id HAVING count(*) > 1"
)
PRODUCT_JOIN_FANOUT_SQL = """
SELECT product_number, count(*) AS occurrences FROM dim_products GROUP BY product_number HAVING count(*) > 1
"""
GENDER_CONFLICTS_SQL = (
    "SELECT cst_gndr AS crm_gender, gen AS erp_gender, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender FROM"
    + _ENRICHED
    + "ORDER BY crm_gender ASC NULLS FIRST, erp_gender ASC NULLS FIRST"
)
UNCATEGORIZED_PRODUCTS_SQL = """
SELECT prd_id, cat_id, prd_key FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories k WHERE k.id = p.cat_id)
"""
ORPHAN_SALES_PRODUCTS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)
"""
ORPHAN_SALES_CUSTOMERS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
"""
ORPHAN_ERP_CUSTOMERS_SQL = """
SELECT 'erp_cust_az12' AS table_name, cid FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = d.cid)
UNION ALL
SELECT 'erp_loc_a101', cid FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = l.cid)
"""
FACT_INTEGRITY_CHECK_SQL = "SELECT * FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL"
UNSOLD_PRODUCTS_SQL = """
SELECT product_key, product_number, product_name FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = p.product_key)
"""

_SCORECARD_STATEMENTS = {
    "customer_key_check": CUSTOMER_KEY_CHECK_SQL,
    "product_key_check": PRODUCT_KEY_CHECK_SQL,
    "untrimmed_values": UNTRIMMED_VALUES_SQL,
    "product_cost_check": PRODUCT_COST_CHECK_SQL,
    "product_date_order_check": PRODUCT_DATE_ORDER_CHECK_SQL,
    "sales_date_order_check": SALES_DATE_ORDER_CHECK_SQL,
    "invalid_int_dates": INVALID_INT_DATES_SQL,
    "birthdate_range_check": BIRTHDATE_RANGE_CHECK_SQL,
    "sales_rule_check": SALES_RULE_CHECK_SQL,
    "customer_join_fanout": CUSTOMER_JOIN_FANOUT_SQL,
    "product_join_fanout": PRODUCT_JOIN_FANOUT_SQL,
    "uncategorized_products": UNCATEGORIZED_PRODUCTS_SQL,
    "orphan_sales_products": ORPHAN_SALES_PRODUCTS_SQL,
    "orphan_sales_customers": ORPHAN_SALES_CUSTOMERS_SQL,
    "orphan_erp_customers": ORPHAN_ERP_CUSTOMERS_SQL,
    "fact_integrity_check": FACT_INTEGRITY_CHECK_SQL,
    "unsold_products": UNSOLD_PRODUCTS_SQL,
}
QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows, count(*) = 0 AS passed FROM ({sql.strip()})"
    for name, sql in _SCORECARD_STATEMENTS.items()
)


def cleaning_effect_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning_effect(Warehouse(spark, source_dir))
