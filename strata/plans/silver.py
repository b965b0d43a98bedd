"""Silver layer: the six raw feeds cleaned, standardised and stamped.

Each function takes the bronze DataFrame and returns the silver rows.  Only
customers shuffle (one row per id); products use one window per raw key; the
other four are single-pass projections with no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF, LOADED_AT
from strata.functions import (
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    conform_key,
    fill_default,
    map_codes,
    null_future_dates,
    parse_int_date,
    repair_amount,
    repair_price,
    split_key,
)
from strata.operators import close_validity, keep_latest
from strata.sources.raw import read_table


def _stamp(loaded_at: str):
    return F.lit(loaded_at).cast("timestamp_ntz").alias("dwh_create_date")


def silver_customers(crm_cust_info: DataFrame, loaded_at: str = LOADED_AT) -> DataFrame:
    """One row per customer id from its newest record, names trimmed, codes labelled.

    A NULL create date loses to any date; ties go to the row whose raw key,
    names and codes sort first (NULL lowest).
    """
    latest = keep_latest(
        crm_cust_info,
        ["cst_id"],
        [
            F.col("cst_create_date").desc_nulls_last(),
            *[
                F.col(c).asc_nulls_first()
                for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
            ],
        ],
    )
    return latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        map_codes(F.col("cst_marital_status"), MARITAL_CODES).alias("cst_marital_status"),
        map_codes(F.col("cst_gndr"), CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        _stamp(loaded_at),
    )


def silver_products(crm_prd_info: DataFrame, loaded_at: str = LOADED_AT) -> DataFrame:
    """Every product version with split key, filled cost, labelled line and
    validity rebuilt per raw key: a version ends the day before the next
    version of the same raw key starts; the last version is open."""
    raw_key = F.col("prd_key")
    category_id, product_number = split_key(raw_key)
    return crm_prd_info.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        category_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        fill_default(F.col("prd_cost"), 0).cast("int").alias("prd_cost"),
        map_codes(F.col("prd_line"), PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        close_validity(["prd_key"], F.col("prd_start_dt"), [F.col("prd_id")]).alias("prd_end_dt"),
        _stamp(loaded_at),
    )


def silver_sales(crm_sales_details: DataFrame, loaded_at: str = LOADED_AT, keep: Sequence[str] = ()) -> DataFrame:
    """Every sales line with parsed dates and repaired amount and price.

    Both repairs read the raw values, never each other's result.  ``keep`` names
    further columns to pass on.
    """
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date(F.col("sls_order_dt")).alias("sls_order_dt"),
        parse_int_date(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        parse_int_date(F.col("sls_due_dt")).alias("sls_due_dt"),
        repair_amount(sales, qty, price).alias("sls_sales"),
        qty.alias("sls_quantity"),
        repair_price(sales, qty, price).alias("sls_price"),
        _stamp(loaded_at),
        *keep,
    )


def silver_demographics(erp_cust_az12: DataFrame, as_of: str = AS_OF, loaded_at: str = LOADED_AT) -> DataFrame:
    """ERP demographics with the id conformed to the CRM key (leading ``NAS``
    dropped), future birth dates cleared and gender labelled.  Repeats stay."""
    return erp_cust_az12.select(
        conform_key(F.col("cid"), strip_prefix="NAS").alias("cid"),
        null_future_dates(F.col("bdate"), as_of).alias("bdate"),
        map_codes(F.col("gen"), ERP_GENDER_CODES).alias("gen"),
        _stamp(loaded_at),
    )


def silver_locations(erp_loc_a101: DataFrame, loaded_at: str = LOADED_AT) -> DataFrame:
    """ERP locations with hyphens removed from the id and countries standardised.
    Repeats stay."""
    return erp_loc_a101.select(
        conform_key(F.col("cid"), remove="-").alias("cid"),
        map_codes(F.col("cntry"), COUNTRY_CODES, keep_unknown=True).alias("cntry"),
        _stamp(loaded_at),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, loaded_at: str = LOADED_AT) -> DataFrame:
    """The ERP categories unchanged, stamped with the load time."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", _stamp(loaded_at))


SILVER_RULES = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def silver_table(name: str, bronze: DataFrame, as_of: str = AS_OF, loaded_at: str = LOADED_AT) -> DataFrame:
    """Apply the silver rule of the bronze table ``name``."""
    if name == "erp_cust_az12":
        return silver_demographics(bronze, as_of, loaded_at)
    return SILVER_RULES[name](bronze, loaded_at)


# Query entry points over a folder of raw tables.


def silver_customers_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_customers(read_table(spark, source_dir, "crm_cust_info"))


def silver_products_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_products(read_table(spark, source_dir, "crm_prd_info"))


def silver_sales_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_sales(read_table(spark, source_dir, "crm_sales_details"))


def silver_demographics_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_demographics(read_table(spark, source_dir, "erp_cust_az12"))


def silver_locations_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_locations(read_table(spark, source_dir, "erp_loc_a101"))


def silver_categories_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_categories(read_table(spark, source_dir, "erp_px_cat_g1v2"))
