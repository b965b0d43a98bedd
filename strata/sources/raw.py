"""Schemas of the raw (bronze) tables and a reader for stored tables.

Every column is nullable and nothing is cleaned at this layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six source feeds in load order: three CRM exports, then three ERP exports.
BRONZE_SCHEMAS = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

FEED_TABLES = tuple(BRONZE_SCHEMAS)

# Landed text of the daily sales deliveries.
SALES_FEED_LINES_SCHEMA = "file_name STRING, received_at TIMESTAMP_NTZ, line_no BIGINT, line STRING"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<source_dir>/<name>.parquet``.

    Tables with a declared schema are read under it, so no job is spent
    inferring the schema from file footers.
    """
    reader = spark.read
    schema = BRONZE_SCHEMAS.get(name) or (SALES_FEED_LINES_SCHEMA if name == "sales_feed_lines" else None)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

