"""Layer loads: typed CSV reads, replace-on-success, failure isolation and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from strata.sources.raw import BRONZE_SCHEMAS

# Small made-up feeds, one header row each; padding and quotes are data.
FEEDS = {
    "crm_cust_info": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,AW00000001, Ana ,Lee,S,F,2020-01-01",
        "1,AW00000001,Ana,Lee,M,F,2021-01-01",
        "2,AW00000002,,\"Ng\", m ,,",
        ",AW00000003,Bo,Li,S,M,2020-05-05",
    ],
    "crm_prd_info": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,BI-MB-MT-1,Bike,100,M,2020-01-01 00:00:00,2019-12-01 00:00:00",
        "11,BI-MB-MT-1,Bike,,m ,2021-01-01 00:00:00,",
        "12,AC-BG-X-9,Bag,-5,S,2020-01-01 00:00:00,",
    ],
    "crm_sales_details": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO1,MT-1,1,20210105,20210110,20210115,200,2,100",
        "SO2,MT-1,2,0,20210110,20210115,,1,100",
        "SO3,X-9,9,20210231,,,-10,2,",
    ],
    "erp_cust_az12": ["cid,bdate,gen", "NASAW00000001,1980-02-02, female ", "AW00000002,2050-01-01,"],
    "erp_loc_a101": ["cid,cntry", "AW-00000001,DE", "AW-00000002, "],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "BI_MB,Bikes, Mountain,Yes", "AC_HE,Acc,Helmets,No"],
}


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="strata-loads-")


def _audit(df):
    return {r.table_name: (r.rows_read, r.rows_stored, r.status) for r in df.collect()}


def test_declared_schemas_cover_every_feed():
    assert set(BRONZE_SCHEMAS) == set(FEEDS)
