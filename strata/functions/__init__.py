"""Column expressions that compose inside one ``select``."""

from strata.functions.arith import int_avg, int_div, month_diff, year_diff
from strata.functions.cleanse import (
    conform_key,
    fill_default,
    null_future_dates,
    parse_int_date,
    repair_amount,
    repair_price,
    split_key,
)
from strata.functions.codes import (
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    map_codes,
)
from strata.functions.text import percent_text

__all__ = [
    "COUNTRY_CODES",
    "CRM_GENDER_CODES",
    "ERP_GENDER_CODES",
    "MARITAL_CODES",
    "PRODUCT_LINE_CODES",
    "conform_key",
    "fill_default",
    "int_avg",
    "int_div",
    "map_codes",
    "month_diff",
    "null_future_dates",
    "parse_int_date",
    "percent_text",
    "repair_amount",
    "repair_price",
    "split_key",
    "year_diff",
]
