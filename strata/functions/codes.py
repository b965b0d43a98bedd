"""Code maps that turn raw source codes into readable labels.

Codes are matched after trimming spaces and upper-casing, so ``' m '`` and
``'M'`` are the same code.  Values outside a map become ``n/a``, except for
countries, whose unknown values are kept (trimmed) because they are already
names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_CODES = {"S": "Single", "M": "Married"}

# CRM gender codes; full words are not codes and map to n/a.
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}

# CRM product line codes.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender values, as codes or upper-cased words.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes; other non-blank values are kept as written.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def map_codes(
    raw: Column,
    mapping: Mapping[str, str],
    default: str = UNKNOWN,
    keep_unknown: bool = False,
) -> Column:
    """Label ``raw`` by ``mapping`` on its trimmed, upper-cased value.

    With ``keep_unknown`` a value outside the map is returned trimmed, and only
    NULL or blank values become ``default``.
    """
    trimmed = F.trim(raw)
    code = F.upper(trimmed)
    labelled = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        labelled = F.when(cond, F.lit(label)) if labelled is None else labelled.when(cond, F.lit(label))
    if keep_unknown:
        fallback = F.when(raw.isNull() | (trimmed == F.lit("")), F.lit(default)).otherwise(trimmed)
    else:
        fallback = F.lit(default)
    return labelled.otherwise(fallback) if labelled is not None else fallback
