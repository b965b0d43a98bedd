"""Cleansing rules for single columns, written as built-in Spark expressions.

Every rule reads raw input columns only, so several rules can sit in one
``select`` without one rule seeing another's output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.arith import int_div


def split_key(raw_key: Column) -> tuple[Column, Column]:
    """Split a raw product key into (category id, product number).

    The category id is the first five characters with ``-`` turned into
    ``_``; the product number runs from character 7 with trailing spaces
    removed.
    """
    category_id = F.replace(F.substring(raw_key, 1, 5), F.lit("-"), F.lit("_"))
    product_number = F.rtrim(raw_key.substr(F.lit(7), F.greatest(F.length(raw_key), F.lit(1))))
    return category_id, product_number


def fill_default(value: Column, default) -> Column:
    """Replace NULL by ``default``; other values, negatives included, stay."""
    return F.coalesce(value, F.lit(default))


def parse_int_date(raw: Column) -> Column:
    """Turn a ``yyyymmdd`` integer into a DATE.

    NULL, 0, anything that is not exactly eight characters as decimal text,
    and impossible dates such as 20230231 all become NULL.  Only positive
    eight-digit integers can be dates; year, month and day are taken apart
    with integer arithmetic and checked against the month's length before
    ``make_date`` runs, so no string is parsed and nothing can raise.
    """
    v = raw.cast("int")
    year = int_div(v, F.lit(10000)).cast("int")
    month = F.pmod(int_div(v, F.lit(100)), F.lit(100)).cast("int")
    day = F.pmod(v, F.lit(100)).cast("int")
    shape_ok = v.between(10000000, 99999999) & month.between(1, 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(shape_ok, F.when(day.between(1, month_days), F.make_date(year, month, day)))


def _expected_amount(quantity: Column, price: Column) -> Column:
    return quantity.cast("long") * F.abs(price.cast("long"))


def repair_amount(sales: Column, quantity: Column, price: Column) -> Column:
    """Sales amount rule: use quantity × |price| when the amount is missing,
    negative or inconsistent.  With an unknown quantity or price the check is
    unknown and a non-negative amount stays."""
    expected = _expected_amount(quantity, price)
    broken = sales.isNull() | (sales < 0) | (sales.cast("long") != expected)
    return F.when(broken, expected.try_cast("int")).otherwise(sales)


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Price rule: a missing or non-positive price becomes raw amount div
    quantity, truncated toward zero (NULL when the quantity is 0)."""
    derived = int_div(sales, quantity).try_cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)


def conform_key(raw: Column, strip_prefix: str | None = None, remove: str | None = None) -> Column:
    """Align a customer id with the CRM key.

    ``strip_prefix`` drops one leading prefix matched in any letter case;
    ``remove`` deletes every occurrence of a separator.  Trailing spaces are
    removed last.
    """
    out = raw
    if strip_prefix:
        n = len(strip_prefix)
        out = F.when(
            F.lower(F.substring(out, 1, n)) == F.lit(strip_prefix.lower()),
            out.substr(F.lit(n + 1), F.greatest(F.length(out), F.lit(1))),
        ).otherwise(out)
    if remove:
        out = F.replace(out, F.lit(remove), F.lit(""))
    return F.rtrim(out)


def null_future_dates(value: Column, as_of: str | dt.date) -> Column:
    """Dates after ``as_of`` become NULL; old dates stay."""
    return F.when(value <= F.lit(as_of).cast("date"), value)
