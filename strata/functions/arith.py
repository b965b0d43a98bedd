"""Integer arithmetic with the warehouse's business semantics.

Averages and ratios in the warehouse are integers truncated toward zero, and
date differences count calendar boundaries (31 Jan to 1 Feb is one month).
Spark's ``/`` and ``avg`` return doubles and ``months_between`` is
fractional, so these helpers spell the rules out with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column) -> Column:
    """``numerator div denominator`` truncated toward zero; NULL when dividing by 0."""
    return F.call_function(
        "div", numerator.cast("long"), F.nullif(denominator.cast("long"), F.lit(0))
    )


def int_avg(values: Column) -> Column:
    """Aggregate: integer average = sum div count of non-NULL values (NULL if none)."""
    return int_div(F.sum(values), F.count(values))


def year_diff(start: Column, end: Column) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)).cast("int")


def month_diff(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("int")
