"""Text formatting of measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(part: Column, whole: Column) -> Column:
    """``100 × part / whole`` rounded half away from zero to two decimals and
    written without trailing zeros, followed by ``%`` (``'50%'``, ``'12.5%'``).

    The arithmetic is exact on decimals, so no binary floating point can push
    a value across a rounding boundary.  A NULL part or whole gives ``'%'``.
    """
    num = part.cast("decimal(38,0)") * F.lit(10000)
    den = whole.cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    a, b = F.abs(num), F.abs(den)
    magnitude = F.call_function("div", a * 2 + b, F.nullif(b * 2, F.lit(0)))
    hundredths = F.when(negative, -magnitude).otherwise(magnitude)
    whole_part = F.call_function("div", F.abs(hundredths), F.lit(100))
    frac = F.regexp_replace(
        F.lpad(F.pmod(F.abs(hundredths), F.lit(100)).cast("string"), 2, "0"), "0+$", ""
    )
    sign = F.when(hundredths < 0, F.lit("-")).otherwise(F.lit(""))
    number = F.concat(
        sign, whole_part.cast("string"), F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit(""))
    )
    return F.concat(F.coalesce(number, F.lit("")), F.lit("%"))
