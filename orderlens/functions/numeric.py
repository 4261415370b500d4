"""Exact decimal arithmetic and half-away-from-zero rounding.

Ratios are computed in DECIMAL with twenty fractional digits before the final
rounding, so the result equals rounding the exact fraction for any counts
below 10^14; doubles appear only in the returned value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int, factor: int = 1) -> Column:
    """factor * numerator / denominator rounded half away from zero to
    `places`, as DOUBLE.  NULL when the denominator is 0 or NULL.

    The numerator may be a count or an exact decimal sum; the denominator is a
    count.
    """
    num = _col(numerator)
    if factor != 1:
        num = num * F.lit(factor)
    quotient = F.try_divide(num.cast("decimal(38,20)"), _col(denominator).cast("decimal(18,0)"))
    return F.round(quotient, places).cast("double")
