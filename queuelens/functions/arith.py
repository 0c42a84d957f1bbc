"""Exact KPI arithmetic.

Quotients of counters are computed in decimals, never in doubles: in doubles
``round(23 / 160 * 100, 2)`` gives 14.37, while the exact value 14.375 rounds to
14.38.  Spark's ``round`` on decimals rounds halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(20,0)"


def idiv(n: Column, d: Column) -> Column:
    """``n / d`` truncated toward zero; NULL when ``d`` is 0 or either side is NULL."""
    return F.call_function("div", n, F.nullif(d, F.lit(0)))


def pct(n: Column, d: Column) -> Column:
    """``100 * n / d`` rounded to 2 places, halves away from zero; NULL when ``d`` is 0."""
    num = (F.lit(100) * n).cast(_WIDE)
    den = F.nullif(d, F.lit(0)).cast(_WIDE)
    return F.round(num / den, 2).cast("double")


def hours(seconds: Column) -> Column:
    """Seconds to hours, rounded to 2 places, halves away from zero."""
    return F.round(seconds.cast(_WIDE) / F.lit(3600), 2).cast("double")
