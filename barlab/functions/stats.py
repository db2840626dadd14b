"""Expressions for journal statistics.

Win rate and profit factor are rounded half away from zero with integer
arithmetic, so the result is exact for any trade count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_hundredths(numerator: Column, denominator: Column) -> Column:
    """round(n / d, 2) half away from zero for n >= 0 and d > 0, as decimal(22,2).

    NULL when either side is NULL or ``d`` is 0.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    a = n * 200 + d
    b = d * 2
    # a - pmod(a, b) is an exact multiple of b, so the decimal quotient is exact.
    hundredths = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    value = (hundredths / F.lit(100)).cast("decimal(22,2)")
    return F.when(d > 0, value)


def win_rate(wins: Column, total: Column) -> Column:
    """``100 * wins / total`` to two places followed by '%'; just '%' when ``total`` is NULL."""
    pct = ratio_hundredths(wins * 100, total)
    return F.concat(F.coalesce(pct.cast("string"), F.lit("")), F.lit("%"))


def profit_factor(gains: Column, losses: Column) -> Column:
    """``gains / losses`` to two places as decimal(20,2); NULL when either is NULL."""
    return ratio_hundredths(gains, losses).cast("decimal(20,2)")
