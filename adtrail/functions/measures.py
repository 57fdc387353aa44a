"""Flags and exact ratios.

Ratios are computed in integer arithmetic and rounded half away from zero, the
way the dashboard's NUMERIC rounding does. Rounding a floating-point quotient
instead gives 14.37 for 100 * 23 / 160, where the exact answer is 14.38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paying_flag(amount: Column | str) -> Column:
    """1 for a non-null, non-zero amount, otherwise null (a null amount is not paying)."""
    return F.when(_col(amount) != 0, F.lit(1))


def blank_zero(amount: Column | str) -> Column:
    """The amount, with zero turned into null."""
    a = _col(amount)
    return F.when(a != 0, a)


def exact_ratio(numerator: Column | str, denominator: Column | str, scale: int = 2,
                multiplier: int = 1) -> Column:
    """``multiplier * numerator / denominator`` for integral inputs, exact.

    The quotient is rounded half away from zero to ``scale`` places and typed
    ``decimal(38, scale)``. It is null when either input is null or the
    denominator is zero.
    """
    n = _col(numerator).cast(_WHOLE) * F.lit(multiplier * 10 ** scale).cast(_WHOLE)
    d = _col(denominator).cast(_WHOLE)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    # (a - a mod b) / b is an exact integer division of non-negative decimals.
    q = ((a - F.pmod(a, b)) / b).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(10 ** scale).cast(_WHOLE)).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator, exact, rounded half away from zero to 2 places."""
    return exact_ratio(numerator, denominator, scale=2, multiplier=100)


def discrete_percentile(column: str, p: float) -> Column:
    """The smallest observed value with at least share ``p`` of the values at or below it.

    An aggregate (``percentile_disc``) whose state is one counter per distinct
    value, merged map-side; the result is a whole number (bigint).
    """
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY {column})").cast("bigint")
