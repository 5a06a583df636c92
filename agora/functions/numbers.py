"""Exact money and rounding.

Money arrives as DOUBLE holding whole cents and is turned into
``decimal(12,2)`` once, on load, so every sum is exact.  Quotients (means,
percentages, per-order values) are computed in integers and rounded half away
from zero at the end, so no intermediate rounding or floating point can move a
result by a cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
RESULT_PRECISION = 22


def money(value: Column) -> Column:
    """A DOUBLE amount of whole cents as exact ``decimal(12,2)``."""
    return value.cast(MONEY)


def _unscaled(value: Column, scale: int) -> Column:
    """Integer count of ``10**-scale`` units in an exact value, as decimal(38,0)."""
    if scale:
        value = value * (10**scale)
    return value.cast("decimal(38,0)")


def rounded_ratio(
    num: Column,
    den: Column,
    digits: int = 2,
    *,
    percent: bool = False,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``num / den`` (times 100 when ``percent``), rounded half away from zero.

    ``num`` and ``den`` are exact: integers, or decimals holding ``num_scale`` /
    ``den_scale`` places.  The quotient is formed in integer units of
    ``10**-digits`` as ``(2|n| + |d|) div 2|d|`` with the sign restored, so it is
    exact at any size.  NULL when either side is NULL or ``den`` is zero.  The
    result type is ``decimal(22, digits)``.
    """
    shift = den_scale - num_scale + (2 if percent else 0) + digits
    if shift < 0:
        raise ValueError("rounded_ratio needs digits + percent shift >= num_scale - den_scale")
    n = _unscaled(num, num_scale)
    d = _unscaled(den, den_scale)
    magnitude = F.call_function("div", F.abs(n) * (2 * 10**shift) + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-digits)) if digits else F.lit(1)
    value = (signed.cast("decimal(20,0)") * unit).cast(f"decimal({RESULT_PRECISION},{digits})")
    return F.when(d != 0, value)


def exact_mean(total: Column, count: Column, digits: int = 2, total_scale: int = 0) -> Column:
    """Mean as ``total / count`` of exact values, rounded half away from zero."""
    return rounded_ratio(total, count, digits, num_scale=total_scale)


def percent_of(part: Column, whole: Column, digits: int = 2, scale: int = 0) -> Column:
    """``100 * part / whole`` of exact values of the same scale, rounded half away from zero."""
    return rounded_ratio(part, whole, digits, percent=True, num_scale=scale, den_scale=scale)
