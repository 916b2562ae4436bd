"""Exact decimal arithmetic for reports.

Means and scaled totals are computed as decimal ``sum / count`` and rounded
once, halves away from zero.  Spark's ``avg`` of a decimal rounds to six
places first and its ``avg`` of an integer is a double, so neither is used
where a report promises exact rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exact_ratio(
    numerator: Column, denominator: Column, digits: int, precision: int = 20, num_scale: int = 0
) -> Column:
    """``round(numerator / denominator, digits)`` in decimal arithmetic,
    halves away from zero, typed ``decimal(precision, digits)``.  A zero or
    null denominator gives null.

    ``num_scale`` is the numerator's number of fraction digits.  The operands
    are kept narrow so the quotient carries at least 16 fraction digits
    before the single rounding step."""
    num = numerator.cast(T.DecimalType(22, num_scale))
    den = denominator.cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(num, den), digits).cast(T.DecimalType(precision, digits))


def scaled(total: Column, divisor: int, digits: int, precision: int = 20) -> Column:
    """``round(total / divisor, digits)`` for an integer total, exact."""
    num = total.cast(T.DecimalType(20, 0))
    return F.round(num / F.lit(Decimal(divisor)), digits).cast(T.DecimalType(precision, digits))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding down (toward minus infinity), exact."""
    exact_multiple = (value - F.pmod(value, F.lit(divisor))).cast(T.DecimalType(38, 0))
    return (exact_multiple / F.lit(Decimal(divisor))).cast("long")
