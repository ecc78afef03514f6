"""Percent and money rounding with exact decimal arithmetic.

A user's share is a floating-point ratio. It is rounded to 12 decimal places
through an integer (``floor(|x| * 1e12 + 0.5)``) so that the result does not
depend on how a particular engine prints or casts doubles, then stored as
``decimal(17,14)``.

Money is then ``round(percent * amount / 100, 2)``, rounded half away from
zero. Multiplying a ``decimal(17,14)`` percent by an amount narrowed to
scale 6 (or 2) keeps the product within 38 digits, so Spark never trims
digits before the final rounding. ``round(p * a / 100, 2)`` equals
``round(p * a, 0) / 100``, which is what ``money_share`` computes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(17,14)"
MONEY_TYPE = "decimal(38,2)"


def round_percent(pct: Column) -> Column:
    """Round a double percent to 12 places, half away from zero, as decimal(17,14)."""
    scaled = F.floor(F.abs(pct) * F.lit(1e12) + F.lit(0.5)).cast("decimal(19,0)")
    signed = F.when(pct < 0, -scaled).otherwise(scaled)
    return (signed * F.lit(Decimal("0.000000000001"))).cast(PERCENT_TYPE)


def money_share(percent: Column, amount: Column, amount_type: str = "decimal(20,6)") -> Column:
    """``round(percent * amount / 100, 2)`` in exact decimal arithmetic.

    ``percent`` is a decimal(17,14); ``amount`` is narrowed to ``amount_type``
    first (a pool's daily amount stays far below 10^14).
    """
    product = percent * amount.cast(amount_type)
    return (F.round(product, 0) * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)
