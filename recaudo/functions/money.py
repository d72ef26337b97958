"""Amounts as whole cents while they are added up.

A sum of decimals takes four times the room of a whole number in every buffer and shuffle.
Whole cents hold sums of up to 92 quadrillion.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(24,2)"


def cents(amount: Column | str) -> Column:
    """An amount with two decimals as a whole number of cents."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("long")


def from_cents(total: Column | str) -> Column:
    """The amount that so many cents are."""
    total = F.col(total) if isinstance(total, str) else total
    return (total.cast("decimal(22,0)") * F.lit(Decimal("0.01"))).cast(MONEY_SUM)
