"""Price arithmetic of the order marts, done in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_rate(discount: Column) -> Column:
    """The two-decimal rate a stored single-precision discount stands for (0.05, not 0.0500000007)."""
    return F.round(discount.cast("double"), 2).cast("decimal(4,2)")


def extended_price(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Exact ``price * quantity * (1 - discount)`` as a decimal."""
    return (unit_price.cast("decimal(19,4)") * quantity.cast("decimal(10,0)")
            * (F.lit(1).cast("decimal(1,0)") - discount_rate(discount)))


def round_money(amount: Column) -> Column:
    """Round to cents, halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(amount, 2)
