"""Validate and repair sales lines using the rule amount = quantity * price.

Both repair functions must receive the raw source values, never each other's output. All
arithmetic is 64-bit, so multiplying two source integers cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.numbers import holds, integer_divide


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price). If either is null, fall back to the amount if positive."""
    expected_amount = quantity * F.abs(price.cast("bigint"))
    return F.coalesce(expected_amount, F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise the amount per unit (null for zero quantity)."""
    derived_price = F.when(quantity != 0, integer_divide(amount, quantity))
    return F.when(price > 0, price).otherwise(derived_price)


def is_inconsistent(amount: Column, quantity: Column, price: Column) -> Column:
    """Flag null or non-positive values, or amount != quantity * price. Never returns null."""
    expected_amount = F.try_multiply(quantity, price.cast("bigint"))
    return ~holds((quantity > 0) & (price > 0) & (amount == expected_amount))
