"""Arithmetic, aggregation and bucketing expressions with explicit null and zero handling."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero: -7 divided by 2 is -3."""
    return F.call_function("div", dividend, divisor)


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def label_by_sign(
    value: Column, positive_label: str, negative_label: str, zero_label: str
) -> Column:
    """Return the label for the sign of ``value``, or null if it is null."""
    return (
        F.when(value > 0, positive_label)
        .when(value < 0, negative_label)
        .when(value == 0, zero_label)
    )


def bucketize(value: Column, breakpoints: Sequence[int], lowest: str) -> Column:
    """Return the bucket label for ``value``. Each breakpoint is an inclusive lower bound.

    Breakpoints 30 and 40 with ``lowest="under"`` give 'under 30', '30-39' and '40 and above'.
    """
    if not breakpoints or any(low >= high for low, high in pairwise(breakpoints)):
        raise ValueError(
            f"breakpoints must be one or more rising numbers, not {breakpoints}"
        )
    label = F.when(value < breakpoints[0], f"{lowest} {breakpoints[0]}")
    for low, high in pairwise(breakpoints):
        label = label.when(value < high, f"{low}-{high - 1}")
    return label.when(value >= breakpoints[-1], f"{breakpoints[-1]} and above")
