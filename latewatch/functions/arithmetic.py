"""Means, rounding and binning whose results do not depend on the order of summation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to whole cents, which a double represents exactly."""
    return (amount * 100).cast("double")


def exact_mean(sum_expr: str, count_expr: str) -> Column:
    """Return the double nearest to the mean of monetary amounts, given SQL expressions for their sum and count.

    The sum is exact and there is a single division, so the result is independent of partitioning,
    and a mean that falls exactly on half a cent is still treated as a tie when rounded.
    """
    return F.expr(f"try_divide(double(100 * {sum_expr}), 100 * {count_expr})")


def round_to_hundredths(value: Column | str) -> Column:
    """Round ``value`` to a decimal with two places, using half-even rounding."""
    return F.bround(value, 2).cast("decimal(18,2)")


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def bin_index(
    value: Column, estimate: Column, edge: Callable[[Column], Column]
) -> Column:
    """Return the bin index i such that ``edge(i) <= value < edge(i + 1)``.

    ``estimate`` is i computed in floating point, which can be off by one for values on a bin edge.
    """
    index = F.floor(estimate).cast("int")
    return (
        F.when(value < edge(index), index - 1)
        .when(value >= edge(index + 1), index + 1)
        .otherwise(index)
    )
