"""Exact arithmetic for rates and means.

Tiers and ranks depend on values rounded to two places, so every ratio is
computed on decimals and rounded half up once. Doubles would turn 14.375 into
14.37. Results are cast to double only when a model publishes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any bigint count; kept narrow so that decimal division keeps
# 14 fractional digits before the final rounding.
COUNT_DECIMAL = "decimal(20,0)"


def as_decimal_count(c: Column) -> Column:
    """An integral column as a decimal, ready for exact division."""
    return c.cast(COUNT_DECIMAL)


def exact_ratio(numerator: Column, denominator: Column, places: int = 2,
                percent: bool = False) -> Column:
    """``round(numerator / denominator, places)`` half up, from the exact value.

    Both arguments must be decimal columns (see :func:`as_decimal_count`). A zero
    or NULL divisor gives NULL; ``percent`` multiplies by 100 first.
    """
    num = numerator * F.lit(100).cast("decimal(3,0)") if percent else numerator
    return F.round(F.try_divide(num, denominator), places)


def exact_mean(values: Column, places: int = 2, percent: bool = False) -> Column:
    """Aggregate: mean of non-NULL ``values`` as sum / count, rounded half up.

    Decimal ``avg`` rounds its running result, so the mean is rebuilt from the
    exact sum and count. ``values`` must be decimal; widen integral columns with
    :func:`as_decimal_count`.
    """
    return exact_ratio(F.sum(values), as_decimal_count(F.count(values)), places, percent)


def growth_pct(current: Column, previous: Column) -> Column:
    """``round(100 * (current - previous) / previous, 2)``; NULL without a base."""
    return exact_ratio(current - previous, previous, 2, percent=True)


def to_double(c: Column) -> Column:
    return c.cast("double")
