"""Stock-level tests on staged quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_low_stock(quantity: Column, threshold: Column) -> Column:
    """At or below the reorder threshold; false when either value is NULL.

    A stockout here means stock at the reorder point, not zero stock."""
    return F.coalesce(quantity <= threshold, F.lit(False))


def is_low_stock_as_text(quantity: Column, threshold: Column) -> Column:
    """The source system's comparison of the two numbers as text, so that
    ``'9' <= '10'`` is false and ``'100' <= '20'`` is true."""
    return F.coalesce(quantity.cast("string") <= threshold.cast("string"), F.lit(False))


def integer_text(c: Column) -> Column:
    """Integer text such as ``'12'`` or ``'12.0'`` as a bigint.

    A direct cast of ``'12.0'`` to bigint fails under ANSI mode, so the text
    passes through a decimal first."""
    return c.cast("decimal(38,6)").cast("bigint")
