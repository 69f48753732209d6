"""Delivery classification of a shipment from its expected and actual dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING = "Pending"
ON_TIME = "On Time"
LATE = "Late"
DELIVERY_STATUSES = (ON_TIME, LATE, PENDING)


def delivery_status(actual: Column, expected: Column) -> Column:
    """Pending without a delivery date, On Time on or before the expected date,
    otherwise Late (also when the expected date is unknown)."""
    return (F.when(actual.isNull(), F.lit(PENDING))
            .when(actual <= expected, F.lit(ON_TIME))
            .otherwise(F.lit(LATE)))


def is_on_time(actual: Column, expected: Column) -> Column:
    """NULL while pending, else whether it arrived by the expected date."""
    return F.when(actual.isNotNull(), F.coalesce(actual <= expected, F.lit(False)))


def delay_in_days(actual: Column, expected: Column) -> Column:
    """Days late: positive when late, negative when early, NULL if a date is missing."""
    return F.datediff(actual, expected)
