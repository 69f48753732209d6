"""Delivery classification and the supplier and carrier scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import month_start
from shelfwise.functions.delivery import (LATE, ON_TIME, PENDING, delay_in_days,
                                          delivery_status, is_on_time)
from shelfwise.functions.numeric import as_decimal_count, exact_mean, exact_ratio, to_double
from shelfwise.operators.ranking import OrderKey, spread_rank

SUPPLIER_KEYS = ("supplier_id", "supplier_name", "supplier_country")
PERFORMANCE_TIERS = ("Excellent", "Good", "Needs Improvement", "Poor")


def delivery_metrics(enriched_shipments: DataFrame) -> DataFrame:
    """Every shipment with its status, on-time flag and delay in days (positive when late)."""
    actual, expected = F.col("actual_delivery_date"), F.col("expected_delivery_date")
    return enriched_shipments.withColumns({
        "delivery_status": delivery_status(actual, expected),
        "is_on_time": is_on_time(actual, expected),
        "delay_in_days": delay_in_days(actual, expected),
    })


def _status_count(status: str) -> Column:
    return F.count_if(F.col("delivery_status") == status)


def delivery_scorecard(delay: Column) -> list[Column]:
    """Aggregates shared by the supplier and carrier scorecards.

    ``delay`` is the delay definition to summarise: the mean covers delays above
    zero and the maximum covers all of them."""
    on_time, late = _status_count(ON_TIME), _status_count(LATE)
    return [
        F.count("shipment_id").alias("total_shipments"),
        on_time.alias("on_time_shipments"),
        late.alias("late_shipments"),
        _status_count(PENDING).alias("pending_shipments"),
        exact_ratio(as_decimal_count(on_time), as_decimal_count(on_time + late),
                    percent=True).alias("_rate"),
        exact_mean(as_decimal_count(F.when(delay > 0, delay))).alias("_mean_delay"),
        F.max(delay).cast("int").alias("longest_delay_days"),
    ]


def performance_tier(rate: Column) -> Column:
    return (F.when(rate >= 90, F.lit("Excellent"))
            .when(rate >= 75, F.lit("Good"))
            .when(rate >= 60, F.lit("Needs Improvement"))
            .otherwise(F.lit("Poor")))


def supplier_performance(classified: DataFrame, source_compatible: bool = False,
                         ordered: bool = True) -> DataFrame:
    """Scorecard, rank and tier per supplier.

    The rank orders suppliers by their rounded on-time rate, best first, with
    suppliers that have no delivered shipment last. ``source_compatible``
    reproduces the source system instead: delay measured as expected minus
    actual, and suppliers without a rate ranked first.
    """
    actual, expected = F.col("actual_delivery_date"), F.col("expected_delivery_date")
    delay = F.datediff(expected, actual) if source_compatible else F.col("delay_in_days")
    card = (classified.groupBy(*SUPPLIER_KEYS)
            .agg(*delivery_scorecard(delay),
                 F.sum("quantity_shipped").cast("bigint").alias("total_quantity_shipped"),
                 F.min("shipment_date").alias("first_shipment_date"),
                 F.max("shipment_date").alias("most_recent_shipment_date"),
                 F.count_distinct(month_start(F.col("shipment_date"))).alias("active_shipping_months")))
    # A global rank: spread over range partitions rather than one task.
    card = spread_rank(card, [], [OrderKey("_rate", descending=True, nulls_last=not source_compatible)],
                       "performance_rank")
    result = (card.withColumn("performance_tier", performance_tier(F.col("_rate")))
              .withColumn("on_time_delivery_rate_pct", to_double(F.col("_rate")))
              .withColumn("avg_delay_days", to_double(F.col("_mean_delay")))
              .select(*SUPPLIER_KEYS, "total_shipments", "total_quantity_shipped",
                      "on_time_shipments", "late_shipments", "pending_shipments",
                      "on_time_delivery_rate_pct", "avg_delay_days", "longest_delay_days",
                      "first_shipment_date", "most_recent_shipment_date", "active_shipping_months",
                      "performance_rank", "performance_tier"))
    return result.orderBy("performance_rank") if ordered else result


def carrier_delivery_performance(classified: DataFrame) -> DataFrame:
    """On-time scorecard per carrier text, exact (case and blanks matter)."""
    return (classified.groupBy("carrier")
            .agg(*delivery_scorecard(F.col("delay_in_days")))
            .select("carrier", "total_shipments", "on_time_shipments", "late_shipments",
                    "pending_shipments", to_double(F.col("_rate")).alias("on_time_delivery_rate_pct"),
                    to_double(F.col("_mean_delay")).alias("avg_delay_days"), "longest_delay_days"))


def delivery_delay_quantiles(classified: DataFrame, quantiles: Sequence[float] = (0.5, 0.9),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delay per supplier over delivered
    shipments. Each group keeps a bounded sketch (rank error 1 / ``accuracy``),
    merged across tasks, so a hot supplier costs no more memory than a small one."""
    delay = F.col("delay_in_days")
    q = F.percentile_approx(delay, list(quantiles), accuracy)
    return (classified.where(delay.isNotNull())
            .groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("delivered_shipments"), q.alias("_q"))
            .select("supplier_id", "delivered_shipments",
                    F.col("_q")[0].cast("int").alias("delay_p50"),
                    F.col("_q")[1].cast("int").alias("delay_p90")))
