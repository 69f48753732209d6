"""Daily warehouse metrics and the warehouse efficiency scorecard.

Both sides are aggregated to one row per warehouse and day before they are
joined, so the join moves only daily summaries, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.delivery import LATE, ON_TIME, PENDING
from shelfwise.functions.numeric import as_decimal_count, exact_mean, exact_ratio, to_double
from shelfwise.functions.stock import is_low_stock, is_low_stock_as_text
from shelfwise.operators.ranking import OrderKey, spread_rank

WAREHOUSE_KEYS = ("warehouse_id", "warehouse_city", "warehouse_state", "warehouse_region")
EFFICIENCY_TIERS = ("Excellent", "Good", "Needs Improvement", "Poor")
DAILY_RATE_COLUMNS = ("daily_stockout_rate_pct", "stock_utilisation_ratio",
                      "daily_on_time_rate_pct", "avg_delay_days")
SHIPPING_COUNTS = ("total_shipments", "total_quantity_shipped", "on_time_shipments",
                   "late_shipments", "pending_shipments")


def _daily_stock(enriched_inventory: DataFrame, text_comparison: bool) -> DataFrame:
    q, t = F.col("quantity_available"), F.col("reorder_threshold")
    stocked_out = F.count_if(is_low_stock_as_text(q, t) if text_comparison else is_low_stock(q, t))
    tracked = F.count(F.lit(1))
    return (enriched_inventory.groupBy(*WAREHOUSE_KEYS, "snapshot_date")
            .agg(F.sum(q).alias("total_quantity_available"),
                 F.sum(t).alias("total_reorder_threshold"),
                 stocked_out.alias("products_stocked_out"),
                 tracked.alias("total_products_tracked"),
                 exact_ratio(as_decimal_count(stocked_out), as_decimal_count(tracked),
                             percent=True).alias("daily_stockout_rate_pct"),
                 exact_ratio(as_decimal_count(F.sum(q)), as_decimal_count(F.sum(t)))
                 .alias("stock_utilisation_ratio")))


def _daily_shipping(classified_shipments: DataFrame, delay_reversed: bool) -> DataFrame:
    status = F.col("delivery_status")
    on_time, late = F.count_if(status == ON_TIME), F.count_if(status == LATE)
    delay = -F.col("delay_in_days") if delay_reversed else F.col("delay_in_days")
    return (classified_shipments.groupBy("warehouse_id", F.col("shipment_date").alias("snapshot_date"))
            .agg(F.count("shipment_id").alias("total_shipments"),
                 F.sum("quantity_shipped").alias("total_quantity_shipped"),
                 on_time.alias("on_time_shipments"),
                 late.alias("late_shipments"),
                 F.count_if(status == PENDING).alias("pending_shipments"),
                 exact_ratio(as_decimal_count(on_time), as_decimal_count(on_time + late),
                             percent=True).alias("daily_on_time_rate_pct"),
                 exact_mean(as_decimal_count(F.when(delay > 0, delay))).alias("avg_delay_days")))


def warehouse_daily_metrics_exact(enriched_inventory: DataFrame,
                                  classified_shipments: DataFrame,
                                  source_compatible: bool = False) -> DataFrame:
    """Daily metrics with rates kept as exact decimals, for further aggregation.

    One row per warehouse and snapshot day; shipping days without a snapshot
    are dropped, and snapshot days without shipping get zero counts.
    ``source_compatible`` compares stock levels as text and counts a delay from
    the actual to the expected date, as the source system does."""
    daily = _daily_stock(enriched_inventory, source_compatible).join(
        _daily_shipping(classified_shipments, source_compatible), ["warehouse_id", "snapshot_date"], "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in SHIPPING_COUNTS}
    return (daily.withColumns(zeros)
            .select(*WAREHOUSE_KEYS, "snapshot_date", "total_quantity_available",
                    "total_reorder_threshold", "products_stocked_out", "total_products_tracked",
                    "daily_stockout_rate_pct", "stock_utilisation_ratio", *SHIPPING_COUNTS,
                    "daily_on_time_rate_pct", "avg_delay_days"))


def publish_rates(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: to_double(F.col(c)) for c in columns})


def warehouse_daily_metrics(enriched_inventory: DataFrame,
                            classified_shipments: DataFrame) -> DataFrame:
    return publish_rates(warehouse_daily_metrics_exact(enriched_inventory, classified_shipments),
                         DAILY_RATE_COLUMNS)


def efficiency_tier(stockout: Column, on_time: Column) -> Column:
    """A NULL comparison is not met, so a warehouse without deliveries can only
    reach Needs Improvement through its stockout rate."""
    return (F.when((stockout <= 5) & (on_time >= 90), F.lit("Excellent"))
            .when((stockout <= 15) & (on_time >= 75), F.lit("Good"))
            .when((stockout <= 30) | (on_time >= 60), F.lit("Needs Improvement"))
            .otherwise(F.lit("Poor")))


def warehouse_efficiency(daily_exact: DataFrame, ordered: bool = True, source_compatible: bool = False) -> DataFrame:
    """Scorecard per warehouse from its daily metrics.

    Rates are plain means of the rounded daily rates, so a day counts the same
    whatever its volume. ``source_compatible`` ranks a warehouse without an
    on-time rate before others of its stockout rate."""
    shipped = F.col("total_shipments")
    card = (daily_exact.groupBy(*WAREHOUSE_KEYS)
            .agg(exact_mean(F.col("daily_stockout_rate_pct")).alias("_stockout"),
                 exact_mean(F.col("stock_utilisation_ratio")).alias("avg_stock_utilisation_ratio"),
                 exact_mean(F.col("daily_on_time_rate_pct")).alias("_on_time"),
                 exact_mean(F.col("avg_delay_days")).alias("avg_delay_days"),
                 F.max("products_stocked_out").alias("max_products_stocked_out_in_a_day"),
                 exact_mean(as_decimal_count(F.col("total_quantity_available")), places=0)
                 .alias("avg_daily_stock_level"),
                 F.sum(shipped).alias("total_shipments_processed"),
                 F.sum("total_quantity_shipped").alias("total_units_shipped"),
                 exact_mean(as_decimal_count(F.when(shipped > 0, shipped))).alias("avg_daily_shipments"),
                 F.sum("late_shipments").alias("total_late_shipments"),
                 F.min("snapshot_date").alias("first_observed_date"),
                 F.max("snapshot_date").alias("last_observed_date"),
                 F.count_distinct("snapshot_date").alias("total_days_observed")))
    # A global rank: spread over range partitions rather than one task.
    card = spread_rank(card, [], [OrderKey("_stockout", nulls_last=True),
                                  OrderKey("_on_time", descending=True, nulls_last=not source_compatible)],
                       "efficiency_rank")
    result = (card.withColumn("efficiency_tier", efficiency_tier(F.col("_stockout"), F.col("_on_time")))
              .withColumnsRenamed({"_stockout": "avg_stockout_rate_pct",
                                   "_on_time": "avg_on_time_delivery_rate_pct"}))
    result = publish_rates(result, ("avg_stockout_rate_pct", "avg_stock_utilisation_ratio",
                                    "avg_on_time_delivery_rate_pct", "avg_delay_days",
                                    "avg_daily_stock_level", "avg_daily_shipments"))
    result = result.select(*WAREHOUSE_KEYS, "avg_stockout_rate_pct", "avg_stock_utilisation_ratio",
                           "avg_on_time_delivery_rate_pct", "avg_delay_days",
                           "max_products_stocked_out_in_a_day", "avg_daily_stock_level",
                           "total_shipments_processed", "total_units_shipped", "avg_daily_shipments",
                           "total_late_shipments", "first_observed_date", "last_observed_date",
                           "total_days_observed", "efficiency_rank", "efficiency_tier")
    return result.orderBy("efficiency_rank") if ordered else result
