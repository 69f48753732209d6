"""What to reorder: current stock, how long it lasts at the recent shipping rate, and the units to order now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stock import integer_text

DAYS = 28
"""Shipments of this many days give the rate, and an order covers as many."""


def plan_replenishment(snapshots: DataFrame, staged_shipments: DataFrame) -> DataFrame:
    """One row per product and warehouse with its latest snapshot.

    ``snapshots`` are raw rows; those without a product, warehouse, date or quantity are ignored. Of several on a pair's
    last day the one from the latest file counts, then the higher quantity and threshold. The rate covers the days up to
    the last snapshot of all pairs. Without a threshold there is neither a time nor an order."""
    stock = (snapshots.select("product_id", "warehouse_id", F.col("snapshot_date").cast("date").alias("snapshot_date"),
                              F.col("_source_file_modified").alias("modified"), integer_text(F.col("quantity_available")).alias("quantity_available"),
                              integer_text(F.col("reorder_threshold")).alias("reorder_threshold"))
             .dropna(subset=["product_id", "warehouse_id", "snapshot_date", "quantity_available"]))
    current = (stock.groupBy("product_id", "warehouse_id")
               .agg(F.max(F.struct("snapshot_date", "modified", "quantity_available", "reorder_threshold")).alias("last"))
               .select("product_id", "warehouse_id", "last.snapshot_date", "last.quantity_available", "last.reorder_threshold"))
    last_day = stock.select(F.max("snapshot_date")).scalar()
    day = F.col("shipment_date")
    shipped = (staged_shipments.where((day <= last_day) & (day > F.date_sub(last_day, DAYS)))
               .groupBy("product_id", "warehouse_id").agg(F.sum("quantity_shipped").alias("units_shipped")))
    planned = current.join(shipped, ["product_id", "warehouse_id"], "left").fillna(0, ["units_shipped"])
    quantity, threshold, units = F.col("quantity_available"), F.col("reorder_threshold"), F.col("units_shipped")
    missing = F.greatest(threshold + units - quantity, F.lit(0))
    return planned.select(
        "product_id", "warehouse_id", "snapshot_date", quantity, threshold, units,
        F.when(quantity <= threshold, F.lit(0.0)).when(units > 0, (quantity - threshold) / (units / DAYS)).alias("days_to_threshold"),
        F.when(threshold.isNotNull(), missing).alias("order_quantity"))
