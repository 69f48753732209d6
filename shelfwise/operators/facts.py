"""Fact tables of the star schema, one row per enriched row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.functions.stock import is_low_stock
from shelfwise.operators.load_tags import tags_of


def fact_inventory(enriched_inventory: DataFrame) -> DataFrame:
    e = enriched_inventory
    return e.select("product_id", "warehouse_id", "snapshot_date", "quantity_available",
                    "reorder_threshold", "warehouse_region",
                    is_low_stock(e["quantity_available"], e["reorder_threshold"]).alias("is_stockout"),
                    *tags_of(e))


def fact_shipments(classified_shipments: DataFrame) -> DataFrame:
    return classified_shipments.select(
        "shipment_id", "warehouse_id", "store_id", "product_id", "quantity_shipped",
        "shipment_date", "expected_delivery_date", "actual_delivery_date", "carrier",
        "supplier_id", "delivery_status", "is_on_time", "delay_in_days", "warehouse_region",
        "store_region", *tags_of(classified_shipments))


def fact_sales(enriched_sales: DataFrame) -> DataFrame:
    return enriched_sales.select(
        "transaction_id", "store_id", "product_id", "quantity_sold", "unit_price", "discount_pct",
        "sale_amount", "transaction_timestamp", "transaction_date", "supplier_id", "store_region",
        "year", "month_number", "quarter_number", "first_day_of_month", "first_day_of_quarter",
        *tags_of(enriched_sales))
