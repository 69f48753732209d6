"""Staging: project the business columns, drop exact repeats, then rename and convert.

Deduplication runs on the raw text before any conversion, so two versions of one
key both survive (the uniqueness checks report them) and ``'12'`` / ``'12.0'``
stay two rows. Nothing is trimmed or case-folded; NULL stays NULL. Metadata is
dropped before ``distinct`` so re-sent copies collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import parse_day_first
from shelfwise.functions.stock import integer_text
from shelfwise.operators.load_tags import tags_of

SALES_BUSINESS_COLUMNS = (
    "transaction_id", "store_id", "product_id", "quantity_sold", "unit_price",
    "discount_pct", "sale_amount", "transaction_timestamp",
)
SHIPMENT_BUSINESS_COLUMNS = (
    "shipment_id", "warehouse_id", "store_id", "product_id", "quantity_shipped",
    "shipment_date", "expected_delivery_date", "actual_delivery_date", "carrier",
)
INVENTORY_BUSINESS_COLUMNS = (
    "product_id", "warehouse_id", "snapshot_date", "quantity_available", "reorder_threshold",
)


def stage_products(raw: DataFrame) -> DataFrame:
    c = F.col
    return (raw.select("product_id", "product_name", "brand", "category", "unit_price", "supplier_id")
            .distinct()
            .select(c("product_id"), c("product_name"), c("brand").alias("product_brand"),
                    c("category").alias("product_category"),
                    c("unit_price").cast("decimal(10,2)").alias("unit_price"), c("supplier_id")))


def stage_suppliers(raw: DataFrame) -> DataFrame:
    c = F.col
    return (raw.select("supplier_id", "supplier_name", "category", "country")
            .distinct()
            .select(c("supplier_id"), c("supplier_name"), c("category").alias("supplier_category"),
                    c("country").alias("supplier_country")))


def stage_warehouses(raw: DataFrame) -> DataFrame:
    c = F.col
    return (raw.select("warehouse_id", "city", "state")
            .distinct()
            .select(c("warehouse_id"), c("city").alias("warehouse_city"),
                    c("state").alias("warehouse_state")))


def stage_stores(raw: DataFrame) -> DataFrame:
    c = F.col
    return (raw.select("store_id", "store_name", "city", "state", "region", "store_open_date")
            .distinct()
            .select(c("store_id"), c("store_name"), c("city").alias("store_city"),
                    c("state").alias("store_state"), c("region").alias("store_region"),
                    parse_day_first(c("store_open_date")).alias("store_open_date")))


def stage_inventory(raw: DataFrame, pair_partitioned: bool = True) -> DataFrame:
    """Distinct daily stock rows with a date and numeric quantities.

    With ``pair_partitioned`` the rows are hash-partitioned by product and
    warehouse before deduplication: that single exchange also serves the
    per-pair windows of the stockout models, which then need no shuffle of
    their own. A pair's rows are bounded by its snapshot days, so even a hot
    warehouse spreads over many tasks.
    """
    c = F.col
    rows = raw.select(*INVENTORY_BUSINESS_COLUMNS, *tags_of(raw))
    if pair_partitioned:
        rows = rows.repartition("product_id", "warehouse_id")
    return (rows.distinct()
            .select(c("product_id"), c("warehouse_id"),
                    c("snapshot_date").cast("date").alias("snapshot_date"),
                    integer_text(c("quantity_available")).alias("quantity_available"),
                    integer_text(c("reorder_threshold")).alias("reorder_threshold"), *tags_of(raw)))


def stage_shipments(raw: DataFrame) -> DataFrame:
    c = F.col
    return (raw.select(*SHIPMENT_BUSINESS_COLUMNS, *tags_of(raw))
            .distinct()
            .select(c("shipment_id"), c("warehouse_id"), c("store_id"), c("product_id"),
                    integer_text(c("quantity_shipped")).alias("quantity_shipped"),
                    c("shipment_date").cast("date").alias("shipment_date"),
                    c("expected_delivery_date").cast("date").alias("expected_delivery_date"),
                    c("actual_delivery_date").cast("date").alias("actual_delivery_date"),
                    c("carrier"), *tags_of(raw)))


def stage_sales(raw: DataFrame) -> DataFrame:
    """Distinct sale rows with money as decimals and the calendar date of the sale.

    The shard name and sync metadata are dropped first, so a row re-read by a
    later sync or found in two shards collapses into one."""
    c = F.col
    return (raw.select(*SALES_BUSINESS_COLUMNS, *tags_of(raw))
            .distinct()
            .select(c("transaction_id"), c("store_id"), c("product_id"), c("quantity_sold"),
                    c("unit_price").cast("decimal(10,2)").alias("unit_price"),
                    c("discount_pct").cast("decimal(5,4)").alias("discount_pct"),
                    c("sale_amount").cast("decimal(10,2)").alias("sale_amount"),
                    c("transaction_timestamp").cast("timestamp_ntz").alias("transaction_timestamp"),
                    F.to_date(c("transaction_timestamp")).alias("transaction_date"), *tags_of(raw)))
