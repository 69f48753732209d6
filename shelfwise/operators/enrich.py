"""Enriched facts: staged rows with product, supplier, warehouse, store and
calendar attributes. Left joins keep unmatched rows with NULL attributes and
multiply rows that match several dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.load_tags import tags_of

INVENTORY_ATTRIBUTES = (
    "product_name", "product_brand", "product_category", "supplier_id", "supplier_name",
    "warehouse_city", "warehouse_state", "warehouse_region",
)


def enrich_inventory(inventory: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    p = products.select("product_id", "product_name", "product_brand", "product_category",
                        "supplier_id", "supplier_name")
    w = warehouses.select("warehouse_id", "warehouse_city", "warehouse_state", "warehouse_region")
    return (inventory.join(p, "product_id", "left").join(w, "warehouse_id", "left")
            .select("product_id", "warehouse_id", "snapshot_date", "quantity_available",
                    "reorder_threshold", *INVENTORY_ATTRIBUTES, *tags_of(inventory)))


def enrich_shipments(shipments: DataFrame, products: DataFrame, warehouses: DataFrame,
                     stores: DataFrame) -> DataFrame:
    p = products.select("product_id", "product_name", "product_category", "supplier_id",
                        "supplier_name", "supplier_country")
    w = warehouses.select("warehouse_id", "warehouse_city", "warehouse_state", "warehouse_region")
    s = stores.select("store_id", "store_name", "store_city", "store_state", "store_region")
    return (shipments.join(p, "product_id", "left").join(w, "warehouse_id", "left")
            .join(s, "store_id", "left")
            .select("shipment_id", "warehouse_id", "store_id", "product_id", "quantity_shipped",
                    "shipment_date", "expected_delivery_date", "actual_delivery_date", "carrier",
                    "product_name", "product_category", "supplier_id", "supplier_name",
                    "supplier_country", "warehouse_city", "warehouse_state", "warehouse_region",
                    "store_name", "store_city", "store_state", "store_region", *tags_of(shipments)))


def enrich_sales(sales: DataFrame, products: DataFrame, stores: DataFrame,
                 calendar: DataFrame) -> DataFrame:
    """Sales outside the calendar keep NULL calendar columns."""
    p = products.select("product_id", "product_name", "product_brand", "product_category",
                        "supplier_id", "supplier_name")
    s = stores.select("store_id", "store_name", "store_city", "store_state", "store_region")
    d = calendar.select(F.col("date_day").alias("transaction_date"), "year", "month_number",
                        "month_name", "quarter_number", "quarter_name", "first_day_of_month",
                        "first_day_of_quarter")
    return (sales.join(p, "product_id", "left").join(s, "store_id", "left")
            .join(d, "transaction_date", "left")
            .select("transaction_id", "store_id", "product_id", "quantity_sold", "unit_price",
                    "discount_pct", "sale_amount", "transaction_timestamp", "transaction_date",
                    "product_name", "product_brand", "product_category", "supplier_id",
                    "supplier_name", "store_name", "store_city", "store_state", "store_region",
                    "year", "month_number", "month_name", "quarter_number", "quarter_name",
                    "first_day_of_month", "first_day_of_quarter", *tags_of(sales)))
