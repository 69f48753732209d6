"""Dimensions, rebuilt whole on each run without history.

Joins are left equi-joins on exact text; a row matching k dimension versions
appears k times. No join carries a hint: the planner broadcasts a side only when
its size estimate is under the broadcast threshold and falls back to a
sort-merge join otherwise, and adaptive execution re-checks actual sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_columns

CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_DAYS = 4383  # 2015-01-01 through 2026-12-31


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id", "supplier_name", "supplier_category", "supplier_country")


def dim_stores(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "store_city", "store_state", "store_region",
                         "store_open_date")


def dim_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Staged products with their supplier's name, category and country; orphans kept."""
    return (products.join(suppliers, "supplier_id", "left")
            .select("product_id", "product_name", "product_brand", "product_category",
                    "unit_price", "supplier_id", "supplier_name", "supplier_category",
                    "supplier_country"))


def dim_warehouses(warehouses: DataFrame, stores: DataFrame) -> DataFrame:
    """Warehouses with the region of stores in the same city and state.

    Store regions are deduplicated before the join, so only a city and state
    with two regions duplicates a warehouse; one with no store gets NULL."""
    regions = (stores.select(F.col("store_city").alias("warehouse_city"),
                             F.col("store_state").alias("warehouse_state"),
                             F.col("store_region").alias("warehouse_region"))
               .distinct())
    return (warehouses.join(regions, ["warehouse_city", "warehouse_state"], "left")
            .select("warehouse_id", "warehouse_city", "warehouse_state", "warehouse_region"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per calendar day from ``start`` for ``days`` days."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    cols = calendar_columns(F.col("date_day"))
    return (spark.range(days).select(day.alias("date_day"))
            .select("date_day", *[v.alias(k) for k, v in cols.items()]))
