"""Stock held against units sold, to find slow items that fill warehouses and fast ones that run short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import month_start
from shelfwise.functions.stock import integer_text


def regional_stock_turnover(snapshots: DataFrame, staged_sales: DataFrame, warehouses: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per region, product and month with stock snapshots or sales.

    ``snapshots`` are raw rows: of several for one product, warehouse and day the
    one from the latest file counts, then the higher quantity. A region's average
    stock is the sum of its warehouses' monthly means. Rows without a product are
    left out; warehouses and stores that are not known belong to region NULL.

    Stock and sales are summed per place and month before they take a region, so
    repeated dimension rows never multiply them, and the two sides meet in one
    aggregation rather than a join.
    """
    quantity = integer_text(F.col("quantity_available"))
    daily = (snapshots.select("product_id", "warehouse_id", F.col("snapshot_date").cast("date").alias("day"), quantity.alias("quantity"),
                              F.col("_source_file_modified").alias("modified"))
             .dropna(subset=["product_id", "warehouse_id", "day", "quantity"])
             .groupBy("product_id", "warehouse_id", "day").agg(F.max(F.struct("modified", "quantity"))["quantity"].alias("quantity")))
    stock = (daily.groupBy("product_id", "warehouse_id", month_start(F.col("day")).alias("month")).agg(F.avg("quantity").alias("stock"))
             .join(warehouses.select("warehouse_id", F.col("warehouse_region").alias("region")).distinct(), "warehouse_id", "left"))
    sold = (staged_sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id", "store_id", month_start(F.col("transaction_date")).alias("month")).agg(F.sum("quantity_sold").alias("units"))
            .join(stores.select("store_id", F.col("store_region").alias("region")).distinct(), "store_id", "left"))
    keys = ("region", "product_id", "month")
    both = stock.select(*keys, "stock", F.lit(None).cast("bigint").alias("units")).unionByName(
        sold.select(*keys, F.lit(None).cast("double").alias("stock"), "units"))
    return (both.groupBy(*keys).agg(F.sum("stock").alias("average_stock"), F.coalesce(F.sum("units"), F.lit(0)).alias("units_sold"))
            .withColumn("stock_turnover", F.when(F.col("average_stock") != 0, F.col("units_sold") / F.col("average_stock"))))
