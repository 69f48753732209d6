"""Daily revenue per store from synced sales, as a stream.

Rows re-read by a later sync, or found again in the next day's shard, repeat
the business values of a row already seen, so the stream drops repeats on the
business columns before it aggregates. Without a watermark a repeat is caught
however late it arrives; the de-duplication state is one entry per distinct
sale, kept in the state store under the checkpoint (use the RocksDB provider
when it outgrows executor memory). The running totals per day and store are
merged into a Parquet table in every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.staging import SALES_BUSINESS_COLUMNS
from shelfwise.sinks.upsert import upsert_partitioned
from shelfwise.streaming.listing import list_in_few_tasks

SALES_SOURCE_SCHEMA = (
    "transaction_id string, store_id string, product_id string, quantity_sold bigint, "
    "unit_price double, discount_pct double, sale_amount double, transaction_timestamp timestamp_ntz, "
    "source_table string, _row_id string, _extracted_at timestamp, _generation_id bigint")
KEY = ("transaction_date", "store_id")


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Transactions and revenue per day and store over distinct business rows.

    Works on a batch or a streaming DataFrame."""
    distinct = sales.select(*SALES_BUSINESS_COLUMNS).dropDuplicates(list(SALES_BUSINESS_COLUMNS))
    return (distinct.groupBy(F.to_date("transaction_timestamp").alias("transaction_date"), "store_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.sum(F.col("sale_amount").cast("decimal(10,2)")).alias("total_revenue")))


def _merge_batch(spark: SparkSession, table_path: str):
    def merge(updated: DataFrame, batch_id: int) -> None:
        rows = updated.select(*KEY, "total_transactions", "total_revenue")
        upsert_partitioned(spark, table_path, rows, KEY, "transaction_date", str(batch_id), nulls_match=True)
    return merge


def start_daily_revenue(spark: SparkSession, sales_stream: DataFrame, table_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the revenue stream; each micro-batch upserts the changed day-store totals."""
    list_in_few_tasks(spark)
    writer = (daily_store_revenue(sales_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_batch(spark, table_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    return (spark.read.parquet(table_path)
            .select("transaction_date", "store_id", "total_transactions",
                    F.col("total_revenue").cast("double").alias("total_revenue")))
