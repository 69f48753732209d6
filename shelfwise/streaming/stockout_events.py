"""Stockout events maintained as snapshot files stream in.

Every micro-batch is one refresh (see ``plans.stockout_refresh``): its rows are
landed, and the events of the product-warehouse pairs it touches are recomputed
from the start of each one's last event at or before the batch's earliest
snapshot. A late snapshot that fills or splits a run therefore revises that run's
events. Refreshes are named by batch id, so a replayed batch replaces its own rows
and a restart resumes where the checkpoint stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans.stockout_refresh import refresh_stockouts
from shelfwise.streaming.listing import list_in_few_tasks
from shelfwise.workspace import Lake

INVENTORY_SOURCE_SCHEMA = (
    "product_id string, warehouse_id string, snapshot_date string, quantity_available string, "
    "reorder_threshold string, _source_file_url string, _source_file_modified timestamp, "
    "_row_id string, _extracted_at timestamp")


def start_stockout_stream(spark: SparkSession, snapshot_stream: DataFrame, raw, lake: Lake, checkpoint: str) -> StreamingQuery:
    """Maintain the lake's events while snapshot rows arrive; ``raw`` supplies the other raw tables."""
    def refresh(rows: DataFrame, batch_id: int) -> None:
        refresh_stockouts(spark, raw, rows, lake, f"batch-{batch_id}")

    list_in_few_tasks(spark)
    return (snapshot_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(refresh).trigger(availableNow=True).start())
