"""Keyed merges of new batches into the published facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.models import StarModels
from shelfwise.plans.shipment_ingest import ingest_shipment_files
from shelfwise.sinks.upsert import upsert_partitioned
from shelfwise.sources.raw import RawTables, RawView, read_raw
from shelfwise.workspace import new_run_dir

SALES_KEY = ("transaction_id",)
SHIPMENT_KEY = ("shipment_id",)
INVENTORY_KEY = ("product_id", "warehouse_id", "snapshot_date")


def merge_into_partitioned_fact(spark: SparkSession, target: DataFrame, batch: DataFrame,
                                keys: Sequence[str], partition_column: str, run_dir: str) -> DataFrame:
    """Publish ``target`` partitioned by ``partition_column``, then merge ``batch``
    into it, rewriting only the partitions the batch touches."""
    table = f"{run_dir}/table"
    for batch_id, rows in (("target", target), ("batch", batch)):
        merged = upsert_partitioned(spark, table, rows, keys, partition_column, batch_id)
    return merged.select(*target.columns)


def upsert_fact_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly arrived shipment records into the shipment fact by shipment_id.

    The target is the fact over the landed history; the batch is what one
    ingest run lands from the new files, staged, enriched and classified the
    same way, so a re-sent shipment takes its newer delivery state."""
    run_dir = new_run_dir(spark, "shipment-upsert")
    raw = RawTables(spark, root)
    run = ingest_shipment_files(spark, read_raw(spark, root, "shipment_files"),
                                read_raw(spark, root, "ingest_state"),
                                f"{run_dir}/landed", f"{run_dir}/state")
    target = StarModels(spark, raw).fact_shipments
    batch = StarModels(spark, RawView(raw, shipments_landed=run.landed.drop("file_date"))).fact_shipments
    return merge_into_partitioned_fact(spark, target, batch, SHIPMENT_KEY, "shipment_date", run_dir)
