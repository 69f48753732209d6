"""Incremental runs of the models: new loads are merged into the enriched tables and
facts by their keys, and the marts are rebuilt from the merged tables.

Each key keeps the rows of its latest load. The tables therefore depend only on which
loads have been merged, not on how they were grouped into runs, and a run that
stopped is repeated whole. A corrected snapshot replaces its earlier version, where a
full build over all raw rows counts both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.load_tags import KEYLESS, LOAD, tag_loads
from shelfwise.operators.staging import INVENTORY_BUSINESS_COLUMNS, SALES_BUSINESS_COLUMNS, SHIPMENT_BUSINESS_COLUMNS
from shelfwise.plans.build import publish
from shelfwise.plans.models import StarModels
from shelfwise.sinks.upsert import merge_latest_loads, newest_by_key
from shelfwise.sources.raw import RawView
from shelfwise.workspace import Lake


@dataclass(frozen=True)
class MergedSource:
    """A raw table whose loads are merged: when its rows were loaded, their key with its types, and the date by which tables are partitioned."""

    loaded_at: str
    keys: dict[str, str]
    business_columns: tuple[str, ...]
    date: str
    staged: str
    enriched: str
    fact: str


SOURCES = {
    "inventory_snapshots": MergedSource("_source_file_modified", {"product_id": "string", "warehouse_id": "string", "snapshot_date": "date"},
                                        INVENTORY_BUSINESS_COLUMNS, "snapshot_date", "stage_inventory", "enrich_inventory", "fact_inventory"),
    "shipments_landed": MergedSource("loaded_at", {"shipment_id": "string"}, SHIPMENT_BUSINESS_COLUMNS, "shipment_date", "stage_shipments", "enrich_shipments", "fact_shipments"),
    "sales_transactions": MergedSource("_extracted_at", {"transaction_id": "string"}, SALES_BUSINESS_COLUMNS, "transaction_date", "stage_sales", "enrich_sales", "fact_sales"),
}
PERIOD = "_period"
INTERMEDIATE = ("delivery_metrics", "stockout_events", "warehouse_daily_metrics_exact", "sales_demand_metrics_exact")
MARTS = ("stockout_trends", "inventory_optimization", "supplier_performance", "warehouse_efficiency", "regional_sales_demand")


def merge_new_loads(spark: SparkSession, raw, lake: Lake, grain: str = "month") -> None:
    """Merge the loads in ``raw`` into the lake's enriched tables and facts.

    ``raw`` holds only new rows of the merged sources, whole days of loads, and the dimensions as they are today.
    The tables have a partition for each ``grain`` of their dates, and a run rewrites those that it touches: choose
    ``day`` where the rows of a day fill several files. All runs of a lake must use the same."""
    tagged = {name: tag_loads(getattr(raw, name), s.loaded_at, s.keys, s.business_columns) for name, s in SOURCES.items()}
    models = StarModels(spark, RawView(raw, **tagged))
    for source in SOURCES.values():
        keys = (*source.keys, KEYLESS)
        # Joins multiply rows but keep their keys and loads, so older loads are left out before it.
        models.__dict__[source.staged] = newest_by_key(getattr(models, source.staged), keys, F.col(LOAD))
        for layer, name in (("intermediate", source.enriched), ("facts", source.fact)):
            rows = getattr(models, name).withColumn(PERIOD, F.date_trunc(grain, source.date).cast("date"))
            # Facts are made of the enriched rows as written, which are not computed again.
            models.__dict__[name] = merge_latest_loads(spark, lake.path(layer, name), rows, keys, PERIOD)


def rebuild_marts(spark: SparkSession, raw, lake: Lake) -> StarModels:
    """Publish the five marts from the lake's enriched tables, over their whole history."""
    models = StarModels(spark, raw)
    for source in SOURCES.values():
        merged = spark.read.parquet(lake.path("intermediate", source.enriched)).drop(LOAD, KEYLESS, PERIOD)
        models.__dict__[source.enriched] = merged
    for layer, names in (("intermediate", INTERMEDIATE), ("marts", MARTS)):
        for name in names:
            publish(models, name, lake.path(layer, name))
    return models


def refresh_marts(spark: SparkSession, raw, lake: Lake, grain: str = "month") -> DataFrame:
    """One incremental run over new loads (see :func:`merge_new_loads`); returns the warehouse scorecard."""
    merge_new_loads(spark, raw, lake, grain)
    return rebuild_marts(spark, raw, lake).warehouse_efficiency
