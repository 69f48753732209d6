"""One refresh from source files to published marts.

Every source is synced into the raw layer (connector CSV snapshots replaced
whole, the store sheet and the seed replaced whole, new sales shard files
appended by name, new shipment files ingested by date), then every layer is
built from the raw layer and checked. Each step is repeatable, so a refresh
that stops anywhere is completed by running it again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.build import BuildResult, build_star
from shelfwise.plans.shipment_ingest import IngestRun, ingest_shipment_files
from shelfwise.sinks.lake import full_refresh, load_summary, table_exists, union_shards
from shelfwise.sources.csv_snapshot import (SNAPSHOT_COLUMNS, read_csv_snapshot, read_seed,
                                            read_store_sheet_export)
from shelfwise.sources.shipment_files import LANDED_COLUMNS, list_shipment_files
from shelfwise.workspace import Lake

INITIAL_STATE_SCHEMA = "last_processed_date string, failed_dates array<string>"


@dataclass(frozen=True)
class SourceLocations:
    """Where each source lands its files."""
    snapshots: dict[str, str]   # raw table name -> folder of CSV files
    store_sheet: str            # CSV export of the store sheet
    seed: str                   # state-to-region CSV
    sales_shards: str           # folder of Parquet files, one folder per daily table
    shipment_files: str         # folder of shipment JSON files at any depth


class LakeRaw:
    """The raw tables as published in a lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake = spark, lake

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = self.spark.read.parquet(self.lake.path("raw", name))
        if name == "shipments_landed":
            return table.select(*LANDED_COLUMNS)
        return table


@dataclass
class RefreshResult:
    ingest: IngestRun
    build: BuildResult
    loads: DataFrame


LOADS_SCHEMA = "source string, table_name string, stage_path string, rows_loaded bigint"


def sync_sources(spark: SparkSession, sources: SourceLocations, lake: Lake,
                 extracted_at: dt.datetime | None = None) -> tuple[IngestRun, DataFrame]:
    """Bring every source into the raw layer of ``lake``.

    Returns the shipment ingest and the rows of every load, with a warning for loads without any. Rows are counted
    as they are written or parsed; of the sales, which are loaded many files at a time, only the files' names are read again."""
    when = extracted_at or dt.datetime.now(dt.timezone.utc)
    whole = {name: read_csv_snapshot(spark, folder, SNAPSHOT_COLUMNS[name], when) for name, folder in sources.snapshots.items()}
    whole["stores"] = read_store_sheet_export(spark, sources.store_sheet, when)
    whole["state_regions"] = read_seed(spark, sources.seed)
    counts = [(name.removesuffix("_snapshots"), name, name, full_refresh(rows, lake.path("raw", name))) for name, rows in whole.items()]

    shard_files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", "*.parquet").load(sources.sales_shards)
                   .select("path", F.col("length").alias("size_bytes"),
                           F.col("modificationTime").alias("modified_at")))
    # The table takes the schema of the earliest shard; only its name reaches the driver.
    first = shard_files.select(F.min("path")).first()[0]
    sales_path = lake.path("raw", "sales_transactions")
    new_files = spark.createDataFrame([(p,) for p in union_shards(spark, shard_files, first, sales_path)], "stage_path string")
    loaded = spark.read.parquet(sales_path).groupBy(F.col("_loaded_file").alias("stage_path")).agg(F.count(F.lit(1)).alias("rows"))
    sales = new_files.join(loaded, "stage_path", "left").select(
        F.lit("sales").alias("source"), F.lit("sales_transactions").alias("table_name"), "stage_path", F.coalesce("rows", F.lit(0)).alias("rows_loaded"))

    state_path = lake.path("state", "shipment_ingest")
    state = (spark.read.parquet(state_path) if table_exists(spark, state_path)
             else spark.createDataFrame([(None, [])], INITIAL_STATE_SCHEMA))
    # The new state is collected before it is written, so it may replace the state it was read from.
    ingest = ingest_shipment_files(spark, list_shipment_files(spark, sources.shipment_files), state,
                                   lake.path("raw", "shipments_landed"), state_path)
    shipments = ingest.file_outcomes.where("status = 'ok'").select(
        F.lit("shipments").alias("source"), F.lit("shipments_landed").alias("table_name"), F.col("path").alias("stage_path"),
        F.col("record_count").alias("rows_loaded"))
    loads_path = lake.path("state", "loads")
    load_summary(spark.createDataFrame(counts, LOADS_SCHEMA).union(sales).union(shipments)).write.mode("overwrite").parquet(loads_path)
    return ingest, spark.read.parquet(loads_path)


def refresh(spark: SparkSession, sources: SourceLocations, lake: Lake,
            extracted_at: dt.datetime | None = None) -> RefreshResult:
    """Sync every source, then build and check every layer."""
    ingest, loads = sync_sources(spark, sources, lake, extracted_at)
    return RefreshResult(ingest, build_star(spark, LakeRaw(spark, lake), lake), loads)
