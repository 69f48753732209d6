"""Raw-layer loads: connector snapshot syncs, the store sheet, the seed, table
creation from landed files, and the load summary."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sinks.lake import (create_from_inferred_schema, describe_columns, full_refresh,
                                  load_summary, totals_per_source)
from shelfwise.sources.csv_snapshot import METADATA_COLUMNS, SNAPSHOT_COLUMNS, normalize_sheet
from shelfwise.sources.raw import read_raw, table_path
from shelfwise.workspace import new_run_dir

log = logging.getLogger(__name__)

LANDED_RAW_TABLES = ("inventory_snapshots", "sales_transactions", "shipments_landed", "products",
                     "suppliers", "warehouses", "stores")


def sync_snapshot(spark: SparkSession, snapshot: DataFrame, columns, raw_path: str) -> DataFrame:
    """Replace a raw table whole with the rows of a snapshot read, and return it."""
    full_refresh(snapshot.select(*columns, *METADATA_COLUMNS), raw_path)
    return spark.read.parquet(raw_path)


def _sync(spark: SparkSession, root: str, name: str) -> DataFrame:
    raw_path = f"{new_run_dir(spark, 'snapshot-sync')}/raw/{name}"
    return sync_snapshot(spark, read_raw(spark, root, name), SNAPSHOT_COLUMNS[name], raw_path)


def ingest_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The raw inventory table after a full refresh from its snapshot."""
    return _sync(spark, root, "inventory_snapshots")


def ingest_products_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The raw products table after a full refresh from its snapshot."""
    return _sync(spark, root, "products")


def ingest_suppliers_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The raw suppliers table after a full refresh from its snapshot."""
    return _sync(spark, root, "suppliers")


def ingest_warehouses_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The raw warehouses table after a full refresh from its snapshot."""
    return _sync(spark, root, "warehouses")


def refresh_store_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The raw stores table after one full refresh from the sheet's records."""
    raw_path = f"{new_run_dir(spark, 'store-sheet')}/raw/stores"
    full_refresh(normalize_sheet(read_raw(spark, root, "stores")), raw_path)
    return spark.read.parquet(raw_path)


def read_state_region_seed(spark: SparkSession, root: str) -> DataFrame:
    """The state-to-region lookup, text as given."""
    return read_raw(spark, root, "state_regions").select(F.col("state").cast("string"),
                                                         F.col("region").cast("string"))


def create_raw_tables(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Create each raw table from its landed files when absent and describe the
    created tables' columns. Existing tables are left as they are."""
    raw_root = raw_root or f"{new_run_dir(spark, 'raw-tables')}/raw"
    described = []
    for name in LANDED_RAW_TABLES:
        target = f"{raw_root}/{name}"
        create_from_inferred_schema(spark, table_path(root, name), target)
        described.append(describe_columns(spark, name, target))
    return reduce(DataFrame.unionByName, described)


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(source, table_name, stage_path, rows_loaded)`` for every raw load.

    Sales load one shard per daily table and shipments one file at a time;
    every other source is one load of its whole table."""
    sales = (read_raw(spark, root, "sales_transactions").groupBy("source_table")
             .agg(F.count(F.lit(1)).alias("rows_loaded"))
             .select(F.lit("sales").alias("source"), F.lit("sales_transactions").alias("table_name"),
                     F.col("source_table").alias("stage_path"), "rows_loaded"))
    shipments = (read_raw(spark, root, "shipments_landed").groupBy("source_file")
                 .agg(F.count(F.lit(1)).alias("rows_loaded"))
                 .select(F.lit("shipments").alias("source"), F.lit("shipments_landed").alias("table_name"),
                         F.col("source_file").alias("stage_path"), "rows_loaded"))
    whole = [
        read_raw(spark, root, name).agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(source).alias("source"), F.lit(name).alias("table_name"),
                F.lit(name).alias("stage_path"), "rows_loaded")
        for source, name in (("inventory", "inventory_snapshots"), ("products", "products"),
                             ("suppliers", "suppliers"), ("warehouses", "warehouses"),
                             ("stores", "stores"))]
    return reduce(DataFrame.unionByName, [sales, shipments, *whole])


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per raw load with a status; zero-row loads are warnings.

    The totals of each source are logged."""
    path = f"{new_run_dir(spark, 'load-report')}/loads"
    load_summary(load_counts(spark, root)).write.parquet(path)
    summary = spark.read.parquet(path)
    for total in totals_per_source(summary).orderBy("source").collect():
        log.info("%s: %d rows in %d loads", total.source, total.rows_loaded, total.loads)
    return summary
