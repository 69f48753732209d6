"""Connector-style CSV snapshots: every file of a source read as text.

Each row carries the file it came from, that file's modification time, a record
id and the extraction time. The record id is a hash of the file and the row's
values, so it is stable across task retries and equal only for identical rows
of one file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Business columns of each connector snapshot, all read as text.
SNAPSHOT_COLUMNS = {
    "inventory_snapshots": ("product_id", "warehouse_id", "snapshot_date", "quantity_available",
                            "reorder_threshold"),
    "products": ("product_id", "product_name", "brand", "category", "unit_price", "supplier_id"),
    "suppliers": ("supplier_id", "supplier_name", "category", "country"),
    "warehouses": ("warehouse_id", "city", "state"),
}
METADATA_COLUMNS = ("_source_file_url", "_source_file_modified", "_row_id", "_extracted_at")
STORE_SHEET_COLUMNS = ("store_id", "store_name", "city", "state", "region", "store_open_date")


# Standard quoting: a quote inside quotes is doubled, and quoted values may hold
# line breaks. A file whose header has other columns or another order fails.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False}


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def files_read_whole(spark: SparkSession, path: str) -> list[str]:
    """CSV files in which a quoted value may span lines: those that have a line with an odd number of quotes.

    The lines are read in parallel; only names of such files reach the driver."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), (quotes % 2 == 1).alias("open"))
    return [r.file for r in lines.where("open").select("file").distinct().collect()]


def read_csv_snapshot(spark: SparkSession, path: str, columns: Sequence[str],
                      extracted_at: dt.datetime | None = None) -> DataFrame:
    """All CSV files under ``path`` (a folder or glob) with a header, as text.

    A file in which a value spans lines is read by one task; any other is split over several."""
    when = extracted_at or dt.datetime.now(dt.timezone.utc)
    file_path = F.col("_metadata.file_path")
    whole = files_read_whole(spark, path)

    def read(spans_lines: bool) -> DataFrame:
        rows = spark.read.schema(text_schema(columns)).options(**CSV_OPTIONS | {"multiLine": spans_lines}).csv(path)
        if whole:
            rows = rows.where(file_path.isin(whole) if spans_lines else ~file_path.isin(whole))
        return rows.select(
            *columns,
            file_path.alias("_source_file_url"),
            F.col("_metadata.file_modification_time").alias("_source_file_modified"),
            F.sha2(F.to_json(F.struct(file_path.alias("f"), *columns)), 256).alias("_row_id"),
            F.lit(when).cast("timestamp").alias("_extracted_at"))

    return read(False).unionByName(read(True)) if whole else read(False)


def normalize_sheet(rows: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Store-sheet records as six text columns plus one load time for the batch.

    A missing or NULL value becomes the empty string; nothing else changes."""
    when = loaded_at or dt.datetime.now(dt.timezone.utc)
    by_lower = {c.lower(): c for c in rows.columns}
    cols = [F.coalesce(F.col(by_lower[c]).cast("string") if c in by_lower else F.lit(None).cast("string"),
                       F.lit("")).alias(c) for c in STORE_SHEET_COLUMNS]
    return rows.select(*cols, F.lit(when).cast("timestamp").alias("loaded_at"))


def read_store_sheet_export(spark: SparkSession, path: str,
                            loaded_at: dt.datetime | None = None) -> DataFrame:
    """A CSV export of the store sheet."""
    rows = spark.read.schema(text_schema(STORE_SHEET_COLUMNS)).options(**CSV_OPTIONS).csv(path)
    return normalize_sheet(rows, loaded_at)


# State-to-region lookup, read with a fixed schema.
SEED_SCHEMA = "state string, region string"


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEED_SCHEMA).options(**CSV_OPTIONS).csv(path)
