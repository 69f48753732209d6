"""Writing raw and published tables as Parquet data sets.

No writer overwrites a path that its own input reads: Spark would delete the
data it is about to read. Rewrites go to a fresh location first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def land_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Write one Parquet partition per value of ``partition_column``.

    Dynamic overwrite replaces only the partitions present in ``df``; every
    other partition is untouched, so rewriting a date replaces just that date
    and a rerun of the same batch leaves the same data.

    Rows are rebalanced on the partition column first, so each partition is
    written by few tasks into few files; adaptive execution splits a partition
    that holds a large share of the rows and merges small ones."""
    (df.hint("rebalance", partition_column)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))


def full_refresh(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` whole (never appends); an empty input
    leaves an empty table with the same columns. Returns the rows written,
    which are counted while they are."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return written.get["rows"]


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_from_inferred_schema(spark: SparkSession, landed_path: str, table_path: str) -> bool:
    """Create an empty table with the schema of the landed Parquet files when the
    table is absent. An existing table is never altered. Returns whether it
    was created."""
    if table_exists(spark, table_path):
        return False
    spark.read.parquet(landed_path).limit(0).write.mode("ignore").parquet(table_path)
    return True


def describe_columns(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """One row per column: table name, 1-based position, lower-case name, Spark SQL type."""
    fields = spark.read.parquet(path).schema.fields
    rows = [(table_name, i + 1, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")



def load_summary(loads: DataFrame) -> DataFrame:
    """Rows per load with a status, from ``(source, table_name, stage_path, rows_loaded)``.

    A zero-row load is a warning, not an error."""
    return loads.withColumn(
        "status", F.when(F.col("rows_loaded") == 0, F.lit("warning: no rows loaded")).otherwise(F.lit("loaded")))


def totals_per_source(summary: DataFrame) -> DataFrame:
    return summary.groupBy("source").agg(F.sum("rows_loaded").alias("rows_loaded"),
                                         F.count(F.lit(1)).alias("loads"))


FILE_IDENTITY = ("_loaded_file", "_loaded_file_size", "_loaded_file_modified")


def create_table_for_files(spark: SparkSession, first_file: str, table_path: str) -> bool:
    """Create the table from the schema of ``first_file`` if absent, with the
    identity of the source file kept on every loaded row. Never alters it."""
    if table_exists(spark, table_path):
        return False
    (spark.read.parquet(first_file).limit(0)
     .withColumn("_loaded_file", F.lit(None).cast("string"))
     .withColumn("_loaded_file_size", F.lit(None).cast("bigint"))
     .withColumn("_loaded_file_modified", F.lit(None).cast("timestamp"))
     .write.mode("ignore").parquet(table_path))
    return True


def load_files_by_name(spark: SparkSession, listing: DataFrame, table_path: str) -> list[str]:
    """Append landed Parquet files to the table, matching columns by name.

    ``listing`` has ``path``, ``size_bytes`` and ``modified_at`` of candidate
    files. Files already loaded with the same path, size and modification time
    are skipped; a file's identity lives on its loaded rows, so data and
    ledger commit together. Missing columns load as NULL and extra columns are
    ignored. A file with no rows leaves no identity and is read again next
    time, adding nothing. Returns the paths read; only file names reach the
    driver."""
    table = spark.read.parquet(table_path)
    loaded = table.select(F.col("_loaded_file").alias("path"), F.col("_loaded_file_size").alias("size_bytes"),
                          F.col("_loaded_file_modified").alias("modified_at")).distinct()
    new = listing.select("path", "size_bytes", "modified_at").join(
        loaded, ["path", "size_bytes", "modified_at"], "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    if not paths:
        return []
    business = [f for f in table.schema.fields if f.name not in FILE_IDENTITY]
    rows = spark.read.schema(StructType(business)).parquet(*paths)
    (rows.select(*[f.name for f in business],
                 F.col("_metadata.file_path").alias("_loaded_file"),
                 F.col("_metadata.file_size").alias("_loaded_file_size"),
                 F.col("_metadata.file_modification_time").alias("_loaded_file_modified"))
     .write.mode("append").parquet(table_path))
    return paths


def union_shards(spark: SparkSession, listing: DataFrame, first_shard: str, table_path: str) -> list[str]:
    """Load every listed shard file into one table: the table takes the schema
    of ``first_shard`` when it is created, repeated rows stay, and files already
    loaded are skipped. Returns the paths read."""
    create_table_for_files(spark, first_shard, table_path)
    return load_files_by_name(spark, listing, table_path)
