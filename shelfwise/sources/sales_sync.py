"""Incremental sync of the daily sales tables of the point-of-sale database.

Each daily table ``sales_YYYY_MM_DD`` is read past its saved
``transaction_timestamp`` cursor. The cursor is inclusive, so rows stamped
exactly at the cursor are read again; rows at or past the cursor that were
already synced under the same ``transaction_id`` are dropped, which also makes
a rerun after a stop between landing and saving the cursor append nothing
twice. The new cursor of a table is the largest timestamp read; a table with
no new rows keeps its cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.staging import SALES_BUSINESS_COLUMNS
from shelfwise.sinks.lake import table_exists

CURSOR_SCHEMA = "source_table string, cursor timestamp_ntz"


def timestamp_ranges(low: dt.datetime, high: dt.datetime, count: int, from_cursor: bool) -> list[str]:
    """SQL predicates of up to ``count`` ranges of ``transaction_timestamp`` that hold every row exactly once.

    The ranges divide the time from ``low`` to ``high`` evenly; the last also takes whatever is later, such as rows that arrive
    during the read. The first takes rows before ``low`` and those without a time, or starts there if ``low`` is a cursor."""
    column = "transaction_timestamp"
    step = (high - low) / count
    borders = sorted({low + i * step for i in range(1, count)} - {low})
    texts = [f"TIMESTAMP '{b:%Y-%m-%d %H:%M:%S.%f}'" for b in (low, *borders)]
    ranges = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(texts, texts[1:])] + [f"{column} >= {texts[-1]}"]
    if not from_cursor:
        ranges[0] = f"{column} < {texts[1]} OR {column} IS NULL" if borders else "1 = 1"
    return ranges


def read_sales_table(spark: SparkSession, url: str, table: str, cursor: dt.datetime | None, properties: dict,
                     num_ranges: int = 1) -> DataFrame:
    """Rows of one daily table at or past ``cursor``, or all without one, read over JDBC.

    The database is first asked for the span of time to read, then ``num_ranges`` tasks read a range of it each,
    over connections of their own; the database does the filtering."""
    past = f" WHERE transaction_timestamp >= TIMESTAMP '{cursor:%Y-%m-%d %H:%M:%S.%f}'" if cursor else ""
    span = (spark.read.format("jdbc").options(url=url, **properties)
            .option("query", f"SELECT min(transaction_timestamp) AS low, max(transaction_timestamp) AS high FROM {table}{past}").load().first())
    low = cursor or span.low or dt.datetime(1970, 1, 1)
    predicates = timestamp_ranges(low, max(span.high or low, low), num_ranges, cursor is not None)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties).withColumn("source_table", F.lit(table))


def cursor_increment(source: DataFrame, cursors: DataFrame, synced: DataFrame) -> DataFrame:
    """Source rows at or past their table's cursor that are not yet synced.

    ``source`` has ``source_table`` and the business columns, ``cursors`` one
    row per table, ``synced`` the rows already landed. A transaction that was
    corrected later comes again under its id with a later time, and is new. Cursors are one row per
    daily table, bounded by the calendar, and are broadcast."""
    c = F.broadcast(cursors)
    past = F.col("transaction_timestamp") >= F.col("cursor")
    candidates = source.join(c, "source_table").where(past)
    already = (synced.join(c, "source_table").where(past)
               .select("source_table", "transaction_id", "transaction_timestamp").distinct())
    return (candidates.join(already, ["source_table", "transaction_id", "transaction_timestamp"], "left_anti")
            .select(*SALES_BUSINESS_COLUMNS, "source_table"))


def advance_cursors(cursors: DataFrame, appended: DataFrame) -> DataFrame:
    latest = appended.groupBy("source_table").agg(F.max("transaction_timestamp").alias("_latest"))
    return (cursors.join(latest, "source_table", "left")
            .select("source_table", F.greatest("cursor", "_latest").alias("cursor")))


def sync_increment(spark: SparkSession, source: DataFrame, cursors: DataFrame, landing_path: str,
                   cursor_path: str, sync_label: str) -> DataFrame:
    """Land the increment as batch ``sync_label`` of the raw sales landing, then
    save the new cursors. Returns the landed increment.

    Each sync writes its own folder, so rerunning a sync replaces its batch."""
    columns = [*SALES_BUSINESS_COLUMNS, "source_table"]
    if table_exists(spark, landing_path):
        synced = spark.read.parquet(landing_path).where(F.col("sync") != sync_label).select(*columns)
    else:
        synced = source.limit(0).select(*columns)
    batch_path = f"{landing_path}/sync={sync_label}"
    cursor_increment(source, cursors, synced).write.mode("overwrite").parquet(batch_path)
    new_rows = spark.read.parquet(batch_path)
    # Cursors are one row per daily table: brought to the driver, then saved
    # after the data so that a stop between the two replays the increment.
    new_cursors = advance_cursors(cursors, new_rows).collect()
    spark.createDataFrame(new_cursors, CURSOR_SCHEMA).coalesce(1).write.mode("overwrite").parquet(cursor_path)
    return new_rows
