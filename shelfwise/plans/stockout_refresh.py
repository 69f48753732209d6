"""Refreshing stockout events when new snapshot files arrive.

Only product-warehouse pairs present in the increment are recomputed, and each
only from the start of its last event that began on or before the earliest new
snapshot, so a run spanning the old and new files stays one event and a late or
corrected snapshot revises the events it touches, while the history read per
refresh stays near the new dates. Pairs the increment does not touch, and the
earlier events of touched pairs, keep their published rows. The result equals a
full rebuild.

Snapshots are kept by month, events and their marts by buckets of pairs: a refresh
reads and rewrites only the parts that the increment touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shelfwise.functions.calendar import month_start
from shelfwise.operators.stockouts import (PAIR, drop_pairs, events_before_bounds, inventory_optimization,
                                           recompute_bounds, rows_from_bounds, stockout_trends)
from shelfwise.plans.models import StarModels
from shelfwise.sinks.lake import land_partitions, table_exists
from shelfwise.sinks.upsert import finish_merge, replace_partitions
from shelfwise.sources.raw import RawView
from shelfwise.workspace import Lake

BUCKETS = 64
"""Parts of the event tables; a lake keeps the number it began with."""
BUCKET, MONTH, RUN = "_bucket", "_month", "_run"


def refreshed_events(spark: SparkSession, raw, previous_events: DataFrame, increment: DataFrame) -> DataFrame:
    """Events after ``increment`` landed in ``raw``, recomputing only the tails it can change."""
    bounds = recompute_bounds(previous_events, increment)
    tails = rows_from_bounds(raw.inventory_snapshots, bounds)
    recomputed = StarModels(spark, RawView(raw, inventory_snapshots=tails)).stockout_events
    untouched = drop_pairs(previous_events, bounds.select(*PAIR))
    return untouched.unionByName(events_before_bounds(previous_events, bounds)).unionByName(recomputed)


def pair_bucket(rows: DataFrame) -> DataFrame:
    """Adds the part of the event tables in which the events of a row's pair lie."""
    return rows.withColumn(BUCKET, F.pmod(F.hash(*PAIR), F.lit(BUCKETS)))


def land_snapshots(spark: SparkSession, rows: DataFrame, lake: Lake, run: str) -> tuple[DataFrame, DataFrame]:
    """Keep new raw snapshots by month. Returns all that are kept, and those of this run, which replace an earlier try of it."""
    path = lake.path("raw", "inventory_snapshots")
    months = rows.withColumns({MONTH: month_start(F.col("snapshot_date").cast("date")), RUN: F.lit(run)})
    (months.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN, MONTH).parquet(path))
    schema = StructType([*rows.schema.fields, StructField(RUN, StringType()), StructField(MONTH, DateType())])
    kept = spark.read.schema(schema).parquet(path)
    return kept, kept.where(F.col(RUN) == run)


def _publish(spark: SparkSession, lake: Lake, layer: str, name: str, rows: DataFrame, touched: DataFrame | None) -> DataFrame:
    path = lake.path(layer, name)
    if touched is None:
        land_partitions(pair_bucket(rows), path, BUCKET)
    else:
        replace_partitions(spark, path, pair_bucket(rows), touched, BUCKET)
    return spark.read.parquet(path)


def refresh_stockouts(spark: SparkSession, raw, increment: DataFrame, lake: Lake, run: str) -> DataFrame:
    """Land new snapshots, and refresh the lake's stockout events and their two marts. Returns the events.

    ``raw`` supplies the dimensions; ``run`` names the increment, which may be refreshed again under the same name. The first
    run builds everything."""
    snapshots, new = land_snapshots(spark, increment, lake, run)
    tables = (("intermediate", "stockout_events"), ("marts", "stockout_trends"), ("marts", "inventory_optimization"))
    for layer, name in tables:
        finish_merge(spark, lake.path(layer, name))
    if all(table_exists(spark, lake.path(layer, name)) for layer, name in tables):
        # At most one value a bucket.
        parts = [r[0] for r in pair_bucket(new).select(BUCKET).distinct().collect()]
        touched = spark.createDataFrame([(p,) for p in parts], f"{BUCKET} int")
        previous = spark.read.parquet(lake.path("intermediate", "stockout_events")).where(F.col(BUCKET).isin(parts)).drop(BUCKET)
        first = recompute_bounds(previous, new).agg(F.min("_from").alias("day"), F.count_if(F.isnull("_from")).alias("whole")).first()
        history = snapshots if first.whole or not first.day else snapshots.where(F.isnull(MONTH) | (F.col(MONTH) >= first.day.replace(day=1)))
        events = refreshed_events(spark, RawView(raw, inventory_snapshots=history), previous, new)
    else:
        parts, touched = None, None
        events = StarModels(spark, RawView(raw, inventory_snapshots=snapshots)).stockout_events
    published = _publish(spark, lake, "intermediate", "stockout_events", events, touched)
    changed = (published if parts is None else published.where(F.col(BUCKET).isin(parts))).drop(BUCKET)
    _publish(spark, lake, "marts", "stockout_trends", stockout_trends(changed), touched)
    _publish(spark, lake, "marts", "inventory_optimization", inventory_optimization(changed, ordered=False), touched)
    return published.drop(BUCKET)
