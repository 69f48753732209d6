"""The streaming jobs over a few files written here equal their batch results."""

import datetime as dt
import os
import time

from shelfwise.streaming import stockout_events
from shelfwise.streaming.sales_revenue import (SALES_SOURCE_SCHEMA, daily_store_revenue, read_revenue,
                                               start_daily_revenue)

from .helpers import rows_of


def test_revenue_stream_counts_repeats_once_across_restart(spark, tmp_path):
    # The sales rows are made up for the test.
    def sale(tid, ts, amount, extracted):
        return (tid, "ST-1", "P1", 1, amount, 0.0, amount, ts, "sales_x", f"r{tid}{extracted}", extracted, 1)
    d1, d2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 2, 10)
    e1, e2 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    first = [sale("T1", d1, 1.5, e1), sale("T2", d1, 2.25, e1)]
    second = [sale("T1", d1, 1.5, e2), sale("T3", d2, 4.0, e2)]  # T1 is re-read by a later sync
    source, table, checkpoint = tmp_path / "source", str(tmp_path / "revenue"), str(tmp_path / "ck")
    all_rows = []
    for i, rows in enumerate((first, second)):
        all_rows += rows
        spark.createDataFrame(rows, SALES_SOURCE_SCHEMA).coalesce(1).write.parquet(str(source / f"b{i}"))
        stream = spark.readStream.schema(SALES_SOURCE_SCHEMA).option("recursiveFileLookup", "true").parquet(
            str(source))
        start_daily_revenue(spark, stream, table, checkpoint).awaitTermination()
    got = rows_of(read_revenue(spark, table))
    assert got == [("2026-03-01", "ST-1", 2, 3.75), ("2026-03-02", "ST-1", 1, 4.0)]
    batch = daily_store_revenue(spark.createDataFrame(all_rows, SALES_SOURCE_SCHEMA))
    assert rows_of(batch) == got
    assert os.path.isdir(checkpoint)


def test_stockout_stream_equals_events_over_all_rows(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from shelfwise.plans.models import StarModels
    from shelfwise.sources.raw import RawTables
    from shelfwise.streaming.stockout_events import INVENTORY_SOURCE_SCHEMA, start_stockout_stream
    from shelfwise.workspace import Lake

    raw = RawTables(spark, f"{data_dir}/sf0.001")
    rows = raw.inventory_snapshots
    late = F.col("snapshot_date") >= "2026-04-01"
    source = tmp_path / "snapshots"
    lake = Lake(str(tmp_path / "lake"))
    for i, part in enumerate((rows.where(~late | late.isNull()), rows.where(late))):
        part.coalesce(2).write.parquet(str(source / f"arrival={i}"))
        stream = (spark.readStream.schema(INVENTORY_SOURCE_SCHEMA).option("recursiveFileLookup", "true")
                  .parquet(str(source)))
        start_stockout_stream(spark, stream, raw, lake, str(tmp_path / "ck")).awaitTermination()
    full = StarModels(spark, raw).stockout_events
    got = spark.read.parquet(lake.path("intermediate", "stockout_events")).select(*full.columns)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def most_tasks(spark, query):
    """Tasks of the largest stage that a query ran."""
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s)


def test_many_snapshot_files_are_listed_in_few_tasks(spark, tmp_path, monkeypatch):
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    # The snapshots are made up for the test: one in each of 50 files.
    rows = spark.range(50).selectExpr("concat('P', id) product_id", "'WH-1' warehouse_id", "'2026-01-01' snapshot_date", "id day")
    rows.repartition(50, "day").write.partitionBy("day").parquet(str(tmp_path / "source"))
    seen = []
    monkeypatch.setattr(stockout_events, "refresh_stockouts", lambda spark, raw, rows, lake, run: seen.append(rows.count()))
    stream = (spark.readStream.schema(stockout_events.INVENTORY_SOURCE_SCHEMA).option("recursiveFileLookup", "true")
              .parquet(str(tmp_path / "source")))
    query = stockout_events.start_stockout_stream(spark, stream, None, None, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert seen == [50] and 1 < most_tasks(spark, query) <= 32
