"""Refreshing stockout events from an increment equals recomputing them whole,
whichever rows arrive late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.stockouts import recompute_bounds
from shelfwise.plans.models import StarModels
from shelfwise.plans.stockout_refresh import pair_bucket, refresh_stockouts, refreshed_events
from shelfwise.sources.raw import RawTables, RawView
from shelfwise.workspace import Lake


SPLITS = {
    "late rows scattered through history": lambda: F.abs(F.xxhash64("_row_id")) % 3 == 0,
    "a later stretch of days": lambda: F.col("snapshot_date") >= "2026-03-01",
    "a window inside the history": lambda: (F.col("snapshot_date") >= "2026-02-10")
    & (F.col("snapshot_date") < "2026-02-20"),
}


@pytest.mark.parametrize("name", list(SPLITS))
def test_refresh_equals_full_rebuild(spark, data_dir, name):
    split = SPLITS[name]()
    raw = RawTables(spark, f"{data_dir}/sf0.01")
    rows = raw.inventory_snapshots
    increment = rows.where(split)
    earlier = rows.where(~split | split.isNull())
    previous = StarModels(spark, RawView(raw, inventory_snapshots=earlier)).stockout_events
    refreshed = refreshed_events(spark, raw, previous, increment)
    full = StarModels(spark, raw).stockout_events
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_recomputation_never_starts_on_a_day_shared_by_two_events(spark):
    day = lambda d: dt.date(2026, 1, d)
    # Made up for the test: runs that end and start on the 5th and again on the 8th.
    runs = [("P1", "W1", day(1), day(2)), ("P1", "W1", day(4), day(5)), ("P1", "W1", day(5), day(8)), ("P1", "W1", day(8), day(9)),
            ("P2", "W1", day(1), day(2)), ("P2", "W1", day(4), day(5))]
    events = spark.createDataFrame(runs, "product_id string, warehouse_id string, stockout_start_date date, stockout_end_date date")
    new = spark.createDataFrame([("P1", "W1", day(10)), ("P2", "W1", day(10)), ("P3", "W1", day(10))],
                                "product_id string, warehouse_id string, snapshot_date date")
    assert {r.product_id: r._from for r in recompute_bounds(events, new).collect()} == {"P1": day(4), "P2": day(4), "P3": day(10)}


def test_a_refresh_leaves_untouched_parts_alone(spark, data_dir, tmp_path):
    raw = RawTables(spark, f"{data_dir}/odd")
    rows = raw.inventory_snapshots
    # A few pairs get corrected snapshots late, one of them without a date.
    late = F.coalesce((F.abs(F.xxhash64("product_id")) % 40 == 0) & ((F.col("snapshot_date") > "2026-03") | F.isnull("snapshot_date")), F.lit(False))
    lake = Lake(str(tmp_path))
    refresh_stockouts(spark, raw, rows.where(~late), lake, "first")
    parts = {p: sorted((f.name, f.stat().st_mtime_ns) for f in p.iterdir()) for t in ("intermediate/stockout_events", "marts/stockout_trends")
             for p in (tmp_path / t).glob("_bucket=*")}
    full = StarModels(spark, raw)
    for _ in range(2):  # a refresh may be repeated
        events = refresh_stockouts(spark, raw, rows.where(late), lake, "second")
        assert events.exceptAll(full.stockout_events).count() == 0 and full.stockout_events.exceptAll(events).count() == 0
    for mart, expected in (("stockout_trends", full.stockout_trends), ("inventory_optimization", full.inventory_optimization)):
        got = spark.read.parquet(lake.path("marts", mart)).select(*expected.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0, mart
    touched = {f"_bucket={r[0]}" for r in pair_bucket(rows.where(late)).select("_bucket").distinct().collect()}
    alone = [p for p in parts if p.name not in touched]
    assert alone and all(sorted((f.name, f.stat().st_mtime_ns) for f in p.iterdir()) == parts[p] for p in alone)
