"""Ranges for a parallel read of sales tables hold every row exactly once."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.sources.sales_sync import timestamp_ranges


@pytest.mark.parametrize("count", [1, 2, 7])
@pytest.mark.parametrize("from_cursor", [False, True])
@pytest.mark.parametrize("span", [dt.timedelta(0), dt.timedelta(microseconds=3), dt.timedelta(days=1)])
def test_every_row_lies_in_one_range(spark, count, from_cursor, span):
    rng = random.Random(1)
    low = dt.datetime(2026, 6, 15, 0, 0, 0, 1)
    inside = [low + span * rng.random() for _ in range(50)] + [low, low + span]
    around = [None, low - dt.timedelta(days=2), low - dt.timedelta(microseconds=1)]
    later = [low + span + dt.timedelta(microseconds=1), low + dt.timedelta(days=9)]
    rows = spark.createDataFrame([(t,) for t in inside + around + later], "transaction_timestamp timestamp_ntz")
    ranges = timestamp_ranges(low, low + span, count, from_cursor)
    assert 1 <= len(ranges) <= count
    found = rows.select(sum(F.coalesce(F.expr(r), F.lit(False)).cast("int") for r in ranges).alias("n"), "transaction_timestamp").collect()
    assert all(r.n == (0 if from_cursor and r.transaction_timestamp in around else 1) for r in found)
