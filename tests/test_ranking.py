"""The spread rank equals the window rank, ties and NULLs included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import OrderKey, spread_rank


@pytest.mark.parametrize("seed", [1, 2])
def test_spread_rank_equals_window_rank(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, *range(8)]), rng.randint(0, 3))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, v int, w int")
    order = [OrderKey("v", descending=True, nulls_last=True), OrderKey("w")]
    ranked = spread_rank(df, ["g"], order, "r")
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("w").asc_nulls_first())
    expected = df.withColumn("r", F.rank().over(window))
    assert sorted(ranked.select("id", "r").collect()) == sorted(expected.select("id", "r").collect())


def test_spread_rank_without_groups(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(50)], "id int, v int")
    ranked = spread_rank(df, [], [OrderKey("v", descending=True)], "r")
    got = {r.id: r.r for r in ranked.collect()}
    assert got[4] == 1 and got[3] == 11 and got[0] == 41


def test_spread_rank_after_an_upstream_window(spark):
    # The count branch does not need the lagged column; ranks must still match.
    df = (spark.range(30000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 97).alias("v"), F.col("id"))
        .withColumn("prev", F.lag("v").over(Window.partitionBy("g").orderBy("id"))))
    ranked = spread_rank(df, ["g"], [OrderKey("v", descending=True)], "r")
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    got = ranked.select("id", "r").exceptAll(expected.select("id", "r"))
    assert got.count() == 0 and ranked.count() == 30000


def test_most_rows_tie_and_keys_of_any_size(spark):
    values = [0.0] * 5000 + [None] * 50 + [float("nan"), -0.0, 1e300, -1e300, 0.001, 0.0011, -3.5, -3.25, 64.0, 65.0, 65.5] * 3
    df = spark.createDataFrame(list(enumerate(values)), "id int, v double")
    for descending in (False, True):
        key = OrderKey("v", descending=descending, nulls_last=True)
        expected = df.withColumn("r", F.rank().over(Window.orderBy(key.sort_order())))
        assert sorted(spread_rank(df, [], [key], "r").select("id", "r").collect()) == sorted(expected.select("id", "r").collect())
