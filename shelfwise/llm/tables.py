"""Intermediate tables in the shared folder, and groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import new_run_dir


def written(frame: DataFrame, label: str) -> DataFrame:
    """The frame as a table in the cluster's shared folder: computed once, and
    read again by whatever needs it, also after executors are lost."""
    spark = frame.sparkSession
    path = new_run_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its group's smallest node.

    ``links`` holds pairs (a, b) of longs. Alternates the large-star and small-star
    steps of Kiveris et al. (2014), each a grouped minimum and a join, until the
    links stay as they are. The links never outgrow their first number.
    """
    links = written(links.where("a != b").distinct(), "links")
    state = None
    while True:
        new_state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new_state == state or not new_state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new_state
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        large = (both.join(least, F.col("a") == F.col("hub")).where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = (large.join(least, F.col("a") == F.col("hub")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("hub", "low")).distinct())
        links = written(small, "links")
