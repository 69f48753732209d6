"""Listing the files of a stream in a few tasks.

A file source lists many folders, and the files of each batch again, in Spark jobs
that by default have a task for every path. Starting a task costs more than listing
a path, so a backlog of many small files would mostly wait for tasks to start.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FEW = 32


def list_in_few_tasks(spark: SparkSession) -> None:
    """List paths in at most 32 tasks, or one a core if there are more cores.

    A file source reads this from the session while its query runs, so it stays set; a lower setting is kept."""
    most = max(FEW, spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(min(int(spark.conf.get(LISTING_TASKS)), most)))
