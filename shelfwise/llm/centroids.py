"""Cluster vectors around centroids in exact integers, by an incremental distance matrix.

Every vector is stored with its dot product with each centroid. When centroids
move, only the components that changed are multiplied again: the stored products
take up the difference, and the nearest centroid follows from them. All sums are
exact, so the result depends on neither the partitions nor the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import new_run_dir

LARGEST = 1 << 27
"""Integer components stay below this, so that squared distances of a thousand components fit in 64 bits."""


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, components) of the vectors with the wanted number of components, all finite; each becomes floor(scale * x)."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))

    def whole(x):
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) < LARGEST, scaled.cast("int")).otherwise(F.raise_error(F.lit("a component is too large to cluster")))

    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", F.transform("embedding", whole).alias("components"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded ids have the smallest hashes."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.components for r in vectors.orderBy(chance, "components").limit(clusters).collect()], np.int64)


def _moved(centroids: np.ndarray, change: np.ndarray):
    """Task that brings stored products up to date with moved centroids and assigns its vectors.

    After its vectors a task returns a row per cluster with their number, summed distance and summed components."""
    clusters, dimensions = centroids.shape
    squares = (centroids ** 2).sum(1)
    changed = [np.flatnonzero(row) for row in change]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, 2 + dimensions), np.int64)
        ids = None
        for batch in batches:
            ids = batch.column("vec_id")
            x = batch.column("components").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)
            products = batch.column("products").flatten().to_numpy().reshape(-1, clusters).copy()
            for number, parts in enumerate(changed):
                if len(parts):
                    products[:, number] += x[:, parts] @ change[number, parts]
            distances = (x * x).sum(1)[:, None] - 2 * products + squares
            nearest = distances.argmin(1)
            distance = distances[np.arange(len(x)), nearest]
            for number in range(clusters):
                own = nearest == number
                totals[number] += [own.sum(), distance[own].sum(), *x[own].sum(0)]
            yield _rows(ids, batch.column("components"), products, nearest, distance, pa.nulls(len(x), pa.list_(pa.int64())))
        if ids is not None:
            none = pa.nulls(clusters, pa.list_(pa.int32()))
            yield _rows(pa.nulls(clusters, ids.type), none, np.empty((clusters, 0), np.int64), np.arange(clusters), np.zeros(clusters, np.int64), _lists(totals))

    return assign


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _rows(ids, components, products, cluster, distance, totals) -> pa.RecordBatch:
    return pa.record_batch([ids, components, _lists(products), pa.array(cluster.astype(np.int32)), pa.array(distance), totals],
                           ["vec_id", "components", "products", "cluster", "distance", "totals"])


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """k-means over ``vectors`` (``vec_id``, ``embedding``), from centroids that ``seed`` picks.

    A round assigns each vector to its nearest centroid (of equally near ones the first) and moves each centroid
    to the floor of its vectors' mean; an empty cluster's centroid stays. At the end vectors are assigned once more.
    Returns: vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid.

    Vectors that are missing, of another length or with a component that is missing or not finite are left
    out; repeated rows count each. Fewer vectors than ``clusters`` give as many clusters; none give no rows.
    Components of 131,072 and more (at a scale of 1024) are an error.
    """
    spark = vectors.sparkSession
    kept = integer_vectors(vectors, dimensions, scale)
    centroids = first_centroids(kept, clusters, seed).reshape(-1, dimensions)
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, components array<int>, products array<bigint>, "
              "cluster int, distance bigint, totals array<bigint>")
    run_dir = new_run_dir(spark, "centroids")
    # Products with centroids at the origin are 0: the first move gives them their values.
    state = kept.withColumn("products", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    before = np.zeros_like(centroids)
    totals = np.zeros((len(centroids), 2 + dimensions), np.int64)
    for number in range(rounds + 1 if len(centroids) else 0):
        # Two folders take turns: a round reads one and replaces the other.
        path = f"{run_dir}/{number % 2}"
        state.mapInArrow(_moved(centroids, centroids - before), schema).write.mode("overwrite").parquet(path)
        written = spark.read.schema(schema).parquet(path)
        state = written.where("totals is null")
        sums = written.where("totals is not null").select("cluster", F.posexplode("totals")).groupBy("cluster", "pos").agg(F.sum("col").alias("sum"))
        for row in sums.collect():  # clusters * (2 + dimensions) rows
            totals[row.cluster, row.pos] = row.sum
        if number == rounds or (number and (before == centroids).all()):
            break
        filled = totals[:, 0] > 0
        before, centroids = centroids, centroids.copy()
        centroids[filled] = totals[filled, 2:] // totals[filled, :1]
    told = spark.createDataFrame([(i, int(t[1]), int(totals[:, 1].sum()), c.tolist()) for i, (t, c) in enumerate(zip(totals, centroids))],
                                 "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    if not len(centroids):
        state = spark.createDataFrame([], schema)
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(told), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
