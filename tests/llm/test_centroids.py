"""Clusters against plain integer k-means."""

import hashlib
import math
import random

from shelfwise.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, products double"


def brute_force(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, j in found if j == k) for k in range(len(centroids))]
    return sorted((i, j, d, inertia[j], sum(inertia), centroids[j]) for i, d, j in found)


def frame(spark, rows):
    # The further columns have names that the operator uses itself.
    return spark.createDataFrame([(*r, 1, "x", 0.5) for r in rows], SCHEMA).repartition(3)


def found(spark, rows, **options):
    return sorted(map(tuple, cluster_vectors(frame(spark, rows), **options).collect()))


def test_equals_plain_k_means(spark):
    # Invented vectors in eighths, so that 32-bit floats hold them exactly and many are equally near to two centroids.
    rng = random.Random(5)
    rows = [(i, [rng.randint(-8, 8) / 8 for _ in range(3)]) for i in range(200)]
    rows += [(i, [0.5, 0.5, -0.5]) for i in range(200, 300)]
    rows += [(300, None), (301, []), (302, [1.0, 2.0]), (303, [1.0, None, 0.0]), (304, [float("nan"), 0.0, 0.0]),
             (305, [float("-inf"), 0.0, 0.0]), (306, [0.0] * 4), (7, rows[7][1])]
    for rounds in (0, 1, 4, 40):
        options = {"clusters": 5, "rounds": rounds, "dimensions": 3}
        assert found(spark, rows, **options) == brute_force(rows, **options)


def test_few_or_no_vectors(spark):
    options = {"clusters": 8, "rounds": 2, "dimensions": 2}
    assert found(spark, [], **options) == []
    assert found(spark, [(1, None)], **options) == []
    rows = [(1, [0.25, 1.0]), (2, [0.25, 1.0])]
    assert found(spark, rows, **options) == brute_force(rows, **options)
