"""Sharded k-means against plain Python with unbounded integers."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from labspark.llm.centroids import cluster_vectors


def brute_force(rows, clusters, rounds, components):
    whole = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)
    ]
    drawn = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in whole:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centroids, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centroids


def test_equal_to_plain_lloyd_on_odd_rows(spark):
    draw = random.Random(4)
    vector = lambda: [draw.gauss(0, 0.4) for _ in range(10)]
    rows = [(i * 7 % 401, vector()) for i in range(400)]
    rows += [(500 + i, rows[3][1]) for i in range(50)]  # a group of copies
    rows += [(3, rows[3][1]), (900, None), (901, []), (902, [1.0] * 9), (903, [None] + [1.0] * 9), (904, [math.nan] * 10), (905, [-math.inf] * 10)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(5)
    for clusters, shards in ((6, 3), (1, 1), (600, 4)):
        found, centroids = cluster_vectors(vectors, clusters=clusters, components=10, shards=shards)
        want, final = brute_force(rows, clusters, 3, 10)
        assert sorted(map(tuple, found.collect())) == want
        assert centroids.tolist() == final


def test_ties_go_to_the_smaller_number_and_empty_clusters_stay(spark):
    vectors = spark.createDataFrame([(i, [0.5, -0.5]) for i in range(9)], "vec_id long, embedding array<float>")
    found, centroids = cluster_vectors(vectors, clusters=3, components=2, shards=2)
    assert {tuple(r)[1:] for r in found.collect()} == {(0, 0)}
    assert centroids.tolist() == [[32, -32]] * 3


def test_no_whole_vector(spark):
    vectors = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    for table in (vectors, vectors.limit(0)):
        found, centroids = cluster_vectors(table)
        assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0 and len(centroids) == 0
