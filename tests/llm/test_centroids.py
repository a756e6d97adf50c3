"""Clusters of vectors against a plain loop, with small and with very large components."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from fleetlens.llm.centroids import cluster_vectors


def plain_clusters(rows, clusters, rounds, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept)[:clusters]]

    def assigned():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        near = assigned()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, near) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    near = assigned()
    of = {k: sum(d for d, c in near if c == k) for k in range(len(centroids))}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, of[c], sum(of.values()), digests[c]) for (i, _), (d, c) in zip(kept, near))


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_clusters_equal_plain_loop(spark, size):
    # a large component leaves room for one centroid in each number, small ones for several
    draw = random.Random(5)
    rows = [(i, [float(draw.gauss(i % 3, 0.4)) for _ in range(6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, [size] * 6), (302, [-0.001] * 6)]
    odd = [(400, None), (401, [1.0] * 5), (402, [None] + [0.0] * 5), (403, [float("nan")] * 6), (404, [float("-inf")] * 6)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(vectors.repartition(4), clusters=7, rounds=4, dims=6, scale=16)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 7, 4, 16)


def test_fewer_vectors_than_clusters(spark):
    fields = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(None, [1.0, 2.0]), (5, [3.0, 4.0]), (5, [3.0, 4.0])], fields)
    assert sorted(r["distance"] for r in cluster_vectors(two, dims=2).collect()) == [0, 0, 0]
    assert cluster_vectors(spark.createDataFrame([], fields)).collect() == []
