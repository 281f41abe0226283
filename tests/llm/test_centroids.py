"""Clustering against a plain version that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np

from retailkit.llm.centroids import Neighbours, cluster_vectors, quantised


def brute(vectors: dict, k: int, rounds: int) -> dict:
    """Cluster, distance and centroid of each vector, from Python integers."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in ids]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for x in vectors.values():
            groups.setdefault(nearest(x)[1], []).append(x)
        centroids = [[sum(v) // len(v) for v in zip(*groups[n], strict=True)] if n in groups else c for n, c in enumerate(centroids)]
    return {i: (nearest(x)[1], nearest(x)[0], centroids[nearest(x)[1]]) for i, x in vectors.items()}


def test_clusters_match_brute_force(spark):
    pick = random.Random(6)
    rows = {i: [pick.uniform(-1, 1) * (1 + i % 3) for _ in range(4)] for i in range(300)}
    rows |= {i: [0.5, 0.5, -0.5, 0.0] for i in range(300, 500)}  # one vector that many ids have
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan, 0.0, 0.0, 0.0]), (904, [math.inf, 0.0, 0.0, 0.0]), (905, [1e30, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(i, x, 1) for i, x in [*rows.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    out = cluster_vectors(quantised(df, dimensions=4, scale=8), k=9, rounds=3).collect()
    expected = brute({i: [math.floor(8 * c) for c in x] for i, x in rows.items()}, k=9, rounds=3)
    assert {r.vec_id: (r.cluster, r.distance) for r in out} == {i: x[:2] for i, x in expected.items()}
    inertia = {}
    for cluster, distance, _ in expected.values():
        inertia[cluster] = inertia.get(cluster, 0) + distance
    for r in out:
        centroid = ",".join(map(str, expected[r.vec_id][2]))
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(centroid.encode()).hexdigest()


def test_search_finds_the_smallest_number_among_equals():
    pick = np.random.default_rng(3)
    for k in (1, 2, 5, 30):
        centroids = pick.integers(-3, 4, (k, 2))  # many equal distances and equal centroids
        x = pick.integers(-5, 6, (500, 2))
        every = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        best, distance = Neighbours(centroids).nearest(x)
        assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, x array<long>")
    assert cluster_vectors(empty).count() == 0
    few = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (None, [3, 4])], "vec_id long, x array<long>")
    out = cluster_vectors(few, rounds=0).collect()
    assert sorted(((r.vec_id or 0), r.distance, r.inertia) for r in out) == [(0, 25, 25), (1, 0, 25), (1, 0, 25)]
