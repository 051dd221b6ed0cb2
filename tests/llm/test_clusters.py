"""Centroid clusters against a direct search with whole numbers."""

import hashlib
import math
import random

import numpy as np

from vitalspark.llm.centroid_clusters import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, n int"


def direct(rows, clusters, rounds):
    """Every distance in full, by Python's integers."""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for i in set(found):
            own = [v for (_, v), f in zip(kept, found, strict=True) if f == i]
            centroids[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [nearest(v) for _, v in kept]
    return sorted((k is None, k or 0, i, d, sum(e for e, j in found if j == i), sum(e for e, _ in found),
                   hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
                  for (k, _), (d, i) in zip(kept, found, strict=True))


def test_clusters_equal_direct_search(spark):
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)]) for i in range(300)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(20)] + [rows[7], rows[7], (None, rows[8][1])]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 63), (2003, [0.0] * 65), (2004, [None, *[0.0] * 63]),
             (2005, [math.nan, *[0.0] * 63]), (2006, [-math.inf, *[0.0] * 63]), (2007, [0.0] * 64), (2008, [400_000.0, *[-1e-9] * 63])]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], SCHEMA)
    for clusters, parts in ((9, 1), (9, 5), (400, 3)):
        found = cluster_vectors(table.repartition(parts), clusters, 3).collect()
        assert sorted((r.vec_id is None, r.vec_id or 0, *r[1:]) for r in found) == direct(rows, clusters, 3)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None, "x", 1)], SCHEMA)).count() == 0
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).columns == [
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_ties_go_to_the_smaller_number():
    vectors = np.random.default_rng(1).integers(-2, 3, (500, 64))
    centroids = np.random.default_rng(2).integers(-2, 3, (12, 64))
    centroids[7], centroids[9] = centroids[3], centroids[0]
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(vectors, centroids)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
