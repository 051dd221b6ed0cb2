"""Cluster vectors around centroids in whole numbers, so that every run and layout gives the same clusters.

Each vector finds its nearest centroid by a progressive search. The Walsh-Hadamard
transform turns vectors and centroids into coefficients ordered from coarse (few
changes of sign) to fine; it keeps distances, up to a factor of the length:

1. The coarsest differences of all centroids are squared and added up, and the centroid with the least sum
   so far is measured in full.
2. A sum only grows, so centroids whose sum already exceeds that distance are strictly worse and drop out.
3. The rest go on to finer coefficients until all are used. Ties go to the smaller centroid number.

Only sums by cluster leave the tasks: each round adds them up in Spark and gathers one row for each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.staging import staged

LENGTH = 64
SCALE = 256
#: Vectors with a component of this size or more are left out: their squared distances may not fit 64 bits.
TOO_LARGE = 1 << 19
_STEPS = (4, 16, LENGTH)
_ROWS = 4096


def _coarse_first() -> np.ndarray:
    """The places of the transform's coefficients, ordered by how often their pattern changes sign."""
    patterns = _transformed(np.eye(LENGTH, dtype=np.int64), np.arange(LENGTH))
    return np.argsort((np.diff(patterns, axis=0) != 0).sum(axis=0), kind="stable")


def _transformed(vectors: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, by sums and differences alone."""
    half = 1
    while half < LENGTH:
        pairs = vectors.reshape(len(vectors), -1, 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), LENGTH)
        half *= 2
    return vectors[:, order]


_ORDER = _coarse_first()


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of whole numbers: its nearest centroid and the squared distance to it."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= 1 << 24:
        vectors, centroids = vectors.astype(object), centroids.astype(object)  # sums of squares may exceed 64 bits on the way
    v, c = _transformed(vectors, _ORDER), _transformed(centroids, _ORDER)
    apart = v[:, None, :_STEPS[0]] - c[None, :, :_STEPS[0]]
    sums = (apart * apart).sum(axis=2)
    likely = v - c[sums.argmin(axis=1)]
    most = (likely * likely).sum(axis=1)
    row, centroid = np.nonzero(sums <= most[:, None])
    sums = sums[row, centroid]
    for start, stop in pairwise(_STEPS):
        apart = v[row, start:stop] - c[centroid, start:stop]
        sums = sums + (apart * apart).sum(axis=1)
        left = sums <= most[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
    order = np.lexsort((centroid, sums, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return centroid[first], (sums[first] // LENGTH).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part["vec_id"], part["vector"].flatten().to_numpy().reshape(-1, LENGTH)


def _cluster_sums(centroids: np.ndarray):
    """For each task: how many vectors each cluster has and their sums by component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors in _blocks(batches):
            cluster, _ = nearest_centroids(vectors, centroids)
            order = np.argsort(cluster, kind="stable")
            starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            sums[cluster[order][starts]] += np.add.reduceat(vectors[order], starts)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, vectors in _blocks(batches):
            cluster, distance = nearest_centroids(vectors, centroids)
            yield pa.RecordBatch.from_arrays([keys, pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2") -> DataFrame:
    """Assign vectors of 64 components to ``clusters`` centroids, refined ``rounds`` times.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Each component x counts as floor(256 x). Rows are left out
    if they have no vector, another length, or a component that is null, not finite or 2**19 or more in size. The first centroids are the vectors
    with the smallest SHA-256 of ``seed:vec_id``; with fewer vectors there are fewer clusters. A round moves each centroid
    to the mean of its vectors, rounded down; one without vectors stays. Rows without vec_id take part but come last as
    first centroids; repeated rows each count. Returns for each vector left: vec_id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all), centroid_sha256. No vectors give no rows.
    """
    usable = (F.size("embedding") == LENGTH) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < TOO_LARGE))
    whole = staged(vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector")), "whole_vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.vector for r in whole.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()], np.int64).reshape(-1, LENGTH)
    for _ in range(rounds if len(centroids) else 0):
        sums = whole.mapInArrow(_cluster_sums(centroids), "cluster int, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(LENGTH)]).alias("sums")).collect()
        for row in sums:  # one for each cluster
            centroids[row.cluster] = np.array(row.sums, np.int64) // row.n
    found = staged(whole.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "assigned_vectors")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist()) if i in inertia]
    table = found.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding: 40 centroids, 5 rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
