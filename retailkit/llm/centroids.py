"""Clustering of vectors around centroids, with exact integer arithmetic.

The nearest centroid is found by Orchard's search. Every centroid has a list of the others, nearest
first. A vector follows the list of its closest centroid so far; as soon as it meets a closer one, it
goes on with that one's list. It stops where the list is further from its centroid than twice the
vector's own distance: no centroid beyond can be closer. All vectors of a batch search together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.staging import staged

#: Larger components could overflow squared distances; vectors that have one take no part.
LARGEST = 2**27

#: Vectors that search together.
TOGETHER = 8192


def quantised(vectors: DataFrame, dimensions: int, scale: int, vector: str = "embedding") -> DataFrame:
    """vec_id and x (floor(scale * component) as integers) of the vectors that can take part.

    A vector takes part if it has exactly the given number of components, none of them null, not a
    number, infinite or, times scale, beyond LARGEST.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    fits = F.forall(scaled, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    usable = (F.size(vector) == dimensions) & fits
    return vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform(scaled, lambda c: F.floor(c)).alias("x"))


class Neighbours:
    """Centroids with the sorted lists that Orchard's search follows."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        between = squares(centroids[:, None, :] - centroids[None, :, :])
        # Nearest first, equal ones by number; each list begins with its own centroid.
        np.fill_diagonal(between, -1)
        self.lists = np.argsort(between, axis=1, kind="stable")[:, 1:]
        # A centroid is beyond twice a vector's distance if a quarter of its squared one exceeds the vector's.
        self.quarter = -(-between // 4)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector; of equal ones the smallest number."""
        n, k = len(x), len(self.centroids)
        best, at = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        distance = squares(x - self.centroids[0])
        visited = np.zeros((n, k), dtype=bool)
        visited[:, 0] = True
        searching = np.arange(n)
        while True:
            searching = searching[at[searching] < k - 1]
            met = self.lists[best[searching], at[searching]]
            near = self.quarter[best[searching], met] <= distance[searching]
            searching, met = searching[near], met[near]
            if not len(searching):
                return best, distance
            at[searching] += 1
            new = ~visited[searching, met]
            rows, met = searching[new], met[new]
            visited[rows, met] = True
            d = squares(x[rows] - self.centroids[met])
            closer = (d < distance[rows]) | ((d == distance[rows]) & (met < best[rows]))
            rows, met = rows[closer], met[closer]
            best[rows], distance[rows], at[rows] = met, d[closer], 0


def squares(x: np.ndarray) -> np.ndarray:
    """Squared lengths along the last axis."""
    return np.einsum("...i,...i->...", x, x)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(first, TOGETHER)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance (squared) of each quantised vector."""
    search = Neighbours(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            best, distance = search.nearest(x)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floor of the mean of its vectors; one without vectors stays.

    Each task adds up its own vectors, so that one row per task, centroid and component is shuffled,
    however many vectors a cluster has. Only the new centroids reach the driver.
    """
    search, (k, dimensions) = Neighbours(centroids), centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, x in _matrices(batches):
            best, _ = search.nearest(x)
            counts += np.bincount(best, minlength=k)
            order = np.argsort(best, kind="stable")
            used, first = np.unique(best[order], return_index=True)
            sums[used] += np.add.reduceat(x[order], first, axis=0)
        cluster, component = np.divmod(np.arange(k * dimensions), dimensions)
        columns = [pa.array(cluster), pa.array(component), pa.array(sums.ravel()), pa.array(np.repeat(counts, dimensions))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "component", "total", "n"])

    parts = vectors.mapInArrow(run, "cluster bigint, component bigint, total bigint, n bigint")
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    out = centroids.copy()
    for r in parts.groupBy("cluster", "component").agg(total.alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        out[r.cluster, r.component] = int(r.total) // r.n
    return out


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3) -> DataFrame:
    """Assign quantised vectors to k centroids after some rounds of assigning and moving.

    vectors: vec_id and x, all x of one length. The centroids start as the vectors whose ids have
    the smallest hashes, so a run can be repeated; if there are fewer than k vectors, there are as
    many centroids. Vectors without an id are assigned but do not start a centroid. Equal vectors
    and repeated ids all count. Columns: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances added up over the cluster and over all), centroid_sha256.
    """
    vectors = staged(vectors, "vectors")
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = vectors.filter("vec_id is not null").orderBy(drawn, "x").limit(k).select("x").collect()
    schema = "cluster int, centroid_sha256 string"
    if not first:
        nothing = vectors.sparkSession.createDataFrame([], schema)
        return nothing.selectExpr("0L vec_id", "cluster", "0L distance", "0L cluster_inertia", "0L inertia", "centroid_sha256")
    centroids = np.array([r.x for r in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    out = staged(assigned(vectors, centroids), "assigned")
    inertia = {r.cluster: r.total for r in out.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = [(i, name, inertia.get(i, 0), sum(inertia.values())) for i, name in names]
    known = vectors.sparkSession.createDataFrame(per_cluster, f"{schema}, cluster_inertia long, inertia long")
    return out.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The clusters of all embeddings with 64 components, in steps of 1/64."""
    return cluster_vectors(quantised(spark.read.parquet(f"{folder}/embeddings.parquet"), dimensions=64, scale=64))
