"""Centroid clustering of vectors, with distances bounded by Ptolemy's inequality.

For any four points, d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|. With a few fixed
pivots p and q, whose distances to every vector are stored once, this bounds each vector's distance
to a centroid from below without touching the vector. Only centroids whose bound doesn't exceed the
best distance so far are compared exactly. Components are integers, so all results are exact and
don't depend on how the vectors are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard.sources.tables import read_table, scratch_tables, write_and_reload

SIZE = 64  # components of a vector
SCALE = 1024  # a component x becomes the integer floor(SCALE * x)
LARGEST = 1 << 27  # integers beyond this are set to it, so that a squared distance fits 64 bits
CLUSTERS = 8
ROUNDS = 10
SEED = 3
PIVOTS = 6
PIVOT_SAMPLE = 256  # pivots are chosen among this many vectors
SAFETY = 1e-12  # relative margin of a bound, thousands of times its rounding error
SLICE = 8192  # vectors handled at once


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.from_numpy_dtype(values.dtype)))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to each of the few others."""
    return np.stack([((points - o) ** 2).sum(axis=1) for o in others], axis=1)


def integer_vectors(embeddings: DataFrame, size: int = SIZE) -> DataFrame:
    """Vectors with ``size`` finite components as integers: (vec_id, point)."""
    x = F.col("embedding").cast("array<double>")
    whole = F.transform(x, lambda c: F.greatest(F.least(F.floor(F.greatest(F.least(
        c * SCALE, F.lit(2.0 * LARGEST)), F.lit(-2.0 * LARGEST))), F.lit(LARGEST)), F.lit(-LARGEST)))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN counts as the greatest value
    return embeddings.where((F.size("embedding") == size) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<long>").alias("point"))


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct points, each the farthest from those chosen before."""
    chosen = points[:1]
    while 0 < len(chosen) < n:
        nearest = squared_distances(points, chosen).min(axis=1)
        if not nearest.max():
            break
        chosen = np.vstack([chosen, points[nearest.argmax()]])
    return chosen


@dataclass(frozen=True)
class Nearest:
    """Nearest centroid of vectors, given the squared distances to the pivots."""

    centroids: np.ndarray
    pivots: np.ndarray

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Squared distances that each vector has to every centroid at least."""
        near, gaps = np.sqrt(to_pivots), np.sqrt(squared_distances(self.pivots, self.pivots))
        ends = np.sqrt(squared_distances(self.centroids, self.pivots))
        bound = np.zeros((len(near), len(self.centroids)))
        for p, q in combinations(range(len(self.pivots)), 2):
            a, b = near[:, [p]] * ends[:, q], near[:, [q]] * ends[:, p]
            np.maximum(bound, (np.abs(a - b) - SAFETY * (a + b)) / gaps[p, q], out=bound)
        return bound ** 2 * (1 - SAFETY)

    def assign(self, points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Cluster and squared distance per vector (ties to the smaller number), and how many distances that took."""
        bound = self.lower_bounds(to_pivots)
        cluster = bound.argmin(axis=1)
        best = ((points - self.centroids[cluster]) ** 2).sum(axis=1)
        first, checked = cluster.copy(), len(points)
        for k, centroid in enumerate(self.centroids):
            rest = np.flatnonzero((bound[:, k] <= best) & (first != k))
            distance = ((points[rest] - centroid) ** 2).sum(axis=1)
            closer = (distance < best[rest]) | ((distance == best[rest]) & (k < cluster[rest]))
            best[rest[closer]], cluster[rest[closer]] = distance[closer], k
            checked += len(rest)
        return cluster, best, checked


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, SLICE) for at in range(0, len(batch), SLICE))


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            distances = squared_distances(_matrix(part.column("point"), pivots.shape[1]), pivots)
            yield pa.RecordBatch.from_arrays([*part.columns, _lists(distances)], names=["vec_id", "point", "to_pivots"])

    return vectors.mapInArrow(run, "vec_id long, point array<long>, to_pivots array<long>")


def moved_centroids(vectors: DataFrame, nearest: Nearest) -> np.ndarray:
    """Centroids after one round: the floored mean of their vectors, or where they were without any."""
    k, size = nearest.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for part in _slices(batches):
            points = _matrix(part.column("point"), size)
            cluster = nearest.assign(points, _matrix(part.column("to_pivots"), len(nearest.pivots)))[0]
            for c in range(k):
                sums[c] += points[cluster == c].sum(axis=0)
            counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(counts), _lists(sums)],
                                         names=["cluster", "n", "sums"])

    parts = vectors.mapInArrow(run, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)]).alias("sums"))
    moved = nearest.centroids.copy()
    for row in totals.where("n > 0").collect():  # one row per cluster
        moved[row["cluster"]] = [s // row["n"] for s in row["sums"]]
    return moved


def cluster_vectors(embeddings: DataFrame, size: int = SIZE, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of every vector (vec_id, cluster, distance), and the centroids.

    ``embeddings`` has the columns vec_id and embedding; others are ignored. Vectors that are null,
    of another size, or hold a null or non-finite component are left out. The first centroids are
    the vectors with the smallest hashes of seed and id, at most one per row, so fewer vectors than
    ``clusters`` give fewer clusters. Rows that repeat an id are vectors of their own, rows without
    an id are clustered but start no centroid while others can. An empty table gives no rows.
    """
    with scratch_tables(embeddings.sparkSession) as write:
        vectors = integer_vectors(embeddings, size)
        rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        sample = vectors.orderBy(rank.asc_nulls_last(), "point").limit(max(clusters, PIVOT_SAMPLE)).collect()
        points = np.array([r["point"] for r in sample], dtype=np.int64).reshape(-1, size)
        centroids, pivots = points[:clusters], spread_out(points, PIVOTS)
        if not len(points):
            return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
        stored = write(with_pivot_distances(vectors, pivots), "clustered_vectors")
        for _ in range(rounds):
            moved = moved_centroids(stored, Nearest(centroids, pivots))
            if np.array_equal(moved, centroids):
                break  # later rounds would change nothing
            centroids = moved
        nearest = Nearest(centroids, pivots)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _slices(batches):
                cluster, distance, _ = nearest.assign(_matrix(part.column("point"), size), _matrix(part.column("to_pivots"), len(pivots)))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

        return write_and_reload(stored.mapInArrow(run, "vec_id long, cluster int, distance long"), "vector_clusters"), centroids


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every vector, with the inertia of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(k, inertia.get(k), sum(inertia.values()), d) for k, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
