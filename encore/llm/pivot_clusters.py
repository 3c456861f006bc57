"""Clustering vectors around centroids with exact integer distances, most of them avoided through pivots.

Every vector's distances to a few fixed pivots are stored once, beside its components. By the triangle
inequality, the distance between a vector and a centroid is at least the difference of their distances to any
pivot. In each round a vector first meets the centroid with the smallest such bound; only centroids whose bound
does not exceed that distance are compared as well. A round sends one row of sums for each task and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import saved
from encore.llm.vector_blocks import usable

SCALE = 256
DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
PIVOTS = 12
#: Vectors to compare at once.
ROWS = 4096


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances of integer vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def spread_out(points: np.ndarray, number: int) -> np.ndarray:
    """Some of the points, each the farthest from those before it."""
    chosen = [0]
    nearest = squared(points, points[0])
    while len(chosen) < min(number, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1]]))
    return points[chosen]


def distances_to(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The distance of each vector (rows) to each pivot (columns)."""
    return np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(np.float64))


def nearest_centroid(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroid_pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's closest centroid (the first of equally close ones), its squared distance, and how many
    distances were computed in all."""
    bound = np.abs(to_pivots[:, None, 0] - centroid_pivots[None, :, 0])
    for p in range(1, to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, None, p] - centroid_pivots[None, :, p]), out=bound)
    guess = bound.argmin(axis=1)
    apart = vectors - centroids[guess]
    best = np.einsum("ij,ij->i", apart, apart)
    # Roots are rounded; the allowance is far above their error, so no closest centroid is missed.
    limit = np.sqrt(best.astype(np.float64)) + 1e-9 * (1 + to_pivots.max(axis=1) + centroid_pivots.max())
    open_ = bound <= limit[:, None]
    open_[np.arange(len(vectors)), guess] = False
    cluster, computed = guess.copy(), len(vectors) + int(open_.sum())
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        found = squared(vectors[rows], centroid)
        better = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        best[rows[better]] = found[better]
        cluster[rows[better]] = number
    return cluster, best, computed


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def scaled_vectors(vectors: DataFrame, vec_id: str, embedding: str, dimensions: int) -> DataFrame:
    """``vec_id, point``: the usable vectors with ``dimensions`` components as integers."""
    largest = (2**62 / dimensions) ** 0.5 / 2  # beyond it, squared distances could exceed 64 bits
    point = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(embedding, lambda x: F.abs(x.cast("double")) * SCALE < largest)
    return vectors.where(usable(F.col(embedding)) & (F.size(embedding) == dimensions) & fits).select(
        F.col(vec_id).alias("vec_id"), point.cast("array<int>").alias("point"))


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", clusters: int = CLUSTERS,
    rounds: int = ROUNDS, seed: int = 2, dimensions: int = DIMENSIONS, pivots: int = PIVOTS,
) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after some rounds of moving these.

    Components count as ``floor(256 * x)``. Centroids start as the vectors whose ids, written after the seed,
    have the smallest SHA-256. A round moves each centroid to the mean of its vectors, rounded down, and leaves
    it in place if it has none. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256 (of the components, joined by commas).

    Vectors that are null, of another length, with null or non-finite components, or with components of 2**19
    or more in size take no part. Repeated rows are clustered each; where ids repeat, smaller vectors come first
    as starting centroids; a null id counts as an empty one. With fewer vectors than ``clusters``, each starts a
    cluster. No vectors give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[vec_id].dataType.simpleString()
    points = scaled_vectors(vectors, vec_id, embedding, dimensions)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = points.select(mark.alias("mark"), "point").orderBy("mark", "point").limit(clusters).collect()
    result = (f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid_sha256 string")
    if not start:
        return spark.createDataFrame([], result)
    centroids = np.array([row["point"] for row in start], np.int64)
    fixed = spread_out(centroids, pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distances = distances_to(fixed, matrix(batch["point"]).astype(np.int64))
                yield batch.append_column("to_pivots", pa.array([*distances]))

    table = saved(points.mapInArrow(measured, f"vec_id {id_type}, point array<int>, to_pivots array<double>"), "pivots")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        centroid_pivots = distances_to(fixed, centroids)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                rows = matrix(part["point"]).astype(np.int64)
                yield part, rows, *nearest_centroid(rows, matrix(part["to_pivots"]), centroids, centroid_pivots)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The centroids after one more round."""
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, rows, cluster, _ in assigned(batches, centroids):
                sizes += np.bincount(cluster, minlength=len(sizes))
                for c in np.unique(cluster):
                    sums[c] += rows[cluster == c].sum(axis=0)
            found = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_pydict(
                {"cluster": pa.array(found, pa.int32()), "size": sizes[found], "sums": pa.array([*sums[found]], pa.list_(pa.int64()))})

        by_task = table.select("point", "to_pivots").mapInArrow(summed, "cluster int, size long, sums array<long>")
        exact = [F.sum(F.col("sums")[d].cast("decimal(20,0)")) for d in range(dimensions)]
        out = centroids.copy()
        for cluster, size, total in by_task.groupBy("cluster").agg(F.sum("size"), F.array(*exact)).collect():
            out[cluster] = [int(x) // size for x in total]
        return out

    for _ in range(rounds):
        centroids = moved(centroids)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict(
                {"vec_id": part["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    final = saved(table.mapInArrow(labelled, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: int(row["sum"]) for row in
               final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum")).collect()}
    total = sum(inertia.values())
    sums = spark.createDataFrame(
        [(c, own, total, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return final.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
