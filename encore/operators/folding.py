"""Vectors for new users from their own listens, with all track vectors kept as they are; or for new tracks from users.

This is one half of an implicit ALS step (Hu, Koren and Volinsky, 2008): each user's vector solves one small
linear system. What the system needs are sums over the user's tracks, so Spark adds them up like any other
aggregate: every task sums what it holds, and a heavy user costs one partial row per task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import TRACK, USER
from encore.operators.interactions import heavy_users, join_users
from encore.operators.retrieval import TIE, rank_candidates
from encore.session import ship_with_tasks


def _upper(rank: int) -> list[tuple[int, int]]:
    """Places of a symmetric matrix's upper half, row by row."""
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def full_matrices(halves: np.ndarray, rank: int) -> np.ndarray:
    """Symmetric matrices from their upper halves, one per row."""
    rows, columns = np.array(_upper(rank)).T
    out = np.empty((len(halves), rank, rank))
    out[:, rows, columns] = halves
    out[:, columns, rows] = halves
    return out


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """The sum of v vᵀ over all rows' ``features``: rank × rank numbers, however many rows there are."""
    v = vectors.select(F.col("features").cast("array<double>").alias("v"))
    sums = [F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in _upper(rank)]
    return full_matrices(np.array([v.agg(F.array(*sums)).first()[0]], np.float64), rank)[0]


def solve_users(batches: Iterator[pa.RecordBatch], gram: np.ndarray, reg: float) -> Iterator[pa.RecordBatch]:
    """Solve all systems of a batch at once. ``sums`` holds a matrix's upper half and then the right side."""
    rank = len(gram)
    for batch in batches:
        if not len(batch):
            continue
        sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
        left = gram + full_matrices(sums[:, :-rank], rank) + reg * batch["n_tracks"].to_numpy()[:, None, None] * np.eye(rank)
        found = np.linalg.solve(left, sums[:, -rank:, None])[:, :, 0]
        yield batch.drop_columns(["sums"]).append_column("features", pa.array([*found], pa.list_(pa.float64())))


def fold_in(counts: DataFrame, tracks: DataFrame, reg: float = 0.1, alpha: float = 0.5,
            owner: str = USER, item: str = TRACK) -> DataFrame:
    """A vector for every user of ``counts`` who played a track with a vector.

    ``counts``: ``user_id, recording_msid, count``; ``tracks``: ``recording_msid, features``, all of one length.
    With track vectors y and plays c, a user's vector x solves
    (Σ_all y yᵀ + Σ_played α·c·y yᵀ + reg·n·I) x = Σ_played (1 + α·c) y for n played tracks. ``reg`` must be
    positive, so that each system has one solution. Returns ``user_id, n_tracks, plays, features``.

    ``counts`` may hold the tracks' ``features`` already (:func:`with_vectors`), which saves a join.

    ``owner`` and ``item`` name the columns of the side that gets vectors and of the side that has them. Swapped, they
    give tracks a vector from their listeners, whose number is then in ``n_tracks``.
    """
    schema = f"{owner} {counts.schema[owner].dataType.simpleString()}, n_tracks long, plays long, features array<double>"
    first = tracks.select(F.size("features").alias("rank")).first()
    if first is None:
        return counts.sparkSession.createDataFrame([], schema)
    sums, gram = systems(counts, tracks, first["rank"], alpha, owner, item), gram_matrix(tracks, first["rank"])
    return sums.mapInArrow(lambda batches: solve_users(batches, gram, reg), schema)


def with_vectors(counts: DataFrame, tracks: DataFrame, item: str = TRACK) -> DataFrame:
    """Plays of tracks that have a vector, with it as ``features``. Plays that carry vectors already stay as they are."""
    return counts if "features" in counts.columns else counts.join(tracks.select(item, "features"), item)


def systems(counts: DataFrame, tracks: DataFrame, rank: int, alpha: float, owner: str = USER, item: str = TRACK) -> DataFrame:
    """What each user's system adds to the part that all share: a matrix's upper half and the right side, as ``sums``."""
    known = with_vectors(counts, tracks, item).withColumn("v", F.col("features").cast("array<double>"))
    weight = F.col("count") * F.lit(float(alpha))
    halves = [F.sum(weight * F.col("v")[i] * F.col("v")[j]) for i, j in _upper(rank)]
    right = [F.sum((weight + 1.0) * F.col("v")[i]) for i in range(rank)]
    return known.groupBy(owner).agg(
        F.count(F.lit(1)).alias("n_tracks"), F.sum("count").alias("plays"), F.array(*halves, *right).alias("sums"))


def weigh_listed(batches: Iterator[pa.RecordBatch], gram: np.ndarray, reg: float) -> Iterator[pa.RecordBatch]:
    """For each user's listed track z the vector A⁻¹z, with A the matrix of the user's system."""
    rank = len(gram)
    for batch in batches:
        if not len(batch):
            continue
        sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
        left = gram + full_matrices(sums[:, :-rank], rank) + reg * batch["n_tracks"].to_numpy()[:, None, None] * np.eye(rank)
        listed = batch["features"].flatten().to_numpy().reshape(len(batch), rank, 1)
        found = np.linalg.solve(left, listed)[:, :, 0]
        yield batch.drop_columns(["sums", "n_tracks", "features"]).append_column("pull", pa.array([*found], pa.list_(pa.float64())))


def explain_lists(lists: DataFrame, counts: DataFrame, tracks: DataFrame, k: int = 3, reg: float = 0.1,
                  alpha: float = 0.5) -> DataFrame:
    """The ``k`` played tracks that contribute most to each listed track's score under :func:`fold_in`.

    A score is xᵀz, and x = A⁻¹ Σ (1 + α·c) y is a sum over played tracks, so each has its own share
    (1 + α·c) yᵀA⁻¹z. ``lists``: ``user_id, position, recording_msid`` with few rows a user. Returns ``user_id,
    position, reason_position, reason_msid, contribution``.
    """
    vectors = tracks.select(TRACK, F.col("features").cast("array<double>").alias("features"))
    rank = vectors.select(F.size("features")).first()[0]
    gram = gram_matrix(vectors, rank)
    asked = lists.select(USER, "position", TRACK).join(vectors, TRACK).drop(TRACK)
    pulls = asked.join(systems(counts, vectors, rank, alpha).drop("plays"), USER).mapInArrow(
        lambda batches: weigh_listed(batches, gram, reg), "user_id long, position int, pull array<double>")
    share = sum((F.col("features")[i] * F.col("pull")[i] for i in range(rank)), F.lit(0.0)) * (F.col("count") * alpha + 1.0)
    played = with_vectors(counts, vectors)
    heavy = heavy_users(played)
    # Spark would infer these conditions for the second join only, and then shuffle the plays once more for it.
    played = played.where(F.col("count").isNotNull() & F.col("features").isNotNull())
    shares = lambda wanted: join_users(played, wanted, [TRACK], heavy).withColumn("score", share)
    # The k-th best score is at least the k-th of the best scores of some groups of tracks. These need no sorting of all
    # shares, and little more than k of a list's shares reach them.
    group = F.pmod(F.xxhash64(TRACK), F.lit(3 * k))
    best = F.array(*[F.max(F.when(group == g, F.col("score"))) for g in range(3 * k)])
    edge = F.sort_array(best, asc=False)[k - 1]
    least = F.coalesce(edge - F.abs(edge) * (10 * TIE), F.lit(float("-inf"))).alias("least")
    edges = shares(pulls).groupBy(USER, "position").agg(least)
    close = shares(pulls.join(edges, [USER, "position"])).where(F.col("score") >= F.col("least"))
    place = F.struct(USER, "position").alias("place")
    ranked = rank_candidates(close.select(place, TRACK, "score"), k, "place", TRACK, repeats=False)
    return ranked.select("place.*", F.col("position").alias("reason_position"), F.col(TRACK).alias("reason_msid"),
                         F.col("score").alias("contribution"))


ship_with_tasks(sys.modules[__name__])
