"""Clustering around centroids against a plain computation of the same rounds."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from encore.llm.pivot_clusters import cluster_vectors, distances_to, nearest_centroid, spread_out

COLUMNS = "vec_id long, embedding array<float>, cluster string, distance string"


def plain(rows, clusters, rounds):
    """Every vector's result when each is compared with every centroid."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def assign():
        found = {}
        for i, v in kept.items():
            found[i] = min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
        return found

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [kept[i] for i, (_, c) in found.items() if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found.values())
    return {
        i: (k, d, sum(x for x, c in found.values() if c == k), total,
            hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for i, (d, k) in found.items()
    }


def vectors(number, size, seed=0):
    draw = np.random.default_rng(seed)
    centers = draw.standard_normal((6, size))
    return [(i, [float(np.float32(x)) for x in centers[i % 6] + 0.3 * draw.standard_normal(size)]) for i in range(number)]


def results(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_clusters_match_a_plain_computation(spark):
    rows = vectors(300, 8)
    # Copies and vectors between two others make ties.
    rows += [(300 + i, v) for i, (_, v) in enumerate(rows[:40])] + [(400 + i, [float(i % 3)] * 8) for i in range(30)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS).repartition(5)
    got = results(cluster_vectors(df, clusters=12, rounds=4, dimensions=8, pivots=4))
    assert got == plain(rows, 12, 4)


def test_unusable_vectors_take_no_part(spark):
    good = vectors(20, 4)
    odd = [(50, None), (51, []), (52, [1.0] * 3), (53, [1.0, None, 1.0, 1.0]), (54, [math.nan] * 4), (55, [math.inf] * 4), (56, [1e30] * 4)]
    df = spark.createDataFrame([(*r, None, None) for r in good + odd], COLUMNS)
    got = results(cluster_vectors(df, clusters=40, rounds=2, dimensions=4))
    assert got == plain(good, 40, 2)
    assert {c for c, *_ in got.values()} == set(range(20)), "fewer vectors than clusters: each starts one"
    assert cluster_vectors(df.where("vec_id > 49"), dimensions=4).count() == 0


def test_repeated_and_null_ids_are_clustered_each(spark):
    rows = [(None, [0.0, 1.0]), (7, [0.5, 0.5]), (7, [0.5, 0.5]), (7, [3.0, 1.0]), (2**60 + 1, [1.0, 1.0])]
    df = spark.createDataFrame([(*r, None, None) for r in rows], COLUMNS)
    got = cluster_vectors(df, clusters=3, rounds=2, dimensions=2).collect()
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0) for r in got) == [(False, 7)] * 3 + [(False, 2**60 + 1), (True, 0)]


def test_pivots_save_most_distances():
    points = np.array([v for _, v in vectors(3000, 64)])
    whole = np.floor(256 * points).astype(np.int64)
    centroids = whole[:40]
    pivots = spread_out(centroids, 12)
    cluster, best, computed = nearest_centroid(whole, distances_to(pivots, whole), centroids, distances_to(pivots, centroids))
    every = ((whole[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert computed < every.size / 2
