"""Folded-in vectors, length-bounded search and the recommendation table against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import duck
from encore.operators import bounded_search, ids, interactions
from encore.operators.bounded_search import bounded_top_k
from encore.operators.folding import explain_lists, fold_in, with_vectors
from encore.operators.retrieval import exact_top_k
from encore.plans import preparation, serving
from encore.sources import sinks

NEW_USER_COUNTS_SQL = """
SELECT user_id, recording_msid, count(*) AS c FROM (
    SELECT user_id, recording_msid FROM train_listens UNION ALL SELECT user_id, recording_msid FROM test_listens)
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_factors)
  AND recording_msid IN (SELECT recording_msid FROM track_factors)
GROUP BY ALL
"""


def solved(counts, tracks, reg=0.1, alpha=0.5):
    """Each user's (tracks, plays, vector), one system at a time."""
    every = np.stack(list(tracks.values())).astype(np.float64)
    gram = every.T @ every
    out = {}
    for user, own in counts.items():
        y = np.stack([tracks[t] for t in own]).astype(np.float64)
        c = np.array(list(own.values()), np.float64)
        left = gram + (alpha * c[:, None] * y).T @ y + reg * len(own) * np.eye(y.shape[1])
        out[user] = len(own), int(c.sum()), np.linalg.solve(left, ((1 + alpha * c)[:, None] * y).sum(axis=0))
    return out


def check_vectors(got, want):
    assert {r["user_id"] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        n, plays, vector = want[r["user_id"]]
        assert (r["n_tracks"], r["plays"]) == (n, plays)
        np.testing.assert_allclose(r["features"], vector, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_folded_vectors_solve_their_systems(spark, folder, request):
    folder = request.getfixturevalue(folder)
    counts = {}
    for r in duck(folder, NEW_USER_COUNTS_SQL).itertuples():
        counts.setdefault(r.user_id, {})[r.recording_msid] = r.c
    tracks = {r.recording_msid: r.features for r in duck(folder, "SELECT * FROM track_factors").itertuples()}
    assert counts
    check_vectors(serving.fold_in_users(spark, folder).collect(), solved(counts, tracks))


def test_heavy_users_are_folded_in_like_others(spark):
    draw = np.random.default_rng(1)
    tracks = {f"t{i}": draw.standard_normal(3).astype(np.float32) for i in range(900)}
    counts = {1: {f"t{i}": 10**6 for i in range(900)}, 2: {"t0": 1}, 3: {f"t{i}": i + 1 for i in range(5)}}
    rows = [(u, t, c) for u, own in counts.items() for t, c in own.items()] + [(4, "unknown", 1)]
    got = fold_in(spark.createDataFrame(rows, "user_id long, recording_msid string, count long").repartition(16),
                  spark.createDataFrame([(t, v.tolist()) for t, v in tracks.items()], "recording_msid string, features array<float>"))
    check_vectors(got.collect(), solved(counts, tracks))


def rows_of(lists):
    return {(r["user_id"], r["position"]): r["recording_msid"] for r in lists.collect()}


def test_bounded_search_finds_the_exact_lists(spark):
    draw = np.random.default_rng(5)
    items = draw.standard_normal((3000, 6)) * draw.lognormal(0, 1, (3000, 1))
    items[:40] = items[40:80]  # tied scores
    items[100:110] = 0
    users = draw.standard_normal((60, 6))
    users[3] = 0
    u = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "user_id long, features array<float>")
    t = spark.createDataFrame([(f"t{i:04}", v.tolist()) for i, v in enumerate(items)], "recording_msid string, features array<float>")
    found = bounded_top_k(u, t, 10)
    assert rows_of(found.lists) == rows_of(exact_top_k(u, t, 10))
    scored = found.reach.agg(F.count("*"), F.sum("n_scored")).first()
    assert scored[0] == 60 and scored[1] < 60 * 3000 / 3
    # Fewer items than asked for, and none.
    assert rows_of(bounded_top_k(u, t.limit(7), 10).lists) == rows_of(exact_top_k(u, t.limit(7), 10))
    assert bounded_top_k(u, t.limit(0), 10).lists.count() == 0


def test_a_stopped_write_leaves_the_old_table_whole(spark, tmp_path):
    path = str(tmp_path / "lists")
    with pytest.raises(FileNotFoundError):
        sinks.current_table(spark, path)
    assert sinks.replace_table(spark.range(10), path).count() == 10
    broken = spark.range(0, 100, 1, 20).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_table(broken, path)
    assert sinks.current_table(spark, path).count() == 10
    assert sinks.replace_table(spark.range(7), path).count() == 7


def test_heavy_accounts_are_thinned_out(spark, small_dir):
    got = preparation.sample_listens_by_user(spark, small_dir).toPandas()
    key = ["user_id", "recording_msid", "timestamp", "occurrence"]
    assert not got.duplicated(key).any()
    rows = duck(small_dir, "SELECT user_id, count(*) AS n FROM train_listens WHERE user_id IS NOT NULL GROUP BY 1 HAVING n >= 50")
    kept = got.groupby("user_id").size()
    assert set(kept.index) == set(rows["user_id"])
    for user, n in rows.itertuples(index=False):
        assert kept[user] == n if n <= 1000 else 800 <= kept[user] <= 1200
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = preparation.sample_listens_by_user(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert set(got[key].astype(str).itertuples(index=False, name=None)) == set(again[key].astype(str).itertuples(index=False, name=None))


def systems(rows, vectors, own, other):
    """Plays of known vectors for each row of ``own``, and their solutions."""
    counts = {}
    for r in rows.itertuples():
        if getattr(r, other) in vectors:
            counts.setdefault(getattr(r, own), {})[getattr(r, other)] = r.c
    return {key: found[2] for key, found in solved(counts, vectors).items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refreshed_vectors_solve_their_systems(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = serving.refresh_factors(spark, folder).toPandas()
    counts = duck(folder, """SELECT user_id, recording_msid, count(*) AS c FROM (
        SELECT user_id, recording_msid FROM train_listens UNION ALL SELECT user_id, recording_msid FROM test_listens)
        WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY ALL""")
    users = {r.user_id: r.features.astype(float) for r in duck(folder, "SELECT * FROM user_factors").itertuples()}
    tracks = {r.recording_msid: r.features.astype(float) for r in duck(folder, "SELECT * FROM track_factors").itertuples()}
    new = systems(counts[~counts["recording_msid"].isin(tracks)], users, "recording_msid", "user_id")
    again = systems(counts, tracks | new, "user_id", "recording_msid")
    assert new and len(got) == len(users.keys() | again.keys()) + len(tracks) + len(new)
    for r in got.itertuples():
        key, saved, changed = (r.user_id, users, again) if r.side == "user" else (r.recording_msid, tracks, new)
        assert r.status == ("kept" if key not in changed else "updated" if key in saved else "new")
        np.testing.assert_allclose(r.features, changed.get(key, saved.get(key)), rtol=1e-7, atol=1e-10)


def test_recommended_tracks_are_new_and_explained(spark, small_dir):
    got = serving.explain_recommendations(spark, small_dir).toPandas()
    tracks = {r.recording_msid: r.features.astype(float) for r in duck(small_dir, "SELECT * FROM track_factors").itertuples()}
    counts = duck(small_dir, """SELECT user_id, recording_msid, count(*) AS c FROM train_listens WHERE user_id IS NOT NULL
                                AND recording_msid IN (SELECT recording_msid FROM track_factors) GROUP BY ALL""")
    keys = np.array(sorted(tracks))
    every = np.stack([tracks[x] for x in keys])
    assert set(got["user_id"]) == set(counts["user_id"])
    assert not got.duplicated(["user_id", "position", "reason_position"]).any()
    for user, own in counts.groupby("user_id"):
        y = np.stack([tracks[x] for x in own["recording_msid"]])
        c = own["c"].to_numpy(float)
        left = every.T @ every + (0.5 * c[:, None] * y).T @ y + 0.1 * len(own) * np.eye(y.shape[1])
        shares = np.linalg.solve(left, ((1 + 0.5 * c)[:, None] * y).T).T @ every.T  # a row per played track
        scores = shares.sum(axis=0)
        scores[np.isin(keys, own["recording_msid"])] = -np.inf
        mine = got[got["user_id"] == user].sort_values(["position", "reason_position"])
        assert len(mine) == 10 * min(3, len(own))
        listed = mine.drop_duplicates("position")
        np.testing.assert_allclose(listed["score"], np.sort(scores)[::-1][:10], rtol=1e-7, atol=1e-12)
        column = np.searchsorted(keys, mine["recording_msid"])
        row = own["recording_msid"].reset_index(drop=True).reset_index().set_index("recording_msid")["index"].loc[mine["reason_msid"]]
        np.testing.assert_allclose(mine["contribution"], shares[row, column], rtol=1e-7, atol=1e-12)
        best = np.sort(shares[:, np.searchsorted(keys, listed["recording_msid"])], axis=0)[::-1][:3]
        np.testing.assert_allclose(mine["contribution"], best.T.ravel(), rtol=1e-7, atol=1e-12)


def test_skipped_items_make_room_for_the_next(spark):
    draw = np.random.default_rng(2)
    users, items = draw.standard_normal((20, 3)), draw.standard_normal((50, 3))
    u = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "user_id long, features array<double>")
    t = spark.createDataFrame([(f"t{i:02}", v.tolist()) for i, v in enumerate(items)], "recording_msid string, features array<double>")
    # One user skips all items, one all but three, the others some; pairs may name unknown users and items.
    barred = {(i, j) for i in range(20) for j in range(50) if i == 0 or (i == 1 and j > 2) or (i > 1 and (i * j) % 3 == 0)}
    skip = spark.createDataFrame([(i, f"t{j:02}") for i, j in barred | {(99, 1), (3, 99)}], "user_id long, recording_msid string")
    got = rows_of(exact_top_k(u, t, 5, skip=skip))
    for i, scores in enumerate(users @ items.T):
        order = [j for j in np.argsort(-scores) if (i, j) not in barred][:5]
        assert [got.get((i, p)) for p in range(1, 6)] == [f"t{j:02}" for j in order] + [None] * (5 - len(order))


def test_the_longest_band_leaves_no_list_for_every_chunk(spark, monkeypatch):
    """Every user meets that band, so lists for each of its chunks would grow with users times tracks."""
    users = spark.createDataFrame([(u, [1.0, u / 10]) for u in range(20)], "user_id long, features array<double>")
    tracks = spark.createDataFrame([(f"t{i:03}", [i / 7, 1.0]) for i in range(200)], "recording_msid string, features array<double>")
    in_chunks, plain = [], bounded_search.blocked_top_k
    monkeypatch.setattr(bounded_search, "blocked_top_k", lambda u, items, *a, **b: in_chunks.append(items) or plain(u, items, *a, **b))
    found = bounded_top_k(users, tracks, 5, bands=4).lists.select("user_id", "position", "recording_msid")
    exact = exact_top_k(users, tracks, 5).select("user_id", "position", "recording_msid")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, exact.collect()))
    assert in_chunks and all(items.where("band = 0").isEmpty() for items in in_chunks)


def test_only_heavy_accounts_are_repeated(spark):
    rows = spark.range(1000).selectExpr("if(id < 600, 0, id) as user_id", "concat('t', id) as recording_msid")
    heavy = interactions.heavy_users(rows, shares=10)
    assert [tuple(r) for r in heavy.collect()] == [(0, 6)]
    users = rows.select("user_id").distinct().withColumn("parts", F.col("user_id") + 1)
    joined = interactions.join_users(rows, users, ["recording_msid"], heavy)
    assert joined.where("parts = user_id + 1").count() == 1000 == joined.distinct().count()
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(0, (coalesce(_parts" in plan


@pytest.mark.parametrize("saved", [False, True])
def test_reasons_match_plain_computation_with_ties_and_heavy_accounts(spark, saved):
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((400, 3)).astype(np.float32).astype(float)
    vectors[200:] = vectors[:200]  # each track has a twin, whose share ties if plays are equal
    tracks = {f"t{i:03}": v for i, v in enumerate(vectors)}
    counts = {1: dict.fromkeys(tracks, 2), 2: {"t007": 1}, 3: {"t001": 5, "t201": 5}} | {
        u: {f"t{i:03}": 1 + i % 3 for i in draw.choice(400, 20, replace=False).tolist()} for u in range(4, 30)}
    listed = {(u, p): f"t{(u * p) % 400:03}" for u in counts for p in (1, 2)}
    t = spark.createDataFrame([(k, v.tolist()) for k, v in tracks.items()], "recording_msid string, features array<float>")
    plays = spark.createDataFrame([(u, k, c) for u, own in counts.items() for k, c in own.items()] + [(3, "unknown", 9)],
                                  "user_id long, recording_msid string, count long")
    lists = spark.createDataFrame([(*at, k) for at, k in listed.items()], "user_id long, position int, recording_msid string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in explain_lists(lists, with_vectors(plays, t) if saved else plays, t).collect()}
    want = {}
    for (user, position), z in listed.items():
        keys, c = [*counts[user]], np.array([*counts[user].values()], float)
        y = np.stack([tracks[k] for k in keys])
        left = vectors.T @ vectors + (0.5 * c[:, None] * y).T @ y + 0.1 * len(c) * np.eye(3)
        share = (1 + 0.5 * c) * (y @ np.linalg.solve(left, tracks[z]))
        order = sorted(range(len(c)), key=lambda i: (-round(share[i], 12), keys[i]))[:3]
        want |= {(user, position, n + 1): (keys[i], share[i]) for n, i in enumerate(order)}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    np.testing.assert_allclose([got[k][1] for k in want], [v[1] for v in want.values()], rtol=1e-9, atol=1e-13)


def test_plays_meet_their_lists_after_one_shuffle(spark):
    """Two passes over all shares read the same shuffled plays."""
    t = spark.range(50).selectExpr("concat('t', id) as recording_msid", "array(1f, cast(id as float)) as features")
    plays = with_vectors(spark.range(50).selectExpr("id % 5 as user_id", "concat('t', id) as recording_msid", "id + 1 as count"), t)
    lists = spark.range(5).selectExpr("id as user_id", "1 as position", "'t1' as recording_msid")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = explain_lists(lists, plays, t)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line and "_part" in line]
    assert len([line for line in shuffled if "ReusedExchange" not in line]) == 3  # the plays, and the lists of either pass
