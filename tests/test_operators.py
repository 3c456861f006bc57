"""Operators on small rows built here, odd rows included (nulls, repeats,
ties, keys differing only by case or padding), against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from encore.functions import average_precision, cosine, dot, unit_hash
from encore.operators import evaluation as E
from encore.operators import ids as D
from encore.operators import interactions as I
from encore.operators import popularity as P
from encore.operators import retrieval as R
from encore.plans.preparation import prepare_split_tables
from encore.sources.tables import LISTENS

T0 = dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc)


def _listens(spark, rows):
    return spark.createDataFrame(rows, LISTENS)


def _ap(ranked, truth, k):
    hits, total = 0, 0.0
    for p, item in enumerate(ranked[:k], start=1):
        if item in truth:
            hits += 1
            total += hits / p
    return total / min(len(truth), k) if truth else 0.0


def test_average_precision_matches_brute_force(spark):
    rng = random.Random(7)
    cases = []
    for u in range(60):
        ranked = rng.sample(range(40), rng.randint(0, 15))
        truth = set(rng.sample(range(40), rng.randint(0, 12)))
        k = rng.choice([1, 5, 10])
        hits = [p for p, item in enumerate(ranked, start=1) if item in truth]
        cases.append((u, hits, len(truth), k, _ap(ranked, truth, k)))
    df = spark.createDataFrame(cases, "u int, hits array<int>, n int, k int, want double")
    for k in (1, 5, 10):
        got = df.where(F.col("k") == k).select("want", average_precision("hits", "n", k).alias("ap")).collect()
        for r in got:
            assert abs(r["ap"] - r["want"]) < 1e-12


def test_map_of_user_lists_counts_users_without_hits(spark):
    recs = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "x"), (2, 2, "y")],
        "user_id bigint, position int, recording_msid string",
    )
    truth = spark.createDataFrame([(1, "c"), (1, "a"), (2, "z"), (3, "a")], "user_id bigint, recording_msid string")
    row = E.map_of_user_lists(recs, truth, k=3).collect()[0]
    assert row["n_users"] == 2
    assert abs(row["map"] - (_ap(["a", "b", "c"], {"a", "c"}, 3) + 0.0) / 2) < 1e-12


def test_activity_counts_every_row_and_keys_exactly(spark):
    rows = [(1, "t", T0)] * 3 + [(1, None, T0), (1, "t", None), (1, "T", T0), (1, " t", T0), (None, "t", T0)]
    log = _listens(spark, rows)
    act = {r["user_id"]: r["num_interactions"] for r in I.user_activity(log).collect()}
    assert act == {1: 7}
    counts = {(r["user_id"], r["recording_msid"]): r["count"] for r in I.play_counts(log).collect()}
    assert counts == {(1, "t"): 4, (1, "T"): 1, (1, " t"): 1}
    assert I.active_users(log, min_interactions=8).count() == 0
    assert I.active_users(log, min_interactions=7).count() == 1


def test_truth_sets_sorted_by_code_point(spark):
    log = _listens(spark, [(5, k, T0) for k in ["b", "B", "a", " a", "b", None]])
    row = I.truth_sets(I.truth_pairs(log)).collect()[0]
    assert list(row["truth"]) == sorted(["b", "B", "a", " a"]) and row["n_tracks"] == 4


def test_popularity_ties_break_by_key(spark):
    counts = spark.createDataFrame(
        [(u, k, 1) for u in (1, 2) for k in ("b", "a", "c")] + [(3, "c", 5)],
        "user_id bigint, recording_msid string, count bigint",
    )
    top = P.top_popular(P.popularity_scores(counts, beta=0.0), k=3).orderBy("position").collect()
    assert [r["recording_msid"] for r in top] == ["a", "b", "c"]
    assert top[0]["score"] == 1.0 and abs(top[2]["score"] - 3 / 7) < 1e-12


def test_dense_ids_are_a_permutation(spark):
    keys = spark.createDataFrame([(f"k{i % 37}",) for i in range(200)] + [("K1",), (" k1",)], "recording_msid string")
    d = D.track_dictionary(keys.distinct()).toPandas()
    assert d["recording_msid"].is_unique and sorted(d["track_id"]) == list(range(39))


def test_unit_hash_depends_only_on_content(spark):
    df = spark.createDataFrame([(i % 13, f"k{i}") for i in range(500)], "a bigint, b string")
    one = {r["b"]: r["h"] for r in df.select("b", unit_hash(42, "a", "b").alias("h")).collect()}
    two = {r["b"]: r["h"] for r in df.repartition(7).select("b", unit_hash(42, "a", "b").alias("h")).collect()}
    assert one == two and all(0.0 <= v < 1.0 for v in one.values())
    other = {r["b"]: r["h"] for r in df.select("b", unit_hash(43, "a", "b").alias("h")).collect()}
    assert other != one


def test_vector_functions_and_zero_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, -1.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<float>, b array<float>")
    rows = df.select(dot("a", "b").alias("d"), cosine("a", "b").alias("c")).collect()
    assert rows[0]["d"] == 1.0 and abs(rows[0]["c"] - 1.0 / (np.sqrt(5) * np.sqrt(10))) < 1e-12
    assert rows[1]["d"] == 0.0 and rows[1]["c"] is None


def test_top_k_indices_resolves_ties_to_smaller_column():
    scores = np.array([[1.0, 3.0, 3.0, 2.0, 3.0], [0.0, 0.0, 0.0, 0.0, 0.0]])
    assert R.top_k_indices(scores, 2).tolist() == [[1, 2], [0, 1]]
    assert R.top_k_indices(scores, 9).tolist() == [[1, 2, 4, 3, 0], [0, 1, 2, 3, 4]]


def test_blocked_exact_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    users = [(int(u), [float(x) for x in rng.standard_normal(4)]) for u in range(37)]
    items = [(f"t{i:03d}", [float(x) for x in rng.standard_normal(4)]) for i in range(91)]
    items += [("dup", items[5][1]), ("zero", [0.0] * 4)]  # a tie with t005 and an all-zero vector
    udf = spark.createDataFrame(users, "user_id bigint, features array<float>")
    idf = spark.createDataFrame(items, "recording_msid string, features array<float>")
    U = np.array([np.float32(u[1]) for u in users], dtype=np.float64)
    keys = np.array(sorted(k for k, _ in items))
    vec = dict(items)
    V = np.array([np.float32(vec[k]) for k in keys], dtype=np.float64)
    for metric in ("dot", "cosine"):
        # Small blocks force many chunks per side.
        cands = R.blocked_top_k(
            udf if metric == "dot" else udf,
            idf if metric == "dot" else idf.where(F.col("recording_msid") != "zero"),
            7, metric, max_users=5, max_items=11,
        )
        got = R.rank_candidates(cands, 7).toPandas()
        mask = np.ones(len(keys), bool) if metric == "dot" else keys != "zero"
        Vm, km = V[mask], keys[mask]
        for i, (uid, _) in enumerate(users):
            s = Vm @ U[i]
            if metric == "cosine":
                s = s / (np.linalg.norm(Vm, axis=1) * np.linalg.norm(U[i]))
            order = np.lexsort((km, -np.round(s, 12)))[:7]
            mine = got[got["user_id"] == uid].sort_values("position")
            assert list(mine["recording_msid"]) == list(km[order])
            assert np.allclose(mine["score"].to_numpy(), s[order], rtol=1e-12)


def test_number_listens_repeats_stay_distinct(spark):
    rows = [(1, "t", T0)] * 4 + [(1, None, None)] * 2 + [(1, "u", T0)]
    out = D.number_listens(_listens(spark, rows)).toPandas()
    assert len(out) == 7 and out["interaction_id"].is_unique
    assert sorted(out[out["recording_msid"] == "t"]["occurrence"]) == [1, 2, 3, 4]
    assert sorted(out[out["recording_msid"].isna()]["occurrence"]) == [1, 2]


def test_extend_dictionary_numbers_new_keys_after_max(spark):
    saved = spark.createDataFrame([("a", 10), ("gone", 3)], "recording_msid string, track_id bigint")
    keys = spark.createDataFrame([("a",), ("b",), ("A",), ("b",)], "recording_msid string")
    out = {r["recording_msid"]: r["track_id"] for r in D.extend_dictionary(saved, keys).collect()}
    assert out["a"] == 10 and out["gone"] == 3
    assert sorted([out["b"], out["A"]]) == [11, 12]
    again = D.extend_dictionary(
        spark.createDataFrame(list(out.items()), "recording_msid string, track_id bigint"), keys
    ).collect()
    assert {r["recording_msid"]: r["track_id"] for r in again} == out


def test_frames_from_pandas_roundtrip(spark):
    pdf = pd.DataFrame({"user_id": [1, 2], "recording_msid": ["x", None], "timestamp": [T0, None]})
    log = spark.createDataFrame(pdf, LISTENS)
    assert log.where(F.col("recording_msid").isNull()).count() == 1


def test_a_heavy_accounts_listens_are_dealt_to_several_parts(spark):
    rows = [(1, f"t{i % 40}", i // 2) for i in range(2_000)] + [(2, "a", 7)] * 60 + [(3, "a", i) for i in range(10)]
    rows += [(1, None, 5), (1, "t1", None), (None, "a", 1)]
    log = spark.createDataFrame(rows, "user_id long, recording_msid string, s long").select(
        "user_id", "recording_msid", F.timestamp_seconds("s").alias("timestamp"))
    dealt = I.dealt_listens(log, rows_per_part=100)
    sizes = {tuple(r)[:2]: r["count"] for r in dealt.groupBy("user_id", I.PART).count().collect()}
    assert len(sizes) > 10 and max(sizes.values()) < 400
    kept = log.where("user_id in (1, 2)")
    for found in (dealt.drop(I.PART), I.active_listens(log, rows_per_part=100)):
        assert found.exceptAll(kept).isEmpty() and kept.exceptAll(found).isEmpty()
    numbered = D.number_listens(dealt, dealt_by=(I.PART,)).select("interaction_id")
    plain = D.number_listens(kept).select("interaction_id")
    assert numbered.exceptAll(plain).isEmpty() and plain.exceptAll(numbered).isEmpty()


def test_keys_are_shuffled_once_to_be_counted_and_numbered(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "recording_msid string")
    numbered = D.track_dictionary(keys)
    assert sorted(r["track_id"] for r in numbered.collect()) == [0, 1]
    final_plan = numbered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final_plan


def test_the_dictionary_is_made_from_the_saved_counts(spark, tmp_path):
    train = _listens(spark, [(1, f"t{i % 9}", T0 + dt.timedelta(minutes=i)) for i in range(60)] + [(1, None, T0), (2, "rare", T0)])
    test = _listens(spark, [(3, "new", T0), (None, "nobody", T0), (3, None, T0)])
    prepared = prepare_split_tables(spark, train, test, str(tmp_path))
    counts = spark.read.parquet(f"{tmp_path}/counts")
    assert counts.exceptAll(prepared.select(counts.columns)).isEmpty() and counts.count() == prepared.count()
    keys = {r["recording_msid"] for r in spark.read.parquet(f"{tmp_path}/track_dictionary").collect()}
    assert keys == {f"t{i}" for i in range(9)} | {"new"}
