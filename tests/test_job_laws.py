"""Jobs whose output is open in part (ids, samples, estimates, models) checked
against the laws they promise, with brute-force answers computed here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from comparing import duck
from encore.plans import activity, preparation

ACTIVE_COUNTS_SQL = activity.ACTIVE_TRAIN_COUNTS_SQL


def _pdf(df):
    return df.toPandas()


def test_activity_quantiles_within_rank_tolerance(spark, small_dir):
    got = _pdf(activity.activity_quantiles(spark, small_dir))
    acts = duck(small_dir, "SELECT count(*) AS n FROM train_listens WHERE user_id IS NOT NULL GROUP BY user_id")["n"]
    n = len(acts)
    values = np.sort(acts.to_numpy())
    assert sorted(got["q"]) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for row in got.itertuples():
        assert row.n_users == n
        assert row.share_below_50 == pytest.approx((values < 50).mean())
        lo = np.searchsorted(values, row.activity, "left")
        hi = np.searchsorted(values, row.activity, "right")
        # Some rank the value takes lies within q·n ± 0.01·n (+1 for rounding at tiny n).
        assert lo <= row.q * n + 0.01 * n + 1 and hi >= row.q * n - 0.01 * n - 1


def _user_listens(small_dir):
    return duck(small_dir, f"""
        SELECT user_id, recording_msid, "timestamp" FROM train_listens
        WHERE user_id IN (SELECT user_id FROM ({activity.ACTIVE_USERS_SQL}))""")


def test_number_listens_unique_and_stable(spark, small_dir):
    first = _pdf(preparation.number_listens(spark, small_dir))
    assert len(first) == len(_user_listens(small_dir))
    assert first["interaction_id"].notna().all() and first["interaction_id"].is_unique
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = _pdf(preparation.number_listens(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert set(first["interaction_id"]) == set(second["interaction_id"])
    # Identical rows are numbered 1, 2, … with no gaps.
    key = ["user_id", "recording_msid", "timestamp"]
    g = first.fillna({"recording_msid": "\0"}).groupby(key, dropna=False)["occurrence"]
    assert (g.max() == g.count()).all()


def test_split_listens_keeps_every_row_and_repeats(spark, small_dir):
    a = _pdf(preparation.split_listens(spark, small_dir))
    b = _pdf(preparation.split_listens(spark, small_dir))
    assert len(a) == len(_user_listens(small_dir))
    assert set(a["split"]) <= {"train", "valid"}
    key = ["user_id", "recording_msid", "timestamp", "occurrence"]
    merged = a.merge(b, on=key, how="outer", suffixes=("_a", "_b"), indicator=True)
    assert (merged["_merge"] == "both").all() and (merged["split_a"] == merged["split_b"]).all()
    assert abs((a["split"] == "train").mean() - 0.8) < 0.05


def test_prepare_splits_laws(spark, small_dir):
    got = _pdf(preparation.prepare_splits(spark, small_dir))
    active = duck(small_dir, ACTIVE_COUNTS_SQL).set_index(["user_id", "recording_msid"])["count"]
    tv = got[got["split"].isin(["train", "valid"])].groupby(["user_id", "recording_msid"])["count"].sum()
    assert tv.sort_index().equals(active.sort_index().astype(tv.dtype))
    test = duck(small_dir, """SELECT user_id, recording_msid, count(*) AS count FROM test_listens
                               WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY ALL""")
    got_test = got[got["split"] == "test"].set_index(["user_id", "recording_msid"])["count"].sort_index()
    assert got_test.equals(test.set_index(["user_id", "recording_msid"])["count"].sort_index().astype(got_test.dtype))
    ids = got.drop_duplicates("recording_msid")[["recording_msid", "track_id"]]
    assert sorted(ids["track_id"]) == list(range(len(ids)))


def test_prepare_sample_exact_size(spark, small_dir):
    got = _pdf(preparation.prepare_sample(spark, small_dir))
    counts = duck(small_dir, ACTIVE_COUNTS_SQL)
    assert len(got) == max(1, round(0.01 * len(counts)))
    full = counts.set_index(["user_id", "recording_msid"])["count"]
    assert (got.set_index(["user_id", "recording_msid"])["count"] == full.loc[
        list(zip(got["user_id"], got["recording_msid"]))].to_numpy()).all()
    assert sorted(got.drop_duplicates("user_id")["user_idx"]) == list(range(got["user_id"].nunique()))
    assert sorted(got.drop_duplicates("recording_msid")["item_idx"]) == list(range(got["recording_msid"].nunique()))
    again = _pdf(preparation.prepare_sample(spark, small_dir))
    assert set(zip(got["user_id"], got["recording_msid"])) == set(zip(again["user_id"], again["recording_msid"]))


def test_build_track_dictionary_dense_and_stable(spark, small_dir):
    got = _pdf(preparation.build_track_dictionary(spark, small_dir))
    keys = duck(small_dir, activity.ITEM_UNIVERSE_SQL)["recording_msid"]
    assert set(got["recording_msid"]) == set(keys) and got["recording_msid"].is_unique
    assert sorted(got["track_id"]) == list(range(len(got)))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        again = _pdf(preparation.build_track_dictionary(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got.sort_values("recording_msid").reset_index(drop=True).equals(
        again.sort_values("recording_msid").reset_index(drop=True))


def test_extend_track_dictionary_keeps_saved_ids(spark, odd_dir):
    got = _pdf(preparation.extend_track_dictionary(spark, odd_dir))
    saved = duck(odd_dir, "SELECT * FROM track_dictionary").set_index("recording_msid")["track_id"]
    old = got[~got["is_new"]].set_index("recording_msid")["track_id"]
    assert old.sort_index().equals(saved.sort_index().astype(old.dtype))
    new = got[got["is_new"]]
    logs = duck(odd_dir, """SELECT DISTINCT recording_msid FROM (SELECT recording_msid FROM train_listens
                            UNION ALL SELECT recording_msid FROM test_listens) WHERE recording_msid IS NOT NULL""")
    assert set(new["recording_msid"]) == set(logs["recording_msid"]) - set(saved.index)
    assert sorted(new["track_id"]) == list(range(saved.max() + 1, saved.max() + 1 + len(new)))
    assert got["track_id"].is_unique and got["recording_msid"].is_unique


def test_compact_matrix_dense(spark, small_dir):
    got = _pdf(preparation.compact_matrix(spark, small_dir))
    counts = duck(small_dir, ACTIVE_COUNTS_SQL)
    assert len(got) == len(counts)
    for key, idx in (("user_id", "user_idx"), ("recording_msid", "item_idx")):
        pairs = got.drop_duplicates(key)[[key, idx]]
        assert sorted(pairs[idx]) == list(range(len(pairs)))
        assert got.groupby(key)[idx].nunique().max() == 1
