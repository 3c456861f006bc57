"""Jobs called again after their input has grown, and results that earlier runs must not change."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest

from encore.operators import retrieval as R
from encore.plans import activity, exports, preparation, trials
from encore.sources import sinks


@pytest.fixture
def growing(spark, small_dir, tmp_path):
    """A copy of the small tables, and a function that repeats the training log for new users and tracks."""
    folder = str(tmp_path / "tables")
    shutil.copytree(small_dir, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)

    def grow():
        log = spark.read.parquet(f"{small_dir}/train_listens.parquet").where("user_id is not null")
        more = log.selectExpr("user_id + 1000000 as user_id", "concat(recording_msid, '-new') as recording_msid", "timestamp")
        path = f"{folder}/train_listens.parquet"
        os.remove(path)
        log.unionByName(more).write.parquet(path)

    return folder, grow


def test_new_active_users_appear(spark, growing):
    folder, grow = growing
    before = activity.active_user_listens(spark, folder).count()
    grow()
    assert activity.active_user_listens(spark, folder).count() == 2 * before


def test_stored_counts_follow_the_log(spark, growing):
    folder, grow = growing
    exports.upsert_play_counts(spark, folder).count()
    grow()
    stored = exports.upsert_play_counts(spark, folder)
    assert stored.where("user_id >= 1000000").count() > 0


def test_dictionary_keeps_its_ids_when_the_log_grows(spark, growing):
    folder, grow = growing
    first = {r[0]: r[1] for r in preparation.extend_track_dictionary(spark, folder).select("recording_msid", "track_id").collect()}
    assert {r[0]: r[1] for r in preparation.extend_track_dictionary(spark, folder).select("recording_msid", "track_id").collect()} == first
    grow()
    rows = preparation.extend_track_dictionary(spark, folder).collect()
    later = {r["recording_msid"]: r["track_id"] for r in rows}
    assert later.items() > first.items()
    fresh = sorted(set(later.values()) - set(first.values()))
    assert fresh == list(range(max(first.values()) + 1, max(later.values()) + 1))
    known = {r[0] for r in spark.read.parquet(f"{folder}/track_dictionary.parquet").select("recording_msid").collect()}
    assert {r["recording_msid"] for r in rows if not r["is_new"]} == known


def test_trial_log_follows_its_table(spark, growing):
    folder, _ = growing
    before = trials.append_trial_results(spark, folder).count()
    path = f"{folder}/trial_results.parquet"
    log = spark.createDataFrame(spark.read.parquet(path).collect(), spark.read.parquet(path).schema)
    os.remove(path)
    log.unionByName(log.limit(1)).write.parquet(path)
    assert trials.append_trial_results(spark, folder).count() == before + 1


def test_scores_tie_by_the_gap_between_neighbours(spark):
    scores = np.array([[1.0, 1.0 + 5e-10, 1.0 + 5e-9, 0.5]])
    assert R.top_k_indices(scores, 4).tolist() == [[2, 0, 1, 3]]
    rows = [(1, "a", 1.0), (1, "b", 1.0 + 5e-10), (1, "c", 1.0 + 5e-9), (1, "d", 0.5)]
    ranked = R.rank_candidates(spark.createDataFrame(rows, "user_id long, recording_msid string, score double"), 3)
    assert [r[0] for r in ranked.orderBy("position").select("recording_msid").collect()] == ["c", "a", "b"]


def test_csv_keeps_empty_and_missing_keys_apart(spark, tmp_path):
    rows = spark.createDataFrame([("", 1), (None, 2), (' "a", b ', 3)], "recording_msid string, n int")
    sinks.write_csv(rows, str(tmp_path / "csv"))
    back = sinks.read_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert [r[0] for r in back.orderBy("n").collect()] == ["", None, ' "a", b ']
