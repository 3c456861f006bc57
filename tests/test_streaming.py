"""Streaming jobs over listens arriving in several files: the result after
every file has arrived equals the batch answer, and a job stopped and started
again (a second run on the same checkpoint) neither loses nor repeats rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from comparing import assert_frames_agree, duck
from encore.plans import activity, streams
from encore.streaming import listens as S


@pytest.fixture()
def arriving(small_dir, tmp_path):
    """The training log cut into three files, shuffled out of time order."""
    table = pq.read_table(os.path.join(small_dir, "train_listens.parquet"))
    n = table.num_rows
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    return inbox, parts[::-1]


def _drop(inbox, parts, i):
    pq.write_table(parts[i], inbox / f"part-{i}.parquet")


def test_play_counts_resume_without_double_counting(spark, small_dir, arriving, tmp_path):
    inbox, parts = arriving
    out = str(tmp_path / "job")
    _drop(inbox, parts, 0)
    S.keep_play_counts(spark, str(inbox), out)
    _drop(inbox, parts, 1)
    _drop(inbox, parts, 2)
    S.keep_play_counts(spark, str(inbox), out, files_per_batch=1)
    got = S.keep_play_counts(spark, str(inbox), out).toPandas()
    assert_frames_agree(got, duck(small_dir, streams.STREAMING_PLAY_COUNTS_SQL)[list(got.columns)])


def test_track_popularity_counts_earlier_rows_of_newly_active_users(spark, small_dir, arriving, tmp_path):
    inbox, parts = arriving
    out = str(tmp_path / "job")
    for i in range(3):
        _drop(inbox, parts, i)
        got = S.keep_track_popularity(spark, str(inbox), out)
    assert_frames_agree(got.toPandas(), duck(small_dir, streams.STREAMING_TRACK_POPULARITY_SQL))


def test_test_truth_equals_batch_truth_sets(spark, small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "test_listens.parquet"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(half), inbox / "late.parquet")
    out = str(tmp_path / "job")
    S.keep_test_truth(spark, str(inbox), out)
    pq.write_table(table.slice(0, half), inbox / "early.parquet")
    got = S.keep_test_truth(spark, str(inbox), out).toPandas()
    assert_frames_agree(got, duck(small_dir, activity.TEST_TRUTH_SETS_SQL)[list(got.columns)])


def test_validation_splits_rows_exactly_once(spark, small_dir, arriving, tmp_path):
    inbox, parts = arriving
    out = str(tmp_path / "job")
    for i in range(3):
        _drop(inbox, parts, i)
        bad = S.keep_validated(spark, str(inbox), out)
    clean = S.read_clean(spark, out)
    total = duck(small_dir, "SELECT count(*) AS n FROM train_listens")["n"][0]
    assert bad.count() + clean.count() == total
    assert_frames_agree(bad.toPandas(), duck(small_dir, streams.STREAMING_VALIDATE_LISTENS_SQL))


def test_daily_listens_late_rows_update_their_day(spark, small_dir, arriving, tmp_path):
    inbox, parts = arriving
    out = str(tmp_path / "job")
    for i in range(3):
        _drop(inbox, parts, i)
    S.keep_daily_listens(spark, str(inbox), out, files_per_batch=1)
    got = S.keep_daily_listens(spark, str(inbox), out).toPandas()
    assert_frames_agree(got, duck(small_dir, streams.STREAMING_DAILY_LISTENS_SQL))
