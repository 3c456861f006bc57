"""Stored play counts that take batches by merge."""

from __future__ import annotations

import os

import pytest

from encore.plans.exports import CountStore
from encore.sources import sinks

COUNTS = "user_id long, recording_msid string, count long"


def files(path):
    """Each data file of the table with the time it was written."""
    found = [os.path.join(folder, f) for folder, _, names in os.walk(f"{path}/counts") for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def content(table):
    return {(r["user_id"], r["recording_msid"]): (r["count"], r["last_batch"]) for r in table.collect()}


@pytest.fixture
def store(spark, tmp_path):
    made = CountStore(spark, str(tmp_path / "store"), buckets=16)
    made.create(spark.createDataFrame([(u, t, u + 1) for u in range(100) for t in ("a", "b")], COUNTS), "first")
    return made


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, store):
    before = files(store.path)
    got = content(store.merge(spark.createDataFrame([(7, "a", 5), (7, "new", 2)], COUNTS), "second"))
    assert got[7, "a"] == (13, "second") and got[7, "new"] == (2, "second") and got[7, "b"] == (8, "first")
    assert len(got) == 201 and got[8, "a"] == (9, "first")
    after = files(store.path)
    bucket = spark.createDataFrame([(7,)], "user_id long").select(sinks.user_bucket("user_id", 16)).first()[0]
    kept = {f: t for f, t in before.items() if f"{sinks.BUCKET_COL}={bucket}/" not in f}
    assert len(kept) < len(before) and kept.items() <= after.items()
    assert all(f"{sinks.BUCKET_COL}={bucket}/" in f for f in after.keys() - kept.keys())


def test_a_repeated_batch_changes_nothing(spark, store):
    batch = spark.createDataFrame([(7, "a", 5), (200, "a", 1)], COUNTS)
    once, written = content(store.merge(batch, "second")), files(store.path)
    assert content(store.merge(batch, "second")) == once and files(store.path) == written
    store.create(batch, "first")
    assert files(store.path) == written
    store.merge(batch.limit(0), "empty")
    assert files(store.path) == written


def test_a_merge_stopped_halfway_is_finished_by_repeating_it(spark, store):
    batch = spark.createDataFrame([(u, "a", 10) for u in range(100)], COUNTS)
    # Some buckets are replaced and the ledger knows only of the start, as when a merge is stopped.
    record = store._record
    store._record = lambda name, finished: None if finished else record(name, finished)
    store.merge(batch.where("user_id < 3"), "second")
    store._record = record
    with pytest.raises(RuntimeError, match="second"):
        store.merge(batch, "third")
    got = content(store.merge(batch, "second"))
    assert all(got[u, "a"] == (u + 11, "second") and got[u, "b"] == (u + 1, "first") for u in range(100))


def test_a_table_must_exist_before_a_merge(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CountStore(spark, str(tmp_path / "none")).merge(spark.createDataFrame([(1, "a", 1)], COUNTS), "x")
