"""Streaming jobs over the listen logs of a tables folder.

Each reads its log as a file stream, so it runs the same on a folder that
keeps receiving files; its checkpoint and result tables live in the shared
folder under a key of the input path, so running a job again resumes from
its checkpoint instead of counting rows a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import job_dir, run_key
from encore.sources.tables import table_path
from encore.streaming import listens as S


def _run(spark: SparkSession, tables_dir: str, table: str, name: str, keep) -> DataFrame:
    source = table_path(tables_dir, table)
    return keep(spark, source, job_dir(spark, name, run_key(source)))


def streaming_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user, per-track counts of the training log, upserted per batch."""
    return _run(spark, tables_dir, "train_listens", "streaming_play_counts", S.keep_play_counts)


def streaming_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's listen count and active flag over the training log."""
    return _run(spark, tables_dir, "train_listens", "streaming_user_activity", S.keep_user_activity)


def streaming_daily_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens, listeners and tracks per UTC day of the training log."""
    return _run(spark, tables_dir, "train_listens", "streaming_daily_listens", S.keep_daily_listens)


def streaming_track_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped-popularity top 100 over active users of the training log."""
    return _run(spark, tables_dir, "train_listens", "streaming_track_popularity", S.keep_track_popularity)


def streaming_test_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test users' truth sets built from the arriving test log."""
    return _run(spark, tables_dir, "test_listens", "streaming_test_truth", S.keep_test_truth)


def streaming_validate_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid rows of the arriving training log, with their reason."""
    return _run(spark, tables_dir, "train_listens", "streaming_validate_listens", S.keep_validated)


# Batch statements of what each stream holds once every row has arrived.

STREAMING_PLAY_COUNTS_SQL = """
SELECT user_id, recording_msid, count(*) AS count FROM train_listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY ALL
"""

STREAMING_USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS num_interactions, count(*) >= 50 AS active
FROM train_listens WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAMING_DAILY_LISTENS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS listens,
       count(DISTINCT user_id) AS listeners, count(DISTINCT recording_msid) AS tracks
FROM train_listens WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

STREAMING_TRACK_POPULARITY_SQL = """
WITH active AS (SELECT user_id FROM train_listens WHERE user_id IS NOT NULL
                GROUP BY user_id HAVING count(*) >= 50),
     totals AS (SELECT recording_msid, count(DISTINCT user_id) AS listeners, count(*) AS plays
                FROM train_listens WHERE recording_msid IS NOT NULL
                  AND user_id IN (SELECT user_id FROM active) GROUP BY recording_msid)
SELECT CAST(row_number() OVER (ORDER BY listeners / (plays + 200000.0) DESC, recording_msid) AS INTEGER) AS position,
       recording_msid, listeners, plays, listeners / (plays + 200000.0) AS score
FROM totals ORDER BY score DESC, recording_msid LIMIT 100
"""

STREAMING_TEST_TRUTH_SQL = """
SELECT user_id, list_sort(list(DISTINCT recording_msid)) AS truth,
       CAST(count(DISTINCT recording_msid) AS INTEGER) AS n_tracks
FROM test_listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY user_id
"""

STREAMING_VALIDATE_LISTENS_SQL = """
SELECT user_id, recording_msid, "timestamp",
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN recording_msid IS NULL THEN 'null_track'
            WHEN recording_msid = '' THEN 'empty_track' ELSE 'null_time' END AS reason
FROM train_listens WHERE user_id IS NULL OR recording_msid IS NULL OR recording_msid = '' OR "timestamp" IS NULL
"""
