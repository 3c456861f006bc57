"""Data-quality jobs: schema-checked reads, quarantine, timestamp audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import TIME, TRACK, USER
from encore.functions import invalid_reason
from encore.session import input_key, job_dir
from encore.sources import sinks
from encore.sources.tables import Tables

# Listens dated before this belong to the test period.
CUTOFF = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
# Times before this are placeholders; times from FUTURE on are impossible.
PLACEHOLDER_BEFORE = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
FUTURE_FROM = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def quarantine(log: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """``(valid rows unchanged, invalid rows with source and reason)``."""
    tagged = log.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(F.lit(source).alias("source"), USER, TRACK, TIME, "reason")
    return valid, bad


def validate_listen_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid listens of both logs; write clean and quarantined rows.

    Both logs are read with the declared schema, so a file with a column of
    the wrong type fails before any task runs. Outputs are overwritten, so a
    rerun replaces them.
    """
    t = Tables(spark, tables_dir)
    out = job_dir(spark, "validate_listen_logs", input_key(spark, tables_dir))
    quarantined = []
    for source, log in (("train", t.train_listens()), ("test", t.test_listens())):
        valid, bad = quarantine(log, source)
        sinks.write_parquet(valid, f"{out}/clean/{source}")
        quarantined.append(bad)
    sinks.write_parquet(quarantined[0].unionByName(quarantined[1]), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


VALIDATE_LISTEN_LOGS_SQL = """
WITH a AS (SELECT 'train' AS source, * FROM train_listens UNION ALL SELECT 'test', * FROM test_listens)
SELECT source, user_id, recording_msid, "timestamp",
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN recording_msid IS NULL THEN 'null_track'
            WHEN recording_msid = '' THEN 'empty_track' ELSE 'null_time' END AS reason
FROM a WHERE user_id IS NULL OR recording_msid IS NULL OR recording_msid = '' OR "timestamp" IS NULL
"""


def time_category(source: str) -> F.Column:
    ts = F.col(TIME)
    wrong = ts >= F.lit(CUTOFF) if source == "train" else ts < F.lit(CUTOFF)
    return (
        F.when(ts.isNull(), F.lit("missing"))
        .when(ts < F.lit(PLACEHOLDER_BEFORE), F.lit("placeholder"))
        .when(ts >= F.lit(FUTURE_FROM), F.lit("future"))
        .when(wrong, F.lit("wrong_side"))
        .otherwise(F.lit("ok"))
    )


def audit_times(log: DataFrame, source: str) -> DataFrame:
    return log.groupBy(F.lit(source).alias("source"), time_category(source).alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(USER).alias("users"),
        F.min(TIME).alias("first_seen"),
        F.max(TIME).alias("last_seen"),
    )


def timestamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens per (log, time category): missing, placeholder, future, wrong side, ok."""
    t = Tables(spark, tables_dir)
    return audit_times(t.train_listens(), "train").unionByName(audit_times(t.test_listens(), "test"))


TIMESTAMP_AUDIT_SQL = """
WITH a AS (SELECT 'train' AS source, * FROM train_listens UNION ALL SELECT 'test', * FROM test_listens),
c AS (SELECT *, CASE WHEN "timestamp" IS NULL THEN 'missing'
                     WHEN "timestamp" < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'placeholder'
                     WHEN "timestamp" >= TIMESTAMPTZ '2030-01-01 00:00:00+00' THEN 'future'
                     WHEN source = 'train' AND "timestamp" >= TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN 'wrong_side'
                     WHEN source = 'test' AND "timestamp" < TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN 'wrong_side'
                     ELSE 'ok' END AS category FROM a)
SELECT source, category, count(*) AS rows, count(DISTINCT user_id) AS users,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM c GROUP BY source, category
"""
