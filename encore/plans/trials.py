"""Jobs over the append-only log of tuning trials."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import input_key, job_dir
from encore.sources import sinks
from encore.sources.tables import TRIALS, Tables

PARAMS = ("rank", "reg", "alpha")


def scored(trials: DataFrame) -> DataFrame:
    """Validation trials that produced a real score (rank above 0, map a number)."""
    return trials.where(
        (F.col("split") == "valid") & (F.col("rank") > 0) & F.col("map").isNotNull() & ~F.isnan("map")
    )


def best_trials(trials: DataFrame) -> DataFrame:
    """Per run, the highest-scoring trial; ties by earliest log time, then parameters.

    A per-run minimum of an ordered struct, so it is a partial-then-final
    aggregation rather than a sort of each run.
    """
    cand = scored(trials.distinct())
    pick = F.min(F.struct((-F.col("map")).alias("neg_map"), "logged_at", *PARAMS, "map")).alias("b")
    return cand.groupBy("run_id").agg(pick).select(
        "run_id", "b.rank", "b.reg", "b.alpha", "b.map", "b.logged_at"
    )


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best validation trial of each tuning run."""
    return best_trials(Tables(spark, tables_dir).trial_results())


BEST_TRIAL_SQL = """
WITH c AS (SELECT DISTINCT * FROM trial_results
           WHERE split = 'valid' AND rank > 0 AND map IS NOT NULL AND NOT isnan(map)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY map DESC, logged_at, rank, reg, alpha) AS i FROM c)
SELECT run_id, rank, reg, alpha, map, logged_at FROM r WHERE i = 1
"""


def rank_curve(trials: DataFrame) -> DataFrame:
    """Per run and rank: the best (reg, alpha), its score, and the gain over the
    best of the next smaller rank in the same run.

    The best trial is picked as in :func:`best_trials`, per (run, rank). The
    window that finds the previous rank holds one row per rank of a run, so
    it stays as small as the grid.
    """
    cand = scored(trials.distinct())
    pick = F.min(F.struct((-F.col("map")).alias("neg_map"), "logged_at", "reg", "alpha", "map")).alias("b")
    best = cand.groupBy("run_id", "rank").agg(pick, F.count(F.lit(1)).alias("n_trials"))
    prev = F.lag("b.map").over(Window.partitionBy("run_id").orderBy("rank"))
    return best.select(
        "run_id", "rank", "b.reg", "b.alpha", "b.map", "n_trials", (F.col("b.map") - prev).alias("gain"),
    )


def als_rank_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation MAP of the best (reg, alpha) at each rank, with the gain over
    the next smaller rank: where larger ranks stop paying off."""
    return rank_curve(Tables(spark, tables_dir).trial_results())


ALS_RANK_CURVE_SQL = """
WITH c AS (SELECT DISTINCT * FROM trial_results
           WHERE split = 'valid' AND rank > 0 AND map IS NOT NULL AND NOT isnan(map)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, rank ORDER BY map DESC, logged_at, reg, alpha) AS i,
             count(*) OVER (PARTITION BY run_id, rank) AS n_trials
      FROM c),
b AS (SELECT run_id, rank, reg, alpha, map, n_trials FROM r WHERE i = 1)
SELECT run_id, rank, reg, alpha, map, n_trials,
       map - lag(map) OVER (PARTITION BY run_id ORDER BY rank) AS gain
FROM b
"""


def leaderboard(trials: DataFrame) -> DataFrame:
    """Per parameter setting: trials, failures, best and mean score, runs."""
    valid = trials.distinct().where(F.col("split") == "valid")
    ok = (F.col("rank") > 0) & F.col("map").isNotNull() & ~F.isnan("map")
    failed = F.col("map").isNull() | F.isnan("map")
    return valid.groupBy(*PARAMS).agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count(F.when(failed, 1)).alias("n_failed"),
        F.max(F.when(ok, F.col("map"))).alias("best_map"),
        F.avg(F.when(ok, F.col("map"))).alias("mean_map"),
        F.count_distinct("run_id").alias("n_runs"),
    )


def trial_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation scores summarized per (rank, reg, alpha) across runs."""
    return leaderboard(Tables(spark, tables_dir).trial_results())


TRIAL_LEADERBOARD_SQL = """
WITH v AS (SELECT DISTINCT * FROM trial_results WHERE split = 'valid')
SELECT rank, reg, alpha, count(*) AS n_trials,
       count(*) FILTER (WHERE map IS NULL OR isnan(map)) AS n_failed,
       max(map) FILTER (WHERE rank > 0 AND map IS NOT NULL AND NOT isnan(map)) AS best_map,
       avg(map) FILTER (WHERE rank > 0 AND map IS NOT NULL AND NOT isnan(map)) AS mean_map,
       count(DISTINCT run_id) AS n_runs
FROM v GROUP BY rank, reg, alpha
"""


def trial_row(spark: SparkSession, run_id: str, split: str, rank: int, reg: float, alpha: float,
              score: float | None, logged_at: dt.datetime) -> DataFrame:
    """One trial as a row of the results log."""
    return spark.createDataFrame([(run_id, split, rank, reg, alpha, score, logged_at)], TRIALS)


def open_log(spark: SparkSession, seed_log: DataFrame, path: str) -> None:
    """Start the log at ``path`` from ``seed_log`` unless it already exists."""
    try:
        spark.read.schema(TRIALS).parquet(path).limit(1).collect()
        return
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    seed_log.write.mode("append").parquet(path)


def append_trial_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one finished trial to the results log and return the whole log.

    The log is this job's own copy of ``trial_results``; the append is
    idempotent, so a retry after a failure adds no second copy.
    """
    t = Tables(spark, tables_dir)
    path = job_dir(spark, "append_trial_results", input_key(spark, tables_dir), "trial_results")
    open_log(spark, t.trial_results(), path)
    row = trial_row(spark, "run-new", "valid", 10, 0.1, 0.5, 0.03,
                    dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    return sinks.append_once(spark, row, path)


APPEND_TRIAL_RESULTS_SQL = """
SELECT * FROM trial_results
UNION ALL
SELECT 'run-new', 'valid', 10, 0.1, 0.5, 0.03, TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""
