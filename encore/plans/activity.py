"""Jobs over the raw logs: activity, cohorts, counts, truth sets, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import TIME, TRACK, USER
from encore.operators import interactions as I
from encore.plans.common import active_train_counts
from encore.sources.tables import Tables

# Fractions at which the activity distribution is summarized.
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's listen count in the training log (every row counts)."""
    return I.user_activity(Tables(spark, tables_dir).train_listens())


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS num_interactions
FROM train_listens WHERE user_id IS NOT NULL GROUP BY user_id
"""


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 50 training listens, the preparation's threshold."""
    return I.active_users(Tables(spark, tables_dir).train_listens())


ACTIVE_USERS_SQL = USER_ACTIVITY_SQL + " HAVING count(*) >= 50"


def active_user_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training rows of active users, unchanged and with repeats kept."""
    return I.active_listens(Tables(spark, tables_dir).train_listens())


ACTIVE_USER_LISTENS_SQL = f"""
SELECT user_id, recording_msid, "timestamp" FROM train_listens
WHERE user_id IN (SELECT user_id FROM ({ACTIVE_USERS_SQL}))
"""


def activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of listens per user, with the exact user count
    and the exact share of users under the activity threshold."""
    act = I.user_activity(Tables(spark, tables_dir).train_listens())
    summary = act.agg(
        F.percentile_approx("num_interactions", list(QUANTILES), 10_000).alias("_q"),
        F.count(F.lit(1)).alias("n_users"),
        F.avg((F.col("num_interactions") < I.MIN_INTERACTIONS).cast("double")).alias("share_below_50"),
    )
    qs = F.array(*[F.lit(float(q)) for q in QUANTILES])
    return summary.select(
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_q").alias("a"))).alias("_i", "_z"), "n_users", "share_below_50"
    ).select(
        F.col("_z.q").alias("q"),
        F.col("_z.a").cast("long").alias("activity"),
        "n_users",
        "share_below_50",
    )


def least_active_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 least active users, the cohort of the fast-search study."""
    return I.cohort(Tables(spark, tables_dir).train_listens(), 500, "least")


def _cohort_sql(direction: str) -> str:
    return f"""
SELECT user_id, num_interactions, position FROM (
  SELECT user_id, num_interactions,
         CAST(row_number() OVER (ORDER BY num_interactions {direction}, user_id) AS INTEGER) AS position
  FROM ({USER_ACTIVITY_SQL})) WHERE position <= 500
"""


LEAST_ACTIVE_COHORT_SQL = _cohort_sql("ASC")


def most_active_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 most active users, heavy accounts included."""
    return I.cohort(Tables(spark, tables_dir).train_listens(), 500, "most")


MOST_ACTIVE_COHORT_SQL = _cohort_sql("DESC")


def play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens per (user, track) over the whole training log."""
    return I.play_counts(Tables(spark, tables_dir).train_listens())


PLAY_COUNTS_SQL = """
SELECT user_id, recording_msid, count(*) AS count FROM train_listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY ALL
"""


def test_truth_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test user's sorted set of distinct tracks."""
    return I.truth_sets(Tables(spark, tables_dir).test_listens())


TEST_TRUTH_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT recording_msid)) AS truth,
       CAST(count(DISTINCT recording_msid) AS INTEGER) AS n_tracks
FROM test_listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY user_id
"""


def warm_test_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test truth sets of active users only, as models that drop unknown users see them."""
    t = Tables(spark, tables_dir)
    truth = I.truth_sets(t.test_listens())
    return I.keep_users(truth, I.active_users(t.train_listens()))


WARM_TEST_TRUTH_SQL = f"""
SELECT * FROM ({TEST_TRUTH_SETS_SQL}) WHERE user_id IN (SELECT user_id FROM ({ACTIVE_USERS_SQL}))
"""


def ranked_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active user's training tracks from most to least played."""
    return I.ranked_truth(active_train_counts(Tables(spark, tables_dir)))


ACTIVE_TRAIN_COUNTS_SQL = f"""
SELECT user_id, recording_msid, count(*) AS count FROM train_listens
WHERE recording_msid IS NOT NULL AND user_id IN (SELECT user_id FROM ({ACTIVE_USERS_SQL}))
GROUP BY ALL
"""

RANKED_TRUTH_SQL = f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY count DESC, recording_msid) AS INTEGER) AS position,
       recording_msid, count
FROM ({ACTIVE_TRAIN_COUNTS_SQL})
"""


def item_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys of active users' training rows and of all test rows."""
    t = Tables(spark, tables_dir)
    return I.item_universe(I.active_listens(t.train_listens()), t.test_listens())


ITEM_UNIVERSE_SQL = f"""
WITH a AS (SELECT DISTINCT recording_msid FROM train_listens
           WHERE recording_msid IS NOT NULL AND user_id IN (SELECT user_id FROM ({ACTIVE_USERS_SQL}))),
     b AS (SELECT DISTINCT recording_msid FROM test_listens WHERE recording_msid IS NOT NULL)
SELECT coalesce(a.recording_msid, b.recording_msid) AS recording_msid,
       a.recording_msid IS NOT NULL AS in_train, b.recording_msid IS NOT NULL AS in_test
FROM a FULL OUTER JOIN b ON a.recording_msid = b.recording_msid
"""


def cold_test_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test users a model trained on active users cannot serve, and why."""
    t = Tables(spark, tables_dir)
    act = I.user_activity(t.train_listens())
    test_rows = I.user_activity(t.test_listens()).withColumnRenamed("num_interactions", "test_rows")
    joined = test_rows.join(act, USER, "left").withColumn("train_rows", F.coalesce("num_interactions", F.lit(0)))
    return joined.where(F.col("train_rows") < I.MIN_INTERACTIONS).select(
        USER,
        F.col("train_rows").cast("long").alias("train_rows"),
        "test_rows",
        F.when(F.col("train_rows") == 0, F.lit("unseen")).otherwise(F.lit("inactive")).alias("reason"),
    )


COLD_TEST_USERS_SQL = """
WITH tr AS (SELECT user_id, count(*) AS n FROM train_listens WHERE user_id IS NOT NULL GROUP BY 1),
     te AS (SELECT user_id, count(*) AS n FROM test_listens WHERE user_id IS NOT NULL GROUP BY 1)
SELECT te.user_id, coalesce(tr.n, 0) AS train_rows, te.n AS test_rows,
       CASE WHEN coalesce(tr.n, 0) = 0 THEN 'unseen' ELSE 'inactive' END AS reason
FROM te LEFT JOIN tr ON te.user_id = tr.user_id WHERE coalesce(tr.n, 0) < 50
"""


def cold_test_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test tracks no active user played in training: a model cannot list them."""
    t = Tables(spark, tables_dir)
    trained = I.active_listens(t.train_listens()).where(F.col(TRACK).isNotNull()).select(TRACK).distinct()
    test = t.test_listens().where(F.col(TRACK).isNotNull())
    per_track = test.groupBy(TRACK).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_distinct(USER).alias("test_users")
    )
    return per_track.join(trained, TRACK, "left_anti")


COLD_TEST_TRACKS_SQL = f"""
SELECT recording_msid, count(*) AS test_rows, count(DISTINCT user_id) AS test_users
FROM test_listens WHERE recording_msid IS NOT NULL AND recording_msid NOT IN (
  SELECT recording_msid FROM train_listens
  WHERE recording_msid IS NOT NULL AND user_id IN (SELECT user_id FROM ({ACTIVE_USERS_SQL})))
GROUP BY recording_msid
"""


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and user counts at each preparation stage, for checking its filters."""
    t = Tables(spark, tables_dir)
    train, test = t.train_listens(), t.test_listens()
    act = I.user_activity(train)
    active = act.where(F.col("num_interactions") >= I.MIN_INTERACTIONS)
    active_rows = I.dealt_listens(train, by=(TRACK,))
    test_users = test.where(F.col(USER).isNotNull()).select(USER).distinct()

    def one(stage: str, df: DataFrame, n) -> DataFrame:
        return df.agg(n.alias("n")).select(F.lit(stage).alias("stage"), F.col("n").cast("long"))

    parts = [
        one("train_rows", train, F.count(F.lit(1))),
        one("train_users", act, F.count(F.lit(1))),
        one("active_users", active, F.count(F.lit(1))),
        one("active_rows", active, F.sum("num_interactions")),
        one("active_pairs", active_rows.where(F.col(TRACK).isNotNull()).select(USER, I.PART, TRACK).distinct(),
            F.count(F.lit(1))),
        one("test_rows", test, F.count(F.lit(1))),
        one("test_users", test_users, F.count(F.lit(1))),
        one("warm_test_users", test_users.join(active, USER, "left_semi"), F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


STAGE_COUNTS_SQL = f"""
WITH act AS ({USER_ACTIVITY_SQL}), active AS (SELECT * FROM act WHERE num_interactions >= 50)
SELECT 'train_rows' AS stage, (SELECT count(*) FROM train_listens) AS n
UNION ALL SELECT 'train_users', (SELECT count(*) FROM act)
UNION ALL SELECT 'active_users', (SELECT count(*) FROM active)
UNION ALL SELECT 'active_rows', (SELECT coalesce(sum(num_interactions), 0)::BIGINT FROM active)
UNION ALL SELECT 'active_pairs', (SELECT count(*) FROM (SELECT DISTINCT user_id, recording_msid FROM train_listens
          WHERE recording_msid IS NOT NULL AND user_id IN (SELECT user_id FROM active)))
UNION ALL SELECT 'test_rows', (SELECT count(*) FROM test_listens)
UNION ALL SELECT 'test_users', (SELECT count(DISTINCT user_id) FROM test_listens)
UNION ALL SELECT 'warm_test_users', (SELECT count(DISTINCT user_id) FROM test_listens
          WHERE user_id IN (SELECT user_id FROM active))
"""
