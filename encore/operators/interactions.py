"""Listen-log operators: activity, filters, play counts, truth sets, cohorts.

Counting rows per user or per (user, track) is a partial-then-final
aggregation, so a hot account is pre-aggregated inside each map task before
any shuffle. Filtering the log by a user table is a semi join against a side
whose size is checked before it is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import TIME, TRACK, USER

MIN_INTERACTIONS = 50


def user_activity(log: DataFrame) -> DataFrame:
    """Rows per non-null user, every row counting: ``user_id, num_interactions``."""
    return (
        log.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.count(F.lit(1)).alias("num_interactions"))
    )


def active_users(log: DataFrame, min_interactions: int = MIN_INTERACTIONS) -> DataFrame:
    """Users with at least ``min_interactions`` rows (the threshold passes)."""
    return user_activity(log).where(F.col("num_interactions") >= min_interactions)


def keep_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``log`` whose user is in ``users`` (a semi join; rows unchanged)."""
    return log.join(users.select(USER), USER, "left_semi")


#: Tasks that share the rows of one user in :func:`join_users`.
USER_PARTS = 32


def heavy_users(rows: DataFrame, shares: int = 1000) -> DataFrame:
    """Users with more than one of ``shares`` equal shares of all rows, and how many such shares they fill: ``user_id, parts``.

    There are fewer than ``shares`` of them, however many rows there are. The rows are counted first.
    """
    share = max(1, math.ceil(rows.count() / shares))
    return rows.groupBy(USER).agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("parts")).where(F.col("parts") > 1)


def join_users(rows: DataFrame, users: DataFrame, spread_by: list[str], parts: int | DataFrame = USER_PARTS) -> DataFrame:
    """Rows of the users in ``users`` with that table's other columns.

    A heavy user's rows are dealt to several tasks by a hash of ``spread_by``; the far smaller ``users`` is repeated for
    each of them. ``parts`` is the number of tasks for every user, or the result of :func:`heavy_users`: then all others
    have one task and are not repeated.
    """
    number = F.lit(parts) if isinstance(parts, int) else F.coalesce("_parts", F.lit(1))
    if not isinstance(parts, int):
        heavy = F.broadcast(parts.withColumnRenamed("parts", "_parts"))
        rows, users = (x.join(heavy, USER, "left") for x in (rows, users))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), number).cast("int")).drop("_parts")
    repeated = users.withColumn("_part", F.explode(F.sequence(F.lit(0), number - 1))).drop("_parts")
    return dealt.join(repeated, [USER, "_part"]).drop("_part")


#: Number of a part of one account's rows, see :func:`dealt_listens`.
PART = "part"
#: Rows of one account that are worth a part of their own.
ROWS_PER_PART = 100_000


def _with_parts(log: DataFrame, min_interactions: int, by: tuple[str, ...], rows_per_part: int) -> tuple[DataFrame, DataFrame]:
    """The log with each row's ``part``, and all parts of the active users."""
    parts = F.ceil(F.col("num_interactions") / rows_per_part).cast("int").alias("_parts")
    active = active_users(log, min_interactions).select(USER, parts)
    # At most one account for every ``rows_per_part`` rows of the log.
    heavy = F.broadcast(active.where(F.col("_parts") > 1))
    part = F.pmod(F.xxhash64(*by), F.coalesce("_parts", F.lit(1))).cast("int").alias(PART)
    return (log.join(heavy, USER, "left").select(*log.columns, part),
            active.select(USER, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias(PART)))


def dealt_listens(log: DataFrame, min_interactions: int = MIN_INTERACTIONS, by: tuple[str, ...] = (TRACK, TIME),
                  rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The rows of active users, dealt to tasks by user and ``part``.

    A heavy account has several parts, so that no task gets all of its rows; a hash of the columns ``by`` tells a row's
    part. Groups by user, ``part`` and these columns are those by user and these columns, and need no further shuffle.
    """
    rows, users = _with_parts(log, min_interactions, by, rows_per_part)
    return rows.repartition(USER, PART).join(users, [USER, PART], "left_semi").select(*log.columns, PART)


def active_listens(log: DataFrame, min_interactions: int = MIN_INTERACTIONS, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The rows of active users, identical rows kept as often as they occur."""
    rows, users = _with_parts(log, min_interactions, (TRACK, TIME), rows_per_part)
    return rows.join(users, [USER, PART], "left_semi").select(*log.columns)


def play_counts(log: DataFrame, item: str = TRACK) -> DataFrame:
    """Rows per (user, item) with both non-null: the implicit-feedback matrix."""
    return (
        log.where(F.col(USER).isNotNull() & F.col(item).isNotNull())
        .groupBy(USER, item)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def active_play_counts(log: DataFrame, min_interactions: int = MIN_INTERACTIONS) -> DataFrame:
    """Play counts of active users. Counting first shrinks what the semi join moves."""
    return keep_users(play_counts(log), active_users(log, min_interactions))


def truth_sets(pairs: DataFrame, item: str = TRACK, out: str = "truth") -> DataFrame:
    """Each user's distinct non-null items, sorted: ``user_id, truth, n_tracks``.

    Relevance is binary, so replays do not matter. The set of one user is
    bounded by the catalogue, and duplicates are removed map-side first.
    """
    distinct_pairs = pairs.where(F.col(USER).isNotNull() & F.col(item).isNotNull()).select(USER, item).distinct()
    return distinct_pairs.groupBy(USER).agg(F.sort_array(F.collect_list(item)).alias(out)).select(
        USER, out, F.size(out).cast("int").alias("n_tracks")
    )


def truth_pairs(log: DataFrame, item: str = TRACK) -> DataFrame:
    """Distinct (user, item) pairs with both non-null: the long form of truth sets."""
    return log.where(F.col(USER).isNotNull() & F.col(item).isNotNull()).select(USER, item).distinct()


def ranked_truth(counts: DataFrame, item: str = TRACK) -> DataFrame:
    """Each user's items from most to least played, ties by ascending key."""
    w = Window.partitionBy(USER).orderBy(F.desc("count"), F.asc(item))
    return counts.select(USER, F.row_number().over(w).alias("position"), item, "count")


def item_universe(active_train: DataFrame, test: DataFrame, item: str = TRACK) -> DataFrame:
    """Distinct keys of active training rows and of all test rows, with their origin."""
    a = active_train.where(F.col(item).isNotNull()).select(item, F.lit(True).alias("t"), F.lit(False).alias("s"))
    b = test.where(F.col(item).isNotNull()).select(item, F.lit(False).alias("t"), F.lit(True).alias("s"))
    return a.unionByName(b).groupBy(item).agg(
        F.bool_or("t").alias("in_train"), F.bool_or("s").alias("in_test")
    )


def cohort(log: DataFrame, n: int = 500, order: str = "least") -> DataFrame:
    """The ``n`` least (or most) active users, ties by ascending id, with positions.

    A global top-n: every map task keeps its own best ``n`` before one task
    merges them, so no step holds more than ``n`` rows per partition.
    """
    if order not in ("least", "most"):
        raise ValueError("order must be 'least' or 'most'")
    act = user_activity(log)
    key = F.asc("num_interactions") if order == "least" else F.desc("num_interactions")
    top = act.orderBy(key, F.asc(USER)).limit(n)
    w = Window.orderBy(key, F.asc(USER))
    return top.select(USER, "num_interactions", F.row_number().over(w).alias("position"))
