"""Damped popularity: score = distinct listeners / (total plays + β).

β = 0 favours tracks nobody replays; a large β ranks by listeners. One
aggregation over the play counts serves every β: the per-track totals are
computed once and each β is a projection of them.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import TIME, TRACK, USER
from encore.functions import damped_ratio

BETA = 200_000.0
# The damping values swept when tuning the baseline.
BETAS = (0.0, 1_000.0, 10_000.0, 100_000.0, 200_000.0, 500_000.0, 1_000_000.0)
TOP_K = 100


def track_totals(counts: DataFrame, item: str = TRACK) -> DataFrame:
    """Per track: ``listeners`` (distinct users) and ``plays`` (sum of counts).

    Play counts hold one row per (user, track), so counting rows per track
    counts distinct users exactly without a distinct aggregate.
    """
    return counts.groupBy(item).agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("count").cast("long").alias("plays")
    )


def popularity_scores(counts: DataFrame, beta: float = BETA, item: str = TRACK) -> DataFrame:
    """``item, listeners, plays, score`` for every track of the counts."""
    t = track_totals(counts, item)
    return t.withColumn("score", damped_ratio("listeners", "plays", beta))


def approx_popularity_scores(listens: DataFrame, beta: float = BETA, rsd: float = 0.01,
                             item: str = TRACK) -> DataFrame:
    """Damped popularity straight from listen rows, with listeners estimated.

    One aggregation per track with a HyperLogLog sketch of users (relative
    standard deviation ``rsd``) replaces the exact (user, track) aggregation,
    so no shuffle of every distinct pair is needed. A sketch of few users is
    small, as most tracks' are. Plays stay exact.
    """
    bits = min(max(math.ceil(2 * math.log2(0.8326 / rsd)), 4), 21)
    rows = listens.where(F.col(item).isNotNull() & F.col(USER).isNotNull())
    t = rows.groupBy(item).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(USER, bits)).cast("long").alias("listeners_est"),
        F.count(F.lit(1)).alias("plays"),
    )
    return t.withColumn("score", damped_ratio("listeners_est", "plays", beta))


#: Sketches keep 2 to this power registers, for an error of about 1%; small sets are kept exactly.
SKETCH_BITS = 13
DAY = "day"


def daily_summaries(listens: DataFrame, item: str = TRACK) -> DataFrame:
    """One row per day (UTC) and track: ``day, item, plays, users``, the last a mergeable sketch of its listeners."""
    rows = listens.where(F.col(item).isNotNull() & F.col(USER).isNotNull() & F.col(TIME).isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds(TIME) / 86_400).cast("int"))
    return rows.groupBy(day.alias(DAY), item).agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg(USER, SKETCH_BITS).alias("users"))


def popularity_of_periods(summaries: DataFrame, periods: list[tuple[date, date]], beta: float = BETA,
                          item: str = TRACK) -> DataFrame:
    """Damped popularity in each period from daily summaries; a period's start is included, its end is not.

    A listener of several days counts once, since sketches are merged and not their estimates added. Periods may
    overlap. Returns ``period_end, item, plays, listeners_est, score``.
    """
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in periods])
    inside = F.filter(spans, lambda p: (p["start"] <= F.col(DAY)) & (F.col(DAY) < p["end"]))
    wanted = summaries.where(F.col(DAY).between(min(a for a, _ in periods), max(b for _, b in periods)))
    ends = F.explode(F.transform(inside, lambda p: p["end"])).alias("period_end")
    t = wanted.select(ends, item, "plays", "users").groupBy("period_end", item).agg(
        F.sum("plays").alias("plays"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("listeners_est"))
    return t.withColumn("score", damped_ratio("listeners_est", "plays", beta))


def top_popular(scores: DataFrame, k: int = TOP_K, item: str = TRACK) -> DataFrame:
    """The ``k`` best tracks, ties by ascending key: ``position, item, score, …``.

    A global top-k: each task keeps its best k, one task merges them.
    """
    order = [F.desc("score"), F.asc(item)]
    top = scores.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *scores.columns)


def top_popular_by_beta(totals: DataFrame, betas=BETAS, k: int = TOP_K, item: str = TRACK) -> DataFrame:
    """The ``k`` best tracks for every β in one pass over the per-track totals.

    Each track row is fanned out once per β; the per-β top-k is a window rank
    that Spark limits inside each map task before the shuffle, so only
    k rows per β and task move.
    """
    fan = totals.select("*", F.explode(F.array(*[F.lit(float(b)) for b in betas])).alias("beta"))
    scored = fan.withColumn("score", damped_ratio("listeners", "plays", F.col("beta")))
    w = Window.partitionBy("beta").orderBy(F.desc("score"), F.asc(item))
    return scored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
