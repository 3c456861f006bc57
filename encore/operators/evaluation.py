"""Ranking metrics: MAP@k and precision from hit positions.

Nothing builds the (user × list) cross product. A hit is a (user, position)
where the listed item is in the user's truth; it comes from an equi-join of the
truth pairs with the lists. AP@k of a user is the sum over its i-th hit at
position p of i / p, divided by min(|truth|, k); users without hits score 0
and still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import TRACK, USER
from encore.functions import average_precision


def truth_sizes(truth_pairs: DataFrame) -> DataFrame:
    """``user_id, n_truth`` from distinct (user, item) truth pairs."""
    return truth_pairs.groupBy(USER).agg(F.count(F.lit(1)).alias("n_truth"))


def hits_of_shared_list(truth_pairs: DataFrame, ranked: DataFrame, item: str = TRACK,
                        by: tuple[str, ...] = ()) -> DataFrame:
    """Hits when every user gets the same list(s).

    ``ranked`` holds ``*by, position, item`` for a handful of lists of at most
    k rows each (bounded, so broadcast). Returns ``user_id, *by, position``.
    """
    lists = F.broadcast(ranked.select(*by, "position", item))
    return truth_pairs.join(lists, item).select(USER, *by, "position")


def hits_of_user_lists(truth_pairs: DataFrame, recs: DataFrame, item: str = TRACK,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Hits of per-user lists ``user_id, *by, position, item`` against truth pairs."""
    return recs.join(truth_pairs.select(USER, item), [USER, item]).select(USER, *by, "position")


def user_metrics(hits: DataFrame, sizes: DataFrame, k: int, list_length: int | None = None,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Per user (and ``by`` group): ``n_truth, hits, ap`` and, given the list
    length, ``precision`` = hits / length.

    ``sizes`` (``user_id, *by, n_truth``) decides which users are scored.
    """
    per_user = hits.where(F.col("position") <= k).groupBy(USER, *by).agg(
        F.sort_array(F.collect_list("position")).alias("_pos")
    )
    joined = sizes.join(per_user, [USER, *by], "left")
    pos = F.coalesce(F.col("_pos"), F.array().cast("array<int>"))
    out = joined.select(
        USER, *by, "n_truth",
        F.size(pos).alias("hits"),
        average_precision(pos, F.col("n_truth"), k).alias("ap"),
    )
    if list_length is None:
        return out
    precision = F.col("hits") / float(list_length) if list_length > 0 else F.lit(0.0)
    return out.withColumn("precision", precision)


def mean_metrics(per_user: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, n_users, map`` (and ``precision`` when present) averaged over users."""
    aggs = [F.count(F.lit(1)).alias("n_users"), F.avg("ap").alias("map")]
    if "precision" in per_user.columns:
        aggs.append(F.avg("precision").alias("precision"))
    return per_user.groupBy(*by).agg(*aggs)


def map_of_user_lists(recs: DataFrame, truth_pairs: DataFrame, k: int, scored_users: DataFrame | None = None,
                      item: str = TRACK, by: tuple[str, ...] = ()) -> DataFrame:
    """MAP@k of per-user lists over users having both a list and truth.

    ``scored_users`` (``user_id`` plus ``by``) overrides which users count;
    by default they are the users with a list and a non-empty truth set.
    """
    sizes = truth_sizes(truth_pairs)
    listed = recs.select(USER, *by).distinct() if scored_users is None else scored_users
    scored = listed.join(sizes, USER)
    hits = hits_of_user_lists(truth_pairs, recs.where(F.col("position") <= k), item, by)
    return mean_metrics(user_metrics(hits, scored, k, by=by), by)
