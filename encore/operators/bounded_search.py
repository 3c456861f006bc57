"""Exact top-k by dot product without scoring the whole catalogue.

A dot product is at most the product of the two vectors' lengths. Items are sorted into bands by length. Each user
is scored against the band of longest items first; its k-th best score there tells which further bands can still
hold a better item, and only those are scored. Lists equal those of the full search.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import TRACK, USER
from encore.functions import norm
from encore.operators.retrieval import TIE, blocked_top_k, exact_top_k, rank_candidates

BANDS = 32
#: A band is left out only if it stays below the k-th score by this share, far more than scores that count as tied differ.
MARGIN = 1000 * TIE


@dataclass
class BoundedSearch:
    """``lists``: user, position, item and score. ``reach``: how many items each user was scored against."""

    lists: DataFrame
    reach: DataFrame


def length_bands(items: DataFrame, bands: int = BANDS) -> tuple[DataFrame, list[float], list[int]]:
    """Items with their ``band`` (0 holds the longest), and each band's greatest length and number of items."""
    sized = items.withColumn("_length", norm("features"))
    shares = [i / bands for i in range(bands - 1, 0, -1)]
    borders = sorted(set(sized.approxQuantile("_length", shares, 0.2 / bands)), reverse=True)
    shorter_than = F.filter(F.array(*[F.lit(x) for x in borders]).cast("array<double>"), lambda x: x > F.col("_length"))
    banded = sized.withColumn("band", F.size(shorter_than)).drop("_length")
    # At most ``bands`` rows.
    found = {r["band"]: r for r in banded.groupBy("band").agg(
        F.max(norm("features")).alias("longest"), F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(found)
    place = F.array_position(F.array(*[F.lit(b) for b in order]).cast("array<int>"), F.col("band")) - 1
    return banded.withColumn("band", place.cast("int")), [found[b]["longest"] for b in order], [found[b]["n"] for b in order]


def bounded_top_k(users: DataFrame, items: DataFrame, k: int, bands: int = BANDS, user_col: str = USER,
                  item_col: str = TRACK) -> BoundedSearch:
    """Each user's ``k`` best items by dot product, ties by ascending item key.

    Users without length score 0 everywhere; they share the ``k`` smallest keys and are scored against no item.
    """
    users = users.select(user_col, "features", norm("features").alias("_length"))
    items, longest, sizes = length_bands(items.select(item_col, "features"), bands)
    moving = users.where("_length > 0")
    # Everyone meets this band, so only each user's best items leave a task, not a list for every chunk of the band.
    best = exact_top_k(moving.select(user_col, "features"), items.where("band = 0"), k, "dot", user_col, item_col).persist()
    bar = best.groupBy(user_col).agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("_bar"))
    limits = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(x).alias("longest"), F.lit(n).alias("n"))
                       for b, (x, n) in enumerate(zip(longest, sizes)) if b]).cast("array<struct<band:int,longest:double,n:long>>")
    may_reach = lambda x: F.col("_bar").isNull() | (
        x["longest"] * F.col("_length") >= F.col("_bar") - F.abs("_bar") * MARGIN)
    open_ = moving.join(bar, user_col, "left").withColumn("_open", F.filter(limits, may_reach))
    rest = blocked_top_k(
        open_.select(user_col, "features", F.explode("_open.band").alias("band")), items.where("band > 0"), k, "dot",
        ("band",), user_col, item_col)
    lists = rank_candidates(best.select(user_col, item_col, "score").unionByName(rest), k, user_col, item_col, repeats=False)

    smallest = items.select(item_col).orderBy(item_col).limit(k).agg(F.sort_array(F.collect_list(item_col)).alias("_keys"))
    still = users.where("_length = 0").crossJoin(F.broadcast(smallest)).select(  # one row of k keys
        user_col, F.posexplode("_keys").alias("position", item_col))
    lists = lists.unionByName(still.select(user_col, (F.col("position") + 1).alias("position"), item_col, F.lit(0.0).alias("score")))
    scored = F.aggregate("_open", F.lit(sizes[0] if sizes else 0).cast("long"), lambda total, x: total + x["n"])
    reach = open_.select(user_col, scored.alias("n_scored")).unionByName(
        users.where("_length = 0").select(user_col, F.lit(0).cast("long").alias("n_scored")))
    return BoundedSearch(lists, reach)
