"""Retrieval: each user's best items by dot product or cosine.

Exact search over the whole catalogue is :func:`exact_top_k`. Searches inside
groups (an index bucket, a band of lengths) are blocked: users and items of a
group are cut into chunks; each (user chunk, item chunk) pair meets in one task, where NumPy
scores the chunk matrix and keeps each user's k best. Chunk counts come from
the group sizes, so no task holds more than ``max_users × max_items`` scores,
however large or skewed a group is. Each user's per-chunk lists (at most
k per chunk) are merged by a per-user top-k that Spark limits map-side.

Scores are tied when neighbours in order differ by less than one part in 10⁹,
so the order in which a matrix product added them does not matter; ties go to
the smaller item key (code-point order), everywhere.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import TRACK, USER
from encore.functions import is_zero_vector
from encore.operators.best_lists import best_of_blocks, best_of_stream, pack_items, pack_users
from encore.session import ship_with_tasks

MAX_USERS_PER_BLOCK = 2048
MAX_ITEMS_PER_BLOCK = 8192
# Users scored per matrix product inside a block, bounding task memory.
USER_BATCH = 256


TIE = 1e-9


def top_k_indices(scores: np.ndarray, k: int, tie: float = TIE) -> np.ndarray:
    """Column indices of each row's ``k`` largest scores, best first.

    Columns are assumed sorted by item key, so tied scores resolve to the
    smaller column index (the smaller key).
    """
    n = scores.shape[1]
    kk = min(k, n)
    out = np.empty((scores.shape[0], kk), dtype=np.int64)
    if kk == 0:
        return out
    edges = -np.partition(-scores, kk - 1, axis=1)[:, kk - 1]
    for r, (row, edge) in enumerate(zip(scores, edges)):
        # Pull in every column tied with the k-th score, directly or through others.
        cand = np.flatnonzero(row >= edge)
        while True:
            wider = np.flatnonzero(row > edge - tie * abs(edge))
            if len(wider) <= len(cand):
                break
            cand, edge = wider, row[wider].min()
        cand = cand[np.argsort(-row[cand], kind="stable")]
        s = row[cand]
        gap = s[:-1] - s[1:] >= tie * np.maximum(np.abs(s[:-1]), np.abs(s[1:]))
        group = np.append(0, np.cumsum(gap & (s[:-1] > s[1:])))
        out[r] = cand[np.lexsort((cand, group))[:kk]]
    return out


def _score_block(users: pd.DataFrame, items: pd.DataFrame, k: int, metric: str,
                 user_col: str, item_col: str, skip: pd.DataFrame | None = None, tie: float = TIE) -> pd.DataFrame:
    empty = pd.DataFrame({user_col: pd.Series([], dtype="int64"), item_col: pd.Series([], dtype="object"),
                          "score": pd.Series([], dtype="float64")})
    if users.empty or items.empty:
        return empty
    items = items.sort_values(item_col, kind="stable")
    keys = items[item_col].to_numpy()
    iv = np.stack(items["features"].to_numpy()).astype(np.float64)
    uv = np.stack(users["features"].to_numpy()).astype(np.float64)
    ids = users[user_col].to_numpy()
    if metric == "cosine":
        inorm = np.linalg.norm(iv, axis=1)
        unorm = np.linalg.norm(uv, axis=1)
    if skip is not None:
        barred = np.stack([pd.Index(ids).get_indexer(skip[user_col]), pd.Index(keys).get_indexer(skip[item_col])])
        barred = barred[:, (barred >= 0).all(axis=0)]
    parts = []
    for start in range(0, len(uv), USER_BATCH):
        u = uv[start:start + USER_BATCH]
        s = u @ iv.T
        if metric == "cosine":
            s = s / np.outer(unorm[start:start + USER_BATCH], inorm)
        if skip is None:
            top = top_k_indices(s, k, tie)
        else:
            row, col = barred[:, (barred[0] >= start) & (barred[0] < start + len(u))]
            s[row - start, col] = -np.inf
            with np.errstate(invalid="ignore"):
                top = top_k_indices(s, k, tie)
        rows = np.repeat(np.arange(len(u)), top.shape[1])
        cols = top.reshape(-1)
        if skip is not None:
            left = s[rows, cols] > -np.inf
            rows, cols = rows[left], cols[left]
        parts.append(pd.DataFrame({
            user_col: ids[start:start + USER_BATCH][rows],
            item_col: keys[cols],
            "score": s[rows, cols],
        }))
    return pd.concat(parts, ignore_index=True) if parts else empty


def _chunk_plan(users: DataFrame, items: DataFrame, groups: list[str],
                max_users: int, max_items: int) -> DataFrame:
    """Per scoring group: how many user chunks and item chunks it is cut into.

    One row per group that has both users and items. Parameters bound the
    number of groups (one, a search's bands, or the leaves of trees of limited
    depth), so the plan is small enough to broadcast however many rows there are.
    """
    nu = users.groupBy(*groups).agg(F.count(F.lit(1)).alias("_nu"))
    ni = items.groupBy(*groups).agg(F.count(F.lit(1)).alias("_ni"))
    return nu.join(ni, groups).select(
        *groups,
        F.ceil(F.col("_nu") / max_users).cast("int").alias("_su"),
        F.ceil(F.col("_ni") / max_items).cast("int").alias("_si"),
        "_nu",
        "_ni",
    )


def blocked_top_k(users: DataFrame, items: DataFrame, k: int, metric: str = "dot",
                  groups: tuple[str, ...] = (), user_col: str = USER, item_col: str = TRACK,
                  max_users: int = MAX_USERS_PER_BLOCK, max_items: int = MAX_ITEMS_PER_BLOCK,
                  plan: DataFrame | None = None, skip: DataFrame | None = None, tie: float = TIE) -> DataFrame:
    """Each user's ``k`` best items within every group they share.

    ``users``: ``*groups, user_col, features``; ``items``: ``*groups,
    item_col, features``. Returns candidate rows ``user_col, item_col,
    score`` (at most k per user and chunk pair); :func:`rank_candidates`
    turns them into final lists. In a search without groups, the pairs
    ``user_col, item_col`` of ``skip`` are left out; each goes only to the
    block that scores it.
    """
    g = list(groups) or ["_g"]
    if not groups:
        users = users.withColumn("_g", F.lit(0))
        items = items.withColumn("_g", F.lit(0))
    if plan is None:
        plan = _chunk_plan(users, items, g, max_users, max_items)
    plan = F.broadcast(plan.select(*g, "_su", "_si"))
    u = users.join(plan, g).select(
        *g, user_col, "features",
        F.pmod(F.xxhash64(user_col), F.col("_su")).cast("int").alias("_cu"),
        F.explode(F.sequence(F.lit(0), F.col("_si") - 1)).alias("_ci"),
    )
    i = items.join(plan, g).select(
        *g, item_col, "features",
        F.explode(F.sequence(F.lit(0), F.col("_su") - 1)).alias("_cu"),
        F.pmod(F.xxhash64(item_col), F.col("_si")).cast("int").alias("_ci"),
    )
    schema = T.StructType([
        T.StructField(user_col, T.LongType()),
        T.StructField(item_col, T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])

    keys = [*g, "_cu", "_ci"]
    u = u.select(*keys, user_col, "features")
    with_skipped = skip is not None
    if with_skipped:
        barred = skip.withColumn("_g", F.lit(0)).join(plan, g).select(
            *g, user_col, item_col, F.pmod(F.xxhash64(user_col), F.col("_su")).cast("int").alias("_cu"),
            F.pmod(F.xxhash64(item_col), F.col("_si")).cast("int").alias("_ci"))
        u = u.unionByName(barred, allowMissingColumns=True)

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        skipped = None
        if with_skipped:
            pair = left[item_col].notna()
            left, skipped = left[~pair], left[pair]
        return _score_block(left, right, k, metric, user_col, item_col, skipped, tie)

    return (
        u.groupBy(*keys)
        .cogroup(i.select(*keys, item_col, "features").groupBy(*keys))
        .applyInPandas(score, schema)
    )


def rank_candidates(cands: DataFrame, k: int, user_col: str = USER, item_col: str = TRACK,
                    repeats: bool = True, tie: float = TIE) -> DataFrame:
    """Final lists from candidate rows: one row per item, best k, positions 1…k.

    With ``repeats``, an item may come from several groups and counts once;
    exact search meets each item in one chunk and needs no such step.
    """
    if repeats:
        cands = cands.groupBy(user_col, item_col).agg(F.max("score").alias("score"))
    by_user = Window.partitionBy(user_col)
    down = by_user.orderBy(F.desc("score"), F.asc(item_col))
    before = F.lag("score").over(down)
    apart = (before > F.col("score")) & (before - F.col("score") >= tie * F.greatest(F.abs(before), F.abs("score")))
    grouped = cands.withColumn("_apart", F.when(apart, 1).otherwise(0)).withColumn("_tie", F.sum("_apart").over(down))
    return (
        grouped.withColumn("position", F.row_number().over(by_user.orderBy("_tie", item_col)))
        .where(F.col("position") <= k)
        .select(user_col, "position", item_col, "score")
    )


#: Users whose lists one task keeps, and pairs that are worth a task of their own.
USERS_PER_TASK, PAIRS_PER_TASK = 40_000, 20_000_000


def _search_grid(n_users: int, n_items: int, k: int, tasks: int) -> tuple[int, int]:
    """Into how many parts to deal users and items, so that a task for each pair of parts moves few rows.

    Every part of users meets a copy of all items, and every part of items yields a list of ``k`` for all users.
    """
    tasks = max(1, min(tasks, math.ceil(n_users * n_items / PAIRS_PER_TASK)))
    even = round(math.sqrt(tasks * n_users * k / max(n_items, 1)))
    user_parts = max(math.ceil(n_users / USERS_PER_TASK), min(max(even, 1), tasks))
    return user_parts, max(1, round(tasks / user_parts))


#: Items that are packed into one row.
ITEMS_PER_BLOCK = 2**19


def _search_blocks(users: DataFrame, items: DataFrame, k: int, unit: bool, user_col: str, item_col: str, tie: float,
                   n_users: int, n_items: int, tasks: int) -> DataFrame:
    """Exact lists from a cross join of packed items with packed users, one task for each part of the users.

    Items are shuffled and packed once; tasks read them block by block, so no copies are written for the parts of users.
    """
    user_parts = max(math.ceil(n_users / USERS_PER_TASK), min(tasks, math.ceil(n_users * n_items / PAIRS_PER_TASK)), 1)
    people = users.where(F.col("features").isNotNull()).select(
        F.col(user_col).alias("user"), F.col("features").cast("array<double>").alias("features"))
    people = people.repartition(user_parts, "user").mapInArrow(pack_users, "users binary, vectors binary")
    catalogue = items.where(F.col("features").isNotNull()).select(
        F.col(item_col).alias("item"), F.col("features").cast("array<double>").alias("features"))
    catalogue = catalogue.repartitionByRange(max(1, math.ceil(n_items / ITEMS_PER_BLOCK)), "item").sortWithinPartitions("item")
    blocks = catalogue.mapInArrow(lambda batches: pack_items(batches, unit),
                                  "block long, keys array<string>, items binary, near binary, sizes binary").persist(StorageLevel.DISK_ONLY)
    found = blocks.coalesce(1).crossJoin(people.hint("shuffle_replicate_nl")).mapInArrow(
        lambda batches: best_of_blocks(batches, k, unit, tie), "user long, position int, item string, score double")
    return found.select(F.col("user").alias(user_col), "position", F.col("item").alias(item_col), "score")


def exact_top_k(users: DataFrame, items: DataFrame, k: int, metric: str = "dot",
                user_col: str = USER, item_col: str = TRACK, skip: DataFrame | None = None,
                tie: float = TIE) -> DataFrame:
    """Exact top ``k`` over the whole catalogue: ``user, position, item, score``.

    Pairs of user and item in ``skip`` are never listed; the next best take their place.

    With ``metric='cosine'`` users and items with all-zero vectors are left
    out, since their angle is undefined.

    Items pass by their users' lists (see :mod:`encore.operators.best_lists`), so what a task holds and writes depends on
    its users, not on the catalogue. Both tables are counted first.
    """
    if metric == "cosine":
        users = users.where(~is_zero_vector("features"))
        items = items.where(~is_zero_vector("features"))
    tasks = 3 * users.sparkSession.sparkContext.defaultParallelism
    n_users, n_items = users.count(), items.count()
    if skip is None:
        return _search_blocks(users, items, k, metric == "cosine", user_col, item_col, tie, n_users, n_items, tasks)
    user_parts, item_parts = _search_grid(n_users, n_items, k, tasks)
    user_part = F.pmod(F.xxhash64(user_col), F.lit(user_parts)).cast("int") * item_parts
    item_part = F.pmod(F.xxhash64(item_col), F.lit(item_parts)).cast("int")
    every = lambda n, step: F.explode(F.sequence(F.lit(0), F.lit((n - 1) * step), F.lit(step)))
    rows = users.select(every(item_parts, 1).alias("part"), user_part.alias("_own"), F.col(user_col).alias("user"),
                        F.col("features").cast("array<double>").alias("vector")).withColumn("part", F.col("part") + F.col("_own")).drop("_own")
    rows = rows.unionByName(
        items.select(every(user_parts, item_parts).alias("part"), item_part.alias("_own"), F.col(item_col).alias("item"), "features")
        .withColumn("part", F.col("part") + F.col("_own")).drop("_own"), allowMissingColumns=True)
    if skip is not None:
        rows = rows.unionByName(skip.select(
            (user_part + item_part).alias("part"), F.col(user_col).alias("user"), F.col(item_col).alias("item")), allowMissingColumns=True)
    placed = rows.repartitionById(user_parts * item_parts, "part").select("user", "item", "vector", "features")
    # Users have no item and come first; an item comes after the pairs that bar it.
    ordered = placed.sortWithinPartitions(F.asc_nulls_first("item"), F.asc_nulls_last("user"))
    found = ordered.mapInArrow(lambda batches: best_of_stream(batches, k, metric == "cosine", tie),
                               "user long, position int, item string, score double")
    lists = found.select(F.col("user").alias(user_col), "position", F.col("item").alias(item_col), "score")
    return lists if item_parts == 1 else rank_candidates(lists, k, user_col, item_col, repeats=False, tie=tie)


ship_with_tasks(sys.modules[__name__])
