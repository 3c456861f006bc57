"""Exact top-k search by inner product with an M-tree.

Vectors of a bounded block form a tree of pages. Each page has a centre, a covering radius and its
distance to the centre above it. For a query q, nothing in a page can score more than q·centre plus
|q| times the radius; with the distance to the centre above, that bound is known before q·centre is
computed. Many queries go through a tree together: each first opens the leaf with the best bound on its
way down, and then all pages whose bound beats its k-th score so far. A page is scored for all queries
that open it by one matrix product. Blocks are searched side by side and their best scores merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import saved
from encore.llm.vector_blocks import stacked, usable

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
PAGE = 128
FANOUT = 16
SCALE = 256


def build_pages(ids: np.ndarray, points: np.ndarray, page: int = PAGE) -> pd.DataFrame:
    """The tree over some points as rows: node, parent, centre, radius, to_parent, and a leaf's members.

    ``node`` 0 is the root. Members carry their distance to the centre, in ``spans``. Points that
    coincide cannot be told apart by a centre and are then split by their order.
    """
    out, todo = [], [(np.arange(len(ids)), -1, None)]
    while todo:
        rows, parent, above = todo.pop()
        own = points[rows]
        centre = own.mean(0)
        span = np.linalg.norm(own - centre, axis=1)
        leaf = len(rows) <= page
        node = len(out)
        out.append({
            "node": node, "parent": parent, "centre": centre, "radius": span.max(),
            "to_parent": 0.0 if above is None else float(np.linalg.norm(centre - above)),
            "ids": ids[rows] if leaf else ids[:0], "members": own.ravel() if leaf else points[:0].ravel(),
            "spans": span if leaf else span[:0],
        })
        if leaf:
            continue
        # Spread pivots: each is the point farthest from those before it.
        pivots, gap = [int(span.argmax())], np.full(len(rows), np.inf)
        for _ in range(FANOUT):
            gap = np.minimum(gap, np.linalg.norm(own - own[pivots[-1]], axis=1))
            pivots.append(int(gap.argmax()))
        share = np.argmin(-2 * own @ own[pivots].T + (own[pivots] ** 2).sum(1), axis=1)
        if (np.bincount(share) == len(rows)).any():
            share = np.arange(len(rows)) * 2 // len(rows)
        todo += [(rows[share == s], node, centre) for s in np.unique(share)]
    return pd.DataFrame(out)


class Tree:
    """A tree read back from its pages."""

    def __init__(self, pages: pd.DataFrame):
        pages = pages.sort_values("node")
        self.centre = stacked(pages["centre"])
        self.radius, self.to_parent = pages["radius"].to_numpy(), pages["to_parent"].to_numpy()
        self.ids, self.spans = [*pages["ids"]], [*pages["spans"]]
        self.members = [np.asarray(m).reshape(len(i), self.centre.shape[1]) for m, i in zip(pages["members"], self.ids)]
        parent = pages["parent"].to_numpy()
        self.children = [np.flatnonzero(parent == i) for i in range(len(pages))]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k best, equal scores by smaller id, without the query's own id.

        With fewer than k, the last scores are -inf.
        """
        best, best_ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        size = np.maximum(np.linalg.norm(queries, axis=1) * (1 + 1e-9), 1e-300)
        everything = (0, np.arange(len(queries)), queries @ self.centre[0])

        def least(rows: np.ndarray) -> np.ndarray:
            return best[rows, -1] - 1e-6 * (1 + np.abs(best[rows, -1]))

        def score_leaf(node: int, rows: np.ndarray, need: float) -> None:
            at = np.flatnonzero(self.spans[node] >= need)
            if not len(at):
                return
            ids, scores = self.ids[node][at], np.rint(queries[rows] @ self.members[node][at].T)
            some = np.flatnonzero(scores.max(axis=1) >= best[rows, -1])
            rows, scores = rows[some], scores[some]
            scores[own[rows, None] == ids] = -np.inf
            scores = np.hstack([best[rows], scores])
            ids = np.hstack([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
            order = np.lexsort((ids, -scores))[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

        first, todo = np.empty(len(queries), np.int64), [everything]
        while todo:
            node, rows, score = todo.pop()
            inner = self.children[node]
            if not len(inner):
                first[rows] = node
                score_leaf(node, rows, -np.inf)
                continue
            scores = queries[rows] @ self.centre[inner].T
            choice = (scores + size[rows, None] * self.radius[inner]).argmax(axis=1)
            todo += [(inner[c], rows[choice == c], scores[choice == c, c]) for c in np.unique(choice)]

        todo = [everything]
        while todo:
            node, rows, score = todo.pop()
            open_ = (score + size[rows] * self.radius[node] >= least(rows)) & (first[rows] != node)
            rows, score = rows[open_], score[open_]
            if not len(rows):
                continue
            # What is nearer to the centre than this can't help any of the queries.
            need = ((least(rows) - score) / size[rows]).min()
            if len(self.ids[node]):
                score_leaf(node, rows, need)
                continue
            inner = self.children[node]
            inner = inner[self.to_parent[inner] + self.radius[inner] >= need]
            scores = queries[rows] @ self.centre[inner].T
            todo += [(i, rows, scores[:, c]) for c, i in enumerate(inner)]
        return best, best_ids


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's k vectors with the highest inner product: query_id, rank, vec_id, score.

    Both tables hold whole-number components as doubles; ids are whole numbers. A query's own id is no
    candidate; equal scores rank by smaller id; with fewer candidates all are returned. Vectors that
    are null, empty or hold a null or non-finite component take no part, and only vectors of equal
    length are compared. Other columns are ignored; an empty table gives an empty result.
    """
    def blocked(df: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
        own = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        own = own.where(usable(F.col("vector"))).withColumn("size", F.size("vector"))
        parts = own.groupBy("size").agg(F.ceil(F.count("*") / rows).cast("int").alias("parts"))
        return own.join(F.broadcast(parts), "size").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")), parts

    points, _ = blocked(vectors, BLOCK_ROWS)
    asked, groups = blocked(queries, QUERY_ROWS)
    page = "node int, parent int, centre array<double>, radius double, to_parent double, ids array<long>, members array<double>, spans array<double>"

    def built(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pages = build_pages(rows["vec_id"].to_numpy(), stacked(rows["vector"]))
        return pages.assign(size=key[0], block=key[1])

    tree = saved(points.groupBy("size", F.col("part").alias("block")).applyInPandas(built, f"{page}, size int, block int"), "pages")

    def searched(key: tuple, rows: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(pages):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = rows["vec_id"].to_numpy()
        scores, ids = Tree(pages).search(stacked(rows["vector"]), own, k)
        query, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({
            "query_id": own[query], "vec_id": ids[query, place], "score": [int(s) for s in scores[query, place].tolist()]})

    # The saved pages tell which blocks there are, without another look at all vectors.
    blocks = tree.select("size", F.col("block").alias("block")).distinct()
    parts = groups.select("size", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    key = ["size", "part", "block"]
    best = (
        asked.join(F.broadcast(blocks), "size").groupBy(*key)
        .cogroup(tree.join(F.broadcast(parts), "size").groupBy(*key))
        .applyInPandas(searched, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k best partners of every vector whose id is divisible by ``every``, on components in 256ths."""
    # Rounding to the nearest and stepping down keeps infinities and NaN, which a whole-number floor would not.
    def down(x: Column) -> Column:
        near = F.rint(x)
        return near - F.when(near > x, 1.0).otherwise(0.0)

    whole = vectors.select("vec_id", F.transform("embedding", lambda x: down(x.cast("double") * SCALE)).alias("embedding"))
    return nearest(whole, whole.where(F.col("vec_id") % every == 0), k)
