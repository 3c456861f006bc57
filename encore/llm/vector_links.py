"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least c are at most 2 - 2c apart in squared distance. After a rotation
that spreads this distance evenly, the components are split into blocks; in at least one block two
such vectors are within the block's share of it. Each block is searched by a range join on its first
component: vectors lie in cells as wide as the block's radius, and only equal and adjacent cells meet.
Cells are salted to a bounded size. Pairs within a block's share are verified in full, and count in the
first block that finds them, so no list of pairs is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from encore.llm.components import components
from encore.llm.storage import saved
from encore.llm.vector_blocks import stacked, usable

BLOCKS = 4
CHUNK = 8192
#: The search radius is wider than the share by this much, so that rounding loses no pair.
SLACK = 1 + 1e-9


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _turned(vectors: np.ndarray) -> np.ndarray:
    """Rotated unit vectors. The scale is taken out first, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)) @ rotation(vectors.shape[1])


def _borders(size: int) -> np.ndarray:
    """First component of each block, and the end."""
    return np.unique(np.linspace(0, size, min(BLOCKS, size) + 1).astype(int))


def _shares(size: int, cosine: float) -> np.ndarray:
    """Each block's share of the squared distance between linked vectors."""
    return (2 - 2 * cosine) * SLACK * np.diff(_borders(size)) / size


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of a with the same row of b, as exactly as a double can hold it."""
    a, b = (np.asarray(x, np.longdouble) / np.abs(x).max(1, keepdims=True) for x in (a, b))
    return ((a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))).astype(np.float64)


def _linked(a: np.ndarray, b: np.ndarray, given_a: np.ndarray, given_b: np.ndarray, block: int, cosine: float) -> np.ndarray:
    """Which rows of a and b are linked and found in this block but in none before it.

    Rotated vectors tell except for pairs at the very limit, which are decided on the vectors as given.
    """
    borders, allowed = _borders(a.shape[1]), _shares(a.shape[1], cosine)

    def apart(s: int) -> np.ndarray:
        x, y = a[:, borders[s]:borders[s + 1]], b[:, borders[s]:borders[s + 1]]
        return (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)

    alike = a @ b.T
    linked = alike >= cosine
    i, j = np.nonzero(np.abs(alike - cosine) < 1e-12)
    for k in range(0, len(i), 100_000):
        r, c = i[k:k + 100_000], j[k:k + 100_000]
        linked[r, c] = cosines(given_a[r], given_b[c]) >= cosine
    linked &= apart(block) <= allowed[block]
    for earlier in range(block):
        linked &= apart(earlier) > allowed[earlier]
    return linked


def _groups(near: np.ndarray) -> Iterator[np.ndarray]:
    """Connected groups of rows, from packed rows of a symmetric link matrix."""
    n = len(near)
    free = near.any(1)
    while free.any():
        front = np.array([free.argmax()])
        group = np.zeros(n, bool)
        group[front] = True
        while len(front):
            reached = np.unpackbits(np.bitwise_or.reduce(near[front]), count=n).astype(bool) & ~group
            group |= reached
            front = np.flatnonzero(reached)
        free &= ~group
        yield np.flatnonzero(group)


def _by_range(rows: pd.DataFrame, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors as given and rotated vectors, by ascending first component of the block."""
    given = stacked(rows["vector"])
    turned = _turned(given)
    order = np.argsort(turned[:, _borders(given.shape[1])[block]], kind="stable")
    return rows["vec_id"].to_numpy()[order], given[order], turned[order]


def link_chunks(left: pd.DataFrame, right: pd.DataFrame | None, block: int, cosine: float, step: int = 512) -> pd.DataFrame:
    """Links within one chunk, or between two: for each linked vector, how many and a member of its group.

    Some rows at a time (``step``, a multiple of 8) meet those whose first component is in reach. In single precision, one
    matrix product shows which rows have others near in the block; only these are looked at closely.
    """
    ids, given_a, a = _by_range(left, block)
    ids_b, given_b, b = (ids, given_a, a) if right is None else _by_range(right, block)
    shift = 0 if right is None else len(a)
    ids = ids if right is None else np.concatenate([ids, ids_b])
    n, borders, allowed = len(ids), _borders(a.shape[1]), _shares(a.shape[1], cosine)[block]
    x, y = (v[:, borders[block]:borders[block + 1]] for v in (a, b))
    # |x - y|² is within the share if x·y - |y|²/2 is at least (|x|² - share) / 2.
    least = (((x * x).sum(1) - allowed - 1e-5) / 2).astype(np.float32)
    rough_x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    rough_y = np.column_stack([y, (y * y).sum(1) / -2]).astype(np.float32)
    reach = np.sqrt(allowed) + 1e-6
    near = np.zeros((n, (n + 7) // 8), np.uint8)
    for i in range(0, len(a), step):
        rows = slice(i, min(i + step, len(a)))
        low, high = np.searchsorted(y[:, 0], [x[i, 0] - reach, x[rows.stop - 1, 0] + reach])
        if right is None:
            low = i  # rows before these have met them already
        if low >= high:
            continue
        scores = rough_x[rows] @ rough_y[low:high].T
        if right is None:
            np.fill_diagonal(scores, -np.inf)
        some = np.flatnonzero(scores.max(axis=1) >= least[rows])
        if not len(some):
            continue
        others = low + np.flatnonzero((scores[some] >= least[i + some, None]).any(axis=0))
        found = _linked(a[i + some], b[others], given_a[i + some], given_b[others], block, cosine)
        if right is None:
            found &= (i + some)[:, None] != others
        if found.any():
            wide = np.zeros((rows.stop - i, n), bool)
            wide[np.ix_(some, shift + others)] = found
            near[rows] |= np.packbits(wide, axis=1)
            back = np.zeros((len(others), rows.stop - i), bool)
            back[:, some] = found.T
            back = np.packbits(back, axis=1)
            near[shift + others, i // 8:i // 8 + back.shape[1]] |= back
    links = np.bitwise_count(near).sum(1, dtype=np.int64)
    head = ids.copy()
    for group in _groups(near):
        head[group] = ids[group].min()
    some = links > 0
    return pd.DataFrame({"vec_id": ids[some], "links": links[some], "head": head[some]})


def link_vectors(vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and class of every vector: (vec_id, n_links, component_id), one row per input row.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``; ``component_id`` is the
    smallest id reachable over links. Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, nor do vectors of different length. Ids are expected to be unique;
    other columns are ignored; an empty table gives an empty result.
    """
    own = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    valid = own.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                turned, borders = _turned(stacked(rows["vector"])), _borders(size)
                at = np.floor(turned[:, borders[:-1]] / np.sqrt(_shares(size, cosine))).astype(np.int32)
                yield rows.assign(cells=[*at])

    celled = saved(valid.mapInPandas(cells, StructType([*valid.schema, StructField("cells", ArrayType(IntegerType()))])), "cells")
    placed = celled.select("vec_id", "vector", "size", F.posexplode("cells").alias("block", "cell"))
    place = ["size", "block", "cell"]
    parts = placed.groupBy(*place).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"))
    salted = placed.join(parts, place).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    chunk = parts.select(*place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    left = chunk.select("size", "block", F.col("cell").alias("cell_a"), F.col("part").alias("part_a"))
    right = chunk.select("size", "block", F.col("cell").alias("cell_b"), F.col("part").alias("part_b"))
    meetings = saved(left.join(right, ["size", "block"]).where(
        (F.col("cell_b") == F.col("cell_a") + 1)
        | ((F.col("cell_b") == F.col("cell_a")) & (F.col("part_a") <= F.col("part_b")))), "meetings")
    pair = ["size", "block", "cell_a", "part_a", "cell_b", "part_b"]
    side = lambda s: salted.join(
        meetings.withColumns({"cell": F.col(f"cell_{s}"), "part": F.col(f"part_{s}")}), [*place, "part"]
    ).where((F.lit(s) == "a") | (F.col("cell_a") != F.col("cell_b")) | (F.col("part_a") != F.col("part_b"))
    ).select(*pair, F.lit(s).alias("side"), "vec_id", "vector")

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows[rows["side"] == "a"], rows[rows["side"] == "b"]
        alone = key[2:4] == key[4:6]
        if not len(first) or not (alone or len(second)):
            return pd.DataFrame({"vec_id": [], "links": [], "head": []})
        return link_chunks(first, None if alone else second, int(key[1]), cosine)

    id_type = vectors.schema[vec_id].dataType.simpleString()
    found = saved(side("a").unionByName(side("b")).groupBy(*pair).applyInPandas(
        compared, f"vec_id {id_type}, links long, head {id_type}"), "found")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    classes = components(found.select("vec_id", "head"), "vec_id", "head").withColumnRenamed("node", "vec_id")
    return own.select("vec_id").join(counts, "vec_id", "left").join(classes, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def vector_link_report(vectors: DataFrame) -> DataFrame:
    """Every vector with its links at a cosine of 0.9, its class, and whether it is the one to keep."""
    return link_vectors(vectors, 0.9).withColumn("kept", F.col("vec_id") == F.col("component_id"))
