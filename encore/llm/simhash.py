"""Near-duplicate texts by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints within ``distance`` bits agree closely in at least one of several groups of bits.
Correlated bits share a group, and each group gets its own allowed distance: a dynamic program over
the expected number of candidates picks groups and distances. Fingerprints meet under the keys of the
groups and are checked in full. Equal fingerprints are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.storage import saved

BITS = 64
BLOCK = 8
#: Fingerprints under one key beyond which they meet by shared neighbours instead of pair by pair.
CROWD = 200


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in joined), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of every text (doc_id, fp); a null text counts as empty."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(x, shingle) for x in batch], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), hashed(F.coalesce(F.col(text), F.lit(""))).alias("fp"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bit_pairs(nodes: DataFrame) -> np.ndarray:
    """How often two bits are set together, over all fingerprints."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float64) @ bits
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "both": total.ravel()})

    rows = nodes.select("fp").mapInPandas(partial, "i int, j int, both double").groupBy("i", "j").agg(F.sum("both"))
    out = np.zeros((BITS, BITS))
    for i, j, both in rows.collect():
        out[i, j] = both
    return out


def correlated_blocks(both: np.ndarray, total: int) -> list[list[int]]:
    """Eight blocks of eight bits, each filled with the bits that correlate most with its first."""
    share = both / max(total, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    tied = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    free, blocks = list(range(BITS)), []
    while free:
        block = sorted(free, key=lambda b: (b != free[0], -tied[free[0], b], b))[:BLOCK]
        blocks.append(block)
        free = [b for b in free if b not in block]
    return blocks


def allot(near: list[np.ndarray], total: int, distance: int) -> list[tuple[int, int, int]]:
    """Groups of blocks and their allowed distances, as (first, end, allowed), at least expected work.

    ``near[s][d]``: chance that two fingerprints differ in d bits of block s. If the allowed distances
    plus one sum to ``distance`` + 1, no pair within ``distance`` differs by more in every group.
    """
    pairs = total * total / 2

    def work(first: int, end: int, share: int) -> float:
        odds = np.ones(1)
        for s in range(first, end):
            odds = np.convolve(odds, near[s])[:share]
        return pairs * odds.sum() + total * sum(comb(BLOCK * (end - first), k) for k in range(share))

    best: dict[tuple[int, int], tuple[float, list]] = {(0, 0): (0.0, [])}
    for end in range(1, len(near) + 1):
        for spent in range(distance + 2):
            options = [
                (cost + (work(first, end, spent - had) if spent > had else 0.0),
                 groups + ([(first, end, spent - had - 1)] if spent > had else []))
                for (first, had), (cost, groups) in best.items() if first < end and had <= spent
            ]
            if options:
                best[end, spent] = min(options)
    return best[len(near), distance + 1][1]


def plan_search(nodes: DataFrame, distance: int) -> list[tuple[int, int]]:
    """The groups to search, as (bit mask, allowed distance), from counts over all fingerprints."""
    both = _bit_pairs(nodes)
    total = nodes.count()
    blocks = correlated_blocks(both, total)
    bit = lambda b, place: F.shiftleft(F.shiftrightunsigned("fp", b).bitwiseAND(F.lit(1)), place)
    value = lambda block: sum((bit(b, i) for i, b in enumerate(block[1:], 1)), bit(block[0], 0))
    counts = np.zeros((len(blocks), 1 << BLOCK))
    sections = F.array(*[F.struct(F.lit(s).alias("s"), value(block).cast("int").alias("v")) for s, block in enumerate(blocks)])
    for s, v, n in nodes.select(F.explode(sections).alias("x")).groupBy("x.s", "x.v").count().collect():
        counts[s, v] = n
    apart = np.bitwise_count(np.arange(1 << BLOCK)[:, None] ^ np.arange(1 << BLOCK)[None, :])
    odds = counts / max(total, 1)
    near = [np.array([o @ (apart == d) @ o for d in range(distance + 1)]) for o in odds]
    mask = lambda first, end: sum(1 << b for block in blocks[first:end] for b in block)
    return [(mask(first, end), allowed) for first, end, allowed in allot(near, total, distance)]


def _flips(mask: int, most: int) -> Column:
    """All ways to flip up to ``most`` bits of a mask."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return F.array(*[F.lit(_signed(sum(c))).cast("long") for k in range(most + 1) for c in combinations(bits, k)])


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between nodes (fp, node) that connect all fingerprints within ``distance`` bits.

    Fingerprints under a crowded key are not paired: each is listed under the values around it, and all
    that share a value are within reach of the smallest of them, so one link each suffices.
    """
    plan = plan_search(nodes, distance)
    key = lambda mask: F.col("fp").bitwiseAND(F.lit(_signed(mask)))
    homes = nodes.select("fp", "node", F.explode(F.array(*[
        F.struct(F.lit(g).alias("part"), key(mask).alias("key")) for g, (mask, _) in enumerate(plan)])).alias("x")
    ).select("fp", "node", "x.part", "x.key")

    def around_key(g: int, mask: int, allowed: int) -> Column:
        return F.transform(_flips(mask, allowed), lambda f: F.struct(
            F.lit(g).alias("part"), key(mask).bitwiseXOR(f).alias("key")))

    probes = nodes.select("fp", "node", F.explode(F.flatten(F.array(*[
        around_key(g, mask, allowed) for g, (mask, allowed) in enumerate(plan)]))).alias("x")
    ).select(F.col("fp").alias("fp2"), F.col("node").alias("node2"), "x.part", "x.key")
    crowded = saved(homes.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key"), "crowded")
    pairs = (
        homes.join(crowded, ["part", "key"], "left_anti").join(probes, ["part", "key"])
        .where((F.col("fp") < F.col("fp2")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= distance))
        .select(F.col("node").alias("a"), F.col("node2").alias("b")).distinct()
    )
    busy = probes.join(crowded, ["part", "key"]).select(F.col("fp2").alias("fp"), F.col("node2").alias("node")).distinct()
    every = (1 << BITS) - 1
    around = lambda most: F.transform(_flips(every, most), lambda f: F.col("fp").bitwiseXOR(f))
    inner = distance // 2
    # Of two fingerprints within reach, one lists a shared value among its close ones and both among the wider.
    shared = (
        busy.select("node", F.explode(around(distance - inner)).alias("value"), "fp")
        .withColumn("close", F.bit_count(F.col("fp").bitwiseXOR(F.col("value"))) <= inner)
        .groupBy("value").agg(F.min(F.when(F.col("close"), F.col("node"))).alias("a"), F.collect_list("node").alias("nodes"))
        .where(F.col("a").isNotNull() & (F.size("nodes") > 1))
        .select("a", F.explode("nodes").alias("b")).where("a != b").distinct()
    )
    return pairs.unionByName(shared)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and class of every text: (doc_id, fp, component_id), one row per input row.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most ``distance``
    bits. Null and empty texts have fingerprint 0 and are linked like others; repeated rows fall in one
    class; other columns are ignored; an empty table gives an empty result.
    """
    rows = saved(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    nodes = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    found = components(near_links(nodes, distance), "a", "b") if nodes.take(1) else None
    if found is None:
        return rows.withColumn("component_id", F.col("doc_id"))
    classes = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Every text's fingerprint in hexadecimal and its class, for 3-word shingles and 2 bits."""
    return near_duplicates(docs, shingle=3, distance=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate class, with all its columns.

    Rows are told apart by id and text, so different texts stay though they share an id or have none.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                   F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"))
    keyed = docs.withColumn("__row", row)
    kept = near_duplicates(keyed, doc_id="__row").where("doc_id = component_id").select(F.col("doc_id").alias("__row")).distinct()
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
