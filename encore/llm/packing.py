"""Packing tokenized documents into fixed windows with as little padding as possible.

Documents give full windows first. What is left of each has a length below the window, and the counts
of these lengths are all that the plan needs: combinations of two or three lengths that fill a window
exactly get repeat counts by non-negative least squares, rounded down to what is there. The rest is
laid end to end and cut at the windows' borders. Every piece then finds its place from its length and
its rank among pieces of that length, so no task needs to see more than its own rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import saved
from encore.llm.word_pieces import GROUP_CHARS, word_pieces
from encore.llm.words import in_groups

WINDOW = 4096
END_ID = 2
#: Sequences of full windows are numbered per task, from this much times the task's number plus one.
TASK_ROOM = 1 << 40
PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _filling(counts: np.ndarray, window: int, common: int) -> np.ndarray:
    """Combinations of two and three present lengths that sum to the window; 0 fills the third place.

    Triples contain at least one of the ``common`` most frequent lengths, which bounds their number.
    """
    lengths = np.flatnonzero(counts)
    pairs = lengths[(2 * lengths <= window)]
    pairs = pairs[counts[window - pairs] > 0]
    found = [np.column_stack([pairs, window - pairs, np.zeros_like(pairs)])]
    frequent = lengths[np.argsort(-counts[lengths], kind="stable")][:common]
    for a in frequent:
        b = lengths[lengths < window - a]
        c = window - a - b
        ok = (b <= c) & (counts[c] > 0)
        found.append(np.column_stack([np.full(ok.sum(), a), b[ok], c[ok]]))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def solve_counts(counts: np.ndarray, combos: np.ndarray, steps: int = 200) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the length counts."""
    size = len(counts)
    want = counts.astype(float)
    want[0] = 0
    gather = lambda v: v[combos].sum(1)
    spread = lambda x: np.bincount(combos.ravel(), np.repeat(x, 3), size)
    free = np.append(0.0, np.ones(size - 1))
    x = np.full(len(combos), want.sum() / max(3 * len(combos), 1))
    target = gather(want)
    for _ in range(steps):
        x *= target / np.maximum(gather(spread(x) * free), 1e-12)
    return x


@dataclass(frozen=True)
class Plan:
    """Where pieces go, by length and rank.

    Slots are sorted by ``key`` (length and first rank); each sends consecutive ranks to consecutive
    sequences at one ``offset``. Ranks from ``packed[length]`` on are laid end to end from ``base``.
    """

    window: int
    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    packed: np.ndarray
    base: np.ndarray
    first_loose: int
    loose: int


def make_plan(counts: np.ndarray, window: int, common: int = 48) -> Plan:
    """Plan the windows for ``counts[length]`` pieces of each length below the window."""
    combos = _filling(counts, window, common)
    repeat = solve_counts(counts, combos)
    left, slots, sequence = counts.copy(), [], 0
    left[0] = 0
    used = np.zeros_like(counts)
    order = np.argsort(-repeat, kind="stable")
    # First the solved counts rounded down, then whatever the remaining pieces still allow.
    for limit in (np.floor(repeat), np.full(len(combos), np.inf)):
        for i in order:
            parts, times = np.unique(combos[i][combos[i] > 0], return_counts=True)
            n = int(min(limit[i], (left[parts] // times).min()))
            if n <= 0:
                continue
            at = 0
            for length in combos[i][combos[i] > 0]:
                slots.append((length, used[length], sequence, at))
                used[length] += n
                left[length] -= n
                at += length
            sequence += n
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    amount = left * np.arange(len(counts))
    base = np.cumsum(amount[::-1])[::-1] - amount
    return Plan(window, (table[:, 0] << 44) + table[:, 1], table[:, 2] - table[:, 1], table[:, 3], used, base,
                sequence, int(amount.sum()))


def loose_borders(plan: Plan, start: int, end: int) -> list[tuple[int, int, int, int]]:
    """Cuts of a piece laid from ``start`` to ``end``: (from, to, sequence, offset).

    Windows are full up to the last, whose tokens are split into lengths that are powers of two and so
    need no padding.
    """
    full = plan.loose // plan.window * plan.window
    out, at = [], start
    while at < end:
        if at < full:
            low, size, number = at // plan.window * plan.window, plan.window, at // plan.window
        else:
            low, number, rest = full, full // plan.window, plan.loose - full
            while True:
                size = 1 << (rest.bit_length() - 1)
                if at < low + size:
                    break
                low, number, rest = low + size, number + 1, rest - size
        stop = min(end, low + size)
        out.append((at - start, stop - start, plan.first_loose + number, at - low))
        at = stop
    return out


def pack(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Pack the tokens of all texts, each followed by an end token, into sequences of ``window`` tokens.

    Returns a row per piece: doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset. Pieces of a document cover its tokens without overlap,
    and those of a sequence follow each other without a gap. Null and empty texts are a single end
    token; repeated rows are packed each; other columns are ignored; no rows give no pieces.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def tokenized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = word_pieces(vocabulary)
        task, windows, ranks = TaskContext.get().partitionId(), 0, np.zeros(window, np.int64)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            texts = (x for group in in_groups(batch["text"], GROUP_CHARS) for x in pieces.encode_all(group))
            for key, found in zip(batch["doc_id"], texts):
                ids = found.tobytes() + end
                n = len(ids) // 4
                full, tail = divmod(n, window)
                sums = [zlib.crc32(ids[4 * window * i:4 * window * (i + 1)]) for i in range(full)]
                rest = ids[4 * window * full:]
                rows.append((key, n, sums, windows, tail, int(ranks[tail]), zlib.crc32(rest), rest, task))
                windows += full
                ranks[tail] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "sums", "windows", "tail", "rank", "crc", "ids", "task"])

    coded = saved(
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(
            tokenized, f"doc_id {id_type}, doc_tokens long, sums array<long>, windows long, tail int, rank long, "
                       "crc long, ids binary, task int"),
        "tokens",
    )
    tails = coded.where("tail > 0").groupBy("tail", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tails.select("tail", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = np.zeros(window, np.int64)
    for length, n in tails.groupBy("tail").agg(F.sum("n")).collect():
        counts[length] = n
    plan = make_plan(counts, window)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            length = batch["tail"].to_numpy(np.int64)
            rank = batch["rank"].to_numpy() + batch["earlier"].to_numpy()
            slot = np.searchsorted(plan.key, (length << 44) + rank, "right") - 1
            for i, row in enumerate(batch.itertuples(index=False)):
                start, size, k = row.doc_tokens - row.tail, int(length[i]), int(rank[i])
                if k < plan.packed[size]:
                    out.append((row.doc_id, start, size, row.crc, row.doc_tokens,
                                int(plan.sequence[slot[i]]) + k, int(plan.offset[slot[i]])))
                    continue
                at = int(plan.base[size]) + size * (k - int(plan.packed[size]))
                for a, b, sequence, offset in loose_borders(plan, at, at + size):
                    out.append((row.doc_id, start + a, b - a, zlib.crc32(row.ids[4 * a:4 * b]), row.doc_tokens, sequence, offset))
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    full = coded.select("doc_id", "doc_tokens", "windows", "task", F.posexplode("sums").alias("i", "ids_crc32")).select(
        "doc_id", (F.col("i") * F.lit(window)).cast("long").alias("start"), F.lit(window).cast("long").alias("length"),
        "ids_crc32", "doc_tokens",
        ((F.col("task") + 1) * F.lit(TASK_ROOM) + F.col("windows") + F.col("i")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    ranked = coded.where("tail > 0").select("doc_id", "doc_tokens", "tail", "rank", "crc", "ids", "task").join(offsets, ["tail", "task"])
    return full.unionByName(ranked.mapInPandas(placed, PIECES.format(id=id_type)))
