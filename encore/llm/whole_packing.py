"""Packing whole documents into windows, cutting only those longer than a window.

How many pieces there are of each length is all that a plan needs. Patterns of two or three lengths that
fill a window are given repeat counts by non-negative least squares against these numbers, and the counts
are rounded. What they leave is packed greedily, longest piece first. A plan has at most a few entries for
each pattern, so its size follows the window and not the documents. A piece finds its place from its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import saved
from encore.llm.word_pieces import byte_letters
from encore.llm.words import only

WINDOW = 2048
END_ID = 0
#: Patterns of three contain one of so many most frequent lengths, which bounds their number.
COMMON = 64
#: Steps of the least squares.
STEPS = 200
#: Pieces as long as the window are numbered per task, from this much times the task's number plus one.
TASK_ROOM = 1 << 40
#: What is kept of a document: the length of its first piece if that is shorter than the window (else 0) and the
#: place among those of this length, a checksum for each piece, the full windows before it, and the task it was in.
CODED = pa.struct({"rest": pa.int64(), "sums": pa.list_(pa.int64()), "rank": pa.int64(), "windows": pa.int64(), "task": pa.int32()})
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file of the ``tokenizers`` library.

    Merging by rank gives the library's ids as long as ids follow the order of the merges, which is checked.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab = spec["model"]["vocab"]
    made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if made != sorted(made):
        raise ValueError(f"{path}: ids don't follow the order of the merges")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    ranks = {bytes(byte[x] for x in token): rank for token, rank in vocab.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def patterns(counts: np.ndarray, common: int = COMMON) -> np.ndarray:
    """Pairs and triples of present lengths that sum to the window; 0 stands for no third length."""
    window = len(counts) - 1
    present = np.flatnonzero(counts[:window])
    low = present[2 * present <= window]
    found = [np.column_stack([np.zeros_like(low), low, window - low])]
    for a in present[np.argsort(-counts[present], kind="stable")][:common]:
        b = present[2 * present <= window - a]
        found.append(np.sort(np.column_stack([np.full_like(b, a), b, window - a - b]), axis=1))
    every = np.unique(np.concatenate(found), axis=0)
    return every[((every == 0) | (counts[every] > 0)).all(axis=1) & (every[:, 1] > 0)]


def fitted(counts: np.ndarray, chosen: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often each pattern should repeat, by multiplicative steps of non-negative least squares."""
    def of_patterns(by_length: np.ndarray) -> np.ndarray:
        return by_length[chosen].sum(axis=1)

    def of_lengths(by_pattern: np.ndarray) -> np.ndarray:
        sums = np.bincount(chosen.ravel(), np.repeat(by_pattern, chosen.shape[1]), len(counts))
        sums[0] = 0
        return sums

    target = of_patterns(np.append(0.0, counts[1:]))
    repeats = target / max(target.sum(), 1) * counts.sum()
    for _ in range(steps):
        repeats *= target / np.maximum(of_patterns(of_lengths(repeats)), 1e-12)
    return repeats


def greedy(counts: np.ndarray) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Fill windows with the longest piece that still fits, again and again, until ``counts`` are zero.

    Yields what lies in a window, as (length, number), and how many windows in a row look like this.
    """
    window = len(counts) - 1
    while len(present := np.flatnonzero(counts)):
        room, inside, at = window, [], len(present)
        while (at := bisect_right(present, room, 0, at)) > 0:
            at -= 1
            length = int(present[at])
            number = min(int(counts[length]), room // length)
            inside.append((length, number))
            room -= length * number
        times = min(int(counts[length]) // number for length, number in inside)
        for length, number in inside:
            counts[length] -= number * times
        yield inside, times


@dataclass(frozen=True)
class Places:
    """Where pieces go. Entries are sorted by ``key``, which holds a length and the first rank they are for.

    ``together`` pieces of the length lie side by side in a sequence, from ``offset`` on; the next ones go to
    the sequence after it.
    """

    key: np.ndarray
    first: np.ndarray
    together: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        entry = np.searchsorted(self.key, (length << 44) + rank, "right") - 1
        row, place = np.divmod(rank - self.first[entry], self.together[entry])
        return self.sequence[entry] + row, self.offset[entry] + place * length


def plan(counts: np.ndarray, common: int = COMMON) -> Places:
    """Places for ``counts[length]`` pieces of each length; the last length is the window."""
    left, used = counts.copy(), np.zeros_like(counts)
    entries, sequences = [], 0

    def put(inside: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, number in inside:
            entries.append((length, used[length], number, sequences, offset))
            used[length] += number * times
            offset += length * number
        sequences += times

    chosen = patterns(counts, common)
    # Each pattern takes on what rounding left of those before it, which have the same longest piece.
    chosen = chosen[np.lexsort(chosen.T)]
    repeats = np.diff(np.floor(np.cumsum(fitted(counts, chosen)) + 0.5), prepend=0).astype(np.int64)
    for pattern, wanted in zip(chosen[repeats > 0], repeats[repeats > 0]):
        lengths, numbers = np.unique(pattern[pattern > 0], return_counts=True)
        times = int(min(wanted, (left[lengths] // numbers).min()))
        if times:
            left[lengths] -= numbers * times
            put([*zip(lengths.tolist(), numbers.tolist())], times)
    for inside, times in greedy(left):
        put(inside, times)
    table = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    return Places((table[0] << 44) + table[1], *table[1:])


def pack_whole(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Pack the tokens of all texts, each followed by an end token, into few sequences of at most ``window``.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can read. Returns a row per piece:
    doc_id, piece, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and
    offset. Only a document longer than the window is cut; its first piece takes what full windows leave.
    Null and empty texts are a single end token; repeated rows are packed each; other columns are ignored;
    no rows give no pieces.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = only(byte_level_encoding, vocabulary), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4")
        ranks, windows = [0] * window, 0
        for batch in batches:
            rows = []
            for content in batch["text"]:
                found = encoding.encode_to_numpy(content.as_py(), allowed_special="all")
                ids = np.append(found, end).astype("<u4", copy=False)
                full, rest = divmod(len(ids), window)
                borders = [*([0] if rest else []), *range(rest, len(ids) + 1, window)]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(borders, borders[1:])]
                rows.append({"rest": rest, "sums": sums, "rank": ranks[rest], "windows": windows, "task": task})
                ranks[rest] += 1
                windows += full
            yield pa.RecordBatch.from_struct_array(pa.array(rows, CODED)).add_column(0, "doc_id", batch["doc_id"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    coded = saved(
        texts.mapInArrow(tokenized, f"doc_id {id_type}, rest long, sums array<long>, rank long, windows long, task int"),
        "whole-pieces",
    )
    by_task = coded.where("rest > 0").groupBy("rest", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("rest", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(window + 1, np.int64)
    for length, n in by_task.groupBy("rest").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    places = plan(counts)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy() + batch["before"].to_numpy()
            sequence, offset = places.of(batch["length"].to_numpy(), rank)
            yield batch.drop_columns(["rank", "before"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    columns = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    first = coded.where("rest > 0").join(before, ["rest", "task"]).select(
        "doc_id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), F.col("rest").alias("length"),
        F.col("sums")[0].alias("ids_crc32"), "rank", "before",
    ).mapInArrow(placed, f"{columns}, sequence_id long, offset long")
    short = (F.col("rest") > 0).cast("int")
    full = coded.select("*", F.posexplode("sums").alias("piece", "ids_crc32")).where(F.col("piece") >= short).select(
        "doc_id", "piece", (F.col("rest") + (F.col("piece") - short) * F.lit(window)).alias("start"),
        F.lit(window).cast("long").alias("length"), "ids_crc32",
        ((F.col("task") + 1) * F.lit(TASK_ROOM) + F.col("windows") + F.col("piece") - short).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return first.unionByName(full)
