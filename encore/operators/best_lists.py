"""Each user's best items, found in one pass over items that arrive in batches.

A block of users keeps its ``k`` best items so far. An item matters to a user only if it beats the last of them, so items
that lie close together are held against each user at once: their greatest length and the narrowest cone around them
bound every score among them. What may still win is scored roughly in single precision, and exactly only if that isn't
enough to rule it out. Lists equal those of scoring every pair.

Items are numbered in the order of their keys, and ties go to the smaller key. As long as items come in that order, a later
one has to be better, not just as good.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from encore.session import ship_with_tasks

#: Items looked at together: few at first, while most of them still enter the lists, then twice as many each time.
FIRST_ITEMS, MOST_ITEMS = 256, 2**19
#: Items of one cone, and users scored against them at once.
CONE_ITEMS, USERS_AT_ONCE = 512, 512
#: So many finds wait before they are sorted into the lists.
WAITING = 4_000_000


def close_together(vectors: np.ndarray, size: int = CONE_ITEMS) -> list[np.ndarray]:
    """Row numbers in parts of at most ``size``, halved again and again across the direction between far-apart vectors."""
    parts = [np.arange(len(vectors))]
    while len(parts[0]) > size:
        halves = []
        for part in parts:
            some = vectors[part[::max(1, len(part) // 128)]]
            one = some[np.argmin(some @ some[0])]
            height = vectors[part] @ (one - some[np.argmin(some @ one)])
            order = np.argpartition(height, len(part) // 2)
            # The larger half comes first, so the first part is the largest of all.
            halves += [part[order[len(part) // 2:]], part[order[:len(part) // 2]]]
        parts = halves
    return parts


class BestLists:
    """The ``k`` best items of each of some users among all items offered so far."""

    def __init__(self, vectors: np.ndarray, k: int, tie: float):
        self.vectors, self.k, self.tie = vectors, k, tie
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.units = vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.rough = self.units.astype(np.float32)
        self.floor = np.full(len(vectors), -np.inf)  # an item must score more than this
        self.bar = self.floor.copy()  # the k-th best score
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]  # user, item, score
        self.waiting = 0
        self.numbers, self.keys = np.empty(0, np.int64), pa.array([], pa.string())
        self.next = 0  # above all numbers so far

    def _settle(self) -> None:
        """Cut every list to its ``k`` best. Scores tie when neighbours in order differ by less than ``tie`` of them."""
        user, item, score = (np.concatenate(x) for x in zip(*self.found))
        order = np.argsort(-score)
        # Small integers are sorted by radix.
        order = order[np.argsort(user[order].astype(np.min_scalar_type(len(self.vectors))), kind="stable")]
        u, s = user[order], score[order]
        same = u[1:] == u[:-1]
        tied = same & ~((s[:-1] > s[1:]) & (s[:-1] - s[1:] >= self.tie * np.maximum(np.abs(s[:-1]), np.abs(s[1:]))))
        group = np.cumsum(np.append(True, ~tied)[:len(u)])
        rows = np.flatnonzero((np.append(False, tied) | np.append(tied, False))[:len(u)])
        order[rows] = order[rows][np.lexsort((item[order[rows]], group[rows]))]
        start = np.flatnonzero(np.append(True, ~same)[:len(u)])
        place = np.arange(len(u)) - np.repeat(start, np.diff(np.append(start, len(u))))
        last = place == self.k - 1
        self.bar[u[last]] = s[last]
        best = order[place < self.k]
        self.found, self.waiting = [(user[best], item[best], score[best])], 0

    def offer(self, keys: pa.Array, vectors: np.ndarray, barred: np.ndarray, first: int | None = None,
              parts: list[np.ndarray] | None = None) -> None:
        """Look at the next items, which come in the order of their keys.

        ``barred`` holds user × number of items + item of pairs to leave out, sorted. ``first`` is the first item's number,
        by default the next one. ``parts`` are the rows that lie close together, if they are known.
        """
        first = self.next if first is None else first
        slack = np.abs(self.bar, where=np.isfinite(self.bar), out=np.zeros(len(self.bar))) * self.tie
        self.floor = self.bar + slack if first >= self.next else np.nextafter(self.bar - 10 * slack, -np.inf)
        for part in close_together(vectors) if parts is None else parts:
            self._score(part, vectors[part], first, len(vectors), barred)
        self._settle()
        numbers = np.concatenate([self.numbers, first + np.arange(len(vectors))])
        order = np.argsort(numbers, kind="stable")
        self.numbers = np.unique(self.found[0][1])
        places = order[np.searchsorted(numbers, self.numbers, sorter=order)]
        self.keys = pa.concat_arrays([self.keys, keys]).take(pa.array(places))
        self.next = max(self.next, first + len(vectors))

    def _score(self, part: np.ndarray, items: np.ndarray, first: int, n_items: int, barred: np.ndarray) -> None:
        lengths = np.linalg.norm(items, axis=1)
        longest = lengths.max()
        axis = items.mean(axis=0)
        axis /= max(np.linalg.norm(axis), 1e-300)
        edge = np.clip(np.where(lengths > 0, items @ axis / np.maximum(lengths, 1e-300), -1).min(), -1, 1)
        angle = np.clip(self.units @ axis, -1, 1)
        closest = np.where(angle >= edge, 1, angle * edge + np.sqrt((1 - angle**2) * (1 - edge**2)))
        reach = (closest * np.where(closest > 0, longest, lengths.min()) + 1e-6 * longest) * self.lengths
        open_ = np.flatnonzero(~(reach <= self.floor))
        rough = (items / max(longest, 1e-300)).astype(np.float32).T
        error = 2.5e-7 * (items.shape[1] + 8)
        for at in range(0, len(open_), USERS_AT_ONCE):
            users = open_[at:at + USERS_AT_ONCE]
            least = self.floor[users] / np.maximum(self.lengths[users] * longest, 1e-300) - error
            least, scores = least.astype(np.float32), self.rough[users] @ rough
            # Few users find anything in a part, and a row's greatest score is found faster than its places above a limit.
            some = np.flatnonzero(scores.max(axis=1) > least)
            row, column = np.nonzero(scores[some] > least[some, None])
            user = users[some[row]]
            score = np.einsum("nd,nd->n", self.vectors[user], items[column])
            wins = score > self.floor[user]
            if len(barred):
                pair = user * n_items + part[column]
                wins &= barred[np.minimum(np.searchsorted(barred, pair), len(barred) - 1)] != pair
            self.found.append((user[wins], first + part[column[wins]], score[wins]))
            self.waiting += np.count_nonzero(wins)
            if self.waiting > WAITING:
                self._settle()
                # Items of this call come in any order, so one that ties with the last of a list may still take its place.
                inclusive = np.nextafter(self.bar - 10 * self.tie * np.abs(self.bar), -np.inf)
                self.floor = np.maximum(self.floor, inclusive)

    def lists(self) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """User (row number), position, key and score."""
        user, item, score = self.found[0]
        start = np.searchsorted(user, user)
        return user, np.arange(len(user)) - start + 1, self.keys.take(pa.array(np.searchsorted(self.numbers, item))), score


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists) - lists.null_count, -1)


def _offer(best: BestLists, ids: np.ndarray, rows: pa.RecordBatch, unit: bool) -> None:
    """Offer the items of ``rows``. Before an item come the users it is barred for."""
    is_item = rows["features"].is_valid().to_numpy(zero_copy_only=False)
    places = np.flatnonzero(is_item)
    keys, barred = rows["item"].take(pa.array(places)), np.empty(0, np.int64)
    if len(places) < len(rows):
        pairs = np.flatnonzero(~is_item)
        item = np.searchsorted(places, pairs)
        order = np.argsort(ids)
        user = rows["user"].take(pa.array(pairs)).to_numpy()
        own = order[np.minimum(np.searchsorted(ids, user, sorter=order), len(ids) - 1)]
        meant = pc.equal(rows["item"].take(pa.array(pairs)), keys.take(pa.array(item))).to_numpy(zero_copy_only=False)
        meant &= ids[own] == user
        barred = np.unique(own[meant] * len(places) + item[meant])
    vectors = _matrix(rows["features"])
    best.offer(keys, vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if unit else vectors, barred)


def best_of_stream(batches: Iterator[pa.RecordBatch], k: int, unit: bool, tie: float) -> Iterator[pa.RecordBatch]:
    """Lists of all users of a stream: ``user, position, item, score``.

    Rows ``user, item, vector, features`` hold first the users (``user, vector``), then by ascending key the items (``item,
    features``), each after the pairs to leave out (``user, item``). With ``unit``, vectors count by direction only.
    """
    users, best, ids, held, size, wanted = [], None, None, [], 0, FIRST_ITEMS

    def offer_held(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        """Offer all whole items; pairs whose item hasn't come yet stay."""
        rows = pa.concat_batches(held)
        whole = np.flatnonzero(rows["features"].is_valid().to_numpy(zero_copy_only=False))
        end = whole[-1] + 1 if len(whole) else 0
        at = 0
        while at < end:
            nonlocal wanted
            # An item's pairs come right before it, so a cut after an item is safe.
            stop = whole[min(np.searchsorted(whole, at) + wanted, len(whole)) - 1] + 1
            _offer(best, ids, rows.slice(at, stop - at), unit)
            at, wanted = stop, min(2 * wanted, MOST_ITEMS)
        return [rows.slice(end)]

    for batch in batches:
        if best is None:
            own = batch["vector"].is_valid()
            users.append(batch.filter(own))
            batch = batch.filter(pc.invert(own))
            if not len(batch):
                continue
            people = pa.concat_batches(users)
            if not len(people):
                return
            ids, vectors = people["user"].to_numpy(), _matrix(people["vector"])
            best = BestLists(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if unit else vectors, k, tie)
        held.append(batch)
        size += len(batch)
        if size >= wanted:
            held = offer_held(held)
            size = len(held[0])
    if best is None:
        return
    offer_held(held)
    yield from _listed(ids, best)


def pack_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All ``user, features`` of a stream as one row: ``users, vectors``."""
    table = pa.Table.from_batches(some) if (some := [b for b in batches if len(b)]) else []
    if len(table):
        vectors = _matrix(table["features"].combine_chunks())
        yield pa.record_batch({"users": pa.array([table["user"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                               "vectors": pa.array([vectors.tobytes()], pa.binary())})


def pack_items(batches: Iterator[pa.RecordBatch], unit: bool) -> Iterator[pa.RecordBatch]:
    """All ``item, features`` of a partition as one row: ``block, keys, items, near, sizes``.

    Keys ascend from block to block and inside each. ``near`` lists the rows by parts that lie close together.
    """
    table = pa.Table.from_batches(some) if (some := [b for b in batches if len(b)]) else []
    if len(table):
        vectors = _matrix(table["features"].combine_chunks())
        parts = close_together(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if unit else vectors)
        binary = lambda x: pa.array([x.tobytes()], pa.binary())
        keys = table["item"].combine_chunks()
        yield pa.record_batch({
            "block": pa.array([TaskContext.get().partitionId()], pa.int64()),
            "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), "items": binary(vectors),
            "near": binary(np.concatenate(parts)), "sizes": binary(np.array([len(p) for p in parts], np.int32))})


def best_of_blocks(batches: Iterator[pa.RecordBatch], k: int, unit: bool, tie: float) -> Iterator[pa.RecordBatch]:
    """Lists of the users that every row repeats beside another block of items: ``user, position, item, score``."""
    best = None
    for batch in batches:
        for at in range(len(batch)):
            row = {name: batch[name][at] for name in batch.schema.names}
            read = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
            keys = row["keys"].values
            vectors = read("items", np.float64).reshape(len(keys), -1)
            if best is None:
                ids = read("users", np.int64).copy()
                people = read("vectors", np.float64).reshape(len(ids), -1)
                best = BestLists(people / np.linalg.norm(people, axis=1, keepdims=True) if unit else people.copy(), k, tie)
            if unit:
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            first, done, none = row["block"].as_py() << 32, 0, np.empty(0, np.int64)
            if best.next:
                best.offer(keys, vectors, none, first, np.split(read("near", np.int64), np.cumsum(read("sizes", np.int32))[:-1]))
                continue
            # While lists are still empty almost every item enters them.
            while done < len(keys):
                part = slice(done, done + max(FIRST_ITEMS, done))
                best.offer(keys[part], vectors[part], none, first + done)
                done = part.stop
    if best is not None:
        yield from _listed(ids, best)


def _listed(ids: np.ndarray, best: BestLists) -> Iterator[pa.RecordBatch]:
    user, position, item, score = best.lists()
    for at in range(0, len(user), 100_000):
        part = slice(at, at + 100_000)
        yield pa.record_batch({"user": ids[user[part]], "position": position[part].astype(np.int32),
                               "item": item[part], "score": score[part]})


ship_with_tasks(sys.modules[__name__])
