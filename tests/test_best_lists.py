"""The one-pass search on made-up vectors."""

from __future__ import annotations

import types

import numpy as np
import pyarrow as pa

from encore.operators import best_lists, retrieval
from encore.operators.retrieval import _search_grid


def stream(users, items, barred=()):
    """Rows as a task gets them: users, then items by key, each after the users it is barred for."""
    rows = [{"user": u, "vector": x} for u, x in enumerate(users.tolist())]
    for i, x in enumerate(items.tolist()):
        rows += [{"user": int(u), "item": f"t{i:05}"} for u, j in barred if j == i] + [{"item": f"t{i:05}", "features": x}]
    schema = pa.schema([("user", pa.int64()), ("item", pa.string()), ("vector", pa.list_(pa.float64())), ("features", pa.list_(pa.float64()))])
    return iter(pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=700))


def test_lists_equal_those_of_scoring_every_pair(monkeypatch):
    monkeypatch.setattr(best_lists, "WAITING", 500)
    draw = np.random.default_rng(5)
    users, items = draw.standard_normal((60, 6)), draw.standard_normal((5000, 6)) * draw.lognormal(0, 1, (5000, 1))
    users[0], items[100:110], items[3000:3400] = 0, 0, items[2000:2400]  # no direction, and ties
    barred = {(u, int(i)) for u in range(30) for i in draw.integers(5000, size=40)}
    barred |= {(u, int(i)) for u in range(30) for i in np.argsort(-(items @ users[u]))[:5]}
    got = {}
    for batch in best_lists.best_of_stream(stream(users, items, barred), 20, False, 1e-9):
        assert len(batch) == 60 * 20  # one list for each user, however many items passed by
        for row in batch.to_pylist():
            got.setdefault(row["user"], []).append(row["item"])
    for u, x in enumerate(users):
        scores = np.round(items @ x, 10)
        left = [i for i in range(5000) if (u, i) not in barred]
        assert got[u] == [f"t{i:05}" for i in sorted(left, key=lambda i: (-scores[i], i))[:20]]


def test_rows_moved_grow_no_faster_than_the_tables():
    moved = []
    for n_users, n_items in ((12_000, 200_000), (120_000, 2_000_000), (720_000, 12_000_000)):
        user_parts, item_parts = _search_grid(n_users, n_items, 100, 36)
        assert n_users / user_parts <= 40_000
        moved.append((user_parts * n_items + item_parts * n_users * 100) / (n_users + n_items))
    assert max(moved) < 50


def test_blocks_in_any_order_give_the_same_lists(monkeypatch):
    monkeypatch.setattr(best_lists.TaskContext, "get", lambda: types.SimpleNamespace(partitionId=lambda: numbers.pop()))
    draw = np.random.default_rng(6)
    users, items = draw.standard_normal((70, 6)), draw.standard_normal((4000, 6))
    items[3100:3300] = items[1900:2100] = items[100:300]  # ties across blocks
    numbers = [3, 2, 1, 0]
    features = lambda x: pa.array(x.tolist(), pa.list_(pa.float64()))
    [people] = best_lists.pack_users([pa.record_batch({"user": pa.array(range(70)), "features": features(users)})])
    blocks = []
    for at in range(0, 4000, 1000):
        keys = pa.array([f"t{i:05}" for i in range(at, at + 1000)])
        [block] = best_lists.pack_items([pa.record_batch({"item": keys, "features": features(items[at:at + 1000])})], False)
        for name in people.schema.names:
            block = block.append_column(name, people[name])
        blocks.append(block)
    for order in ((0, 1, 2, 3), (2, 3, 0, 1)):
        got = {}
        for row in pa.Table.from_batches(best_lists.best_of_blocks((blocks[i] for i in order), 20, False, 1e-9)).to_pylist():
            got.setdefault(row["user"], []).append(row["item"])
        for u, x in enumerate(users):
            scores = np.round(items @ x, 10)
            assert got[u] == [f"t{i:05}" for i in sorted(range(4000), key=lambda i: (-scores[i], i))[:20]]


def test_exact_search_writes_no_copies_of_the_catalogue(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "PAIRS_PER_TASK", 1000)
    users = spark.range(300).selectExpr("id as user_id", "array(cast(id % 7 as float), 1f) as features")
    tracks = spark.range(400).selectExpr("concat('t', id) as recording_msid", "array(1f, cast(id % 11 as float)) as features")
    found = retrieval.exact_top_k(users, tracks, 5)
    assert found.groupBy("user_id").count().where("count = 5").count() == 300
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" in plan and "explode" not in plan
