"""Vector operators against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd

from encore.llm import metric_tree, vector_links

KIND = "vec_id long, embedding array<double>, label int"
ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")], [1.0, 0.0]]


def table(spark, points):
    return spark.createDataFrame([(i, p.tolist() if isinstance(p, np.ndarray) else p, 1) for i, p in enumerate([*points, *ODD])], KIND)


def made_up(n: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 8))
    near = centres[rng.integers(0, 30, n)] + rng.standard_normal((n, 8)) * rng.choice([0.0, 0.1, 0.4], (n, 1))
    return np.concatenate([near, 5 * near[:10]])


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", 60)  # several chunks in each cell
    points = made_up(400)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(points))
    while True:
        new = np.minimum(group, np.where(near, group[None, :], len(group)).min(1))
        if (new == group).all():
            break
        group = new
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.vector_link_report(table(spark, points)).collect()}
    want = {i: (int(near[i].sum()), int(group[i])) for i in range(len(points))}
    assert got == want | {len(points) + i: (0, len(points) + i) for i in range(len(ODD))}


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "BLOCK_ROWS", 150)
    points = made_up(600)
    whole = np.floor(256 * points).astype(int)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in metric_tree.nearest_report(table(spark, points)).collect()}
    want = {}
    for q in range(0, len(points), 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(points)), -score)) if i != q][:5]
        want |= {(q, k + 1): (int(i), int(score[i])) for k, i in enumerate(best)}
    assert got == want


def test_no_vectors(spark):
    none = table(spark, []).where("vec_id < 0")
    assert vector_links.vector_link_report(none).count() == 0 and metric_tree.nearest_report(none).count() == 0


def test_vectors_at_the_limit_are_linked(spark):
    """Pairs with a cosine of exactly 0.9 are linked, and pairs just below it are not."""
    points = []
    for k in range(20):
        one, two = np.zeros(84), np.zeros(84)
        one[4 * k] = k + 1
        two[4 * k:4 * k + 4] = 9, 3, 3, 1  # length 10
        if k % 4 == 3:
            two[4 * k + 3] += 1e-9
        points += [one, two]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    got = vector_links.vector_link_report(spark.createDataFrame(rows, KIND)).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == {i: int(i // 2 % 4 != 3) for i in range(40)}


def test_few_pairs_of_a_chunk_are_looked_at_closely(monkeypatch):
    """Made-up vectors without any order, and a few near copies: links are whole, though most pairs are ruled out roughly."""
    rng = np.random.default_rng(9)
    points = rng.standard_normal((2000, 64))
    points[1900:] = points[:100] + 0.2 * rng.standard_normal((100, 64))
    points[1990:] = points[0]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    rows = pd.DataFrame({"vec_id": rng.permutation(2000), "vector": [*points]})
    closely, plain = [], vector_links._linked
    monkeypatch.setattr(vector_links, "_linked", lambda a, b, *rest: closely.append(len(a) * len(b)) or plain(a, b, *rest))
    for left, right, want in ((rows, None, near.sum(1)), (rows[:700], rows[700:], np.concatenate([near[:700, 700:].sum(1), near[700:, :700].sum(1)]))):
        closely.clear()
        found = pd.concat([vector_links.link_chunks(left, right, block, 0.9, step=104) for block in range(vector_links.BLOCKS)])
        assert found.groupby("vec_id")["links"].sum().to_dict() == {i: n for i, n in zip(rows["vec_id"], want) if n}
        assert sum(closely) < 0.02 * len(points) ** 2


def test_queries_go_through_a_tree_together():
    """Made-up vectors with repeated ids, copies and zeros; some lists stay short."""
    points = np.floor(256 * made_up(1500))
    points[40:60], points[60:70] = points[7], 0
    ids = np.random.default_rng(3).permutation(len(points))
    ids[100:103] = ids[0]
    asked = np.arange(0, len(points), 7)
    for rows, queries in ((np.arange(len(points)), asked), (np.arange(4), np.arange(4))):
        tree = metric_tree.Tree(metric_tree.build_pages(ids[rows], points[rows]))
        scores, found = tree.search(points[queries], ids[queries], 5)
        for q, some, own in zip(queries, scores, found):
            every = points[rows] @ points[q]
            want = [i for i in np.lexsort((ids[rows], -every)) if ids[i] != ids[q]][:5]
            assert some[:len(want)].tolist() == every[want].tolist() and own[:len(want)].tolist() == ids[want].tolist()
            assert (some[len(want):] == -np.inf).all()


def test_pages_that_cannot_help_stay_closed():
    class Opened(list):
        def __getitem__(self, at):
            opened.append(at)
            return super().__getitem__(at)

    rng, opened = np.random.default_rng(2), []
    points = np.repeat(rng.standard_normal((40, 16)), 200, axis=0) + 0.01 * rng.standard_normal((8000, 16))
    tree = metric_tree.Tree(metric_tree.build_pages(np.arange(8000), np.floor(256 * points)))
    leaves = sum(len(i) > 0 for i in tree.ids)
    tree.members = Opened(tree.members)
    tree.search(np.floor(256 * points[:5]), np.arange(5), 5)
    assert 0 < len(opened) < leaves / 4


def test_saved_pages_tell_the_blocks(spark, tmp_path):
    """All vectors are read to be counted and to be put into pages; the search itself reads the queries only."""
    table(spark, made_up(300)).write.parquet(str(tmp_path / "vectors"))
    vectors = spark.read.parquet(str(tmp_path / "vectors"))
    found = metric_tree.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
    plan = found._jdf.queryExecution().optimizedPlan()
    reads = [line for line in plan.toString().splitlines() if "Relation" in line and "label" in line]
    filters = [line for line in plan.toString().splitlines() if "Filter" in line and "% 50" in line]
    assert len(reads) == len(filters) == 3
