"""Vector searches against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from shelfline.llm import cells, exact_search, partition_search

SCHEMA = "vec_id long, embedding array<double>, vector string, part int"


def vectors(spark, rows):
    return cells.finite_vectors(spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA), "vec_id", "embedding")


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 150)


def test_exact_search_matches_all_products(spark, small_cells):
    draw = np.random.default_rng(1)
    whole = np.floor(draw.normal(0, 40, (500, 6)))
    whole[100:250] = whole[100]  # many ties
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [])]
    table = vectors(spark, list(enumerate(whole.tolist())) + odd)
    got = {}
    for r in exact_search.top_products(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = (whole @ whole.T).astype(int)
    for q in range(0, 500, 20):
        order = sorted((-scores[q, i], i) for i in range(500) if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in order]
    assert set(got) == set(range(0, 500, 20))


def test_few_candidates_and_empty_sides(spark):
    three = vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [-5.0, 0.0])])
    for search in (exact_search.top_products, partition_search.nearest_by_partitions):
        assert [r.vec_id for r in search(three, three.where("vec_id = 1"), 5).orderBy("rank").collect()] == [2, 3]
        assert search(three, three.limit(0), 5).isEmpty() and search(three.limit(0), three.limit(0), 5).isEmpty()


def test_vectors_meet_those_of_their_own_length(spark):
    draw = np.random.default_rng(5)
    rows = {i: np.floor(draw.normal(0, 40, 4 + (i % 10 == 0) + 3 * (i == 50))) for i in range(300)}
    table = vectors(spark, [(i, v.tolist()) for i, v in rows.items()])
    queries = table.where("vec_id % 25 = 0")
    exact, near = {}, {}
    for found, search in ((exact, exact_search.top_products), (near, partition_search.nearest_by_partitions)):
        for r in search(table, queries, 3).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 300, 25):
        same = [i for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        assert exact.get(q, []) == sorted(same, key=lambda i: (-rows[i] @ rows[q], i))[:3]
        best = sorted(same, key=lambda i: -rows[i] @ rows[q] / np.linalg.norm(rows[i]))[:3]
        hits += len(set(best) & set(near.get(q, []))) + 3 * (not same)
    assert hits >= 0.9 * 36


def test_partition_search_finds_most_neighbours(spark, small_cells):
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 1, (12, 16))
    rows = centres[draw.integers(0, 12, 1500)] + draw.normal(0, 0.5, (1500, 16))
    rows[300:700] = rows[300]
    table = vectors(spark, list(enumerate(rows.tolist())) + [(5000, [0.0] * 16)])
    found = partition_search.nearest_by_partitions(table, table.where("vec_id % 50 = 0"), 5, parts=8, probes=4).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        best = {i for _, i in sorted((-near[i], i) for i in range(1500) if i != q)[:5]}
        own = [r for r in found if r.query_id == q]
        assert len(own) == 5 and all(abs(r.score - near[r.vec_id]) < 1e-9 for r in own)
        hits += len(best & {r.vec_id for r in own})
    assert hits >= 0.9 * 150
