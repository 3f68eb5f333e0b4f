"""Nearest neighbours: recall against a full search, exact scores and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from urbanpulse.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def _table(spark, points):
    return spark.createDataFrame([(i, p if p is None else [None if x is None else float(x) for x in p], "x") for i, p in enumerate(points)], SCHEMA)


def plain_search(points: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = points @ points[query]
    order = sorted((i for i in range(len(points)) if i != query), key=lambda i: (-scores[i], i))
    return [(i, scores[i]) for i in order[:k]]


def test_recall_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_PART", 200)
    monkeypatch.setattr(neighbours, "SHARE_ROWS", 128)
    numbers = np.random.default_rng(4)
    centres = numbers.normal(size=(40, 16))
    points = (centres[numbers.integers(0, 40, 4000)] + 0.4 * numbers.normal(size=(4000, 16))).astype(np.float32).astype(float)
    rows = neighbours.nearest_neighbours(_table(spark, points), F.col("vec_id") % 20 == 0, 10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 4000, 20))
    hits = 0
    for query, own in found.items():
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(abs(score - points[query] @ points[i]) < 1e-9 for _, i, score in own)
        hits += len({i for _, i, _ in own} & {i for i, _ in plain_search(points, query, 10)})
    assert hits >= 0.9 * 10 * len(found)


def test_odd_vectors_and_ties(spark):
    points = [[1, 0], [1, 0], [1, 0], None, [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 1], [0.5, 0.5], [-1, 0]]
    rows = neighbours.nearest_neighbours(_table(spark, points), F.col("vec_id") % 2 == 0).collect()
    found = {q: [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in rows}}
    assert found == {
        0: [(1, 1.0), (2, 1.0), (8, 0.5), (9, -1.0)],
        2: [(0, 1.0), (1, 1.0), (8, 0.5), (9, -1.0)],
        8: [(0, 0.5), (1, 0.5), (2, 0.5), (9, -0.5)],
    }


def test_nothing_to_search(spark):
    is_query = F.col("vec_id") % 2 == 0
    assert neighbours.nearest_neighbours(_table(spark, []), is_query).collect() == []
    assert neighbours.nearest_neighbours(_table(spark, [None, [0, 0]]), is_query).collect() == []
    assert neighbours.nearest_neighbours(_table(spark, [[1, 2]]), is_query).collect() == []
