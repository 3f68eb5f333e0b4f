"""Hard negatives against a search that compares every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanpulse.llm import hard_negatives as mining
from urbanpulse.llm.hard_negatives import hard_negatives

SCHEMA = "rank string, vec_id long, label string, embedding array<double>, goal int"


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    """Rows are (id, label, whole-number vector)."""
    found = set()
    for own, label, vector in rows:
        if not is_anchor(own):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i, name) for i, name, other in rows if i != own)
        for positive, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(n, j) for n, j, name in scores if name != label and 50 * -positive <= 100 * -n <= 95 * -positive]
            found |= {(own, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(fits[:negatives], 1)}
    return found


def _table(spark, rows):
    return spark.createDataFrame([("x", i, label, v and [(c + 0.25) / 256 for c in v], 1) for i, label, v in rows], SCHEMA)


@pytest.mark.parametrize("spread,at_once", [(3, 1000), (40, 30)])
def test_equals_full_search(spark, monkeypatch, spread, at_once):
    """Tight and loose bundles of vectors with many ties, in one pass and in several."""
    for name, value in {"ANCHORS_AT_ONCE": at_once, "MEMBERS": 8, "STRIDE": 16}.items():
        monkeypatch.setattr(mining, name, value)
    numbers = np.random.default_rng(spread)
    centres = numbers.integers(-60, 60, (6, 5))
    points = centres[numbers.integers(0, 6, 500)] + numbers.integers(-spread, spread + 1, (500, 5))
    rows = [(int(i), "abc"[int(k)], p.tolist()) for i, k, p in zip(numbers.permutation(500), numbers.integers(0, 3, 500), points)]
    found = hard_negatives(_table(spark, rows).repartition(7), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len({tuple(r) for r in found}) > 100
    assert {tuple(r) for r in found} == plain_negatives(rows, lambda i: i % 5 == 0)


def test_lists_end_early():
    """In bundles far apart, members stop long before the end of their list."""
    numbers = np.random.default_rng(1)
    centres = numbers.normal(size=(20, 32)) * 100
    points = np.floor(centres[numbers.integers(0, 20, 8000)] + numbers.normal(size=(8000, 32)) * 5).astype(np.int64)
    labels, ids = np.zeros(8000, np.int64), np.arange(8000)
    anchors = mining.clustered(ids[:400], labels[:400], points[:400])
    goals = mining.Goals(np.arange(400), np.full(400, mining._NO_SCORE), np.full(400, 2**62))
    found = mining.Found(goals, 5)
    scored = sum(mining.walk_lists(anchors, goals, True, found, ids[i : i + 4000], labels, points[i : i + 4000]) for i in (0, 4000))
    assert scored < 0.8 * 400 * 8000
    scores = points[:400] @ points.T
    scores[np.arange(400), np.arange(400)] = mining._NO_SCORE
    assert (np.sort(scores, axis=1)[:, :-6:-1] == found.scores).all()


def test_odd_rows(spark):
    odd = [(0, "a", [0, 0]), (1, "a", [0, 0]), (2, "b", [0, 0]), (3, None, [9, 9]), (4, "b", None), (5, "c", [7, -7])]
    table = _table(spark, odd).union(_table(spark, [(6, "a", [1, 1])]).withColumn("embedding", F.array(F.lit(None).cast("double"), F.lit(float("nan")))))
    expected = {(0, 1, 1, 2, 0, 0), (0, 1, 2, 5, 0, 0), (1, 0, 1, 2, 0, 0), (1, 0, 2, 5, 0, 0)}
    assert {tuple(r) for r in hard_negatives(table, F.lit(True)).collect()} == expected
    assert hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives(table.where("vec_id = 5"), F.lit(True)).collect() == []
