"""Hard negatives: rows of another label that score nearly as high as a positive.

The search is exact.  Anchors that point the same way form a cluster.  For each
cluster the candidates are sorted once by the highest score that any member
could give them, and every member walks that list until what is left cannot
reach what it has found.  The lists come in sections, one per batch of rows
that a task reads; what a member found in earlier sections ends its later walks
sooner.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.vectors import is_complete, products, whole_components
from urbanpulse.session import materialize, run_folder
from urbanpulse.workers import map_batches

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares of its positive's score, in percent.
LOWEST, HIGHEST = 50, 95
#: Anchors searched in one pass over the rows; bounds what the driver and each task hold of them.
ANCHORS_AT_ONCE = 32768
#: Mean number of anchors in a cluster, and the most that are multiplied at a time.
MEMBERS = 256
#: Rows of a list that are scored between two tests for its end.
STRIDE = 1024

_NO_SCORE, _NO_ID = -(2**62), 2**63 - 1


@dataclass
class Anchors:
    """Anchor vectors in clusters; ``angles`` are the widest between a centre and its members."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    lengths: np.ndarray
    clusters: list[np.ndarray]
    centres: np.ndarray
    angles: np.ndarray


@dataclass
class Goals:
    """Searches for the rows with the highest scores for an anchor within limits."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _directions(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one, and the lengths they had; a zero vector stays."""
    lengths = np.linalg.norm(points.astype(np.float64), axis=1)
    return points / np.maximum(lengths, 1e-300)[:, None], lengths


def _angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def clustered(ids: np.ndarray, labels: np.ndarray, points: np.ndarray, sweeps: int = 8) -> Anchors:
    """Groups anchors by direction, with k-means from evenly spread starts."""
    directions, lengths = _directions(points)
    centres = directions[np.linspace(0, len(points) - 1, -(-len(points) // MEMBERS)).astype(int)]
    for _ in range(sweeps):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = np.where(sums.any(axis=1)[:, None], _directions(sums)[0], centres)
    nearest = (directions @ centres.T).argmax(axis=1)
    clusters = [np.flatnonzero(nearest == c) for c in range(len(centres))]
    angles = np.array([_angles(directions[own], centre).max(initial=0) for own, centre in zip(clusters, centres)])
    return Anchors(ids, labels, points, lengths, clusters, centres, angles)


class Found:
    """The ``k`` best rows of every goal so far: highest scores first, ties by the smaller id."""

    def __init__(self, goals: Goals, k: int):
        self.k, self.low = k, goals.low
        self.scores = np.full((len(goals.anchor), k), _NO_SCORE)
        self.ids = np.full((len(goals.anchor), k), _NO_ID)

    def needed(self, goals: np.ndarray) -> np.ndarray:
        """The score that a row must reach to matter."""
        return np.maximum(self.low[goals], self.scores[goals, -1])

    def add(self, goals: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, goals))
        goals, scores, ids = goals[order], scores[order], ids[order]
        rank = np.arange(len(goals)) - np.searchsorted(goals, goals)
        best = rank < self.k
        own, row = np.unique(goals[best], return_inverse=True)
        both_scores = np.hstack([self.scores[own], np.full((len(own), self.k), _NO_SCORE)])
        both_ids = np.hstack([self.ids[own], np.full((len(own), self.k), _NO_ID)])
        both_scores[row, self.k + rank[best]], both_ids[row, self.k + rank[best]] = scores[best], ids[best]
        order = np.lexsort((both_ids, -both_scores), axis=-1)[:, : self.k]
        self.scores[own], self.ids[own] = np.take_along_axis(both_scores, order, 1), np.take_along_axis(both_ids, order, 1)


def walk_lists(anchors: Anchors, goals: Goals, same: bool, found: Found, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> int:
    """Adds the given rows to what the goals have found; returns how many scores that took.

    ``same`` says whether rows must share the anchor's label or must not.  An
    anchor's own row never counts.
    """
    directions, lengths = _directions(points)
    scored = 0
    for cluster, centre, angle in zip(anchors.clusters, anchors.centres, anchors.angles):
        # No member is closer to a row than the row's angle to the centre less the cluster's; a little is left for rounding.
        bounds = lengths * np.cos(np.maximum(_angles(directions, centre) - angle - 1e-6, 0))
        order = np.argsort(-bounds, kind="stable")
        for first in range(0, len(cluster), MEMBERS):
            active = np.flatnonzero(np.isin(goals.anchor, cluster[first : first + MEMBERS]))
            for start in range(0, len(order), STRIDE):
                reach = bounds[order[start]] * anchors.lengths[goals.anchor[active]]
                active = active[reach + 1e-6 * (1 + np.abs(reach)) >= found.needed(active)]
                if not len(active):
                    break
                piece = order[start : start + STRIDE]
                members, member = np.unique(goals.anchor[active], return_inverse=True)
                scores = products(anchors.points[members], points[piece])
                scored += scores.size
                allowed = ((labels[piece] == anchors.labels[members, None]) == same) & (ids[piece] != anchors.ids[members, None])
                scores = np.where(allowed, scores, _NO_SCORE)[member]
                goal, at = np.nonzero((scores >= found.needed(active)[:, None]) & (scores <= goals.high[active, None]) & (scores > _NO_SCORE))
                if len(goal):
                    found.add(active[goal], scores[goal, at], ids[piece[at]])
    return scored


def _search(rows: DataFrame, anchors: Anchors, names: pa.Array, goals: Goals, same: bool, k: int) -> DataFrame:
    """``goal``, ``rank`` from 1, ``vec_id`` and ``score`` of each goal's ``k`` best rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Found(goals, k)
        for batch in batches:
            if batch.num_rows:
                labels = pc.fill_null(pc.index_in(batch.column(1), value_set=names), -1).to_numpy(zero_copy_only=False)
                walk_lists(anchors, goals, same, found, batch.column(0).to_numpy(), labels, whole_components(batch.column(2)))
        goal, at = np.nonzero(found.scores > _NO_SCORE)
        yield pa.record_batch([pa.array(goal), pa.array(found.ids[goal, at]), pa.array(found.scores[goal, at])], names=["goal", "vec_id", "score"])

    matches = map_batches(rows, search, "goal long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("goal").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("goal", "rank", "vec_id", "score")


def _mine(rows: DataFrame, table: pa.Table, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    """Hard negatives of the anchors in ``table``."""
    names = pc.unique(table["label"].combine_chunks())
    labels = pc.index_in(table["label"].combine_chunks(), value_set=names).to_numpy(zero_copy_only=False)
    anchors = clustered(table["vec_id"].to_numpy(), labels, whole_components(table["embedding"].combine_chunks()))
    n = len(anchors.ids)
    all_rows = Goals(np.arange(n), np.full(n, _NO_SCORE), np.full(n, 2**62))
    near = _search(rows, anchors, names, all_rows, True, positives).toArrow()
    score = near["score"].to_numpy()
    goals = Goals(near["goal"].to_numpy(), -(-lowest * score // 100), highest * score // 100)
    columns = {"goal": pa.array(np.arange(len(score))), "anchor_id": pa.array(anchors.ids[goals.anchor]), "positive_id": near["vec_id"], "positive_score": near["score"]}
    pairs = rows.sparkSession.createDataFrame(pa.table(columns))
    found = _search(rows, anchors, names, goals, False, negatives).join(F.broadcast(pairs), "goal")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST
) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    Reads ``vec_id``, ``label`` of any type and ``embedding``, vectors of one
    length; rows that lack one of them or a finite component take no part.
    A score is the inner product of whole-number vectors, ``floor(256 * x)``
    of each component.  Positives are the other rows of the anchor's label
    with the highest scores.  Negatives are the rows of other labels with the
    highest scores from ``lowest`` to ``highest`` percent of the positive's.
    Ties go to the smaller id.  Rows stored twice count twice.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  An anchor without positives,
    or a positive without such negatives, has no row.

    Each pass over the rows serves a bounded number of anchors, and a task
    returns only what is best among its rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
    rows = rows.where(is_complete(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    passes = -(-anchors.count() // ANCHORS_AT_ONCE)
    if not passes:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if passes == 1:
        return _mine(rows, anchors.toArrow(), positives, negatives, lowest, highest)
    folder = run_folder(spark, "hard_negatives")
    for number in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        if own.num_rows:
            materialize(_mine(rows, own, positives, negatives, lowest, highest), f"{folder}/pass={number}")
    return spark.read.parquet(folder).drop("pass")
