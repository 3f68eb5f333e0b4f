"""Approximate nearest neighbours over learned partitions.

A balanced partition of a neighbour graph keeps neighbours together; a small
classifier learns it and sends every vector to its most probable part and
every query to several.  Only those parts are searched, by exact inner
products in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.session import checkpoint_root
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

NEIGHBOURS = 20
#: Vectors on whose neighbour graph the partition is learned; the index holds all.
SAMPLE = 8192
ROWS_PER_PART, MAX_PARTS = 1000, 128
#: Share of the sample's neighbours that must lie in the parts searched; sets how many parts those are.
SAMPLE_RECALL = 0.94
#: Vectors and queries of a part that meet in one task.
SHARE_ROWS = 4096
MATCH_SCHEMA = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def neighbour_graph(points: np.ndarray, k: int = 10) -> np.ndarray:
    """The ``k`` nearest other points of each point, by inner product."""
    k = min(k, len(points) - 1)
    found = []
    for first in range(0, len(points), 512):
        near = points[first : first + 512] @ points.T
        near[np.arange(len(near)), first + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(near), 0), int))
    return np.concatenate(found)


def balanced_partition(points: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 12) -> np.ndarray:
    """Parts of nearly equal size that cut few edges of the graph.

    Halves the points along their main directions, then moves points to the
    part that holds most of their neighbours as long as it has room.
    """
    labels, groups = np.zeros(len(points), int), [np.arange(len(points))]
    while len(groups) < parts:
        groups.sort(key=len)
        group = groups.pop()
        centred = points[group] - points[group].mean(0)
        axis = np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
        order = group[np.argsort(centred @ axis, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for i, group in enumerate(groups):
        labels[group] = i
    room = int(np.ceil(1.2 * len(points) / parts))
    rows = np.repeat(np.arange(len(points)), graph.shape[1])
    for _ in range(sweeps):
        votes = np.zeros((len(points), parts))
        np.add.at(votes, (rows, labels[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), labels[rows]), 1)
        wanted = votes.argmax(1)
        gain = votes[np.arange(len(points)), wanted] - votes[np.arange(len(points)), labels]
        sizes = np.bincount(labels, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            if sizes[wanted[i]] < room:
                sizes[labels[i]] -= 1
                labels[i] = wanted[i]
                sizes[labels[i]] += 1
    return labels


def fit_router(points: np.ndarray, labels: np.ndarray, parts: int, steps: int = 150) -> np.ndarray:
    """Weights of a softmax classifier from vectors to parts, with the bias in the last row."""
    inputs = np.column_stack([points / np.linalg.norm(points, axis=1, keepdims=True), np.ones(len(points))])
    weights, speed = np.zeros((inputs.shape[1], parts)), np.zeros((inputs.shape[1], parts))
    target = np.eye(parts)[labels]
    for _ in range(steps):
        scores = inputs @ weights
        chances = np.exp(scores - scores.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (target - chances) / len(points)
        weights += 20.0 * speed / np.sqrt(parts)
    return weights


def probes_needed(points: np.ndarray, graph: np.ndarray, weights: np.ndarray, recall: float = SAMPLE_RECALL) -> int:
    """How many of its most probable parts a query must search to meet ``recall`` of the graph's edges.

    Few where vectors form clusters, most where they are spread evenly.
    """
    scores = part_scores(points, weights)
    ranks = np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1)
    needed = np.sort(ranks[np.arange(len(points))[:, None], scores.argmax(1)[graph]], axis=None)
    return 1 + int(needed[int(recall * (len(needed) - 1))]) if len(needed) else weights.shape[1]


def part_scores(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How probable each part is for each point, as the classifier's scores."""
    return points / np.linalg.norm(points, axis=1, keepdims=True) @ weights[:-1] + weights[-1]


def sure_scores(queries: np.ndarray, parts: np.ndarray, sample: np.ndarray, homes: np.ndarray, k: int) -> np.ndarray:
    """A score that at least ``k`` other vectors in a query's parts reach.

    ``sample`` are different stored vectors and ``homes`` their parts.  One
    more than ``k`` must reach it, as the query itself may be among them.
    """
    found = np.full(len(queries), -np.inf)
    for first in range(0, len(queries) if len(sample) > k else 0, 64):
        near = queries[first : first + 64] @ sample.T
        searched = np.zeros((len(near), max(homes.max(), parts.max()) + 1), bool)
        np.put_along_axis(searched, parts[first : first + 64], True, axis=1)
        near[~searched[:, homes]] = -np.inf
        found[first : first + 64] = np.partition(near, -k - 1, axis=1)[:, -k - 1]
    return found - 1e-9 * np.abs(np.where(np.isfinite(found), found, 0))


def _route(vectors: DataFrame, weights: np.ndarray, probes: int, sample: np.ndarray, k: int = 0) -> DataFrame:
    """One row for each vector and each of its ``probes`` most probable parts.

    For queries, with ``k``, each row also has a score that their ``k`` nearest reach.
    """
    homes = part_scores(sample, weights).argmax(axis=1)

    def route(batches):
        for batch in batches:
            points = _matrix(batch.column(1))
            best = np.argsort(-part_scores(points, weights), axis=1, kind="stable")[:, :probes]
            sure = sure_scores(points, best, sample, homes, k) if k and len(points) else np.zeros(len(points))
            rows = pa.array(np.repeat(np.arange(len(points)), best.shape[1]))
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(best.ravel().astype(np.int32)), pa.array(sure).take(rows)]
            yield pa.record_batch(columns, names=["vec_id", "embedding", "part", "sure"])

    return map_batches(vectors, route, "vec_id long, embedding array<float>, part int, sure double")


def nearest(query_ids: np.ndarray, queries: np.ndarray, sure: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest points of each query but itself that reach its ``sure`` score.

    Returns query ids, ids and scores; ties go to smaller ids.
    """
    found = []
    for first in range(0, len(queries), 64):
        own, own_ids = queries[first : first + 64], query_ids[first : first + 64]
        near = own @ points.T
        near[(own_ids[:, None] == ids) | (near < sure[first : first + 64, None])] = -np.inf
        last = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        # Products may differ in their last bits by position; all that could tie are scored alike below.
        last = np.where(np.isfinite(last), last - 1e-9 * np.abs(last), -np.inf)
        row, at = np.nonzero((near >= last[:, None]) & (near > -np.inf))
        score = (own[row] * points[at]).sum(1)
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((own_ids[row[rank < k]], ids[at[rank < k]], score[rank < k]))
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by largest inner product.

    Reads ``vec_id`` and ``embedding``, vectors of one length; those that are
    not ``usable`` take no part.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, nearest first, ties to the smaller id.  A query
    finds all others if they are fewer than ``k`` or fill few parts.

    Parts that hold many vectors or queries are cut into shares, and each pair
    of shares meets in a group of its own.  It returns only what is as near as
    the ``k`` nearest sampled vectors in the query's parts.  The driver holds
    the sample only.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), is_query.alias("is_query")).where(usable(F.col("embedding")))
    n = vectors.count()
    sample = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.unique(_matrix(sample["embedding"]), axis=0)
    parts = max(1, min(n // ROWS_PER_PART, MAX_PARTS, len(points) // 32))
    graph = neighbour_graph(points)
    weights = fit_router(points, balanced_partition(points, graph, parts), parts)
    probes = probes_needed(points, graph, weights)

    stored = _route(vectors.select("vec_id", "embedding"), weights, 1, points).checkpoint()
    asked = _route(vectors.where("is_query").select("vec_id", "embedding"), weights, probes, points, k).checkpoint()
    shares = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / SHARE_ROWS).cast("int").alias(name))
    cuts = F.broadcast(shares(stored, "shares").join(shares(asked, "query_shares"), "part"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(cuts, "part").select("vec_id", "embedding", "sure", "part", mine.alias(own), each.alias(other)).groupBy("part", "shares", "query_shares")

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        both = queries.num_rows and index.num_rows
        found = nearest(queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), queries["sure"].to_numpy(), index["vec_id"].to_numpy(), _matrix(index["embedding"]), k) if both else empty
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    matches = dealt(asked, "query_shares", "shares").cogroup(dealt(stored, "shares", "query_shares")).applyInArrow(search, MATCH_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read_docs(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
