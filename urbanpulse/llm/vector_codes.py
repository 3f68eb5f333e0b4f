"""Vector codes: each part of a vector is replaced by the number of a similar entry in a small codebook.

All arithmetic is on whole numbers, so codebooks and codes do not depend on how
the table is split.  Finding the nearest entries is the costly step.  Parts
that are equal are looked up once, and parts that begin alike share the work
for their common beginning: see ``nearest_entries``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from urbanpulse.llm.vectors import is_complete, whole_components
from urbanpulse.session import checkpoint_root
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Leaves of the trie that are visited together; bounds the distances held at a time.
LEAVES = 4096
#: Totals of at most so many labels are broadcast.
MOST_LABELS = 100_000


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, and each row's place among them."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    places = np.empty(len(rows), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance; ties go to the lower entry.

    ``parts`` are distinct and in lexicographic order: the leaves of a trie
    with one level per component, in depth-first order.  Every node holds the
    distances to all entries over the components so far, which its children
    share.  Runs of neighbouring leaves are walked one after another, and
    within a run the nodes of a level are computed together.
    """
    nearest, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for first in range(0, len(parts), LEAVES):
        leaves = parts[first : first + LEAVES]
        sums, parent = np.zeros((1, len(book)), np.int64), np.zeros(len(leaves), np.int64)
        starts = np.zeros(len(leaves), bool)
        starts[0] = True
        for level in range(leaves.shape[1]):
            starts[1:] |= leaves[1:, level] != leaves[:-1, level]
            nodes = np.flatnonzero(starts)
            step = leaves[nodes, level, None] - book[:, level]
            sums = sums[parent[nodes]] + step * step
            parent = np.cumsum(starts) - 1
        nearest[first : first + LEAVES] = sums.argmin(axis=1)
        errors[first : first + LEAVES] = sums.min(axis=1)
    return nearest, errors


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as ``parts`` equal pieces: indexed by part, vector and component."""
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components cannot be cut into {parts} equal parts")
    return vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them.

    Each task adds up its own parts, so what is shuffled and what reaches the
    driver has the size of the codebooks.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, rows in enumerate(_cut(whole_components(batch.column(0)), parts)) if batch.num_rows else ():
                distinct, places = distinct_rows(rows)
                weights = np.bincount(places, minlength=len(distinct))
                nearest, _ = nearest_entries(distinct, books[part])
                np.add.at(totals[part], nearest, np.column_stack([distinct * weights[:, None], weights]))
        cells = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(cells), pa.array(totals.ravel()[cells])], names=["cell", "total"])

    sums = map_batches(vectors, add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    totals[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks indexed by part, entry and component, learned from all vectors.

    Reads ``vec_id`` and ``embedding``, vectors of one length that ``parts``
    divides; incomplete ones take no part.  The first entries are the parts of
    the ``entries`` smallest ids; with fewer vectors there are fewer entries,
    and none for an empty table.  An entry that no part is nearest to stays.
    """
    rows = vectors.where(is_complete(F.col("embedding"))).select("vec_id", "embedding")
    first = rows.orderBy("vec_id", "embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    if not len(first):
        return np.empty((parts, 0, 0), np.int64)
    books = _cut(whole_components(first), parts)
    for _ in range(rounds):
        books = _improved(rows.select("embedding"), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id``, the columns of ``keep``, ``code`` and ``error`` of every complete vector.

    ``code`` has two hex digits per part, the number of its nearest entry;
    ``error`` is the squared distance between the vector and what its code
    stands for.  A repeated row keeps its repeats.
    """
    chosen = vectors.where(is_complete(F.col("embedding"))).select("vec_id", *keep, "embedding")
    digits = np.array([f"{i:02x}" for i in range(256)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
            for part, rows in enumerate(_cut(whole_components(batch.column(batch.num_columns - 1)), len(books))) if batch.num_rows else ():
                distinct, places = distinct_rows(rows)
                nearest, distances = nearest_entries(distinct, books[part])
                codes += digits[nearest[places]].astype(object)
                errors += distances[places]
            yield pa.record_batch([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(errors)], names=[*batch.schema.names[:-1], "code", "error"])

    schema = StructType([*chosen.schema.fields[:-1], StructField("code", StringType()), StructField("error", LongType())])
    return map_batches(chosen, look_up, schema)


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The whole-number vector that a code stands for."""
    return np.concatenate([books[part, entry] for part, entry in enumerate(bytes.fromhex(code))])


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, written as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, beside the summed error of its label."""
    checkpoint_root(spark)
    vectors = read_docs(spark, sf_dir, "embeddings")
    books = learn_codebooks(vectors)
    codes = encode(vectors, books, ["label"]).checkpoint()
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    if totals.count() <= MOST_LABELS:
        totals = F.broadcast(totals)
    found = codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
