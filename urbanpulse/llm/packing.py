"""Packs tokenized documents into training sequences of one fixed capacity.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows, then every remaining piece, longest first, goes to the open sequence
that it fills best.  A segment tree over the remaining capacities finds that
sequence in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from urbanpulse.llm.tokens import END_OF_DOCUMENT, encoder, tokenizer_path
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

CAPACITY = 4096
#: Sequences' worth of consecutive documents that are packed together where order counts.
RANGE_SEQUENCES = 256
WINDOW_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_windows(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document, cut into windows of at most ``capacity``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per window: ``start`` counts the document's ids before it and ``ids``
    holds little-endian unsigned 32-bit integers.  Every document ends with
    ``end_id``, so a null or empty text gives one window of length 1.  Rows
    that share a ``doc_id`` are separate documents.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = encoder(tokenizer), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                rows += [(doc_id, i // 4, len(part := ids[i : i + step]) // 4, len(ids) // 4, part) for i in range(0, len(ids), step)]
                if len(rows) >= 2000:
                    yield _windows(rows)
                    rows = []
            if rows:
                yield _windows(rows)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, WINDOW_SCHEMA)


def _windows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 4 + [pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "start", "length", "doc_tokens", "ids"])


class OpenSequences:
    """Open sequences by remaining capacity, with the tightest fit found by a segment tree."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}
        self.count = 0

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self.leaves
        self.filled[node] = filled
        while node > 1:
            node //= 2
            now = self.filled[2 * node] or self.filled[2 * node + 1]
            if self.filled[node] == now:
                break
            self.filled[node] = now

    def _tightest(self, length: int) -> int | None:
        """The smallest remaining capacity, at least ``length``, that some open sequence has."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Puts a piece into the best open sequence, or a new one; returns its number and the offset there."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self.capacity, self.count
            self.count += 1
        else:
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self._mark(room, False)
        left = room - length
        if left:
            waiting = self.by_room.setdefault(left, [])
            waiting.append(sequence)
            if len(waiting) == 1:
                self._mark(left, True)
        return sequence, self.capacity - room


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Reads ``doc_id``, ``start`` and ``length`` and carries all other columns;
    columns already named ``sequence_id`` or ``offset`` are replaced.  Pieces
    are dealt over tasks by hash, and each task packs its own sequences while
    it streams through them, longest first.  It keeps one number per open
    sequence.  Spark's advisory partition size sets how many pieces a task
    packs together: thousands of sequences, of which the last few stay
    unfilled.  The order is total, so a repeated task gives the same result.
    """
    dealt = pieces.drop("sequence_id", "offset").repartition(F.xxhash64("doc_id", "start"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "start")
    schema = StructType([*ordered.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    at = ordered.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequences, first = OpenSequences(capacity), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = np.array([open_sequences.place(n) for n in batch.column(at).to_pylist()], dtype=np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])]
            yield pa.record_batch(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    return map_batches(ordered, place, schema)


def pack_in_order(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, range_sequences: int = RANGE_SEQUENCES) -> DataFrame:
    """Tokenizes documents and packs them so that sequences follow ``position``.

    Reads ``doc_id``, ``text`` and ``position``.  Consecutive documents that
    fill ``range_sequences`` sequences are packed together, longest pieces
    first, and ``sequence_id`` rises from one such range to the next.  Returns
    the columns of ``token_windows`` with ``sequence_id`` and ``offset``.
    """
    ordered = docs.select("doc_id", "text", "position").repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
    pieces = token_windows(ordered, tokenizer, capacity)
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    at = pieces.columns.index("length")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, tokens = [], 0
        for batch in batches:
            start = 0
            for end, length in enumerate(batch.column(at).to_pylist(), 1):
                tokens += length
                if tokens >= range_sequences * capacity:
                    yield pa.Table.from_batches([*waiting, batch.slice(start, end - start)])
                    waiting, tokens, start = [], 0, end
            if start < batch.num_rows:
                waiting.append(batch.slice(start))
        if waiting:
            yield pa.Table.from_batches(waiting)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for table in ranges(batches):
            open_sequences, lengths = OpenSequences(capacity), table.column(at).to_numpy()
            placed = np.empty((len(lengths), 2), np.int64)
            for i in np.argsort(-lengths, kind="stable"):
                placed[i] = open_sequences.place(int(lengths[i]))
            table = table.append_column("sequence_id", pa.array(placed[:, 0] + first)).append_column("offset", pa.array(placed[:, 1]))
            yield from table.to_batches()
            first += open_sequences.count

    return map_batches(pieces, place, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    windows = token_windows(read_docs(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pack_sequences(windows).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
