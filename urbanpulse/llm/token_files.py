"""Compact binary files of token ids, in document order, with random access.

A file is a run of blocks of 1,024 ids, then an index.  Each block is coded as
a patched frame of reference: its smallest id is subtracted, the differences
are packed at the bit width that all but a few need, and those few follow as a
list of exceptions.

    file:   blocks | block starts (u64 each) | document ids (i64 each)
            | token counts (u64 each) | number of blocks, documents and ids (u64 each)
    block:  smallest id (u32) | width (u8) | number of exceptions (u16)
            | packed differences | positions (u16 each) | differences (u32 each)

All numbers are little-endian; the last block is filled up with its smallest id.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.llm.tokens import END_OF_DOCUMENT, encoder, tokenizer_path
from urbanpulse.session import materialize, run_folder
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

BLOCK = 1024
#: Share of a block's ids that its packed width must hold.
PACKED_SHARE = 0.94
_BLOCKS_AT_ONCE = 256


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Codes rows of ``BLOCK`` ids each; one byte string per block."""
    base = ids.min(axis=1)
    rest = ids - base[:, None]
    rank = int(PACKED_SHARE * (BLOCK - 1))
    typical = np.partition(rest, rank, axis=1)[:, rank]
    widths = np.frexp(typical.astype(np.float64))[1].astype(np.uint8)
    coded = [b""] * len(ids)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        own = rest[rows]
        bits = (own[:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        packed = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1)
        for row, values, code in zip(rows.tolist(), own, packed):
            at = np.flatnonzero(values >> np.uint32(width)) if width < 32 else np.empty(0, int)
            head = base[row].astype("<u4").tobytes() + bytes([width]) + len(at).to_bytes(2, "little")
            coded[row] = head + code.tobytes() + at.astype("<u2").tobytes() + values[at].astype("<u4").tobytes()
    return coded


def decode_block(code: bytes) -> np.ndarray:
    """The ``BLOCK`` ids of one coded block."""
    base, width, n = int.from_bytes(code[:4], "little"), code[4], int.from_bytes(code[5:7], "little")
    end = 7 + BLOCK * width // 8
    bits = np.unpackbits(np.frombuffer(code[7:end], np.uint8)).reshape(BLOCK, width)
    full = np.zeros((BLOCK, 32), np.uint8)
    full[:, :width] = bits
    values = np.packbits(full, axis=1, bitorder="little").view("<u4").ravel().copy()
    values[np.frombuffer(code[end : end + 2 * n], "<u2")] = np.frombuffer(code[end + 2 * n : end + 6 * n], "<u4")
    return values + np.uint32(base)


class TokenFileWriter:
    """Appends documents to one file; holds at most a few hundred blocks."""

    def __init__(self, sink):
        self.sink, self.waiting, self.size = sink, bytearray(), 0
        self.starts: list[int] = []
        self.doc_ids: list[int] = []
        self.counts: list[int] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.waiting += ids
        if len(self.waiting) >= 4 * BLOCK * _BLOCKS_AT_ONCE:
            self._flush(len(self.waiting) // (4 * BLOCK))

    def _flush(self, blocks: int) -> None:
        ids = np.frombuffer(bytes(self.waiting[: 4 * BLOCK * blocks]), "<u4").reshape(-1, BLOCK)
        del self.waiting[: 4 * BLOCK * blocks]
        for first in range(0, len(ids), _BLOCKS_AT_ONCE):
            for code in encode_blocks(ids[first : first + _BLOCKS_AT_ONCE]):
                self.starts.append(self.size)
                self.sink.write(code)
                self.size += len(code)

    def close(self) -> None:
        whole, rest = divmod(len(self.waiting), 4 * BLOCK)
        if rest:
            last = np.frombuffer(bytes(self.waiting[4 * BLOCK * whole :]), "<u4")
            self.waiting += last.min().tobytes() * (BLOCK - rest // 4)
            whole += 1
        self._flush(whole)
        for numbers, kind in ((self.starts, "<u8"), (self.doc_ids, "<i8"), (self.counts, "<u8")):
            self.sink.write(np.array(numbers, kind).tobytes())
        self.sink.write(np.array([len(self.starts), len(self.doc_ids), sum(self.counts)], "<u8").tobytes())


def read_token_file(source) -> Iterator[tuple[int, int, bytes]]:
    """Documents of an open file in order: id, ids before it in the file, its ids."""
    size = source.size()
    n_blocks, n_docs, _ = np.frombuffer(source.read_at(24, size - 24), "<u8").tolist()
    index = size - 24 - 8 * n_blocks - 16 * n_docs
    starts = [*np.frombuffer(source.read_at(8 * n_blocks, index), "<u8").tolist(), index]
    doc_ids = np.frombuffer(source.read_at(8 * n_docs, index + 8 * n_blocks), "<i8").tolist()
    counts = np.frombuffer(source.read_at(8 * n_docs, index + 8 * (n_blocks + n_docs)), "<u8").tolist()
    ready, block, before = bytearray(), 0, 0
    for doc_id, count in zip(doc_ids, counts):
        while len(ready) < 4 * count:
            last = min(block + _BLOCKS_AT_ONCE, n_blocks)
            codes = source.read_at(starts[last] - starts[block], starts[block])
            for i in range(block, last):
                ready += decode_block(codes[starts[i] - starts[block] : starts[i + 1] - starts[block]]).tobytes()
            block = last
        yield doc_id, before, bytes(ready[: 4 * count])
        del ready[: 4 * count]
        before += count


def plain_uri(uri: str) -> str:
    """A URI as Arrow names it: paths are files, and Hadoop's ``s3a`` and ``s3n`` are ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", uri))


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(plain_uri(uri))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Writes the ids of all documents under ``folder``, in ascending ``doc_id`` order.

    Reads ``doc_id`` (never null) and ``text`` (null: empty); each document
    ends with ``end_id``.  ``folder`` is a URI that all executors reach.  Every
    task streams one range of ids into one file of a name never used before,
    and the table returned lists the files that count: a repeated task leaves
    a file that no one reads.  Columns: ``file_no``, ``path``, ``n_docs``,
    ``n_tokens`` and ``tokens_before``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, number = encoder(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        uri = f"{folder}/tokens-{number:06d}-{uuid.uuid4().hex}.bin"
        writer = None
        for batch in batches:
            if writer is None and batch.num_rows:
                store, path = _open(uri)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(path)
                writer = TokenFileWriter(sink)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.add(doc_id, encode(text.as_py()) + end)
        if writer:
            writer.close()
            sink.close()
            rows = {"file_no": [number], "path": [uri], "n_docs": [len(writer.doc_ids)], "n_tokens": [sum(writer.counts)]}
            yield pa.RecordBatch.from_pydict(rows)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = map_batches(ordered, write, "file_no long, path string, n_docs long, n_tokens long")
    files = materialize(written, f"{folder}/files")
    # One row per file, so this window stays small however large the corpus is.
    before = F.sum("n_tokens").over(Window.orderBy("file_no")) - F.col("n_tokens")
    return files.withColumn("tokens_before", before)


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents read back from the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(batch["path"].to_pylist(), batch["tokens_before"].to_pylist()):
                store, path = _open(uri)
                with store.open_input_file(path) as source:
                    rows = []
                    for doc_id, before, ids in read_token_file(source):
                        rows.append((doc_id, first + before, len(ids) // 4, ids))
                        if len(rows) == 1000:
                            yield _documents(rows)
                            rows = []
                    if rows:
                        yield _documents(rows)

    spread = files.select("file_no", "path", "tokens_before").repartitionByRange(max(1, files.count()), "file_no")
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "start", "n_tokens", "ids"])


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and returns a checksum of each document's ids."""
    docs = read_docs(spark, sf_dir, "documents")
    files = write_token_files(docs, run_folder(spark, "token_files"), tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
