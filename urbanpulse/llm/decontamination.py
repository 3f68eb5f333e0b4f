"""Finds and removes benchmark passages in training documents.

Test items are cut into windows of ten words.  Their hashes go to every task,
which hashes all windows of its documents and looks them up; what hits is
compared word by word.  Words are runs of digits, letters a to z in any case
and characters beyond ASCII, so punctuation and layout do not hide a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from urbanpulse.session import materialize, run_folder
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

WINDOW = 10
#: Bytes of test items that are looked for in one pass over the documents.
PASS_BYTES = 16 << 20
#: Bytes of text that a task hashes at a time.
PIECE_BYTES = 1 << 20
OVERLAP = StructType().add("n_words", "long").add("n_hit", "long")
OVERLAP = OVERLAP.add("spans", ArrayType(StructType().add("first", "long").add("after", "long"))).add("items", ArrayType(StringType()))
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_first : _last + 1] = True
_CHARACTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
#: What stands between two words, from the end of the first one or the start of the text.
_BETWEEN = f"(?<![^{_CHARACTERS}])[^{_CHARACTERS}]*+"

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    factors = np.full(n, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(29))


def split_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, last byte + 1 and hash of every word of joined UTF-8 texts that begin at ``starts``."""
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = starts[(starts > 0) & (starts < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes, low = [], 0
    while low < len(begin):
        # Whole words of about one piece, longer only where a single word is.
        high = max(low + 1, int(np.searchsorted(end, begin[low] + PIECE_BYTES, "right")))
        base, size = begin[low], end[high - 1] - begin[low]
        terms = _LOWER[data[base : base + size]].astype(np.uint64) * _powers(_BASE, size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        back = _powers(pow(_BASE, -1, 2**64), size)
        hashes.append((sums[end[low:high] - base] - sums[begin[low:high] - base]) * back[begin[low:high] - base])
        low = high
    return begin, end, _mixed(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, lengths: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, ascending, the hashes of all windows of so many consecutive words."""
    hashes = np.zeros(len(words), np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        if length > len(words):
            return
        n = len(words) - length + 1
        hashes = hashes[:n] * _STEP + words[length - 1 :]
        if length in lengths:
            yield length, _mixed(hashes + np.uint64(length))


@dataclass
class WindowIndex:
    """Windows of test items: their words as stored bytes, by hash."""

    text: bytes
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    item: np.ndarray
    names: list
    lengths: tuple[int, ...]
    seen: np.ndarray

    def entries(self, value: np.uint64) -> range:
        """Entries with this hash."""
        return range(int(np.searchsorted(self.hashes, value)), int(np.searchsorted(self.hashes, value, "right")))

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that some entry has."""
        near = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        at = np.searchsorted(self.hashes, hashes[near])
        return near[self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes[near]]


def index_items(names: list, texts: list[str], window: int = WINDOW) -> WindowIndex | None:
    """Windows of all items; an item of fewer words is one window.  None if there are no words."""
    words = [re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts]
    lines = [b" ".join(own) for own in words]
    starts = np.cumsum([0, *(len(line) + 1 for line in lines)])[:-1]
    text = b" ".join(lines)
    begin, end, hashes = split_words(np.frombuffer(text, np.uint8), starts)
    counts = np.array([len(own) for own in words], np.int64)
    item = np.repeat(np.arange(len(words)), counts)
    size = np.minimum(counts, window)[item]
    upto = np.cumsum(counts)[item]
    found = []
    for length, own in window_hashes(hashes, tuple(sorted({*size.tolist()}))):
        at = np.flatnonzero((size[: len(own)] == length) & (np.arange(len(own)) + length <= upto[: len(own)]))
        found.append((own[at], begin[at], end[at + length - 1], item[at]))
    if not found:
        return None
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    columns = [c[order] for c in columns]
    seen = np.zeros(1 << max(16, int(len(order) * 16).bit_length()), bool)
    seen[columns[0] & np.uint64(len(seen) - 1)] = True
    return WindowIndex(text, *columns, names, tuple(sorted({*size.tolist()})), seen)


def find_windows(data: np.ndarray, starts: np.ndarray, index: WindowIndex | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, set]]:
    """Looks for the index's windows in joined texts that begin at ``starts``.

    Returns the number of words of each text, the text of each word, whether
    a window covers the word, and the items found by text.
    """
    begin, end, hashes = split_words(data, starts)
    owner = np.searchsorted(starts, begin, "right") - 1
    covered, items = np.zeros(len(begin) + 1, np.int64), {}
    for length, own in window_hashes(hashes, index.lengths) if index else ():
        at = index.hits(own)
        for place in at[owner[at] == owner[at + length - 1]].tolist():
            words = zip(begin[place : place + length].tolist(), end[place : place + length].tolist())
            text = b" ".join(_LOWER[data[a:b]].tobytes() for a, b in words)
            same = [e for e in index.entries(own[place]) if index.text[index.begin[e] : index.end[e]] == text]
            if same:
                covered[place] += 1
                covered[place + length] -= 1
                items.setdefault(int(owner[place]), set()).update(index.names[index.item[e]] for e in same)
    return np.bincount(owner, minlength=len(starts)), owner, np.cumsum(covered)[:-1] > 0, items


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes of a string column and where each text begins, then where the last ends; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts of about one piece; a longer text is a run of its own."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + PIECE_BYTES, "right")) - 1)
        yield low, min(high, len(offsets) - 1)
        low = high


def _overlaps(column: pa.Array, known: list | None, index: WindowIndex | None) -> pa.Array:
    """What the index's items share with each text, together with what is ``known`` from other items."""
    data, offsets = _texts(column)
    rows = []
    for low, high in _groups(offsets):
        n_words, owner, hit, items = find_windows(data[offsets[low] : offsets[high]], offsets[low:high] - offsets[low], index)
        first = np.cumsum(n_words) - n_words
        for i, before in enumerate(known[low:high] if known else ()):
            for span in before["spans"]:
                hit[first[i] + span["first"] : first[i] + span["after"]] = True
            if before["n_hit"]:
                items.setdefault(i, set()).update(before["items"])
        n_hit = np.bincount(owner[hit], minlength=high - low)
        for i, (n, hits) in enumerate(zip(n_words.tolist(), n_hit.tolist())):
            edges = np.flatnonzero(np.diff(hit[first[i] : first[i] + n], prepend=False, append=False)).tolist() if hits else []
            rows.append((n, hits, [{"first": a, "after": b} for a, b in zip(edges[::2], edges[1::2])], sorted(x for x in items.get(i, ()) if x is not None)))
    types = {"n_words": pa.int64(), "n_hit": pa.int64(), "spans": _SPANS, "items": pa.list_(pa.string())}
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def _look_up(documents: DataFrame, text: str, name: str, index: WindowIndex | None) -> DataFrame:
    """Documents with the struct ``name`` as their last column, which adds to the one they may have."""
    fields = [f for f in documents.schema.fields if f.name != name]
    names = [f.name for f in fields]
    again = len(names) < len(documents.columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                known = batch.column(len(names)).to_pylist() if again else None
                found = _overlaps(batch.column(names.index(text)), known, index)
                yield pa.record_batch([*batch.columns[: len(names)], found], names=[*names, name])

    ordered = documents.select(*(f"`{c}`" for c in names), *([name] if again else []))
    return map_batches(ordered, scan, StructType([*fields, StructField(name, OVERLAP)]))


def with_overlap(documents: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "overlap", window: int = WINDOW) -> DataFrame:
    """All documents with one more column: what their text shares with the items of a benchmark.

    ``name`` becomes a struct of ``n_words``, ``n_hit`` (words inside a shared
    window), ``spans`` (runs of such words, counted from 0, ``after`` excluded)
    and ``items`` (ids of the items hit, as text, in order).  A column that has
    this name already is replaced; all others come back as they were.

    Reads ``item_id`` and ``text`` of the benchmark.  Null texts have no words.
    Items without an id count in ``n_hit`` only; ids that occur twice are one.
    A benchmark of more than ``PASS_BYTES`` is looked for in several passes,
    each stored before the next.
    """
    spark = documents.sparkSession
    documents = documents.drop(name)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES) or 1
    folder = run_folder(spark, "benchmark_overlap") if passes > 1 else None
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow()
        documents = _look_up(documents, text, name, index_items(own["item_id"].to_pylist(), own["text"].to_pylist(), window))
        if number < passes - 1:
            documents = materialize(documents, f"{folder}/{number}")
    return documents


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the given spans and what separates them from the word before."""
    words = F.regexp_extract_all(text, F.lit(f"{_BETWEEN}[{_CHARACTERS}]++"), F.lit(0))
    kept = F.filter(words, lambda _, i: ~F.exists(spans, lambda s: (i >= s["first"]) & (i < s["after"])))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"{_BETWEEN}$", 0))).otherwise(text)


def decontaminated(documents: DataFrame, benchmark: DataFrame, whole: bool = True, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Documents free of benchmark passages, with the columns they had.

    Drops every document that shares a window with a test item or, unless
    ``whole``, cuts the shared words out of its text and keeps the rest.
    """
    name = "_overlap_" + "_".join(c for c in documents.columns if c.startswith("_overlap_"))
    found = with_overlap(documents, benchmark, text, name, window)
    if whole:
        return found.where(F.col(f"`{name}`.n_hit") == 0).drop(name)
    return found.withColumn(text, without_spans(F.col(f"`{text}`"), F.col(f"`{name}`.spans"))).drop(name)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and a digest of those items."""
    documents = read_docs(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_overlap(documents, read_docs(spark, sf_dir, "benchmark"))
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )
