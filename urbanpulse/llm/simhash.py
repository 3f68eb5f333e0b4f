"""Near duplicates by SimHash, compared many at a time on bit planes.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles; similar texts differ in few bits.  Two
fingerprints within the radius agree in at least two of a few blocks of bits,
so only those that share two blocks are compared.  The comparison is
bit-sliced: the same bit of 64 fingerprints lies in one machine word, and
carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from urbanpulse.llm.columns import given, set_aside
from urbanpulse.llm.components import component_stars
from urbanpulse.session import checkpoint_root
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints of one bucket that are compared with another such share at a time.
BUCKET_SHARE = 512
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as a signed 64-bit integer.

    Lower-cases A-Z, splits at ASCII white space and hashes every shingle of
    ``words`` words, repeats included; a shorter text is one shingle, and a
    text without words has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter(map(_HASH, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[first : first + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` of every document; reads ``doc_id``, of any type, and ``text``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    return map_batches(docs.select("doc_id", "text"), compute, StructType([docs.schema["doc_id"], StructField("fp", LongType())]))


def _block_pair_masks(radius: int) -> list[int]:
    """Masks of two out of ``radius + 2`` blocks of the 64 bits, as signed integers."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def linked_groups(fps: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For every fingerprint, the position of the first one that it is linked to within its group.

    ``fps`` lists the groups one after another and ``sizes`` their lengths.
    Links lead over any number of steps of at most ``radius`` differing bits.
    """
    words = -(-sizes // 64)
    first_word, first_row = np.cumsum(words) - words, np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = np.arange(len(fps)) - first_row[group]
    slots = np.zeros(int(words.sum()) * 64, np.uint64)
    slots[first_word[group] * 64 + lane] = fps
    used = np.zeros(len(slots), bool)
    used[first_word[group] * 64 + lane] = True
    bits = np.unpackbits(slots.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")  # word, lane, bit
    planes = np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=2, bitorder="little")
    planes = np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]  # bit, word

    # One unit compares one fingerprint with the 64 of one word of its group.
    row = np.repeat(np.arange(len(fps)), words[group])
    word = np.arange(len(row)) - np.repeat(np.cumsum(words[group]) - words[group], words[group]) + first_word[group][row]
    far = ~np.packbits(used.reshape(-1, 64), axis=1, bitorder="little").view(np.uint64)[:, 0][word]
    counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
    top = (1 << radius.bit_length()) - 1 - radius  # counters start here, so that they overflow just beyond the radius
    for i, counter in enumerate(counters):
        counter[:] = _FULL if top >> i & 1 else 0
    for bit in range(64):
        own = -((fps[row] >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)
        carry = planes[bit][word] ^ own.view(np.uint64)
        for counter in counters:
            held = counter & carry
            counter ^= carry
            carry = held
        far |= carry
        if bit % 8 == 7 and len(row):
            near = far != _FULL
            if not near.all():  # abandon words in which all exceed the radius
                row, word, far, counters = row[near], word[near], far[near], [c[near] for c in counters]
    unit, hit = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    source, target = row[unit], first_row[group][row[unit]] + (word[unit] - first_word[group][row[unit]]) * 64 + hit
    labels = np.arange(len(fps))
    starts = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])  # every fingerprint is near itself
    while True:
        lower = np.minimum(labels, np.minimum.reduceat(labels[target], starts))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def near_links(classes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that join all fingerprints within ``radius`` bits, directly or over others.

    ``classes`` has one row per distinct fingerprint in ``fp``.  In each bucket
    every group of linked fingerprints gives a star of links, not all pairs.
    Buckets of more than ``BUCKET_SHARE`` fingerprints are cut into shares and
    every two shares compared in a task of their own, so none is left out and
    none has to fit one task.
    """
    masks = _block_pair_masks(radius)
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)))
    keyed = classes.select("fp", F.explode(keys).alias("k")).select("fp", "k.mask", "k.key")
    shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    shares = F.ceil(F.col("n") / BUCKET_SHARE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("shares")).cast("int")
    others = F.when(F.col("shares") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("shares") - 1))
    dealt = (
        keyed.join(shared.withColumn("shares", shares), ["mask", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .where("shares = 1 or own != other")
        .select("mask", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fp")
    )
    ordered = dealt.repartition("mask", "key", "a", "b").sortWithinPartitions("mask", "key", "a", "b", "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            waiting = np.concatenate([waiting, rows])
            starts = _group_starts(waiting)
            yield _links(waiting[: starts[-1]], starts[:-1], radius)
            waiting = waiting[starts[-1] :]
        if len(waiting):
            yield _links(waiting, _group_starts(waiting), radius)

    return map_batches(ordered, link, "a long, b long")


def _group_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])


def _links(rows: np.ndarray, starts: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links of whole groups, a bounded number of comparisons at a time."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    sizes = np.diff(np.r_[starts, len(rows)])
    turn = np.cumsum(sizes * -(-sizes // 64)) // 16_000
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(turn)) + 1):
        if len(part):
            fps = rows[starts[part[0]] : starts[part[-1]] + sizes[part[-1]], 4]
            first = linked_groups(fps.astype(np.uint64), sizes[part], radius)
            linked = first != np.arange(len(fps))
            a.append(fps[linked])
            b.append(fps[first[linked]])
    return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``fp`` and
    ``component_id``, the smallest ``doc_id`` that links of at most ``radius``
    differing bits lead to.  Equal fingerprints are compared once.  Texts
    without words share fingerprint 0 and so one group.  Rows that repeat a
    ``doc_id`` each keep their row.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    stars = component_stars(near_links(classes.select("fp"), radius))
    labelled = classes.join(stars, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("lowest", "fp").alias("group"))
    lowest = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(lowest, "group").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(read_docs(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    Documents without a ``doc_id`` come last in that order.  Different texts
    that share a ``doc_id``, or have none, are documents of their own.
    """
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    rows = set_aside(docs, "doc_id", "text").withColumn("doc_id", named)
    first = near_duplicate_groups(rows).where("doc_id = component_id").select("doc_id")
    return rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*given(docs.columns))
