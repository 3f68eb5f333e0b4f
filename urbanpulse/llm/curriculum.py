"""Mixes text sources to target weights that change in the course of training.

Each source has a weight schedule.  Its integral over the whole training gives
the source's share of all words, and the cumulative integral tells when which
share of those words is due.  Inverting that curve turns a document's place
among the words of its source into a training position, and sorting by
position interleaves the sources as the schedules ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.llm.columns import given, set_aside
from urbanpulse.llm.words import word_count
from urbanpulse.session import checkpoint_root
from urbanpulse.sources.tables import read_docs

#: Mean weights of the sources in code point order, repeating.
MEAN_WEIGHTS = (1.0, 2.0, 3.0)
#: How far a weight moves from start to end, as a share of its mean: every other source fades out, the rest fade in.
SWING = 0.5
MAX_REPEATS = 3
#: Parts of a source whose running sums are taken apart from each other.
BUCKETS = 4096
#: With more sources than these, their plan is joined by a shuffle.
BROADCAST_SOURCES = 10_000
_ADDED = ["size", "source_size", "target", "taken", "takes"]


def alternating_schedules(n: int) -> list[tuple[float, float]]:
    """Weights at the start and the end of training for ``n`` sources; in between they change linearly."""
    means = [MEAN_WEIGHTS[i % len(MEAN_WEIGHTS)] for i in range(n)]
    return [(m * (1 - SWING), m * (1 + SWING)) if i % 2 else (m * (1 + SWING), m * (1 - SWING)) for i, m in enumerate(means)]


def capped_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Shares out the sum of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a capped source leaves goes to the others by weight, until none is above.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        above = {i for i in free if unit * weights[i] > max_repeats * sizes[i]}
        for i in above or free:
            targets[i] = float(max_repeats * sizes[i]) if above else unit * weights[i]
        left -= sum(targets[i] for i in above)
        free = free - above if above else set()
    return targets


def mix_sources(docs: DataFrame, schedules=alternating_schedules, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Plans which words of each document the mix takes, and when.

    Reads ``doc_id``, ``source`` and ``size`` (words) and carries all other
    columns; columns named like those it adds are replaced.  A null source is
    a source of its own, last in order.  Adds ``source_size``, ``target``,
    ``taken`` (words taken, repeats counted) and ``takes``, an array of
    (``position`` from 0 to 1, ``words``) with one entry for each time the
    document is read.  A source is read as often as it fits its target; a last
    partial reading takes its documents in hash order and ends within a
    document, so the words taken equal the target.  Documents without words
    are not taken.

    The driver holds one row per source.  Running sums go over buckets of a
    source, then within them, so a source of any size spreads over all tasks.
    """
    columns = [c for c in docs.columns if c not in _ADDED[1:]]
    docs = docs.select("doc_id", "source", "size", F.struct(*columns).alias("given"))
    spark = docs.sparkSession
    checkpoint_root(spark)
    place = F.xxhash64("doc_id", "source")
    bucketed = docs.withColumn("bucket", F.pmod(F.xxhash64(place), F.lit(BUCKETS)))
    sums = bucketed.groupBy("source", "bucket").agg(F.sum("size").cast("long").alias("n")).checkpoint()

    totals = sums.groupBy("source").agg(F.sum("n").cast("long").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    curves = schedules(len(totals))
    targets = capped_targets([r.n for r in totals], [(a + b) / 2 for a, b in curves], max_repeats)
    plan = [(i, r.source, r.n, t, *map(float, c)) for i, (r, t, c) in enumerate(zip(totals, targets, curves))]
    sources = spark.createDataFrame(plan, "number long, of string, source_size long, target double, w0 double, w1 double")
    if len(plan) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)

    earlier = F.sum("n").over(Window.partitionBy("number").orderBy("bucket")) - F.col("n")
    of_source = F.col("source").eqNullSafe(F.col("of"))
    offsets = sums.join(sources, of_source).select("number", "bucket", earlier.alias("offset"))
    within = Window.partitionBy("number", "bucket").orderBy(place, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("size").over(within) - F.col("size") + F.col("offset")

    readings = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0).cast("long"))
    rest = F.round(F.col("target") - readings * F.col("source_size")).cast("long")
    last = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), rest - F.col("before")))

    def take(number):
        words = F.when(number < readings, F.col("size")).otherwise(last)
        due = F.least(F.lit(1.0), F.try_divide(number * F.col("source_size") + F.col("before"), F.col("target")))
        start, end = F.col("w0"), F.col("w1")
        position = F.try_divide(due * (start + end), start + F.sqrt(start * start + (end * end - start * start) * due))
        return F.struct(F.coalesce(position, F.lit(0.0)).alias("position"), words.alias("words"))

    takes = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), readings), take), lambda t: t["words"] > 0)
    return (
        bucketed.join(sources, of_source)
        .join(offsets, ["number", "bucket"])
        .withColumn("before", before)
        .withColumn("takes", F.when(F.col("size") > 0, takes).otherwise(F.array().cast("array<struct<position:double,words:bigint>>")))
        .withColumn("taken", F.coalesce(F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"]), F.lit(0)))
        .select("given.*", *_ADDED[1:])
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is read, sorted by ``position`` over all partitions.

    ``position`` and ``words`` take the place of ``takes`` and of columns named like them.
    """
    others = [c for c in mixed.columns if c not in ("takes", "position", "words")]
    read = mixed.select(*others, F.inline("takes"))
    return read.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def _readings(docs: DataFrame) -> DataFrame:
    """The mixed corpus in training order: ``document``, ``text`` and ``position`` of every reading.

    A text is read whole or not at all: where a source's last reading ends
    within a document, that one is read if at least half of it is due.
    """
    used = set_aside(docs, "doc_id", "source", "text").withColumn("size", word_count("text"))
    due = F.filter("takes", lambda t: 2 * t["words"] >= F.col("size"))
    return in_training_order(mix_sources(used).withColumn("takes", due)).select("document", "text", "position")


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself, in training order, with the columns of ``docs``, whatever their names."""
    return _readings(docs).select(*given(docs.columns))


def positioned_texts(docs: DataFrame) -> DataFrame:
    """The mixed corpus in training order, with the ``position`` of every reading.

    A document appears as often as the mix reads it, always with its whole
    text.  A column ``position`` is replaced.
    """
    return _readings(docs).select(*given([c for c in docs.columns if c != "position"]), "position")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, sorted by the position of the first reading."""
    checkpoint_root(spark)
    docs = read_docs(spark, sf_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    first = mix_sources(docs.checkpoint()).withColumn("position", F.get("takes", F.lit(0))["position"])
    ordered = first.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
    return ordered.select("doc_id", "size", "source_size", "target", "taken", "position")
