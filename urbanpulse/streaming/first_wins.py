"""First-wins merge of keyed documents, for batches and for streams.

Documents arrive in increasing ``order`` (e.g. ``doc_id``).  For every key
only the first document is kept; a later copy never replaces it.  Because
kept rows never change, the stored table is append-only: each batch adds the
keys it is the first to see, in its own batch folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators.dedup import first_per_key
from urbanpulse.streaming.tables import EPOCH, committed_batches, read_batches, write_batch


def append_new_keys(
    batch: DataFrame,
    root: str,
    batch_id: int,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    bucket: tuple[str, Column] | None = None,
    column: str = EPOCH,
) -> None:
    """Merge one batch into the first-wins table at ``root``.

    Within the batch the smallest ``order`` per key wins; keys already
    stored by an earlier batch are dropped with an anti-join; the rest are
    written as batch ``batch_id``.  Re-applying a batch excludes its own
    earlier output from the anti-join and replaces it, so the table does not
    change.

    ``bucket`` names a coarse column derived from the key (e.g. the UTC date
    of the instant).  The stored table is partitioned by it, and the
    anti-join reads only the buckets the batch touches, so the cost of a
    batch follows its own span rather than the size of the whole table.
    """
    spark = batch.sparkSession
    firsts = first_per_key(batch, keys, order, values)
    if bucket:
        firsts = firsts.withColumn(bucket[0], bucket[1])
    firsts = firsts.persist()
    try:
        stored = read_batches(spark, root)
        new = firsts
        if stored is not None:
            stored = stored.filter(F.col(column) != batch_id)
            if bucket:
                touched = [r[0] for r in firsts.select(bucket[0]).distinct().collect()]
                stored = stored.filter(F.col(bucket[0]).isin(touched))
            new = firsts.join(stored.select(*keys), list(keys), "left_anti")
        if bucket:
            # Few files per bucket and batch; adaptive execution splits a bucket
            # that holds a large share of the batch over several tasks.
            new = new.hint("rebalance", bucket[0])
        write_batch(new, root, batch_id, column, [bucket[0]] if bucket else ())
    finally:
        firsts.unpersist()


def read_first_wins(spark: SparkSession, root: str, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame | None:
    """The stored table without its bookkeeping columns."""
    stored = read_batches(spark, root)
    if stored is None:
        return None
    return stored.select(*keys, *values, order)


def merge_batches(
    spark: SparkSession,
    batches: Sequence[tuple[int, Callable[[], DataFrame]]],
    root: str,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    bucket: tuple[str, Column] | None = None,
) -> list[int]:
    """Merge numbered batches in order, skipping those already committed.

    ``batches`` pairs a batch id with a function producing its rows, so a
    resumed run does not even read the batches it skips.  Returns the ids
    merged by this call.
    """
    done = set(committed_batches(spark, root))
    merged = []
    for batch_id, make in batches:
        if batch_id in done:
            continue
        append_new_keys(make(), root, batch_id, keys, order, values, bucket)
        merged.append(batch_id)
    return merged
