"""Batch-keyed tables written by streaming and merge jobs, and their compaction.

A table is a folder of ``<column>=<id>`` sub-folders, one per micro-batch or
merge batch.  Writing a batch replaces only its own sub-folder, which makes a
replayed batch idempotent; readers see the union of committed batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

EPOCH = "epoch"


def write_batch(df: DataFrame, root: str, batch_id: int, column: str = EPOCH, partition_by: Sequence[str] = ()) -> None:
    """Write one batch under ``root/<column>=<batch_id>``, replacing a replay."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{column}={batch_id}")


def committed_batches(spark: SparkSession, root: str, column: str = EPOCH) -> list[int]:
    """Ids of batches whose write completed (their folder holds ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    prefix = f"{column}="
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, column: str = EPOCH) -> DataFrame | None:
    """All committed batches of a table, or None if they hold no row.

    A batch whose write has not completed stays invisible.
    """
    paths = [f"{root}/{column}={batch}" for batch in committed_batches(spark, root, column)]
    if not paths:
        return None
    try:
        return spark.read.option("basePath", root).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no batch wrote a file
            return None
        raise


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str], column: str = EPOCH) -> DataFrame:
    """Collapse an update log to the last written values of every key.

    ``max_by`` per value keeps a fixed-width buffer, so this is a hash
    aggregation with map-side combining.
    """
    return changes.groupBy(*keys).agg(*[F.max_by(v, column).alias(v) for v in values])


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str = "30 seconds") -> DataStreamWriter:
    """Process what has landed and stop, or keep polling every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Wait for a run-to-completion query and surface its failure."""
    if available_now:
        query.awaitTermination()
        error = query.exception()
        if error:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


SNAPSHOT = "upto"


def current_values(
    spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str], upto: int | None = None
) -> DataFrame | None:
    """Latest values per key of a running aggregate kept under ``root``.

    ``root/changes`` is the per-epoch log of changed groups; ``root/snapshots``
    holds compacted copies of it.  The newest snapshot (at or before ``upto``)
    is read together with only the log epochs after it, so the read cost
    follows the groups, not the number of epochs run so far.
    """
    snapshots = [s for s in committed_batches(spark, f"{root}/snapshots", SNAPSHOT) if upto is None or s <= upto]
    changes = read_batches(spark, f"{root}/changes")
    start = -1
    parts = []
    if snapshots:
        start = snapshots[-1]
        snap = spark.read.parquet(f"{root}/snapshots/{SNAPSHOT}={start}")
        parts.append(snap.select(*keys, *values, F.lit(start).alias(EPOCH)))
    if changes is not None:
        tail = changes.filter(F.col(EPOCH) > start)
        if upto is not None:
            tail = tail.filter(F.col(EPOCH) <= upto)
        parts.append(tail.select(*keys, *values, EPOCH))
    if not parts:
        return None
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return latest_per_key(merged, keys, values)


def compact(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str]) -> int | None:
    """Fold the change log up to its last committed epoch into a snapshot.

    Safe to run while the stream keeps going: it only reads committed epochs
    and writes a new ``snapshots/upto=<epoch>`` folder.  Returns that epoch,
    or None before the first one.
    """
    epochs = committed_batches(spark, f"{root}/changes")
    if not epochs:
        return None
    upto = epochs[-1]
    snapshot = current_values(spark, root, keys, values, upto)
    write_batch(snapshot, f"{root}/snapshots", upto, SNAPSHOT)
    return upto
