"""Streaming jobs over traffic snapshots landing in a folder.

Snapshots land as text files or as Parquet line tables, one folder level
below the landing folder.  They are taken oldest first, at most
``files_per_trigger`` per micro-batch, and read in splits, so a file may be
of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.functions import day_of_month, hour_of_day
from urbanpulse.operators.validity import apply_range_rule
from urbanpulse.sources.lines import numbered_lines, scanned_lines
from urbanpulse.sources.traffic import READING_COLUMNS, classify_traffic_lines
from urbanpulse.sources.writers import kept_lines
from urbanpulse.streaming.tables import current_values, finish, read_batches, with_trigger, write_batch

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 100, fmt: str = "text") -> DataFrame:
    """Lines landing under ``landing`` as a stream.

    Text files give ``file_name`` (relative to ``landing``), ``block`` and
    ``line``, which :func:`numbered_lines` numbers within a micro-batch;
    other formats hold line tables with ``file_name``, ``line_no`` and ``line``.
    """
    stream = spark.readStream.format(fmt).option("maxFilesPerTrigger", files_per_trigger)
    folders = f"{landing.rstrip('/')}/*/*"
    if fmt == "text":
        return scanned_lines(stream.option("lineSep", "\n").load(folders), landing)
    return stream.schema(LINE_SCHEMA).load(folders)


def start_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_trigger: int = 100,
    available_now: bool = True,
    fmt: str = "text",
) -> StreamingQuery:
    """Append readings and rejected lines of landing snapshots to a table, in one pass.

    :func:`ingested_readings` and :func:`quarantined_lines` read it.  No
    validity rule is applied.  Progress lives in ``output/checkpoint``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch) if fmt == "text" else batch
        rows = kept_lines(classify_traffic_lines(lines, "offset"), READING_COLUMNS)
        write_batch(rows, f"{output}/lines", batch_id, partition_by=["is_reading"])

    writer = line_stream(spark, landing, files_per_trigger, fmt).writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    return finish(with_trigger(writer, available_now).start(), available_now)


def ingested_readings(spark: SparkSession, output: str) -> DataFrame | None:
    """All readings appended so far by :func:`start_ingest`."""
    stored = read_batches(spark, f"{output}/lines")
    return None if stored is None else stored.filter(F.col("is_reading").cast("boolean")).select(*READING_COLUMNS)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame | None:
    """All non-blank lines so far that :func:`start_ingest` could not parse."""
    stored = read_batches(spark, f"{output}/lines")
    return None if stored is None else stored.filter(~F.col("is_reading").cast("boolean")).select("file_name", "line_no", "line")


def _start_running_aggregate(
    aggregated: DataFrame, output: str, available_now: bool
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging changed groups per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output}/changes", batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{output}/checkpoint")
    )
    return finish(with_trigger(writer, available_now).start(), available_now)


def _valid_stream_readings(spark: SparkSession, landing: str, files_per_trigger: int, fmt: str) -> DataFrame:
    # Means do not depend on where a line stood in its file.
    lines = line_stream(spark, landing, files_per_trigger, fmt).select("file_name", F.lit(None).cast("bigint").alias("line_no"), "line")
    readings = classify_traffic_lines(lines, "offset").filter("is_reading").select(*READING_COLUMNS)
    return apply_range_rule(readings).filter(F.col("intensity").isNotNull())


def start_sensor_daily_mean(
    spark: SparkSession, landing: str, output: str, files_per_trigger: int = 100, available_now: bool = True, fmt: str = "text"
) -> StreamingQuery:
    """Running mean and count per (sensor, day of month) under the range rule.

    No watermark: a late reading, however late, updates its own day.  The
    state is one row per (sensor, day), bounded by sensors x 31.
    """
    readings = _valid_stream_readings(spark, landing, files_per_trigger, fmt)
    aggregated = readings.groupBy("sensor", day_of_month("time").alias("day")).agg(
        F.avg("intensity").alias("mean"), F.count("intensity").alias("n")
    )
    return _start_running_aggregate(aggregated, output, available_now)


def sensor_daily_mean_result(spark: SparkSession, output: str) -> DataFrame | None:
    """Current mean and count per (sensor, day) kept by the running job."""
    return current_values(spark, output, ["sensor", "day"], ["mean", "n"])


def start_day_hour_mean(
    spark: SparkSession, landing: str, output: str, files_per_trigger: int = 100, available_now: bool = True, fmt: str = "text"
) -> StreamingQuery:
    """Running pooled mean per (day, hour) under the range rule, truncated on output."""
    readings = _valid_stream_readings(spark, landing, files_per_trigger, fmt)
    aggregated = readings.groupBy(day_of_month("time").alias("day"), hour_of_day("time").alias("hour")).agg(
        F.avg("intensity").cast("long").alias("mean")
    )
    return _start_running_aggregate(aggregated, output, available_now)


def day_hour_mean_result(spark: SparkSession, output: str) -> DataFrame | None:
    """Current integer mean per (day, hour) kept by the running job."""
    return current_values(spark, output, ["day", "hour"], ["mean"])
