"""Alerts for silent traffic sensors, raised and cleared while snapshot files stream in.

The clock of this job is the files, not the readings: a sensor is judged each
time a file is delivered, also by files that say nothing about it.  An alert is
raised once and cleared once, whatever is restarted or replayed in between.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.functions.calendar import LOCAL_OFFSET_SECONDS
from urbanpulse.operators.validity import range_rule
from urbanpulse.sources.traffic import TRAFFIC_TIMED_READINGS_SQL, delivery_time, instant_readings
from urbanpulse.streaming.tables import committed_batches, finish, read_batches, with_trigger, write_batch
from urbanpulse.streaming.traffic import line_stream

SILENT_MINUTES = 60
#: Times are in seconds since 1970.  ``alert`` is the one still open after a batch, ``changes`` are those raised or cleared in it.
_ALERT = "struct<raised_at:bigint,last_valid:bigint>"
STEP_SCHEMA = f"sensor string, last_valid bigint, alert {_ALERT}, changes array<struct<raised_at:bigint,last_valid:bigint,cleared_at:bigint>>, is_last boolean, clock bigint"


def delivered_seconds(file_name: str) -> Column:
    """When a snapshot file was delivered, in seconds since 1970; null if its name does not say."""
    local = delivery_time(file_name)
    return F.unix_date(local.cast("date")).cast("long") * 86400 + F.hour(local) * 3600 + F.minute(local) * 60 - LOCAL_OFFSET_SECONDS


def outage_steps(known: DataFrame, heard: DataFrame, times: list[int], limit_minutes: int = SILENT_MINUTES) -> DataFrame:
    """What newly delivered files change, as rows of ``STEP_SCHEMA`` but for ``clock``.

    ``known`` has ``sensor``, ``last_valid`` and ``alert`` of every sensor
    heard of before; ``heard`` has ``sensor``, ``place`` and ``last_valid``,
    the times of valid readings delivered by the file time at that place in
    ``times``, which ascend.

    Between two files that bring a sensor's readings it can only fall silent,
    not return.  So each such stretch needs its first silent file time alone,
    and stretches without silence before or in them need no further look.
    """
    kept = F.split(F.lit(",".join(map(str, times))), ",").cast("array<bigint>")
    before = known.select("sensor", F.lit(0).alias("place"), "last_valid", "alert")
    new = heard.select("sensor", "place", "last_valid", F.lit(None).cast(_ALERT).alias("alert"))
    steps = before.union(new).groupBy("sensor", "place").agg(F.max("last_valid").alias("last_valid"), F.max("alert").alias("alert"))

    order = Window.partitionBy("sensor").orderBy("place")
    after = F.coalesce(F.lead("place").over(order), F.lit(len(times)))
    steps = steps.select("sensor", "place", F.max("last_valid").over(order).alias("last_valid"), "alert", after.alias("after"))
    own = F.slice(kept, F.col("place") + 1, F.col("after") - F.col("place"))
    heard_until = F.col("last_valid") + 60 * limit_minutes
    silent = F.when(F.get(kept, F.col("after") - 1) > heard_until, F.get(F.filter(own, lambda t: t > heard_until), 0))
    steps = steps.withColumns({"at": F.get(kept, "place"), "silent": silent})

    # An alert from before stands on a sensor's first row only.
    was_silent = F.col("alert").isNotNull() | F.lag("silent").over(order).isNotNull()
    at_once = F.coalesce(F.col("silent") == F.col("at"), F.lit(False))
    steps = steps.withColumns({"was_silent": was_silent, "at_once": at_once})
    steps = steps.where(F.col("was_silent") | F.col("silent").isNotNull() | (F.col("after") == len(times)))
    raised = F.when(F.col("silent").isNotNull() & ~(F.col("was_silent") & F.col("at_once")), F.struct(F.col("silent").alias("raised_at"), "last_valid"))
    steps = steps.withColumn("raised", raised)
    steps = steps.withColumn("current", F.last(F.coalesce("raised", "alert"), ignorenulls=True).over(order))
    ended = F.coalesce("alert", F.lag("current").over(order))
    cleared = F.when(F.col("was_silent") & ~F.col("at_once"), F.struct(ended["raised_at"].alias("raised_at"), ended["last_valid"].alias("last_valid"), F.col("at").alias("cleared_at")))
    opened = F.when(F.col("raised").isNotNull(), F.struct("raised.raised_at", "raised.last_valid", F.lit(None).cast("long").alias("cleared_at")))
    return steps.select(
        "sensor",
        "last_valid",
        F.when(F.col("silent").isNotNull(), F.col("current")).alias("alert"),
        F.array_compact(F.array(cleared, opened)).alias("changes"),
        (F.col("after") == len(times)).alias("is_last"),
    )


def take_files(lines: DataFrame, output: str, batch_id: int, limit_minutes: int = SILENT_MINUTES) -> None:
    """Judges all sensors at the delivery times of the files in ``lines`` and stores what changed.

    Starts from what the batch before ``batch_id`` left, so a replay of a batch
    writes the same again.  A file that comes after later ones adds its
    readings to the next file time, or to the last one if no other came along.
    """
    spark = lines.sparkSession
    root = f"{output}/steps"
    earlier = [b for b in committed_batches(spark, root) if b < batch_id]
    known = spark.createDataFrame([], STEP_SCHEMA) if not earlier else spark.read.schema(STEP_SCHEMA).parquet(f"{root}/epoch={earlier[-1]}").where("is_last")
    clock = known.agg(F.max("clock")).first()[0]

    # One row per file of the batch, whose files the trigger bounds.
    files = lines.select("file_name").distinct().select("file_name", delivered_seconds("file_name").alias("t")).where("t is not null").toArrow().to_pylist()
    if not files:
        return
    times = sorted({f["t"] for f in files if clock is None or f["t"] > clock}) or [clock]
    place = {t: i for i, t in enumerate(times)}
    placed = pa.table({"file_name": [f["file_name"] for f in files], "place": pa.array([place.get(f["t"], 0) for f in files], pa.int32())})
    places = F.broadcast(spark.createDataFrame(placed))
    readings = instant_readings(lines).where(range_rule("intensity").isNotNull())
    heard = readings.join(places, "file_name").select("sensor", "place", F.unix_seconds("instant").alias("last_valid"))
    steps = outage_steps(known, heard, times, limit_minutes)
    write_batch(steps.where(F.col("is_last") | (F.size("changes") > 0)).withColumn("clock", F.lit(times[-1]).cast("long")), root, batch_id)


def start_outage_alerts(
    spark: SparkSession, landing: str, output: str, files_per_trigger: int = 100, available_now: bool = True, fmt: str = "text", limit_minutes: int = SILENT_MINUTES
) -> StreamingQuery:
    """Raises an alert once a sensor has given no valid reading for ``limit_minutes``.

    Files are taken in the order in which they land; those whose name does not
    end in their delivery time are left out.  ``outage_alerts`` reads the
    alerts.  What is kept per batch is one row per sensor and its changes.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        take_files(batch.select("file_name", F.lit(None).cast("bigint").alias("line_no"), "line"), output, batch_id, limit_minutes)

    writer = line_stream(spark, landing, files_per_trigger, fmt).writeStream.foreachBatch(take)
    return finish(with_trigger(writer.option("checkpointLocation", f"{output}/checkpoint"), available_now).start(), available_now)


def outage_alerts(spark: SparkSession, output: str) -> DataFrame | None:
    """All alerts so far: ``sensor``, ``raised_at``, ``last_valid`` and ``cleared_at``, null while the sensor is silent."""
    steps = read_batches(spark, f"{output}/steps")
    if steps is None:
        return None
    changes = steps.select("sensor", F.explode("changes").alias("change")).select("sensor", "change.*")
    alerts = changes.groupBy("sensor", "raised_at").agg(F.max("last_valid").alias("last_valid"), F.max("cleared_at").alias("cleared_at"))
    return alerts.select("sensor", *(F.timestamp_seconds(c).alias(c) for c in ("raised_at", "last_valid", "cleared_at")))


OUTAGE_ALERTS_SQL = rf"""
WITH d AS (SELECT DISTINCT file_name, try_strptime(regexp_extract(file_name, '(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}H\d{{2}}m)\.csv$', 1), '%Y-%m-%dT%HH%Mm') - INTERVAL {LOCAL_OFFSET_SECONDS} SECOND AS t FROM traffic_lines),
f AS (SELECT t, row_number() OVER (ORDER BY t) AS i FROM (SELECT DISTINCT t FROM d WHERE t IS NOT NULL)),
r AS (SELECT sensor, t, max(instant) AS instant FROM ({TRAFFIC_TIMED_READINGS_SQL}) JOIN d USING (file_name) WHERE intensity <> -1 AND intensity <= 5000 GROUP BY ALL),
g AS (SELECT s.sensor, f.t, f.i, max(r.instant) OVER (PARTITION BY s.sensor ORDER BY f.i) AS last_valid
      FROM (SELECT DISTINCT sensor FROM r) s CROSS JOIN f LEFT JOIN r ON r.sensor = s.sensor AND r.t = f.t),
q AS (SELECT *, i - row_number() OVER (PARTITION BY sensor ORDER BY i) AS run FROM g WHERE t - last_valid > INTERVAL {SILENT_MINUTES} MINUTE),
a AS (SELECT sensor, min(t) AS raised_at, arg_min(last_valid, i) AS last_valid, max(i) AS i FROM q GROUP BY sensor, run)
SELECT a.sensor, a.raised_at, a.last_valid, f.t AS cleared_at FROM a LEFT JOIN f ON f.i = a.i + 1
"""
