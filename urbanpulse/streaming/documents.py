"""Streaming jobs over document files landing in a folder.

Document files (Parquet or JSON Lines) land in ``doc_id`` order, one folder
level below the landing folder (``landing/<batch>/<file>``); the stream
takes them oldest first, ``files_per_trigger`` per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.functions import day_of_month
from urbanpulse.functions.calendar import utc_date
from urbanpulse.sources.documents import NO2_DOC_SCHEMA, TRAFFIC_DOC_SCHEMA, traffic_doc_readings
from urbanpulse.sources.no2 import no2_doc_readings
from urbanpulse.streaming.first_wins import append_new_keys, read_first_wins
from urbanpulse.streaming.tables import current_values, finish, with_trigger, write_batch


FIRST_KEYS = ["sensor", "instant"]


def document_stream(
    spark: SparkSession, landing: str, schema: str, files_per_trigger: int = 10, fmt: str = "parquet"
) -> DataFrame:
    """Documents landing under ``landing`` as a stream, oldest files first."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(f"{landing.rstrip('/')}/*/*")
    )


def start_first_documents(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_trigger: int = 10,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keep the first traffic document per (sensor, instant) as documents stream in.

    Each micro-batch appends only keys no earlier batch has emitted, so every
    key is emitted once; a replayed batch replaces its own output.  The
    stored table is partitioned by the UTC date of the instant, and each
    batch only reads the dates it touches.
    """
    docs = traffic_doc_readings(document_stream(spark, landing, TRAFFIC_DOC_SCHEMA, files_per_trigger, fmt))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(
            batch, f"{output}/firsts", batch_id, FIRST_KEYS, "doc_id", ["intensity"], ("date", utc_date("instant"))
        )

    writer = docs.writeStream.foreachBatch(write).option("checkpointLocation", f"{output}/checkpoint")
    return finish(with_trigger(writer, available_now).start(), available_now)


def first_documents_result(spark: SparkSession, output: str) -> DataFrame | None:
    """The first-document table kept by :func:`start_first_documents`."""
    return read_first_wins(spark, f"{output}/firsts", FIRST_KEYS, "doc_id", ["intensity"])


def start_no2_docs_daily_mean(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_trigger: int = 10,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Running mean and count of NO2 per (station code, day of month)."""
    readings = no2_doc_readings(document_stream(spark, landing, NO2_DOC_SCHEMA, files_per_trigger, fmt))
    aggregated = readings.groupBy("station", day_of_month("time").alias("day")).agg(
        F.avg("no2").alias("mean"), F.count("no2").alias("n")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output}/changes", batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{output}/checkpoint")
    )
    return finish(with_trigger(writer, available_now).start(), available_now)


def no2_docs_daily_mean_result(spark: SparkSession, output: str) -> DataFrame | None:
    """Current mean and count per (station, day) kept by the running job."""
    return current_values(spark, output, ["station", "day"], ["mean", "n"])
