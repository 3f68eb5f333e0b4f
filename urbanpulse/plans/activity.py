"""How many sensors were active in any range of dates, from small stored summaries.

The summary of a date is a HyperLogLog sketch of its sensors.  Sketches of
several dates merge into one that counts a sensor once, so a range of any
length is answered without the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.plans.common import offset_readings, output_folder
from urbanpulse.sources.traffic import TRAFFIC_READINGS_SQL
from urbanpulse.streaming.tables import committed_batches, current_values, write_batch

#: Sketches have 2 to this power registers: a standard error below 1 %, and at most 16 KB a date.
PRECISION = 14
RANGE_DAYS = 7


def daily_summaries(readings: DataFrame) -> DataFrame:
    """``date`` and ``sketch`` of the sensors with a reading on that date."""
    # Hashed, since a sketch passes over empty text.
    return readings.groupBy(F.col("time").cast("date").alias("date")).agg(F.hll_sketch_agg(F.xxhash64("sensor"), PRECISION).alias("sketch"))


def add_to_summaries(readings: DataFrame, root: str) -> None:
    """Merges readings into the summaries stored under ``root``, which may be new.

    Only the summaries of their dates are written anew.  Adding the same
    readings twice changes nothing.  One job at a time may add.
    """
    spark = readings.sparkSession
    added, stored = daily_summaries(readings), stored_summaries(spark, root)
    if stored is not None:
        # One row per date, so the dates fit a broadcast.
        added = added.union(stored.join(F.broadcast(added.select("date")), "date", "left_semi"))
        added = added.groupBy("date").agg(F.hll_union_agg("sketch").alias("sketch"))
    write_batch(added, f"{root}/changes", max(committed_batches(spark, f"{root}/changes"), default=-1) + 1)


def stored_summaries(spark: SparkSession, root: str) -> DataFrame | None:
    """The current summary of every date; None before the first reading."""
    return current_values(spark, root, ["date"], ["sketch"])


def distinct_sensors_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """Number of sensors active on any date from ``first`` to ``last``, within about 1 %."""
    merged = summaries.where(F.col("date").between(F.lit(first), F.lit(last))).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))).first()[0]


def rolling_distinct_sensors(summaries: DataFrame, days: int = RANGE_DAYS) -> DataFrame:
    """For every date with a reading, the sensors active in the ``days`` dates that end with it.

    Returns ``first_date``, ``last_date`` and ``n_sensors``.
    """
    ends = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("last_date")
    spread = summaries.select("sketch", ends).join(summaries.select(F.col("date").alias("last_date")), "last_date", "left_semi")
    merged = spread.groupBy("last_date").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_sensors"))
    return merged.select(F.date_sub("last_date", days - 1).alias("first_date"), "last_date", "n_sensors")


def distinct_sensors_job(spark: SparkSession, base_dir: str, days: int = RANGE_DAYS, output: str | None = None) -> DataFrame:
    """Distinct sensors in the week up to each date; the summaries stay under the output folder."""
    folder = output_folder(spark, "traffic_activity", output)
    add_to_summaries(offset_readings(spark, base_dir), folder)
    summaries = stored_summaries(spark, folder)
    return rolling_distinct_sensors(spark.createDataFrame([], "date date, sketch binary") if summaries is None else summaries, days)


ROLLING_DISTINCT_SENSORS_SQL = f"""
WITH r AS (SELECT DISTINCT CAST(time AS DATE) AS date, sensor FROM ({TRAFFIC_READINGS_SQL}))
SELECT CAST(d.date - INTERVAL {RANGE_DAYS - 1} DAY AS DATE) AS first_date, d.date AS last_date, count(DISTINCT r.sensor) AS n_sensors
FROM (SELECT DISTINCT date FROM r) d JOIN r ON r.date BETWEEN d.date - INTERVAL {RANGE_DAYS - 1} DAY AND d.date GROUP BY d.date
"""
