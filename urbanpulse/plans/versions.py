"""Daily traffic means as they stood at any earlier day, before late files changed them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.operators.validity import apply_sentinel_rule
from urbanpulse.plans.common import folder_scan_readings, output_folder, persist
from urbanpulse.sources.traffic import TRAFFIC_FOLDER_READINGS_SQL, delivery_time


def daily_mean_versions(readings: DataFrame) -> DataFrame:
    """Every version of the daily mean: ``date``, ``known_on``, ``traffic`` and ``n``.

    There is one row per date and each later day on which readings of that
    date were delivered.  ``traffic`` is the mean of all ``n`` readings that
    had been delivered by the end of ``known_on``.  Files whose name does not
    end in their delivery time are left out.

    Late readings are summed per date and day of delivery before the running
    totals, so a date's window has one row per day.
    """
    keys = [F.col("time").cast("date").alias("date"), delivery_time("file_name").cast("date").alias("known_on")]
    delivered = readings.select(*keys, "intensity").where("known_on is not null").groupBy("date", "known_on").agg(F.sum("intensity").alias("total"), F.count("*").alias("n"))
    so_far = Window.partitionBy("date").orderBy("known_on")
    return delivered.select("date", "known_on", (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("traffic"), F.sum("n").over(so_far).alias("n"))


def daily_mean_as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    """The daily means as they stood at the end of ``day``: ``date``, ``traffic`` and ``n``."""
    latest = F.max_by(F.struct("traffic", "n"), "known_on").alias("latest")
    return versions.where(F.col("known_on") <= F.lit(day)).groupBy("date").agg(latest).select("date", "latest.traffic", "latest.n")


def daily_mean_versions_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """All versions of the daily traffic mean, written as a table for ``daily_mean_as_of``."""
    readings = apply_sentinel_rule(folder_scan_readings(spark, base_dir))
    return persist(daily_mean_versions(readings), output_folder(spark, "traffic_daily_mean_versions", output))


DAILY_MEAN_VERSIONS_SQL = rf"""
WITH r AS (
  SELECT CAST(time AS DATE) AS date, intensity,
    CAST(try_strptime(regexp_extract(file_name, '(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}H\d{{2}}m)\.csv$', 1), '%Y-%m-%dT%HH%Mm') AS DATE) AS known_on
  FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000))
SELECT v.date, v.known_on, avg(r.intensity) AS traffic, count(*) AS n
FROM (SELECT DISTINCT date, known_on FROM r WHERE known_on IS NOT NULL) v JOIN r ON r.date = v.date AND r.known_on <= v.known_on
GROUP BY v.date, v.known_on
"""
