"""Pollution episodes: stretches of hours with much NO2, and the traffic during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import hour_number, hour_start
from urbanpulse.operators.validity import apply_sentinel_rule
from urbanpulse.plans.common import folder_scan_readings, no2_text_readings, output_folder, persist
from urbanpulse.sources.no2 import NO2_LINE_READINGS_SQL
from urbanpulse.sources.traffic import TRAFFIC_FOLDER_READINGS_SQL

#: An episode has at least so many hours in a row above so many µg/m³.
EPISODE_LIMIT, EPISODE_HOURS = 50, 3


def alert_episodes(readings: DataFrame, limit: float = EPISODE_LIMIT, shortest: int = EPISODE_HOURS) -> DataFrame:
    """Longest runs of clock hours in which a station's mean NO2 is above ``limit``.

    One row per run of at least ``shortest`` hours: ``station``,
    ``first_hour``, ``last_hour``, ``n_hours``, ``peak`` and ``peak_hour``, the
    earliest hour with the highest mean.  An hour without a reading ends a
    run, midnight does not.

    Readings are reduced to hourly means before a station's hours meet in one
    task.  Along a run, hour and row number grow alike, so their difference
    names the run.
    """
    hourly = readings.groupBy("station", hour_start("time").alias("hour")).agg(F.avg("no2").alias("value")).where(F.col("value") > limit)
    number = F.row_number().over(Window.partitionBy("station").orderBy("hour"))
    runs = hourly.withColumn("run", hour_number("hour") - number).groupBy("station", "run")
    highest = F.max(F.struct("value", (-hour_number("hour")).alias("earliness"), "hour"))
    found = runs.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count("*").alias("n_hours"), highest.alias("top"))
    return found.where(F.col("n_hours") >= shortest).select(
        "station", "first_hour", "last_hour", "n_hours", F.col("top.value").alias("peak"), F.col("top.hour").alias("peak_hour")
    )


def alert_episodes_job(spark: SparkSession, base_dir: str, limit: float = EPISODE_LIMIT, shortest: int = EPISODE_HOURS) -> DataFrame:
    """Runs of hours in which a station of the NO2 text export stays above the limit."""
    return alert_episodes(no2_text_readings(spark, base_dir), limit, shortest)


ALERT_EPISODES_SQL = f"""
WITH h AS (SELECT station, date_trunc('hour', time) AS hour, avg(no2) AS value FROM ({NO2_LINE_READINGS_SQL}) GROUP BY 1, 2),
r AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY station ORDER BY hour) AS run FROM h WHERE value > {EPISODE_LIMIT})
SELECT station, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours, max(value) AS peak,
  (SELECT min(hour) FROM r AS p WHERE p.station = r.station AND p.run = r.run AND p.value = max(r.value)) AS peak_hour
FROM r GROUP BY station, run HAVING count(*) >= {EPISODE_HOURS}
"""


def hourly_totals(traffic: DataFrame) -> DataFrame:
    """Sum and number of traffic readings per clock hour: ``hour`` (see ``hour_number``), ``total`` and ``n``."""
    return traffic.groupBy(hour_number("time").alias("hour")).agg(F.sum("intensity").alias("total"), F.count("intensity").alias("n"))


def traffic_during(episodes: DataFrame, stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Traffic inside and outside each station's episodes.

    ``stations`` has one row per ``station`` to report, ``hourly`` comes from
    ``hourly_totals``.  Returns ``station``, ``n_episodes``, ``n_inside``
    (traffic readings in an hour of an episode), ``traffic_inside`` and
    ``traffic_outside``, their mean and that of all others; a mean over none
    is null.

    Clock hours are the buckets in which traffic meets the episodes, so the
    join has one row per station and hour of an episode.
    """
    overall = hourly.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).first()
    hours = F.explode(F.sequence(hour_number("first_hour"), hour_number("last_hour")))
    inside = episodes.select("station", hours.alias("hour")).join(hourly, "hour").groupBy("station").agg(F.sum("total").alias("total"), F.sum("n").alias("n_inside"))
    counts = episodes.groupBy("station").agg(F.count("*").alias("n_episodes"))
    known = stations.join(counts, "station", "left").join(inside, "station", "left").fillna(0, ["n_episodes", "n_inside", "total"])
    outside = F.lit(overall.total or 0) - F.col("total"), F.lit(overall.n or 0) - F.col("n_inside")
    return known.select("station", "n_episodes", "n_inside", F.try_divide("total", "n_inside").alias("traffic_inside"), F.try_divide(*outside).alias("traffic_outside"))


def traffic_during_alerts_job(
    spark: SparkSession, base_dir: str, limit: float = EPISODE_LIMIT, shortest: int = EPISODE_HOURS, output: str | None = None
) -> DataFrame:
    """City traffic during each station's NO2 episodes, beside traffic at all other times.

    Each feed is parsed once: the episodes, the stations and the hourly
    traffic are stored under the output folder first.
    """
    folder = output_folder(spark, "traffic_during_alerts", output)
    no2 = persist(no2_text_readings(spark, base_dir).select("station", "time", "no2"), folder, "no2_readings")
    episodes = persist(alert_episodes(no2, limit, shortest), folder, "episodes")
    hourly = persist(hourly_totals(apply_sentinel_rule(folder_scan_readings(spark, base_dir))), folder, "hourly_traffic")
    return persist(traffic_during(episodes, no2.select("station").distinct(), hourly), folder)


TRAFFIC_DURING_ALERTS_SQL = f"""
WITH e AS ({ALERT_EPISODES_SQL}),
t AS (SELECT time, intensity FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000)),
s AS (SELECT DISTINCT station FROM ({NO2_LINE_READINGS_SQL})),
i AS (SELECT station, intensity, EXISTS (SELECT 1 FROM e WHERE e.station = s.station AND t.time >= first_hour AND t.time < last_hour + INTERVAL 1 HOUR) AS inside FROM s LEFT JOIN t ON true)
SELECT station, (SELECT count(*) FROM e WHERE e.station = i.station) AS n_episodes, count(intensity) FILTER (WHERE inside) AS n_inside,
  avg(intensity) FILTER (WHERE inside) AS traffic_inside, avg(intensity) FILTER (WHERE NOT inside) AS traffic_outside
FROM i GROUP BY station
"""
