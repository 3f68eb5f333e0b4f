"""What goes wrong: silent traffic sensors, unusual readings, hours of dirty air."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions import hour_of_day
from urbanpulse.functions.calendar import hour_start
from urbanpulse.operators.validity import apply_range_rule
from urbanpulse.plans.common import no2_text_readings, offset_readings, output_folder, persist
from urbanpulse.session import checkpoint_root
from urbanpulse.sources.no2 import NO2_LINE_READINGS_SQL
from urbanpulse.sources.tables import read_lines
from urbanpulse.sources.traffic import TRAFFIC_READINGS_SQL, TRAFFIC_TIMED_READINGS_SQL, instant_readings

#: NO2 in µg/m³ above which an hour counts.
NO2_LIMIT = 100
OUTAGE_MINUTES = 60
#: Spreads from its median beyond which a reading is unusual.
UNUSUAL_FACTOR = 5


def exceedance_hours(readings: DataFrame, limit: float = NO2_LIMIT) -> DataFrame:
    """Per station and date: hours with a reading, those above ``limit``, and the highest hourly mean."""
    hourly = readings.groupBy("station", hour_start("time").alias("hour")).agg(F.avg("no2").alias("value"))
    return hourly.groupBy("station", F.col("hour").cast("date").alias("date")).agg(
        F.count("value").alias("n_hours"), F.count_if(F.col("value") > limit).alias("n_exceeded"), F.max("value").alias("max_value")
    )


def exceedance_hours_job(spark: SparkSession, base_dir: str, limit: float = NO2_LIMIT) -> DataFrame:
    """Hours per station and date whose NO2 exceeds the limit, for reports on air quality."""
    return exceedance_hours(no2_text_readings(spark, base_dir), limit)


EXCEEDANCE_HOURS_SQL = f"""
SELECT station, CAST(hour AS DATE) AS date, count(*) AS n_hours, count(*) FILTER (WHERE value > {NO2_LIMIT}) AS n_exceeded, max(value) AS max_value
FROM (SELECT station, date_trunc('hour', time) AS hour, avg(no2) AS value FROM ({NO2_LINE_READINGS_SQL}) GROUP BY 1, 2) GROUP BY 1, 2
"""


def sensor_outages(readings: DataFrame, limit_minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Periods of more than ``limit_minutes`` in which a sensor gave no valid reading.

    Returns ``sensor``, ``last_valid``, ``next_valid`` and ``gap_seconds``.
    ``next_valid`` is null for a sensor still silent at the end of the feed,
    and all three are for one that never gave a valid reading.

    The successor of an instant is looked for within its hour, then among the
    first instants of the sensor's later hours, so a busy sensor spreads over
    many tasks.
    """
    seconds = F.unix_seconds("instant")
    checkpoint_root(readings.sparkSession)
    counted = apply_range_rule(readings).groupBy("sensor", seconds.alias("at"), F.floor(seconds / 3600).alias("hour")).agg(F.count("intensity").alias("n"))
    # Stored, since all that follows reads it and the lines are costly to parse.
    valid = counted.checkpoint()
    feed_end = valid.agg(F.max("at")).first()[0]
    heard = valid.filter("n > 0").select("sensor", "hour", "at")
    firsts = heard.groupBy("sensor", "hour").agg(F.min("at").alias("first"))
    later = firsts.select("sensor", "hour", F.lead("first").over(Window.partitionBy("sensor").orderBy("hour")).alias("later"))
    within = F.lead("at").over(Window.partitionBy("sensor", "hour").orderBy("at"))
    gaps = (
        heard.withColumn("next", within)
        .join(later, ["sensor", "hour"])
        .select("sensor", "at", F.coalesce("next", "later").alias("next"))
        .withColumn("gap", F.coalesce("next", F.lit(feed_end).cast("long")) - F.col("at"))
        .filter(F.col("gap") > 60 * limit_minutes)
    )
    mute = valid.groupBy("sensor").agg(F.sum("n").alias("n")).filter("n = 0")
    nothing = [F.lit(None).cast("long").alias(name) for name in ("at", "next", "gap")]
    return gaps.unionByName(mute.select("sensor", *nothing)).select(
        "sensor", F.timestamp_seconds("at").alias("last_valid"), F.timestamp_seconds("next").alias("next_valid"), F.col("gap").alias("gap_seconds")
    )


def sensor_outages_job(spark: SparkSession, base_dir: str, limit_minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Periods in which a traffic sensor delivered no valid reading, for maintenance."""
    return sensor_outages(instant_readings(read_lines(spark, base_dir, "traffic_lines")), limit_minutes)


SENSOR_OUTAGES_SQL = f"""
WITH r AS ({TRAFFIC_TIMED_READINGS_SQL}),
v AS (SELECT DISTINCT sensor, instant FROM r WHERE intensity <> -1 AND intensity <= 5000),
g AS (SELECT sensor, instant AS last_valid, lead(instant) OVER (PARTITION BY sensor ORDER BY instant) AS next_valid FROM v),
s AS (SELECT *, CAST(epoch(coalesce(next_valid, (SELECT max(instant) FROM r))) - epoch(last_valid) AS BIGINT) AS gap_seconds FROM g)
SELECT * FROM s WHERE gap_seconds > {60 * OUTAGE_MINUTES}
UNION ALL SELECT DISTINCT sensor, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::BIGINT FROM r WHERE sensor NOT IN (SELECT sensor FROM v)
"""


def unusual_readings(readings: DataFrame, factor: float = UNUSUAL_FACTOR) -> DataFrame:
    """Readings further from their sensor's median at that hour of day than ``factor`` spreads.

    The spread is the median distance from the median.  Both come from counts
    of equal values, so a busy sensor sends its distinct values only.
    """
    once = apply_range_rule(readings).filter("intensity is not null").select("sensor", "time", "intensity").distinct()
    once = once.withColumn("hour", hour_of_day("time"))
    keys = ["sensor", "hour"]
    counted = once.groupBy(*keys, "intensity").agg(F.count("*").alias("copies"))
    medians = counted.groupBy(*keys).agg(F.percentile("intensity", 0.5, F.col("copies")).alias("median"))
    distance = F.abs(F.col("intensity") - F.col("median"))
    spreads = counted.join(medians, keys).withColumn("distance", distance).groupBy(*keys, "median").agg(F.percentile("distance", 0.5, F.col("copies")).alias("spread"))
    return once.join(spreads, keys).filter(distance > factor * F.col("spread")).select("sensor", "time", "intensity", "median", "spread")


def unusual_readings_job(spark: SparkSession, base_dir: str, factor: float = UNUSUAL_FACTOR) -> DataFrame:
    """Traffic readings that hint at incidents or faulty counters."""
    return unusual_readings(offset_readings(spark, base_dir), factor)


UNUSUAL_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT sensor, time, intensity, hour(time) AS h FROM ({TRAFFIC_READINGS_SQL}) WHERE intensity <> -1 AND intensity <= 5000),
m AS (SELECT *, median(intensity) OVER (PARTITION BY sensor, h) AS median FROM r),
s AS (SELECT *, median(abs(intensity - median)) OVER (PARTITION BY sensor, h) AS spread FROM m)
SELECT sensor, time, intensity, median, spread FROM s WHERE abs(intensity - median) > {UNUSUAL_FACTOR} * spread
"""


def hourly_traffic(readings: DataFrame) -> DataFrame:
    """Mean valid intensity per ``sensor`` and clock ``hour``, as ``actual``."""
    valid = apply_range_rule(readings).filter("intensity is not null")
    return valid.groupBy("sensor", hour_start("time").alias("hour")).agg(F.avg("intensity").alias("actual"))


def week_forecast(hourly: DataFrame, start: dt.datetime) -> DataFrame:
    """Hourly traffic of every sensor in the week from ``start``, beside its forecast from earlier hours.

    The forecast is the sensor's mean at that hour of the week, drawn towards
    its mean at that hour of day and that one towards its overall mean, each
    with the weight of one more hour seen.  Sensors without earlier hours have
    no row.  ``hourly`` comes from ``hourly_traffic`` and is read several times.
    """
    hourly = hourly.withColumns({"clock": F.hour("hour"), "weekday": F.weekday("hour")})
    begin = F.lit(start.isoformat()).cast("timestamp_ntz")
    past = hourly.filter(F.col("hour") < begin)
    week = hourly.filter((F.col("hour") >= begin) & (F.col("hour") < F.lit((start + dt.timedelta(days=7)).isoformat()).cast("timestamp_ntz")))

    def seen(keys: list[str], name: str) -> DataFrame:
        return past.groupBy(*keys).agg(F.sum("actual").alias(f"{name}_sum"), F.count("*").alias(f"{name}_n"))

    def drawn(name: str, towards):
        return (F.coalesce(f"{name}_sum", F.lit(0.0)) + towards) / (F.coalesce(f"{name}_n", F.lit(0)) + 1)

    known = week.join(seen(["sensor"], "all"), "sensor").join(seen(["sensor", "clock"], "clock"), ["sensor", "clock"], "left")
    known = known.join(seen(["sensor", "clock", "weekday"], "week"), ["sensor", "clock", "weekday"], "left")
    forecast = drawn("week", drawn("clock", F.col("all_sum") / F.col("all_n")))
    return known.select("sensor", "hour", "actual", forecast.alias("forecast"))


def week_forecast_job(spark: SparkSession, base_dir: str, start: dt.datetime = dt.datetime(2023, 5, 25), output: str | None = None) -> DataFrame:
    """Forecasts a week of traffic per sensor and hour and scores it.

    The mean absolute error is written beside the forecast, under ``error``.
    """
    folder = output_folder(spark, "traffic_week_forecast", output)
    hourly = persist(hourly_traffic(offset_readings(spark, base_dir)), folder, "hourly")
    result = persist(week_forecast(hourly, start), folder)
    persist(result.agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mean_absolute_error")), folder, "error")
    return result
