"""Jobs over the NO2 text feeds: the export (``station,time,value``) and the
hourly text (``value,D/M/YYYYHh,station``).  NO2 has no validity rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions import day_of_month, hour_of_day, weekday_index
from urbanpulse.operators.aggregates import extremes, grouped_mean, mean_of_means, peak, quantiles
from urbanpulse.plans.common import no2_text_readings, output_folder, persist
from urbanpulse.sources.no2 import (
    NO2_HOURLY_READINGS_SQL,
    NO2_LINE_READINGS_SQL,
    READING_COLUMNS,
    classify_no2_hourly_lines,
    classify_no2_lines,
    no2_hourly_readings,
)
from urbanpulse.sources.tables import read_lines
from urbanpulse.sources.writers import write_classified_lines, write_key_value_lines


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of_month("time"))


def ingest_no2_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Typed readings of the export as a table; rejected non-blank lines quarantined."""
    folder = output_folder(spark, "ingest_no2_lines", output)
    return write_classified_lines(classify_no2_lines(read_lines(spark, base_dir, "no2_lines")), f"{folder}/lines", READING_COLUMNS)


def ingest_no2_hourly_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Typed readings of the hourly text as a table; rejected non-blank lines quarantined."""
    folder = output_folder(spark, "ingest_no2_hourly_lines", output)
    classified = classify_no2_hourly_lines(read_lines(spark, base_dir, "no2_hourly_lines"))
    return write_classified_lines(classified, f"{folder}/lines", READING_COLUMNS)


def _hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return no2_hourly_readings(read_lines(spark, base_dir, "no2_hourly_lines"))


# ------------------------------------------------------------ daily means


def station_daily_mean(readings: DataFrame) -> DataFrame:
    """Mean NO2 per (station, day of month)."""
    return grouped_mean(_with_day(readings), ["station", "day"], "no2")


def station_daily_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean NO2 per (station, day of month) from the text export."""
    return station_daily_mean(no2_text_readings(spark, base_dir))


STATION_DAILY_MEAN_SQL = f"""
SELECT station, CAST(day(time) AS INTEGER) AS day, avg(no2) AS mean FROM ({NO2_LINE_READINGS_SQL}) GROUP BY station, day(time)
"""


def station_peak_day(readings: DataFrame) -> DataFrame:
    """Most polluted day of month per station; ties to the largest day."""
    return peak(station_daily_mean(readings), ["station"], "mean", "day", ties="largest")


def station_peak_day_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Most polluted day per station, also written as key/value lines."""
    folder = output_folder(spark, "no2_station_peak_day", output)
    result = persist(station_peak_day(no2_text_readings(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["station"], ["mean", "day"])
    return result


STATION_PEAK_DAY_SQL = f"""
SELECT station, mean, day FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY mean DESC, day DESC) AS rn FROM ({STATION_DAILY_MEAN_SQL})
) WHERE rn = 1
"""


def station_daily_coverage(readings: DataFrame) -> DataFrame:
    """Per (station, day): distinct hours with a reading and number of readings.

    Counted in two hash aggregations (per hour, then per day), which is
    exact and keeps every step partial-aggregated.
    """
    per_hour = (
        _with_day(readings)
        .withColumn("hour", hour_of_day("time"))
        .groupBy("station", "day", "hour")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_hour.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("_n").cast("bigint").alias("n_readings")
    )


def station_daily_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours with a reading and readings per (station, day) in the text export."""
    return station_daily_coverage(no2_text_readings(spark, base_dir))


STATION_DAILY_COVERAGE_SQL = f"""
SELECT station, CAST(day(time) AS INTEGER) AS day, count(DISTINCT hour(time)) AS n_hours, count(*) AS n_readings
FROM ({NO2_LINE_READINGS_SQL}) GROUP BY station, day(time)
"""


def station_extremes(readings: DataFrame) -> DataFrame:
    """Highest and lowest NO2 per station with the earliest time of each."""
    return extremes(readings, ["station"], "no2", "time", ("max_no2", "max_time", "min_no2", "min_time"))


def station_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest NO2 per station from the text export."""
    return station_extremes(no2_text_readings(spark, base_dir))


STATION_EXTREMES_SQL = f"""
WITH r AS ({NO2_LINE_READINGS_SQL}),
mx AS (SELECT station, no2 AS max_no2, time AS max_time FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY no2 DESC, time) rn FROM r) WHERE rn = 1),
mn AS (SELECT station, no2 AS min_no2, time AS min_time FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY no2 ASC, time) rn FROM r) WHERE rn = 1)
SELECT station, max_no2, max_time, min_no2, min_time FROM mx JOIN mn USING (station)
"""


def daily_peak_hour(readings: DataFrame) -> DataFrame:
    """Per day the hour with the highest pooled mean (not truncated); ties to the largest hour."""
    hourly = grouped_mean(_with_day(readings).withColumn("hour", hour_of_day("time")), ["day", "hour"], "no2")
    return peak(hourly, ["day"], "mean", "hour", ties="largest")


def daily_peak_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour with the highest pooled mean NO2 per day, from the text export."""
    return daily_peak_hour(no2_text_readings(spark, base_dir))


DAILY_PEAK_HOUR_SQL = f"""
SELECT day, mean, hour FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mean DESC, hour DESC) AS rn FROM (
    SELECT CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour, avg(no2) AS mean
    FROM ({NO2_LINE_READINGS_SQL}) GROUP BY 1, 2)
) WHERE rn = 1
"""


# Percentiles reported per station.
STATION_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def station_quantiles_approx(readings: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 98th percentiles of NO2 per station."""
    return quantiles(readings, ["station"], "no2", STATION_PERCENTILES).select("station", "n", "p50", "p90", "p98")


def station_quantiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate NO2 percentiles per station from the text export."""
    return station_quantiles_approx(no2_text_readings(spark, base_dir))


# --------------------------------------------------------------- weekdays


def station_weekday_mean(readings: DataFrame) -> DataFrame:
    """Mean NO2 per (station, weekday)."""
    return grouped_mean(readings.withColumn("weekday", weekday_index("time")), ["station", "weekday"], "no2")


def station_weekday_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean NO2 per (station, weekday) from the hourly text."""
    return station_weekday_mean(_hourly(spark, base_dir))


STATION_WEEKDAY_MEAN_SQL = f"""
SELECT station, CAST(isodow(time) - 1 AS INTEGER) AS weekday, avg(no2) AS mean
FROM ({NO2_HOURLY_READINGS_SQL}) GROUP BY station, isodow(time)
"""


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Per weekday the unweighted mean of per-station weekday means."""
    return mean_of_means(readings.withColumn("weekday", weekday_index("time")), "station", ["weekday"], "no2")


def weekday_profile_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Unweighted mean of station means per weekday, also written as key/value lines."""
    folder = output_folder(spark, "no2_weekday_profile", output)
    result = persist(weekday_profile(_hourly(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["weekday"], ["mean"])
    return result


WEEKDAY_PROFILE_SQL = f"""
SELECT weekday, avg(mean) AS mean FROM ({STATION_WEEKDAY_MEAN_SQL}) GROUP BY weekday
"""


def station_hour_profile(readings: DataFrame) -> DataFrame:
    """Daily NO2 shape per station: mean and count per hour of day over the month."""
    return grouped_mean(readings.withColumn("hour", hour_of_day("time")), ["station", "hour"], "no2", count_name="n")


def station_hour_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean NO2 and count per (station, hour of day) from the text export."""
    return station_hour_profile(no2_text_readings(spark, base_dir))


STATION_HOUR_PROFILE_SQL = f"""
SELECT station, CAST(hour(time) AS INTEGER) AS hour, avg(no2) AS mean, count(*) AS n
FROM ({NO2_LINE_READINGS_SQL}) GROUP BY station, hour(time)
"""
