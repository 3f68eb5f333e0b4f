"""Jobs over the weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.plans.common import output_folder, persist
from urbanpulse.sources.tables import read_lines
from urbanpulse.sources.weather import ROW_COLUMNS, WEATHER_ROWS_SQL, classify_weather_lines, weather_rows
from urbanpulse.sources.writers import write_classified_lines, write_key_value_lines


def ingest_weather_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Typed rows as a table; dropped non-blank lines (file and position) quarantined."""
    folder = output_folder(spark, "ingest_weather_lines", output)
    classified = classify_weather_lines(read_lines(spark, base_dir, "weather_lines"))
    return write_classified_lines(classified, f"{folder}/lines", ROW_COLUMNS)


INGEST_WEATHER_SQL = WEATHER_ROWS_SQL


def by_wind_speed(rows: DataFrame) -> DataFrame:
    """Mean temperature and pressure per exact maximum wind speed (no binning)."""
    return rows.groupBy("wind_max").agg(
        F.avg("temperature").alias("mean_temperature"), F.avg("pressure").alias("mean_pressure")
    )


def by_wind_speed_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Means per exact wind speed, also written as key/value lines."""
    folder = output_folder(spark, "weather_by_wind_speed", output)
    result = persist(by_wind_speed(weather_rows(read_lines(spark, base_dir, "weather_lines"))), folder)
    write_key_value_lines(result, f"{folder}/lines", ["wind_max"], ["mean_temperature", "mean_pressure"])
    return result


BY_WIND_SPEED_SQL = f"""
SELECT wind_max, avg(temperature) AS mean_temperature, avg(pressure) AS mean_pressure
FROM ({WEATHER_ROWS_SQL}) GROUP BY wind_max
"""


def station_daily_summary(observations: DataFrame) -> DataFrame:
    """Per weather station and date: mean temperature and pressure, highest wind, count."""
    return observations.filter(F.col("date").isNotNull()).groupBy("station", "date").agg(
        F.avg("temperature").alias("mean_temperature"),
        F.avg("pressure").alias("mean_pressure"),
        F.max("wind_max").alias("max_wind"),
        F.count(F.lit(1)).alias("n"),
    )


def station_daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per weather station and date: means of temperature and pressure, highest wind."""
    from urbanpulse.sources.weather import weather_observations

    return station_daily_summary(weather_observations(read_lines(spark, base_dir, "weather_lines")))


STATION_DAILY_SUMMARY_SQL = r"""
SELECT station, date, avg(temperature) AS mean_temperature, avg(pressure) AS mean_pressure, max(wind_max) AS max_wind, count(*) AS n
FROM (
  SELECT f[1] AS station,
    CASE WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(f[2] AS DATE) END AS date,
    CASE WHEN regexp_full_match(f[4], '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS temperature,
    CASE WHEN regexp_full_match(f[6], '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS BIGINT) END AS pressure,
    CASE WHEN regexp_full_match(f[10], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_max,
    len(f) AS n_fields
  FROM (SELECT string_split(line, chr(9)) AS f FROM weather_lines)
) WHERE n_fields >= 10 AND temperature IS NOT NULL AND pressure IS NOT NULL AND wind_max IS NOT NULL AND date IS NOT NULL
GROUP BY station, date
"""
