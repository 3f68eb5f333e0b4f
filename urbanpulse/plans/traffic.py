"""Jobs over the traffic snapshot feed, times written with an offset.

Readings come from :func:`urbanpulse.sources.traffic.traffic_readings`
(``offset`` notation, wall-clock time kept).  Each job names its validity
rule.  "Day" is the day of month; "weekday" is Monday = 0.

Jobs ending in ``_job`` also write their result as text lines, JSON key, a
tab, JSON value, the layout downstream MapReduce-style consumers read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions import day_of_month, hour_of_day, weekday_index
from urbanpulse.functions.calendar import LOCAL_OFFSET_SECONDS
from urbanpulse.operators.aggregates import extremes, grouped_mean, mean_of_means, peak, quantiles
from urbanpulse.operators.dedup import count_copies
from urbanpulse.operators.quality import file_audit, validity_summary
from urbanpulse.operators.validity import apply_range_rule
from urbanpulse.plans.common import offset_readings, output_folder, persist
from urbanpulse.sources.lines import hidden_files, read_text_folder
from urbanpulse.sources.tables import read_lines
from urbanpulse.sources.traffic import (
    READING_COLUMNS,
    TRAFFIC_ANY_TIME_READINGS_SQL,
    TRAFFIC_READINGS_SQL,
    TRAFFIC_TIMED_READINGS_SQL,
    classify_traffic_lines,
    instant_readings,
    traffic_readings,
)
from urbanpulse.sources.writers import EXACT_TEXT, file_manifest, write_classified_lines, write_key_value_lines, write_table

# Range rule in DuckDB: -1 and values above 5000 are missing.
_RANGE = "CASE WHEN intensity <> -1 AND intensity <= 5000 THEN intensity END"


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of_month("time"))


# ---------------------------------------------------------------- sensor mean


def sensor_mean_truncated(readings: DataFrame) -> DataFrame:
    """Integer mean per sensor under the range rule; the time is not needed."""
    return grouped_mean(apply_range_rule(readings), ["sensor"], "intensity", truncate=True)


def sensor_mean_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Integer mean per sensor, written as ``mean<TAB>"sensor"`` lines.

    Lines with a bad time still count: this job never reads the time.
    """
    lines = read_lines(spark, base_dir, "traffic_lines")
    folder = output_folder(spark, "sensor_mean", output)
    result = persist(sensor_mean_truncated(traffic_readings(lines, None)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["mean"], ["sensor"])
    return result


SENSOR_MEAN_TRUNCATED_SQL = f"""
SELECT sensor, CAST(trunc(avg(v)) AS BIGINT) AS mean
FROM (SELECT sensor, {_RANGE} AS v FROM ({TRAFFIC_ANY_TIME_READINGS_SQL}))
WHERE v IS NOT NULL GROUP BY sensor
"""


# ------------------------------------------------------------ sensor extremes


def sensor_extremes(readings: DataFrame) -> DataFrame:
    """Highest and lowest valid reading per sensor with the earliest time of each."""
    return extremes(apply_range_rule(readings), ["sensor"], "intensity", "time")


def sensor_extremes_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Extremes per sensor (range rule), also written as key/value lines."""
    folder = output_folder(spark, "sensor_extremes", output)
    result = persist(sensor_extremes(offset_readings(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["sensor"], ["max_value", "max_time", "min_value", "min_time"])
    return result


SENSOR_EXTREMES_SQL = f"""
WITH r AS (SELECT sensor, time, {_RANGE} AS v FROM ({TRAFFIC_READINGS_SQL})),
s AS (SELECT DISTINCT sensor FROM r),
mx AS (SELECT sensor, v AS max_value, time AS max_time FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY v DESC, time) rn FROM r WHERE v IS NOT NULL) WHERE rn = 1),
mn AS (SELECT sensor, v AS min_value, time AS min_time FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY v ASC, time) rn FROM r WHERE v IS NOT NULL) WHERE rn = 1)
SELECT s.sensor, max_value, max_time, min_value, min_time
FROM s LEFT JOIN mx USING (sensor) LEFT JOIN mn USING (sensor)
"""


# ---------------------------------------------------------- sensor daily mean


def sensor_daily_mean(readings: DataFrame) -> DataFrame:
    """Mean per (sensor, day of month) under the range rule."""
    return grouped_mean(_with_day(apply_range_rule(readings)), ["sensor", "day"], "intensity")


def sensor_daily_mean_range_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Mean per (sensor, day) under the range rule, also written as key/value lines."""
    folder = output_folder(spark, "sensor_daily_mean_range", output)
    result = persist(sensor_daily_mean(offset_readings(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["sensor", "day"], ["mean"])
    return result


SENSOR_DAILY_MEAN_RANGE_SQL = f"""
SELECT sensor, CAST(day(time) AS INTEGER) AS day, avg(v) AS mean
FROM (SELECT sensor, time, {_RANGE} AS v FROM ({TRAFFIC_READINGS_SQL}))
WHERE v IS NOT NULL GROUP BY sensor, day(time)
"""


# ----------------------------------------------------------- sensor busiest day


def sensor_busiest_day(readings: DataFrame) -> DataFrame:
    """Per sensor the day with the highest daily mean; ties to the largest day."""
    return peak(sensor_daily_mean(readings), ["sensor"], "mean", "day", ties="largest")


def sensor_busiest_day_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Busiest day per sensor (range rule), also written as key/value lines."""
    folder = output_folder(spark, "sensor_busiest_day", output)
    result = persist(sensor_busiest_day(offset_readings(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["sensor"], ["mean", "day"])
    return result


SENSOR_BUSIEST_DAY_SQL = f"""
SELECT sensor, mean, day FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY mean DESC, day DESC) AS rn
  FROM ({SENSOR_DAILY_MEAN_RANGE_SQL})
) WHERE rn = 1
"""


# ------------------------------------------------------------ weekday profiles


def _with_weekday(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday", weekday_index("time"))


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Per weekday the unweighted mean of per-sensor weekday means; no rule."""
    return mean_of_means(_with_weekday(readings), "sensor", ["weekday"], "intensity")


def weekday_profile_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Unweighted mean of sensor means per weekday, also written as key/value lines."""
    folder = output_folder(spark, "weekday_profile", output)
    result = persist(weekday_profile(offset_readings(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["weekday"], ["mean"])
    return result


SENSOR_WEEKDAY_MEAN_SQL = f"""
SELECT sensor, CAST(isodow(time) - 1 AS INTEGER) AS weekday, avg(intensity) AS mean
FROM ({TRAFFIC_READINGS_SQL}) GROUP BY sensor, isodow(time)
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT weekday, avg(mean) AS mean FROM ({SENSOR_WEEKDAY_MEAN_SQL}) GROUP BY weekday
"""


def sensor_weekday_mean(readings: DataFrame) -> DataFrame:
    """Mean per (sensor, weekday); every parsed value counts."""
    return grouped_mean(_with_weekday(readings), ["sensor", "weekday"], "intensity")


def sensor_weekday_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per (sensor, weekday); every parsed value counts."""
    return sensor_weekday_mean(offset_readings(spark, base_dir))


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Typical week: per (weekday, hour) the mean of per-sensor means, range rule."""
    df = apply_range_rule(readings).withColumn("weekday", weekday_index("time")).withColumn("hour", hour_of_day("time"))
    return mean_of_means(df, "sensor", ["weekday", "hour"], "intensity", count_name="n_sensors")


def weekday_hour_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical week of traffic: mean of sensor means per (weekday, hour)."""
    return weekday_hour_profile(offset_readings(spark, base_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT weekday, hour, avg(m) AS mean, count(*) AS n_sensors FROM (
  SELECT sensor, CAST(isodow(time) - 1 AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour, avg(v) AS m
  FROM (SELECT sensor, time, {_RANGE} AS v FROM ({TRAFFIC_READINGS_SQL}))
  WHERE v IS NOT NULL GROUP BY ALL
) GROUP BY weekday, hour
"""


# -------------------------------------------------------------- day and hour


def day_hour_mean(readings: DataFrame) -> DataFrame:
    """Integer mean per (day, hour), all sensors pooled, range rule."""
    df = _with_day(apply_range_rule(readings)).withColumn("hour", hour_of_day("time"))
    return grouped_mean(df, ["day", "hour"], "intensity", truncate=True)


def day_hour_mean_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Integer pooled mean per (day, hour), also written as key/value lines."""
    folder = output_folder(spark, "day_hour_mean", output)
    result = persist(day_hour_mean(offset_readings(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["day", "hour"], ["mean"])
    return result


DAY_HOUR_MEAN_SQL = f"""
SELECT CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour, CAST(trunc(avg(v)) AS BIGINT) AS mean
FROM (SELECT time, {_RANGE} AS v FROM ({TRAFFIC_READINGS_SQL}))
WHERE v IS NOT NULL GROUP BY day(time), hour(time)
"""


def daily_peak_hour(readings: DataFrame) -> DataFrame:
    """Per day the hour with the highest truncated pooled mean; ties to the largest hour."""
    return peak(day_hour_mean(readings), ["day"], "mean", "hour", ties="largest")


def daily_peak_hour_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Busiest hour per day by truncated pooled mean, also written as key/value lines."""
    folder = output_folder(spark, "daily_peak_hour", output)
    result = persist(daily_peak_hour(offset_readings(spark, base_dir)), folder)
    write_key_value_lines(result, f"{folder}/lines", ["day"], ["mean", "hour"])
    return result


DAILY_PEAK_HOUR_SQL = f"""
SELECT day, mean, hour FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mean DESC, hour DESC) AS rn FROM ({DAY_HOUR_MEAN_SQL})
) WHERE rn = 1
"""


def sensor_day_hour_mean(readings: DataFrame) -> DataFrame:
    """Base cube: mean and count per (sensor, day, hour), range rule."""
    df = _with_day(apply_range_rule(readings)).withColumn("hour", hour_of_day("time"))
    return grouped_mean(df, ["sensor", "day", "hour"], "intensity", count_name="n")


def sensor_day_hour_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count per (sensor, day, hour): the base cube for dashboards."""
    return sensor_day_hour_mean(offset_readings(spark, base_dir))


SENSOR_DAY_HOUR_MEAN_SQL = f"""
SELECT sensor, CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour, avg(v) AS mean, count(v) AS n
FROM (SELECT sensor, time, {_RANGE} AS v FROM ({TRAFFIC_READINGS_SQL}))
WHERE v IS NOT NULL GROUP BY sensor, day(time), hour(time)
"""


def sensor_hour_profile(readings: DataFrame) -> DataFrame:
    """Daily shape per sensor: mean and count per hour of day over the month."""
    df = apply_range_rule(readings).withColumn("hour", hour_of_day("time"))
    return grouped_mean(df, ["sensor", "hour"], "intensity", count_name="n")


def sensor_hour_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count per (sensor, hour of day) over the month."""
    return sensor_hour_profile(offset_readings(spark, base_dir))


SENSOR_HOUR_PROFILE_SQL = f"""
SELECT sensor, CAST(hour(time) AS INTEGER) AS hour, avg(v) AS mean, count(v) AS n
FROM (SELECT sensor, time, {_RANGE} AS v FROM ({TRAFFIC_READINGS_SQL}))
WHERE v IS NOT NULL GROUP BY sensor, hour(time)
"""


# -------------------------------------------------------------- data quality


def validity_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor counts of readings, error codes, saturated and out-of-range values."""
    return validity_summary(offset_readings(spark, base_dir))


VALIDITY_SUMMARY_SQL = f"""
SELECT sensor, count(*) AS n,
  count(*) FILTER (WHERE intensity = -1) AS n_minus_one,
  count(*) FILTER (WHERE intensity = 5000) AS n_5000,
  count(*) FILTER (WHERE intensity > 5000) AS n_above_5000,
  count(*) FILTER (WHERE intensity < 0 AND intensity <> -1) AS n_other_negative,
  count(*) FILTER (WHERE intensity <> -1 AND intensity <= 5000) AS n_range_valid
FROM ({TRAFFIC_READINGS_SQL}) GROUP BY sensor
"""


def readings_dedup(readings: DataFrame) -> DataFrame:
    """Distinct (sensor, time, intensity) with how many lines delivered each."""
    return count_copies(readings, ["sensor", "time", "intensity"])


def readings_dedup_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """De-duplicated readings, written as a table."""
    folder = output_folder(spark, "readings_dedup", output)
    write_table(readings_dedup(offset_readings(spark, base_dir)), f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


READINGS_DEDUP_SQL = f"""
SELECT sensor, time, intensity, count(*) AS n_copies FROM ({TRAFFIC_READINGS_SQL}) GROUP BY ALL
"""


def file_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, blank lines, readings and the span of reading times."""
    return file_audit(classify_traffic_lines(read_lines(spark, base_dir, "traffic_lines"), "offset"))


FILE_AUDIT_SQL = f"""
WITH r AS ({TRAFFIC_READINGS_SQL})
SELECT l.file_name, count(*) AS n_lines,
  count(*) FILTER (WHERE regexp_full_match(l.line, '\\s*')) AS n_blank,
  count(r.line_no) AS n_readings, min(r.time) AS first_time, max(r.time) AS last_time
FROM traffic_lines l LEFT JOIN r ON l.file_name = r.file_name AND l.line_no = r.line_no
GROUP BY l.file_name
"""


# ------------------------------------------------------------ approximations


def sensor_median_approx(readings: DataFrame) -> DataFrame:
    """Median per sensor under the range rule, with its count."""
    return quantiles(apply_range_rule(readings), ["sensor"], "intensity", {"median": 0.5}).select(
        "sensor", "median", "n"
    )


def sensor_median_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median per sensor under the range rule."""
    return sensor_median_approx(offset_readings(spark, base_dir))


def daily_distinct_sensors_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per day of month (HyperLogLog++)."""
    return _with_day(readings).groupBy("day").agg(F.approx_count_distinct("sensor", rsd).alias("n_sensors"))


def daily_distinct_sensors_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct sensors reporting per day of month."""
    return daily_distinct_sensors_approx(offset_readings(spark, base_dir))


# ------------------------------------------------------------ ingest, publish


def folder_to_lines_job(
    spark: SparkSession, folder: str, exclude_files: Iterable[str] = (), output: str | None = None
) -> DataFrame:
    """Turns a folder of traffic snapshot files into the line table of the other traffic jobs.

    They run on ``output``, where the table is written as
    ``traffic_lines.parquet``.  Files named in ``exclude_files`` are never
    opened.  Spark passes over names that start with ``_`` or ``.``, so the
    job stops if the folder holds such files that are not excluded.
    """
    exclude_files = tuple(exclude_files)
    if passed_over := [path for path in hidden_files(spark, folder) if path.rpartition("/")[2] not in exclude_files]:
        raise ValueError(f"rename or exclude files that Spark would not read: {', '.join(passed_over[:10])}")
    target = output_folder(spark, "traffic_folder_to_lines", output)
    return persist(read_text_folder(spark, folder, exclude_files), target, "traffic_lines.parquet")


def ingest_traffic_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Typed readings table plus a quarantine of rejected non-blank lines.

    No validity rule: raw intensities are kept.  Both are replaced on every
    run, so re-running on the same input gives the same tables.
    """
    folder = output_folder(spark, "ingest_traffic_lines", output)
    classified = classify_traffic_lines(read_lines(spark, base_dir, "traffic_lines"), "offset")
    return write_classified_lines(classified, f"{folder}/lines", READING_COLUMNS)


INGEST_TRAFFIC_LINES_SQL = TRAFFIC_READINGS_SQL


def publish_readings(readings: DataFrame, target: str) -> DataFrame:
    """Write readings as CSV objects with header ``sensor,time,intensity``.

    ``target`` is any storage URI the session can write (``s3a://``,
    ``hdfs://``, ``file:``).  Returns the manifest of written objects with
    their row counts, read back from the objects themselves.
    """
    readings.select("sensor", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss").alias("time"), "intensity").write.mode(
        "overwrite"
    ).option("header", True).options(**EXACT_TEXT).csv(target)
    # A sensor id may hold line breaks, so a row is not a line.
    rows = readings.sparkSession.read.options(header=True, multiLine=True, lineSep="\n")
    written = rows.schema("sensor string, time string, intensity bigint").csv(target)
    return file_manifest(written, target)


def publish_dataset_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish the parsed traffic readings and list what was written."""
    destination = target or f"{output_folder(spark, 'publish_traffic', None)}/dataset"
    manifest = publish_readings(offset_readings(spark, base_dir), destination)
    return persist(manifest, f"{destination}_manifest")


# ------------------------------------------------------------ arrival delay

# Snapshot files are named after the end of their interval: 2023-05-09T07H30m.csv.
SNAPSHOT_NAME_TIME = r"(\d{4}-\d{2}-\d{2})T(\d{2})H(\d{2})m"


def snapshot_time(file_name: Column) -> Column:
    """The interval end encoded in a snapshot file name, or null."""
    rebuilt = F.regexp_extract(file_name, SNAPSHOT_NAME_TIME, 1)
    hh = F.regexp_extract(file_name, SNAPSHOT_NAME_TIME, 2)
    mm = F.regexp_extract(file_name, SNAPSHOT_NAME_TIME, 3)
    return F.concat(rebuilt, F.lit(" "), hh, F.lit(":"), mm, F.lit(":00")).try_cast("timestamp_ntz")


def arrival_delay_histogram(readings: DataFrame, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> DataFrame:
    """How late readings arrive: ``delay_hours, n``.

    Reads ``file_name`` and ``instant``.  ``delay_hours`` is the whole number
    of hours (rounded down) between a reading's instant and the end of the
    snapshot interval that delivered it; readings in their own interval fall
    in bucket 0, late ones above it.  The shape of the tail tells how long a
    streaming watermark must wait.  File names give local time, at
    ``offset_seconds`` from UTC; readings in files whose name carries no time
    are counted under a null delay.
    """
    written = F.col("written")
    clock = F.hour(written) * 3600 + F.minute(written) * 60
    arrived = F.unix_date(written.cast("date")).cast("long") * 86400 + clock - offset_seconds
    late = F.floor((arrived - F.unix_seconds("instant")) / 3600).cast("int")
    timed = readings.select("instant", snapshot_time(F.col("file_name")).alias("written"))
    return timed.groupBy(late.alias("delay_hours")).agg(F.count(F.lit(1)).alias("n"))


def arrival_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of how many hours after their time the readings arrived."""
    return arrival_delay_histogram(instant_readings(read_lines(spark, base_dir, "traffic_lines")))


ARRIVAL_DELAY_SQL = f"""
SELECT CAST(floor(epoch(ft - INTERVAL 2 HOUR - instant) / 3600) AS INTEGER) AS delay_hours, count(*) AS n FROM (
  SELECT instant, try_strptime(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}H\\d{{2}}m)', 1), '%Y-%m-%dT%HH%Mm') AS ft
  FROM ({TRAFFIC_TIMED_READINGS_SQL})
) GROUP BY 1
"""
