"""The traffic-versus-NO2 study over the monthly folders.

Traffic comes from the folder scan: the first line of every snapshot file is
skipped, named files can be left out, times are read zone-less after cutting
at ``+``, and the sentinel rule drops -1 and 5000.  NO2 comes from the text
export.  Both series are bucketed by day of month (or day and hour), then
related by a join on the bucket, Pearson correlation and a least-squares line.

Buckets are calendar fields, so a daily series has at most 31 rows and an
hourly one at most 744, whatever the volume of readings; joins between
series broadcast one side on that bound.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions import day_of_month, hour_of_day
from urbanpulse.functions.calendar import hour_number, hour_start
from urbanpulse.operators.aggregates import grouped_mean, positive_peak
from urbanpulse.operators.correlate import least_squares, linear_fit, pearson
from urbanpulse.operators.ordering import first_rows
from urbanpulse.operators.validity import apply_sentinel_rule
from urbanpulse.plans.common import folder_scan_readings, no2_text_readings, output_folder, persist
from urbanpulse.sources.no2 import NO2_LINE_READINGS_SQL
from urbanpulse.sources.tables import read_lines
from urbanpulse.sources.traffic import TRAFFIC_FOLDER_READINGS_SQL, folder_readings
from urbanpulse.sources.weather import TIMED_WEATHER_ROWS_SQL, timed_weather_rows
from urbanpulse.sources.writers import write_table

# Most busy sensors listed by the top-sensors question.
TOP_SENSORS = 15

# Sensors the single-sensor questions look at unless told otherwise.
DEFAULT_DAILY_SENSOR = "101"
DEFAULT_PEAK_SENSOR = "111"


def _sentinel_readings(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    return apply_sentinel_rule(folder_scan_readings(spark, base_dir, tuple(exclude_files)))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of_month("time"))


def join_on_bucket(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join two calendar-bucketed series; the right side is at most 744 rows."""
    return left.join(F.broadcast(right), on, how)


# ------------------------------------------------------------------ ingest


def ingest_traffic_folder(
    spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = (), output: str | None = None
) -> DataFrame:
    """Typed readings as the folder job reads them, written as a table.

    No validity rule is applied; excluded files are filtered before parsing.
    """
    folder = output_folder(spark, "traffic_folder", output)
    readings = folder_readings(read_lines(spark, base_dir, "traffic_lines"), tuple(exclude_files))
    write_table(readings, f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


INGEST_TRAFFIC_FOLDER_SQL = TRAFFIC_FOLDER_READINGS_SQL


# --------------------------------------------------------------- questions


def sensor_mean_sentinel(readings: DataFrame) -> DataFrame:
    """Mean and count per sensor of readings left by the sentinel rule."""
    return grouped_mean(readings, ["sensor"], "intensity", count_name="n")


def sensor_mean_sentinel_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Mean and count per sensor from the folder scan, sentinel rule."""
    return sensor_mean_sentinel(_sentinel_readings(spark, base_dir, exclude_files))


SENSOR_MEAN_SENTINEL_SQL = f"""
SELECT sensor, avg(intensity) AS mean, count(*) AS n
FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000) GROUP BY sensor
"""


def top_sensors(readings: DataFrame, k: int = TOP_SENSORS) -> DataFrame:
    """The ``k`` sensors with the highest mean, ties by sensor text."""
    means = grouped_mean(readings, ["sensor"], "intensity")
    return means.orderBy(F.desc("mean"), F.asc("sensor")).limit(k)


def top_sensors_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = (), k: int = TOP_SENSORS) -> DataFrame:
    """Top sensors by mean, rows ordered by mean descending then sensor."""
    return top_sensors(_sentinel_readings(spark, base_dir, exclude_files), k)


TOP_SENSORS_SQL = f"""
SELECT sensor, mean FROM ({SENSOR_MEAN_SENTINEL_SQL}) ORDER BY mean DESC, sensor LIMIT {TOP_SENSORS}
"""


def sensor_daily_mean_sentinel(readings: DataFrame) -> DataFrame:
    """Mean per (sensor, day of month) of the remaining readings."""
    return grouped_mean(_with_day(readings), ["sensor", "day"], "intensity")


def sensor_daily_mean_sentinel_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Mean per (sensor, day of month) from the folder scan, sentinel rule."""
    return sensor_daily_mean_sentinel(_sentinel_readings(spark, base_dir, exclude_files))


SENSOR_DAILY_MEAN_SENTINEL_SQL = f"""
SELECT sensor, CAST(day(time) AS INTEGER) AS day, avg(intensity) AS mean
FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000) GROUP BY sensor, day(time)
"""


def one_sensor_daily_mean(readings: DataFrame, sensor: str = DEFAULT_DAILY_SENSOR) -> DataFrame:
    """Daily mean of one sensor, ordered by day.

    The sensor filter is applied before aggregating, so only that sensor's
    rows are shuffled.
    """
    mine = readings.filter(F.col("sensor") == sensor)
    return sensor_daily_mean_sentinel(mine).select("day", "sensor", "mean").orderBy("day")


def one_sensor_daily_mean_job(
    spark: SparkSession, base_dir: str, sensor: str = DEFAULT_DAILY_SENSOR, exclude_files: Iterable[str] = ()
) -> DataFrame:
    """Daily mean of one sensor from the folder scan, ordered by day."""
    return one_sensor_daily_mean(_sentinel_readings(spark, base_dir, exclude_files), sensor)


ONE_SENSOR_DAILY_MEAN_SQL = f"""
SELECT day, sensor, mean FROM ({SENSOR_DAILY_MEAN_SENTINEL_SQL}) WHERE sensor = '{DEFAULT_DAILY_SENSOR}' ORDER BY day
"""


def sensor_positive_peak_day(readings: DataFrame) -> DataFrame:
    """Per sensor the day with the highest daily mean above zero.

    Ties go to the smallest day; with no positive day the mean is 0.0 and
    the day null.
    """
    return positive_peak(sensor_daily_mean_sentinel(readings), ["sensor"], "mean", "day")


def sensor_positive_peak_day_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Per sensor the day with the highest positive daily mean."""
    return sensor_positive_peak_day(_sentinel_readings(spark, base_dir, exclude_files))


SENSOR_POSITIVE_PEAK_DAY_SQL = f"""
WITH d AS ({SENSOR_DAILY_MEAN_SENTINEL_SQL}),
best AS (
  SELECT sensor, mean, day FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY mean DESC, day ASC) AS rn FROM d WHERE mean > 0
  ) WHERE rn = 1)
SELECT s.sensor, coalesce(best.mean, 0.0) AS mean, best.day
FROM (SELECT DISTINCT sensor FROM d) s LEFT JOIN best USING (sensor)
"""


def one_sensor_positive_peak(readings: DataFrame, sensor: str = DEFAULT_PEAK_SENSOR) -> DataFrame:
    """The positive peak day of one sensor."""
    return sensor_positive_peak_day(readings.filter(F.col("sensor") == sensor))


def one_sensor_positive_peak_job(
    spark: SparkSession, base_dir: str, sensor: str = DEFAULT_PEAK_SENSOR, exclude_files: Iterable[str] = ()
) -> DataFrame:
    """Busiest day with a positive mean of one sensor from the folder scan."""
    return one_sensor_positive_peak(_sentinel_readings(spark, base_dir, exclude_files), sensor)


ONE_SENSOR_POSITIVE_PEAK_SQL = f"""
SELECT * FROM ({SENSOR_POSITIVE_PEAK_DAY_SQL}) WHERE sensor = '{DEFAULT_PEAK_SENSOR}'
"""


# ---------------------------------------------------------- pooled series


def traffic_daily_series(readings: DataFrame) -> DataFrame:
    """``(day, traffic)``: mean of all remaining readings per day, sensors pooled."""
    return grouped_mean(_with_day(readings), ["day"], "intensity", name="traffic")


def _by_day(series: DataFrame, limit: int | None) -> DataFrame:
    """A daily series ordered by day, or its first ``limit`` days."""
    return series.orderBy("day") if limit is None else first_rows(series, ["day"], limit)


def traffic_pooled_daily_mean_job(
    spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = (), limit: int | None = None
) -> DataFrame:
    """Daily pooled traffic mean from the folder scan, ordered by day; the first ``limit`` days if given."""
    return _by_day(traffic_daily_series(_sentinel_readings(spark, base_dir, exclude_files)), limit)


TRAFFIC_DAILY_SQL = f"""
SELECT CAST(day(time) AS INTEGER) AS day, avg(intensity) AS traffic
FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000) GROUP BY day(time)
"""


def no2_daily_series(readings: DataFrame) -> DataFrame:
    """``(day, no2)``: mean of all readings per day, stations pooled."""
    return grouped_mean(_with_day(readings), ["day"], "no2", name="no2")


def no2_pooled_daily_mean_job(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Daily pooled NO2 mean from the text export, ordered by day; the first ``limit`` days if given."""
    return _by_day(no2_daily_series(no2_text_readings(spark, base_dir)), limit)


NO2_DAILY_SQL = f"""
SELECT CAST(day(time) AS INTEGER) AS day, avg(no2) AS no2 FROM ({NO2_LINE_READINGS_SQL}) GROUP BY day(time)
"""


def daily_join(traffic_daily: DataFrame, no2_daily: DataFrame) -> DataFrame:
    """Days present in both series: ``day, traffic, no2``."""
    return join_on_bucket(traffic_daily, no2_daily, ["day"]).select("day", "traffic", "no2")


def daily_join_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Daily traffic and NO2 side by side for days in both series."""
    return daily_join(
        traffic_daily_series(_sentinel_readings(spark, base_dir, exclude_files)),
        no2_daily_series(no2_text_readings(spark, base_dir)),
    )


DAILY_JOIN_SQL = f"""
SELECT t.day, t.traffic, n.no2 FROM ({TRAFFIC_DAILY_SQL}) t JOIN ({NO2_DAILY_SQL}) n USING (day)
"""


def correlation(joined: DataFrame, x: str = "traffic", y: str = "no2") -> DataFrame:
    """One row: Pearson correlation, null below two pairs or for a constant side."""
    return joined.agg(pearson(x, y).alias("correlation"))


def daily_correlation(
    spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = (), output: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The joined daily table and its correlation.

    Both are written, under ``daily_join`` and ``correlation``, so the pairs
    behind the number can be checked.
    """
    folder = output_folder(spark, "traffic_no2_correlation", output)
    joined = persist(daily_join_job(spark, base_dir, exclude_files), folder, "daily_join")
    return joined, persist(correlation(joined), folder, "correlation")


def daily_correlation_job(
    spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = (), output: str | None = None
) -> DataFrame:
    """Pearson correlation of the daily traffic and NO2 series; ``daily_correlation`` also returns the joined table."""
    return daily_correlation(spark, base_dir, exclude_files, output)[1]


def _pearson_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


DAILY_CORRELATION_SQL = f"""
SELECT {_pearson_sql('traffic', 'no2')} AS correlation FROM ({DAILY_JOIN_SQL})
"""


def hourly_correlation(traffic_readings: DataFrame, no2_readings: DataFrame) -> DataFrame:
    """``n_pairs, correlation`` of pooled means per (day of month, hour)."""

    def hourly(df: DataFrame, measure: str) -> DataFrame:
        keyed = _with_day(df).withColumn("hour", hour_of_day("time"))
        return grouped_mean(keyed, ["day", "hour"], measure, name=measure)

    joined = join_on_bucket(hourly(traffic_readings, "intensity"), hourly(no2_readings, "no2"), ["day", "hour"])
    return joined.agg(F.count(F.lit(1)).alias("n_pairs"), pearson("intensity", "no2").alias("correlation"))


def hourly_correlation_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Pearson correlation of pooled traffic and NO2 per (day, hour)."""
    return hourly_correlation(_sentinel_readings(spark, base_dir, exclude_files), no2_text_readings(spark, base_dir))


HOURLY_CORRELATION_SQL = f"""
WITH t AS (SELECT day(time) AS day, hour(time) AS hour, avg(intensity) AS traffic
           FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000) GROUP BY 1, 2),
n AS (SELECT day(time) AS day, hour(time) AS hour, avg(no2) AS no2 FROM ({NO2_LINE_READINGS_SQL}) GROUP BY 1, 2)
SELECT count(*) AS n_pairs, {_pearson_sql('traffic', 'no2')} AS correlation FROM t JOIN n USING (day, hour)
"""


def station_correlation(traffic_readings: DataFrame, no2_readings: DataFrame) -> DataFrame:
    """Per NO2 station: days shared with pooled traffic, which may be none, and their correlation."""
    traffic_daily = traffic_daily_series(traffic_readings)
    station_daily = grouped_mean(_with_day(no2_readings), ["station", "day"], "no2", name="no2")
    joined = join_on_bucket(station_daily, traffic_daily, ["day"], "left")
    return joined.groupBy("station").agg(
        F.count("traffic").alias("n_days"), pearson("traffic", "no2").alias("correlation")
    )


def station_correlation_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Per NO2 station, correlation of its daily mean with pooled daily traffic."""
    return station_correlation(_sentinel_readings(spark, base_dir, exclude_files), no2_text_readings(spark, base_dir))


STATION_CORRELATION_SQL = f"""
WITH n AS (SELECT station, day(time) AS day, avg(no2) AS no2 FROM ({NO2_LINE_READINGS_SQL}) GROUP BY 1, 2)
SELECT station, count(traffic) AS n_days, {_pearson_sql('traffic', 'no2')} AS correlation
FROM n LEFT JOIN ({TRAFFIC_DAILY_SQL}) t USING (day) GROUP BY station
"""


def daily_linear_fit(joined: DataFrame) -> DataFrame:
    """Least-squares line of daily NO2 against daily traffic."""
    return linear_fit(joined, "traffic", "no2")


def daily_linear_fit_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Least-squares line of daily NO2 against daily traffic."""
    return daily_linear_fit(daily_join_job(spark, base_dir, exclude_files))


DAILY_LINEAR_FIT_SQL = f"""
SELECT count(*) AS n,
  CASE WHEN regr_sxx(no2, traffic) > 0 THEN regr_sxy(no2, traffic) / regr_sxx(no2, traffic) END AS slope,
  CASE WHEN regr_sxx(no2, traffic) > 0
       THEN avg(no2) - regr_sxy(no2, traffic) / regr_sxx(no2, traffic) * avg(traffic) END AS intercept,
  CASE WHEN regr_sxx(no2, traffic) * regr_syy(no2, traffic) > 0
       THEN regr_sxy(no2, traffic) * regr_sxy(no2, traffic) / (regr_sxx(no2, traffic) * regr_syy(no2, traffic)) END AS r2
FROM ({DAILY_JOIN_SQL})
"""


# -------------------------------------------------------------- the study


STUDY_ANSWERS = (
    "top_sensors",
    "sensor_daily_mean",
    "sensor_positive_peak",
    "traffic_daily_mean",
    "no2_daily_mean",
    "daily_join",
    "correlation",
)


def traffic_no2_study(
    spark: SparkSession,
    base_dir: str,
    output: str | None = None,
    exclude_files: Iterable[str] = (),
    daily_sensor: str = DEFAULT_DAILY_SENSOR,
    peak_sensor: str = DEFAULT_PEAK_SENSOR,
) -> DataFrame:
    """Run the whole study from the raw feeds and write its six answers.

    The traffic folder is parsed once into a readings table under the output
    folder, so the five traffic answers share one scan and a lost executor
    recomputes from that table, not from the raw text.  Answers are written
    as Parquet tables (the sixth as the joined daily table plus its
    correlation); the returned manifest lists each answer with its location
    and row count.
    """
    folder = output_folder(spark, "traffic_no2_study", output)
    traffic = persist(_sentinel_readings(spark, base_dir, exclude_files), folder, "traffic_readings")
    no2 = persist(no2_text_readings(spark, base_dir), folder, "no2_readings")
    traffic_daily = traffic_daily_series(traffic)
    no2_daily = no2_daily_series(no2)
    joined = persist(daily_join(traffic_daily, no2_daily), folder, "daily_join")
    answers = {
        "top_sensors": top_sensors(traffic),
        "sensor_daily_mean": one_sensor_daily_mean(traffic, daily_sensor),
        "sensor_positive_peak": one_sensor_positive_peak(traffic, peak_sensor),
        "traffic_daily_mean": traffic_daily.orderBy("day"),
        "no2_daily_mean": no2_daily.orderBy("day"),
        "correlation": correlation(joined),
    }
    counts = {}
    for name, df in answers.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
        counts[name] = spark.read.parquet(f"{folder}/{name}").count()
    counts["daily_join"] = joined.count()
    rows = [(name, f"{folder}/{name}", counts[name]) for name in STUDY_ANSWERS]
    return spark.createDataFrame(rows, "answer string, path string, n_rows bigint")


# ------------------------------------------------------------ lagged response

# Hours by which NO2 is compared after traffic.
MAX_LAG_HOURS = 3


def lagged_correlation(traffic_readings: DataFrame, no2_readings: DataFrame, max_lag: int = MAX_LAG_HOURS) -> DataFrame:
    """``lag_hours, n_pairs, correlation`` of pooled hourly traffic with NO2 ``lag`` hours later.

    Pollution builds up after traffic, so the correlation can peak at a lag.
    Series are keyed by the calendar hour (not the day of month), so a lag
    may cross midnight.  Each traffic hour is repeated once per lag, shifted
    and joined with the NO2 hour it points at.
    """

    def hourly(df: DataFrame, measure: str, name: str) -> DataFrame:
        return grouped_mean(df.withColumn("slot", hour_number("time")), ["slot"], measure, name=name)

    lags = hourly(traffic_readings, "intensity", "traffic").select(
        "slot", "traffic", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_hours")
    )
    shifted = lags.withColumn("slot", F.col("slot") + F.col("lag_hours"))
    joined = shifted.join(hourly(no2_readings, "no2", "no2"), "slot")
    return joined.groupBy("lag_hours").agg(
        F.count(F.lit(1)).alias("n_pairs"), pearson("traffic", "no2").alias("correlation")
    )


def lagged_correlation_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Correlation of pooled hourly traffic with NO2 zero to three hours later."""
    return lagged_correlation(_sentinel_readings(spark, base_dir, exclude_files), no2_text_readings(spark, base_dir))


LAGGED_CORRELATION_SQL = f"""
WITH t AS (SELECT date_trunc('hour', time) AS slot, avg(intensity) AS traffic
           FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000) GROUP BY 1),
n AS (SELECT date_trunc('hour', time) AS slot, avg(no2) AS no2 FROM ({NO2_LINE_READINGS_SQL}) GROUP BY 1),
l AS (SELECT slot + to_hours(lag) AS slot, lag AS lag_hours, traffic
      FROM (SELECT slot, traffic, unnest(range(0, {MAX_LAG_HOURS} + 1)) AS lag FROM t))
SELECT CAST(lag_hours AS INTEGER) AS lag_hours, count(*) AS n_pairs, {_pearson_sql('traffic', 'no2')} AS correlation
FROM l JOIN n USING (slot) GROUP BY lag_hours
"""


# --------------------------------------------------------------- hourly panel


def city_hourly_panel(traffic_readings: DataFrame, no2_readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Means of all feeds per clock hour, side by side; null where a feed has no reading."""

    def hourly(df: DataFrame, measures: dict[str, str]) -> DataFrame:
        return df.groupBy(hour_start("time").alias("hour")).agg(*[F.avg(c).alias(name) for c, name in measures.items()])

    panel = hourly(traffic_readings, {"intensity": "traffic"}).join(hourly(no2_readings, {"no2": "no2"}), "hour", "full")
    measures = ["temperature", "pressure", "wind_max"]
    panel = panel.join(hourly(weather, dict(zip(measures, measures))), "hour", "full")
    return panel.select("hour", "traffic", "no2", *measures)


def _hourly_panel(spark: SparkSession, base_dir: str, exclude_files: Iterable[str]) -> DataFrame:
    weather = timed_weather_rows(read_lines(spark, base_dir, "weather_lines"))
    return city_hourly_panel(_sentinel_readings(spark, base_dir, exclude_files), no2_text_readings(spark, base_dir), weather)


def city_hourly_panel_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = (), output: str | None = None) -> DataFrame:
    """One table of hourly traffic, NO2 and weather, the base for studying what drives pollution."""
    return persist(_hourly_panel(spark, base_dir, exclude_files), output_folder(spark, "city_hourly_panel", output))


CITY_HOURLY_PANEL_SQL = f"""
WITH t AS (SELECT date_trunc('hour', time) AS hour, avg(intensity) AS traffic
           FROM ({TRAFFIC_FOLDER_READINGS_SQL}) WHERE intensity NOT IN (-1, 5000) GROUP BY 1),
n AS (SELECT date_trunc('hour', time) AS hour, avg(no2) AS no2 FROM ({NO2_LINE_READINGS_SQL}) GROUP BY 1),
w AS (SELECT date_trunc('hour', time) AS hour, avg(temperature) AS temperature, avg(pressure) AS pressure, avg(wind_max) AS wind_max
      FROM ({TIMED_WEATHER_ROWS_SQL}) GROUP BY 1)
SELECT hour, traffic, no2, temperature, pressure, wind_max FROM t FULL JOIN n USING (hour) FULL JOIN w USING (hour)
"""


# --------------------------------------------------------------- NO2 drivers

#: Series of the hourly panel that may move NO2, and what their coefficients are called.
NO2_DRIVERS = {"traffic": "traffic_effect", "temperature": "temperature_effect", "pressure": "pressure_effect", "wind_max": "wind_effect"}


def no2_drivers_fit(panel: DataFrame) -> DataFrame:
    """One row: how much hourly NO2 changes with each driver while the others stay equal.

    Traffic and weather share a daily rhythm, so a line on traffic alone would
    credit it with what calm or cold hours do.  Uses the hours that all feeds
    cover; ``n`` is their number.  See ``least_squares`` for fits that are not unique.
    """
    fit = least_squares(panel, "no2", list(NO2_DRIVERS))
    schema = ["n bigint", *(f"{name} double" for name in ("intercept", *NO2_DRIVERS.values(), "r2"))]
    return panel.sparkSession.createDataFrame([tuple(fit.values())], ", ".join(schema))


def no2_drivers_fit_job(spark: SparkSession, base_dir: str, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Effects of traffic, temperature, pressure and wind on the city's hourly NO2."""
    return no2_drivers_fit(_hourly_panel(spark, base_dir, exclude_files))
