"""Hourly air-quality index of the NO2 stations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions import decimal_number, fractional_time
from urbanpulse.functions.calendar import hour_number, hour_start
from urbanpulse.sources.documents import station_doc_reading_maps
from urbanpulse.sources.tables import read_docs

#: Pollutants in order of precedence, with the values in µg/m³ above which the level rises by one.
LEVEL_BOUNDS = {"NO2": (40, 90, 120, 230, 340), "O3": (50, 100, 130, 240, 380), "PM10": (20, 40, 50, 100, 150)}
#: Particles count by the mean of so many clock hours.
PARTICLES, PARTICLE_HOURS = "PM10", 24
#: Values are added as decimals, so that a mean equal to a bound is not taken for one above it.
_EXACT = "decimal(24,8)"


def station_pollutants(docs: DataFrame, pollutants: Sequence[str] = tuple(LEVEL_BOUNDS)) -> DataFrame:
    """Highest value of each pollutant per ``station`` (the collection) and clock ``hour``.

    Readings without a valid time are dropped, and so are hours without any
    value.  Taking the highest makes documents that are stored twice harmless.
    """
    reading = F.col("reading")
    values = [F.when(decimal_number(reading[p]).isNotNull(), F.trim(reading[p]).try_cast(_EXACT)).alias(p) for p in pollutants]
    timed = station_doc_reading_maps(docs).select(F.col("coleccion").alias("station"), hour_start(fractional_time(reading["FECHA_COMPLETA"])).alias("hour"), *values)
    highest = timed.where("hour is not null").groupBy("station", "hour").agg(*(F.max(p).alias(p) for p in pollutants))
    return highest.where(F.coalesce(*pollutants).isNotNull())


def air_quality_index(hourly: DataFrame, bounds: Mapping[str, Sequence[float]] = LEVEL_BOUNDS) -> DataFrame:
    """``station, hour, level, pollutant``: the worst level of any pollutant, and which one reaches it.

    Reads one row per station and hour with a column for each pollutant in
    ``bounds``.  A level is one more than the number of bounds below the value;
    of equal levels, the pollutant named first decides.  An hour's particle
    value is replaced by the mean of the values in the 24 hours that end with it.
    """
    day = Window.partitionBy("station").orderBy(hour_number("hour")).rangeBetween(1 - PARTICLE_HOURS, 0)

    def level(pollutant: str) -> Column:
        total, n = F.col(pollutant), F.lit(1)
        if pollutant == PARTICLES:
            total, n = F.sum(pollutant).over(day), F.count(pollutant).over(day)
        above = [F.when(total > F.lit(bound).cast(_EXACT) * n, 1).otherwise(0) for bound in bounds[pollutant]]
        return F.when(F.col(pollutant).isNotNull(), sum(above, F.lit(1)))

    levels = hourly.select("station", "hour", *(level(p).alias(p) for p in bounds))
    worst = F.greatest(*bounds) if len(bounds) > 1 else F.col(*bounds)
    first = F.coalesce(*(F.when(F.col(p) == F.col("level"), F.lit(p)) for p in bounds))
    return levels.withColumn("level", worst.cast("int")).select("station", "hour", "level", first.alias("pollutant"))


def air_quality_index_job(spark: SparkSession, base_dir: str, bounds: Mapping[str, Sequence[float]] = LEVEL_BOUNDS) -> DataFrame:
    """Air-quality level of every station and hour of the station documents."""
    return air_quality_index(station_pollutants(read_docs(spark, base_dir, "station_docs"), tuple(bounds)), bounds)


def _level_sql(pollutant: str) -> str:
    above = " + ".join(f"({pollutant} > {bound} * n_{pollutant})::INTEGER" for bound in LEVEL_BOUNDS[pollutant])
    return f"1 + {above} AS {pollutant}"


_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_VALUES = ", ".join(f"max(CASE WHEN regexp_full_match(e->>'{p}', '{_NUMBER}') THEN TRY_CAST(e->>'{p}' AS DECIMAL(24, 8)) END) AS {p}" for p in LEVEL_BOUNDS)

AIR_QUALITY_INDEX_SQL = rf"""
WITH e AS (
  SELECT coleccion AS station, unnest(from_json(w, '["JSON"]')) AS e FROM (
    SELECT coleccion, CASE WHEN regexp_matches(lecturas, '^\s*\{{') THEN '[' || lecturas || ']' ELSE lecturas END AS w FROM station_docs
  ) WHERE json_valid(w) AND json_type(w) = 'ARRAY'),
h AS (
  SELECT station, date_trunc('hour', try_strptime(e->>'FECHA_COMPLETA', '%Y-%m-%dT%H:%M:%S.%f')) AS hour, {_VALUES}
  FROM e GROUP BY 1, 2),
m AS (
  SELECT station, hour, NO2, 1 AS n_NO2, O3, 1 AS n_O3,
    CASE WHEN PM10 IS NOT NULL THEN sum(PM10) OVER day END AS PM10, count(PM10) OVER day AS n_PM10
  FROM h WHERE hour IS NOT NULL AND coalesce(NO2, O3, PM10) IS NOT NULL
  WINDOW day AS (PARTITION BY station ORDER BY hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)),
l AS (SELECT station, hour, {', '.join(map(_level_sql, LEVEL_BOUNDS))} FROM m)
SELECT station, hour, greatest(NO2, O3, PM10) AS level,
  CASE greatest(NO2, O3, PM10) WHEN NO2 THEN 'NO2' WHEN O3 THEN 'O3' ELSE 'PM10' END AS pollutant
FROM l
"""
