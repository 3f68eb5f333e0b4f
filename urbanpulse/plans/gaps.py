"""Hourly traffic that sensors failed to deliver, estimated from other sensors and hours."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import hour_start
from urbanpulse.operators.ordering import numbered
from urbanpulse.operators.validity import apply_range_rule
from urbanpulse.plans.common import offset_readings, output_folder, persist
from urbanpulse.session import checkpoint_root

#: Every so many values are hidden, to score the estimates on them.
HIDDEN_EVERY = 11
#: Share of all sensors that must have a value for an hour to be filled.
COVERED = 0.5
#: Numbers that describe a sensor and an hour, and how strongly they are drawn towards zero.
RANK, DRAW = 2, 0.05
PERIOD = (dt.date(2023, 5, 1), dt.date(2023, 5, 31))


def hourly_values(readings: DataFrame, period: tuple[dt.date, dt.date] = PERIOD) -> DataFrame:
    """Mean intensity per ``sensor`` and clock ``hour`` within ``period`` (both ends included), nulls left out."""
    own = readings.where(F.col("time").cast("date").between(*map(F.lit, period)) & F.col("intensity").isNotNull())
    return own.groupBy("sensor", hour_start("time").alias("hour")).agg(F.avg("intensity").alias("value"))


def grid(values: DataFrame, covered: float = COVERED, hidden_every: int = HIDDEN_EVERY) -> DataFrame:
    """One row per sensor and covered hour: ``sensor``, ``hour``, their numbers ``s`` and ``h``, ``value`` and ``hidden``.

    ``value`` is null where there is none.  Covered hours are those in which
    at least the share ``covered`` of all sensors has a value.  A value is
    hidden if its numbers add up to a multiple of ``hidden_every``.

    A sensor's values are gathered by hour, which the period bounds, and
    looked up for each covered hour.
    """
    sensors = numbered(values, "sensor", "s")
    n_sensors = sensors.count()
    hours = values.groupBy("hour").agg(F.count("*").alias("n")).where(F.col("n") >= covered * n_sensors).select("hour").orderBy("hour")
    hours = [r.hour for r in hours.collect()]
    listed = F.array(*[F.lit(h.isoformat()).cast("timestamp_ntz") for h in hours]) if hours else F.array().cast("array<timestamp_ntz>")
    rows = values.groupBy("sensor").agg(F.map_from_entries(F.collect_list(F.struct("hour", "value"))).alias("known"))
    rows = rows.join(sensors, "sensor").select("sensor", F.col("s").cast("int").alias("s"), "known", F.posexplode(listed).alias("h", "hour"))
    value = F.col("known")[F.col("hour")]
    return rows.select("sensor", "hour", "s", "h", value.alias("value"), (value.isNotNull() & ((F.col("s") + F.col("h")) % hidden_every == 0)).alias("hidden"))


def fill_hours(cells: DataFrame, rank: int = RANK, draw: float = DRAW) -> DataFrame:
    """Estimates for the missing and hidden values of a ``grid``: ``sensor``, ``hour``, ``actual`` and ``estimate``.

    Values are taken relative to their sensor's mean and described as products
    of a few numbers per sensor and per hour, fitted by alternating least
    squares.  A sensor without other values gets the mean of all sensors in
    that hour.  Hidden values influence no estimate.
    """
    checkpoint_root(cells.sparkSession)
    known = cells.where(F.col("value").isNotNull() & ~F.col("hidden"))
    levels = known.groupBy("s").agg(F.avg("value").alias("level"))
    # One row per hour of the period.
    hourly = F.broadcast(known.groupBy("h").agg(F.avg("value").alias("hour_mean")))
    overall = known.agg(F.avg("value")).first()[0] or 0.0
    wanted = cells.where(F.col("value").isNull() | F.col("hidden")).join(levels, "s", "left").join(hourly, "h", "left")
    shares = known.join(levels, "s").where("level > 0").select("s", "h", (F.col("value") / F.col("level")).cast("float").alias("share"))
    if shares.isEmpty():
        wanted = wanted.withColumn("prediction", F.lit(None).cast("float"))
    else:
        model = ALS(rank=rank, regParam=draw, maxIter=12, seed=1, userCol="s", itemCol="h", ratingCol="share", coldStartStrategy="nan").fit(shares)
        wanted = model.transform(wanted)
    fitted = F.when(~F.isnan("prediction"), F.greatest(F.col("level") * F.col("prediction"), F.lit(0.0)))
    return wanted.select("sensor", "hour", F.col("value").alias("actual"), F.coalesce(fitted, "level", "hour_mean", F.lit(overall)).alias("estimate"))


def filled_hours_job(spark: SparkSession, base_dir: str, period: tuple[dt.date, dt.date] = PERIOD, output: str | None = None) -> DataFrame:
    """Estimates the hourly traffic that is missing in a period, and hidden values to score them.

    The mean absolute error over the hidden values is written beside the
    estimates, under ``error``.
    """
    folder = output_folder(spark, "traffic_filled_hours", output)
    values = persist(hourly_values(apply_range_rule(offset_readings(spark, base_dir)), period), folder, "hourly")
    cells = persist(grid(values), folder, "grid")
    result = persist(fill_hours(cells), folder)
    persist(result.agg(F.avg(F.abs(F.col("actual") - F.col("estimate"))).alias("mean_absolute_error")), folder, "error")
    return result
