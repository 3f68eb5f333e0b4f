"""Lasting changes in the level of a sensor, as after roadworks or a recalibration."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.operators.validity import apply_range_rule
from urbanpulse.plans.common import offset_readings
from urbanpulse.session import checkpoint_root

#: Dates that a level must last, and by how much of the earlier level it must differ.
SHORTEST_LEVEL, LEVEL_CHANGE = 7, 0.25
PERIOD = (dt.date(2023, 5, 1), dt.date(2023, 5, 31))


def _medians(counted: DataFrame) -> DataFrame:
    """Per sensor and date, the ``median`` of intensities that each occur ``copies`` times.

    Sorted rows give it as they pass, so no task keeps the values of its sensors.
    """
    day = Window.partitionBy("sensor", "date")
    upto = F.sum("copies").over(day.orderBy("intensity").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counted.select("sensor", "date", "intensity", "copies", upto.alias("upto"), F.sum("copies").over(day).alias("n"))
    # The middle one, or of an even number the middle two.
    middle = placed.where((2 * F.col("upto") >= F.col("n")) & (2 * (F.col("upto") - F.col("copies")) <= F.col("n")))
    return middle.groupBy("sensor", "date").agg((F.min("intensity") / 2 + F.max("intensity") / 2).alias("median"))


def daily_levels(readings: DataFrame, period: tuple[dt.date, dt.date] = PERIOD) -> DataFrame:
    """Per sensor and date of ``period`` (both ends included): its median over the mean median of all sensors.

    Dividing by the city's level takes out weekends, holidays and weather.
    Null intensities are left out, and so are dates on which the city's level
    is zero.  Equal readings are counted before the shuffle, so a busy sensor
    sends its distinct values only.
    """
    dated = readings.select("sensor", F.col("time").cast("date").alias("date"), "intensity")
    dated = dated.where(F.col("date").between(*map(F.lit, period)) & F.col("intensity").isNotNull())
    counted = dated.groupBy("sensor", "date", "intensity").agg(F.count("*").alias("copies"))
    medians = _medians(counted)
    # One row per date of the period.
    city = F.broadcast(medians.groupBy("date").agg(F.avg("median").alias("city")))
    return medians.join(city, "date").select("sensor", "date", F.try_divide("median", "city").alias("level")).where("level is not null")


def _best_splits(levels: DataFrame, shortest: int) -> DataFrame:
    """The best split of every stretch: ``date`` is the first of its later part.

    The squared differences left over are least where the parts' means lie
    furthest apart, weighted by the parts' lengths.
    """
    stretch = Window.partitionBy("sensor", "start")
    before = stretch.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    n, n_before = F.count("*").over(stretch), F.count("*").over(before)
    sums = levels.select("sensor", "start", "date", n_before.alias("n1"), (n - n_before).alias("n2"), F.sum("level").over(before).alias("s1"), F.sum("level").over(stretch).alias("s"))
    means = sums.where(F.least("n1", "n2") >= shortest).select(
        "sensor", "start", "date", "n1", "n2", (F.col("s1") / F.col("n1")).alias("level_before"), ((F.col("s") - F.col("s1")) / F.col("n2")).alias("level_after")
    )
    # Rounded, so that equal splits tie and the earliest wins.
    gain = F.round(F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")) * F.pow(F.col("level_before") - F.col("level_after"), 2), 12)
    best = F.max(F.struct(gain, -F.unix_date("date"), "date", "level_before", "level_after")).alias("best")
    return means.groupBy("sensor", "start").agg(best).select("sensor", "start", "best.date", "best.level_before", "best.level_after")


def level_shifts(levels: DataFrame, shortest: int = SHORTEST_LEVEL, change: float = LEVEL_CHANGE) -> DataFrame:
    """Dates from which a sensor's level stays clearly higher or lower.

    Splits each sensor's dates in two where that explains its levels best,
    with at least ``shortest`` dates on both sides.  If the means differ by at
    least ``change`` of the earlier one, the split is kept and both sides are
    split in the same way.  Returns ``sensor``, ``date`` (the first of the
    later part), ``level_before`` and ``level_after``.

    All sensors are split at once; each round reads only the stretches that
    the one before made.
    """
    checkpoint_root(levels.sparkSession)
    stretches = levels.withColumn("start", F.lit(None).cast("date")).checkpoint()
    found = []
    while True:
        differ = F.abs(F.col("level_after") - F.col("level_before")) >= change * F.abs("level_before")
        found.append(_best_splits(stretches, shortest).where(differ).checkpoint())
        if found[-1].isEmpty():
            return reduce(DataFrame.union, found).select("sensor", "date", "level_before", "level_after")
        cut = found[-1].select(F.col("sensor").alias("of"), F.col("start").alias("from"), F.col("date").alias("cut"))
        own = (F.col("sensor") == F.col("of")) & F.col("start").eqNullSafe(F.col("from"))
        start = F.when(F.col("date") >= F.col("cut"), F.col("cut")).otherwise(F.col("start"))
        stretches = stretches.join(cut, own).select("sensor", "date", "level", start.alias("start")).checkpoint()


def level_shifts_job(spark: SparkSession, base_dir: str, period: tuple[dt.date, dt.date] = PERIOD) -> DataFrame:
    """Level shifts of all traffic sensors within a period."""
    return level_shifts(daily_levels(apply_range_rule(offset_readings(spark, base_dir)), period))
