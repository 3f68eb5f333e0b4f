"""The orders in which sensors reach their daily peak, to show how the rush moves through a city."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators.aggregates import grouped_mean, peak
from urbanpulse.operators.pairs import compare_pairs, series
from urbanpulse.operators.validity import apply_range_rule
from urbanpulse.plans.common import offset_readings
from urbanpulse.session import checkpoint_root
from urbanpulse.sources.traffic import TRAFFIC_READINGS_SQL

#: Dates on which sensors must peak in the same order; about two thirds of a month.
LEAST_DAYS = 20
#: Sensors of a block; two blocks meet in a task.
BLOCK_SENSORS = 4096


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Per sensor and date, the ``hour`` with the highest mean intensity; ties go to the latest."""
    timed = readings.select("sensor", F.col("time").cast("date").alias("date"), F.hour("time").alias("hour"), "intensity")
    return peak(grouped_mean(timed, ["sensor", "date", "hour"], "intensity"), ["sensor", "date"], "mean", "hour").drop("mean")


def earlier_peaks(first: np.ndarray, second: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a row of ``first`` and a row of ``second`` that is higher in at least ``least`` columns.

    NaN is neither higher nor lower.  Returns the rows' numbers and a bit set
    of the columns, in 64-bit words.
    """
    rows, others, columns = [], [], []
    n_columns = first.shape[1]
    width = -(-n_columns // 64) * 64
    count = np.min_scalar_type(n_columns)
    by_column = np.ascontiguousarray(second.T, np.float32)
    for i, row in enumerate(first.astype(np.float32)):
        earlier = row[:, None] < by_column
        often = np.flatnonzero(np.add.reduce(earlier.view(np.uint8), axis=0, dtype=count) >= least)
        bits = np.zeros((len(often), width), bool)
        bits[:, :n_columns] = earlier[:, often].T
        rows.append(np.full(len(often), i))
        others.append(often)
        columns.append(np.packbits(bits, axis=1, bitorder="little").view(np.int64))
    return np.concatenate(rows), np.concatenate(others), np.concatenate(columns)


def _ordered_pairs(peaks: DataFrame, least_days: int) -> DataFrame:
    """Sensors ``a`` and ``b`` of which ``a`` peaks earlier on enough dates, and those dates as a bit set ``days``."""

    def pairs(names: np.ndarray, hours: np.ndarray, others: np.ndarray, other_hours: np.ndarray) -> pa.Table:
        a, b, days = earlier_peaks(hours, other_hours, least_days)
        ends = pa.array(np.arange(len(days) + 1) * days.shape[1], pa.int32())
        return pa.table({"a": pa.array(names[a], pa.string()), "b": pa.array(others[b], pa.string()), "days": pa.ListArray.from_arrays(ends, pa.array(days.ravel()))})

    def compare(names: np.ndarray, hours: np.ndarray, others: np.ndarray | None, other_hours: np.ndarray | None) -> pa.Table:
        if others is None:
            return pairs(names, hours, names, hours)
        return pa.concat_tables([pairs(names, hours, others, other_hours), pairs(others, other_hours, names, hours)])

    schema = pa.schema({"a": pa.string(), "b": pa.string(), "days": pa.list_(pa.int64())})
    return compare_pairs(series(peaks, "sensor", F.unix_date("date"), "hour"), compare, schema, BLOCK_SENSORS)


def _n_days(days: Column) -> Column:
    return F.aggregate(days, F.lit(0), lambda n, word: n + F.bit_count(word))


def peak_orders(peaks: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Every order of two or more sensors that holds on at least ``least_days`` dates.

    ``peaks`` has one ``hour`` per ``sensor`` and ``date``.  An order holds on
    a date if each of its sensors peaks in a later hour than the one before; a
    sensor without a peak on a date is in no order of it.  Returns
    ``sensors``, an array in the order of the peaks, and ``n_days``.

    Blocks of sensors meet in pairs, and only frequent pairs leave a task.  An
    order holds on the dates that all its neighbouring pairs share, so longer
    ones come from joining a pair to the end of a shorter order and
    intersecting their dates; the readings are not needed again.  Where most
    sensors peak at their own fixed hour, most orders are frequent: ask for
    more days then.
    """
    if least_days < 1:
        raise ValueError(f"least_days must be at least 1, not {least_days}")
    checkpoint_root(peaks.sparkSession)
    pairs = _ordered_pairs(peaks, least_days).checkpoint()
    found = [pairs.select(F.array("a", "b").alias("sensors"), "days")]
    shared = F.zip_with("days", "next_days", lambda x, y: x.bitwiseAND(y))
    following = pairs.select("a", "b", F.col("days").alias("next_days"))
    while not found[-1].isEmpty():
        longer = found[-1].join(following, F.element_at("sensors", -1) == F.col("a"))
        found.append(longer.select(F.array_append("sensors", F.col("b")).alias("sensors"), shared.alias("days")).where(_n_days(F.col("days")) >= least_days).checkpoint())
    return reduce(DataFrame.union, found).select("sensors", _n_days(F.col("days")).cast("long").alias("n_days"))


def peak_orders_job(spark: SparkSession, base_dir: str, least_days: int = LEAST_DAYS) -> DataFrame:
    """Orders in which traffic sensors reach their daily peak on many dates.

    Intensities of -1 and above 5000 are left out.
    """
    return peak_orders(daily_peaks(apply_range_rule(offset_readings(spark, base_dir))), least_days)


PEAK_ORDERS_SQL = f"""
WITH RECURSIVE h AS (SELECT sensor, time::DATE AS date, hour(time) AS hour, avg(intensity) AS mean FROM ({TRAFFIC_READINGS_SQL})
                     WHERE intensity <> -1 AND intensity <= 5000 GROUP BY 1, 2, 3),
p AS (SELECT sensor, date, hour FROM h QUALIFY row_number() OVER (PARTITION BY sensor, date ORDER BY mean DESC, hour DESC) = 1),
pairs AS (SELECT a.sensor AS a, b.sensor AS b, list(a.date) AS days FROM p a JOIN p b ON a.date = b.date AND a.hour < b.hour
          GROUP BY 1, 2 HAVING count(*) >= {LEAST_DAYS}),
orders AS (SELECT [a, b] AS sensors, days FROM pairs
           UNION ALL
           SELECT list_append(o.sensors, n.b), list_intersect(o.days, n.days) FROM orders o JOIN pairs n ON o.sensors[-1] = n.a
           WHERE len(list_intersect(o.days, n.days)) >= {LEAST_DAYS})
SELECT sensors, len(days) AS n_days FROM orders
"""
