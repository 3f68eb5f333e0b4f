"""For every sensor, the others whose traffic runs most like its own."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import hour_number
from urbanpulse.operators.pairs import compare_pairs, series
from urbanpulse.plans.common import offset_readings
from urbanpulse.sources.traffic import TRAFFIC_READINGS_SQL

COMPANIONS, SHARED_HOURS = 3, 24
#: Sensors of a block; two blocks meet in a task, so many rows at a time.
BLOCK_SENSORS, _ROWS_AT_ONCE = 4096, 256


def _prepared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where rows have values, the values in a form that keeps correlations, and their squares."""
    there = ~np.isnan(rows)
    # Neither a shift nor a scale changes a correlation; without them sums lose fewer digits.
    centred = np.where(there, rows - np.nansum(rows, axis=1, keepdims=True) / np.maximum(there.sum(axis=1, keepdims=True), 1), 0)
    scaled = centred / np.maximum(np.abs(centred).max(axis=1, keepdims=True, initial=0), 1e-300)
    return there.astype(np.float64), scaled, scaled * scaled


def _correlated(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], shared: int) -> np.ndarray:
    (a, x, xx), (b, y, yy) = left, right
    n, sum_x, sum_y = a @ b.T, x @ b.T, a @ y.T
    squares_x, squares_y = xx @ b.T, a @ yy.T
    spread_x, spread_y = n * squares_x - sum_x**2, n * squares_y - sum_y**2
    varied = (n >= shared) & (spread_x > 1e-11 * n * squares_x) & (spread_y > 1e-11 * n * squares_y)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(varied, np.clip((n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y), -1, 1), np.nan)


def correlations(left: np.ndarray, right: np.ndarray, shared: int = SHARED_HOURS) -> np.ndarray:
    """Pearson correlation of every row of ``left`` with every row of ``right``.

    Rows hold one value per hour, NaN where there is none; a pair is judged by
    the hours that both have.  NaN where these are fewer than ``shared`` or a
    side is constant over them.
    """
    return _correlated(_prepared(left), _prepared(right), shared)


def _closest(table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the ``k`` highest values of each row; ties go to the first column."""
    kth = max(table.shape[1] - k, 0)
    least = np.partition(table, kth, axis=1)[:, [kth]]
    rows, columns = np.nonzero((table >= least - 1e-11) & (table > -np.inf))
    return _best(rows, columns, table[rows, columns], k)


def _best(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Rounded, so that equal correlations tie.
    order = np.lexsort((columns, -np.round(values, 12), rows))
    ordered = rows[order]
    order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
    return rows[order], columns[order], values[order]


def companions(hourly: DataFrame, k: int = COMPANIONS, shared: int = SHARED_HOURS) -> DataFrame:
    """The ``k`` sensors that correlate most with each sensor: ``sensor``, ``companion`` and ``correlation``.

    ``hourly`` has one ``value`` per ``sensor`` and ``hour``.  Sensors are
    compared over the hours that both have, at least ``shared``; ties go to
    the companion first in text order.

    Every sensor becomes one row of values, whose length the number of hours
    bounds.  Blocks of sensors meet in pairs, and each pair of blocks returns
    only the ``k`` best for each of its sensors.
    """

    def compare(names: np.ndarray, values: np.ndarray, others: np.ndarray | None, other_values: np.ndarray | None) -> pa.Table:
        # In text order, so that the first column of a tie is the right one.
        order = np.argsort(names, kind="stable")
        names, left = names[order], _prepared(values[order])
        right = left
        if others is not None:
            order = np.argsort(others, kind="stable")
            others, right = others[order], _prepared(other_values[order])
        forth, back = [], []
        for start in range(0, len(names), _ROWS_AT_ONCE):
            part = _correlated(tuple(side[start : start + _ROWS_AT_ONCE] for side in left), right, shared)
            part[np.isnan(part)] = -np.inf
            if others is None:
                part[np.arange(len(part)), start + np.arange(len(part))] = -np.inf
            else:
                rows, columns, found = _closest(np.ascontiguousarray(part.T), k)
                back.append((rows, columns + start, found))
            rows, columns, found = _closest(part, k)
            forth.append((rows + start, columns, found))
        tables = []
        for found, sensors, partners in ((forth, names, names if others is None else others), (back, others, names)):
            if found:
                rows, columns, values = _best(*map(np.concatenate, zip(*found)), k)
                tables.append(pa.table({"sensor": pa.array(sensors[rows], pa.string()), "companion": pa.array(partners[columns], pa.string()), "correlation": values}))
        return pa.concat_tables(tables)

    schema = pa.schema({"sensor": pa.string(), "companion": pa.string(), "correlation": pa.float64()})
    matches = compare_pairs(series(hourly, "sensor", F.col("hour"), "value"), compare, schema, BLOCK_SENSORS)
    rank = F.row_number().over(Window.partitionBy("sensor").orderBy(F.desc(F.round("correlation", 12)), "companion"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("sensor", "companion", "correlation")


def correlated_sensors_job(spark: SparkSession, base_dir: str, k: int = COMPANIONS) -> DataFrame:
    """Sensors that can stand in for each other: the closest companions of each by hourly traffic.

    Intensities of -1 and from 5000 on are left out.
    """
    valid = offset_readings(spark, base_dir).where((F.col("intensity") != -1) & (F.col("intensity") < 5000))
    return companions(valid.groupBy("sensor", hour_number("time").alias("hour")).agg(F.avg("intensity").alias("value")), k)


CORRELATED_SENSORS_SQL = f"""
WITH h AS (SELECT sensor, date_trunc('hour', time) AS hour, avg(intensity) AS v FROM ({TRAFFIC_READINGS_SQL}) WHERE intensity <> -1 AND intensity < 5000 GROUP BY 1, 2),
c AS (SELECT a.sensor, b.sensor AS companion, corr(a.v, b.v) AS correlation FROM h a JOIN h b ON a.hour = b.hour AND a.sensor <> b.sensor
      GROUP BY 1, 2 HAVING count(*) >= {SHARED_HOURS} AND min(a.v) < max(a.v) AND min(b.v) < max(b.v))
SELECT sensor, companion, correlation FROM c
QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY round(correlation, 12) DESC, companion) <= {COMPANIONS}
"""
