"""Active sensors in ranges of dates, and lasting changes of a sensor's level."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from urbanpulse.plans import activity, levels

DAY = dt.date(2023, 5, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_close_to_exact_counts(spark, data_root, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW traffic_lines AS SELECT * FROM read_parquet('{data_root}/{tables}/traffic_lines.parquet')")
    expected = {last: (first, n) for first, last, n in con.execute(activity.ROLLING_DISTINCT_SENSORS_SQL).fetchall()}
    found = activity.distinct_sensors_job(spark, f"{data_root}/{tables}").collect()
    assert {r.last_date for r in found} == set(expected)
    for r in found:
        first, n = expected[r.last_date]
        assert r.first_date == first and abs(r.n_sensors - n) <= 0.05 * n


def test_later_lines_change_only_their_dates(spark, scratch):
    """Made-up readings in two deliveries; the second adds to one date and repeats a sensor."""
    def readings(rows):
        return spark.createDataFrame([(s, dt.datetime(2023, 5, d, 8)) for s, d in rows], "sensor string, time timestamp_ntz")

    activity.add_to_summaries(readings([("a", 1), ("b", 1), ("", 2), ("a", 2), ("a", 9)]), scratch)
    activity.add_to_summaries(readings([("c", 2), ("a", 2)]), scratch)
    assert [r.date.day for r in spark.read.parquet(f"{scratch}/changes/epoch=1").collect()] == [2]
    summaries = activity.stored_summaries(spark, scratch)
    between = lambda a, b: activity.distinct_sensors_between(summaries, dt.date(2023, 5, a), dt.date(2023, 5, b))
    assert [between(1, 1), between(2, 2), between(1, 2), between(1, 9), between(3, 8)] == [2, 3, 4, 4, 0]
    rolling = {r.last_date.day: (r.first_date.day, r.n_sensors) for r in activity.rolling_distinct_sensors(summaries, 2).collect() if r.last_date.day > 1}
    assert rolling == {2: (1, 4), 9: (8, 1)}


def plain_shifts(series, shortest=7, change=0.25):
    """Repeated best splits of one sensor's (date, level) pairs."""
    spread = lambda part: sum((v - sum(x for _, x in part) / len(part)) ** 2 for _, v in part)
    cuts = range(shortest, len(series) - shortest + 1)
    if not cuts:
        return []
    at = min(cuts, key=lambda i: (round(spread(series[:i]) + spread(series[i:]), 10), i))
    before, after = (sum(v for _, v in part) / len(part) for part in (series[:at], series[at:]))
    if abs(after - before) < change * before:
        return []
    return [(series[at][0], round(before, 9), round(after, 9)), *plain_shifts(series[:at], shortest, change), *plain_shifts(series[at:], shortest, change)]


def test_shifts_equal_plain_splits(spark):
    """Made-up levels: steady, one shift, three shifts, a slope, gaps, and too few dates."""
    dice = random.Random(4)
    shapes = {"steady": lambda i: 1, "one": lambda i: 1 + (i >= 12), "many": lambda i: [1, 3, 2, 4][i // 8], "slope": lambda i: 1 + i / 10, "flat": lambda i: 0.5}
    series = {name: [(DAY + dt.timedelta(i), f(i) + (dice.random() / 10 if name != "flat" else 0)) for i in range(31) if name != "slope" or i % 5] for name, f in shapes.items()}
    series["short"] = series["one"][6:19]
    rows = [(sensor, day, float(v)) for sensor, own in series.items() for day, v in own]
    found = {}
    for r in levels.level_shifts(spark.createDataFrame(rows, "sensor string, date date, level double")).collect():
        found.setdefault(r.sensor, set()).add((r.date, round(r.level_before, 9), round(r.level_after, 9)))
    assert found == {sensor: set(own) for sensor, s in series.items() if (own := plain_shifts(s))}
    assert [d for d, _, _ in found["one"]] == [DAY + dt.timedelta(12)] and len(found["many"]) == 3 and "steady" not in found


def test_levels_are_medians_over_the_citys(spark):
    rows = [("a", 1, 10), ("a", 1, 20), ("b", 1, 45), ("b", 1, None), ("a", 2, 0), ("b", 3, 7), ("a", 30, 5)]
    readings = spark.createDataFrame([(s, dt.datetime(2023, 5, d, 8), v) for s, d, v in rows], "sensor string, time timestamp_ntz, intensity long")
    found = levels.daily_levels(readings, (DAY, dt.date(2023, 5, 3))).orderBy("date", "sensor").collect()
    assert [tuple(r) for r in found] == [("a", DAY, 0.5), ("b", DAY, 1.5), ("b", dt.date(2023, 5, 3), 1.0)]


def test_medians_keep_no_values_in_memory(spark):
    """Of an even number of readings, some of them equal, the middle two count."""
    rows = [("a", v) for v in (1, 1, 2, 5, 9, 9)] + [("b", v) for v in (4, 4, 4, 8)]
    readings = spark.createDataFrame([(s, dt.datetime(2023, 5, 1, 8), v) for s, v in rows], "sensor string, time timestamp_ntz, intensity long")
    found = levels.daily_levels(readings)
    assert {r.sensor: r.level for r in found.collect()} == {"a": 3.5 / 3.75, "b": 4 / 3.75}
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_few_shifts_in_the_stored_feed(spark, sf01):
    """The feed holds no lasting changes, so hardly any sensor has one."""
    lines = spark.read.parquet(f"{sf01}/traffic_lines.parquet")
    sensors = lines.select(F.split_part("line", F.lit(";"), F.lit(2))).distinct().count()
    assert levels.level_shifts_job(spark, sf01).select("sensor").distinct().count() <= 0.1 * sensors
