"""Orders in which sensors reach their daily peak."""

from __future__ import annotations

from itertools import permutations

import duckdb
import numpy as np
import pytest

from urbanpulse.plans import peak_orders

PEAKS = "sensor string, date date, hour int"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW traffic_lines AS SELECT * FROM read_parquet('{data_root}/{tables}/traffic_lines.parquet')")
    found = [(r.sensors, r.n_days) for r in peak_orders.peak_orders_job(spark, f"{data_root}/{tables}").collect()]
    assert sorted(found) == sorted(con.execute(peak_orders.PEAK_ORDERS_SQL).fetchall())


@pytest.mark.parametrize("block", [2, 512])
def test_orders_match_a_plain_search(spark, monkeypatch, block):
    """Made-up peaks over more dates than one 64-bit word holds, some of them missing."""
    monkeypatch.setattr(peak_orders, "BLOCK_SENSORS", block)
    numbers = np.random.default_rng(3)
    dates = [str(d) for d in np.arange("2023-01-01", "2023-03-12", dtype="datetime64[D]")]
    peaks = {s: {d: int(np.clip(numbers.normal(usual, 2), 0, 23)) for d in dates if numbers.random() > 0.05} for s, usual in zip("abcde", [7, 9, 12, 12, 18])}
    rows = [(s, d, h) for s, of in peaks.items() for d, h in of.items()]
    table = spark.createDataFrame(rows, "sensor string, date string, hour int").selectExpr("sensor", "cast(date as date) as date", "hour")

    expected = {}
    for order in (o for n in range(2, 6) for o in permutations("abcde", n)):
        n_days = sum(all(d in peaks[s] for s in order) and all(peaks[s][d] < peaks[t][d] for s, t in zip(order, order[1:])) for d in dates)
        if n_days >= 30:
            expected[order] = n_days
    found = peak_orders.peak_orders(table, 30).collect()
    assert {tuple(r.sensors): r.n_days for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) >= 4


def test_ties_empty_tables_and_bad_arguments(spark):
    at = lambda s, day, hour, n: (s, f"2023-05-{day:02} {hour:02}:10:00", n)
    rows = [at("a", 1, 7, 5), at("a", 1, 9, 5), at("a", 1, 8, 1), at("a", 2, 7, None), at("b", 1, 10, 3)]
    readings = spark.createDataFrame(rows, "sensor string, time string, intensity long").selectExpr("sensor", "cast(time as timestamp_ntz) as time", "intensity")
    peaks = peak_orders.daily_peaks(readings)
    assert sorted((r.sensor, r.date.day, r.hour) for r in peaks.collect()) == [("a", 1, 9), ("b", 1, 10)]
    assert [(r.sensors, r.n_days) for r in peak_orders.peak_orders(peaks, 1).collect()] == [(["a", "b"], 1)]
    assert peak_orders.peak_orders(spark.createDataFrame([], PEAKS)).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        peak_orders.peak_orders(peaks, 0)
