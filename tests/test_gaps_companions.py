"""Estimates for missing hours, and sensors with alike traffic."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frame_matches_sql
from urbanpulse.operators.ordering import numbered
from urbanpulse.plans import companions, gaps

VALUES = "sensor string, hour timestamp_ntz, value double"


def test_estimates_beat_the_mean_at_that_hour(spark, sf01, scratch):
    rows = gaps.filled_hours_job(spark, sf01, output=scratch)
    cells = spark.read.parquet(f"{scratch}/grid")
    wanted = cells.where("value is null or hidden")
    assert rows.count() == wanted.count() == rows.where("estimate >= 0 and not isnan(estimate)").count()
    hidden = cells.where("hidden").select("sensor", "hour", "value")
    assert rows.where("actual is not null").select("sensor", "hour", "actual").exceptAll(hidden).isEmpty()
    known = cells.where("value is not null and not hidden").groupBy("sensor", F.hour("hour").alias("clock")).agg(F.avg("value").alias("mean"))
    plain = hidden.withColumn("clock", F.hour("hour")).join(known, ["sensor", "clock"]).agg(F.avg(F.abs(F.col("value") - F.col("mean")))).first()[0]
    assert spark.read.parquet(f"{scratch}/error").first()[0] < plain


def test_hidden_values_influence_no_estimate(spark):
    """Made-up values; one sensor lacks all but hidden values, and one hour is too rarely covered."""
    at = lambda h: dt.datetime(2023, 5, 1, h)
    rows = [(s, at(h), float(10 * (i + 1) + h)) for i, s in enumerate("abcd") for h in range(12) if s != "d" or h == 8]
    rows.append(("a", at(20), 5.0))
    cells = gaps.grid(spark.createDataFrame(rows, VALUES))
    found = {(r.sensor, r.hour.hour): r for r in cells.collect()}
    assert len(found) == 4 * 12 and {k for k, r in found.items() if r.hidden} == {("a", 0), ("a", 11), ("b", 10), ("c", 9), ("d", 8)}
    changed = cells.withColumn("value", F.when(F.col("hidden"), 1e6).otherwise(F.col("value")))
    estimates = [{(r.sensor, r.hour): r.estimate for r in gaps.fill_hours(c).collect()} for c in (cells, changed)]
    assert estimates[0] == pytest.approx(estimates[1]) and len(estimates[0]) == 4 + 12
    assert estimates[0][("d", at(3))] == pytest.approx((13 + 23 + 33) / 3)


def test_no_values_to_learn_from(spark):
    empty = spark.createDataFrame([], VALUES)
    assert gaps.fill_hours(gaps.grid(empty)).collect() == []
    zeros = spark.createDataFrame([("a", dt.datetime(2023, 5, 1, h), 0.0) for h in range(12)], VALUES)
    assert [r.estimate for r in gaps.fill_hours(gaps.grid(zeros)).collect()] == [0.0, 0.0]


def test_numbers_follow_the_order(spark):
    values = [f"{i:x}" for i in np.random.default_rng(0).permutation(500)]
    table = spark.createDataFrame([(v,) for v in values + values[:50]], "v string").repartition(9)
    assert {r.v: r.number for r in numbered(table, "v").collect()} == {v: i for i, v in enumerate(sorted(values))}


@pytest.mark.parametrize("tables,block", [("sf0.001", 7), ("odd", 1024)])
def test_companions_match_a_full_comparison(spark, data_root, monkeypatch, tables, block):
    """In many small blocks and in one."""
    monkeypatch.setattr(companions, "BLOCK_SENSORS", block)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW traffic_lines AS SELECT * FROM read_parquet('{data_root}/{tables}/traffic_lines.parquet')")
    assert_frame_matches_sql(companions.correlated_sensors_job(spark, f"{data_root}/{tables}"), con, companions.CORRELATED_SENSORS_SQL)


def test_ties_constants_and_few_shared_hours(spark):
    """Made-up values: c and b run alike, d is constant where a has values, e shares too few hours."""
    rows = [(s, h, v) for h in range(30) for s, v in {"a": h % 7, "b": 2 * (h % 7) + 1, "c": 2 * (h % 7) + 1, "d": 1000.1}.items()]
    rows += [("d", h, h) for h in range(40, 50)] + [("e", h, h % 7) for h in range(23)]
    table = spark.createDataFrame([(s, h, float(v)) for s, h, v in rows], "sensor string, hour int, value double")
    found = {s: [] for s in "abcde"}
    for r in companions.companions(table, 1).collect():
        found[r.sensor].append((r.companion, round(r.correlation, 9)))
    assert found == {"a": [("b", 1.0)], "b": [("a", 1.0)], "c": [("a", 1.0)], "d": [], "e": []}
    assert companions.companions(table.where("hour < 0")).collect() == []
