"""Sensor profile clusters and the NO2 model: invariants and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from urbanpulse.plans import models as m


def _synthetic_readings(spark):
    """Made-up readings: sensors a* peak in the morning, sensors e* in the evening."""
    rows = []
    start = dt.datetime(2023, 5, 1)
    for sensor, peak_hour in [("a1", 8), ("a2", 8), ("a3", 9), ("e1", 18), ("e2", 19), ("e3", 18)]:
        scale = 3 if sensor.endswith("1") else 1
        for day in range(14):
            for hour in range(24):
                value = 100 + (400 if abs(hour - peak_hour) <= 1 else 0)
                rows.append((sensor, start + dt.timedelta(days=day, hours=hour), value * scale))
    rows.append(("a1", start, -1))  # error code, left out by the range rule
    return spark.createDataFrame(rows, "sensor string, time timestamp_ntz, intensity bigint")


def test_clusters_separate_morning_and_evening_sensors(spark):
    profiles = m.weekly_profiles(_synthetic_readings(spark))
    clusters, _ = m.profile_clusters(profiles, k=2, seed=3)
    by_sensor = {r.sensor: r.cluster for r in clusters.collect()}
    assert by_sensor["a1"] == by_sensor["a2"] == by_sensor["a3"]
    assert by_sensor["e1"] == by_sensor["e2"] == by_sensor["e3"]
    assert by_sensor["a1"] != by_sensor["e1"]


def test_each_sensor_is_assigned_its_nearest_centre(spark, sf01):
    from urbanpulse.plans.common import offset_readings

    profiles = m.weekly_profiles(offset_readings(spark, sf01)).cache()
    clusters, model = m.profile_clusters(profiles, k=4, seed=7)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    shape = {r.sensor: list(r.profile) for r in profiles.collect()}
    rows = clusters.collect()
    assert len(rows) == len(shape)
    for r in rows:
        dists = [math.dist(shape[r.sensor], c) for c in centres]
        assert dists[r.cluster] <= min(dists) + 1e-9
        assert math.isclose(r.distance, dists[r.cluster], rel_tol=1e-9, abs_tol=1e-9)


def test_profile_shape_is_relative_to_level(spark):
    profiles = {r.sensor: r for r in m.weekly_profiles(_synthetic_readings(spark)).collect()}
    a1, a2 = profiles["a1"], profiles["a2"]
    assert len(a1.profile) == m.WEEK_SLOTS
    assert all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a1.profile, a2.profile))
    assert math.isclose(a1.level, 3 * a2.level, rel_tol=1e-9)


def test_no2_model_beats_the_mean_on_held_out_days(spark, sf01):
    scored = m.no2_from_traffic_model_job(spark, sf01, held_out_days=7)
    held_out_dates = scored.select("date").distinct().count()
    assert held_out_dates == 7
    s = m.scores(scored).first()
    assert s.n > 0
    assert s.rmse < s.baseline_rmse


def test_no2_model_learns_a_planted_relation(spark):
    """Made-up hourly feeds where NO2 = 10 + 0.05 * traffic exactly."""
    start = dt.datetime(2023, 5, 1)
    traffic, no2 = [], []
    for h in range(24 * 20):
        t = start + dt.timedelta(hours=h)
        level = 200 + 150 * math.sin(h / 3.0) + (h % 7) * 20
        traffic.append(("s1", t, int(level)))
        no2.append(("n1", t, int(10 + 0.05 * int(level) * 100) / 100))
    tr = spark.createDataFrame(traffic, "sensor string, time timestamp_ntz, intensity bigint")
    nd = spark.createDataFrame(no2, "station string, time timestamp_ntz, no2 double").withColumn("no2", F.col("no2"))
    s = m.scores(m.no2_from_traffic(tr, nd, held_out_days=5)).first()
    assert s.rmse < 0.2 * s.baseline_rmse
