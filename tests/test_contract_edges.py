"""Rows with line breaks, files that Spark passes over, stations without shared days, and too little to learn from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from urbanpulse.plans import models, study, traffic

DAY = dt.datetime(2023, 5, 1, 8)


def test_manifest_counts_rows_not_lines(spark, scratch):
    """Made-up sensor ids that hold line breaks, quotes and separators."""
    ids = ["7", "a\nb", "a\rb", "\r\n", 'x"y\n"', "a,b\n", "\\", '"', "é\n\n"]
    readings = spark.createDataFrame([(i, DAY, 1) for i in ids], "sensor string, time timestamp_ntz, intensity long").coalesce(2)
    assert traffic.publish_readings(readings, f"{scratch}/out").agg(F.sum("n_rows")).first()[0] == len(ids)


def test_names_files_that_would_be_passed_over(spark, tmp_path):
    (tmp_path / "in" / "_old").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", "_old/c.csv"):
        (tmp_path / "in" / name).write_text("x\n")
    (tmp_path / "in" / "_SUCCESS").write_text("")
    with pytest.raises(ValueError, match="_b.csv"):
        traffic.folder_to_lines_job(spark, str(tmp_path / "in"), ["c.csv"])
    lines = traffic.folder_to_lines_job(spark, str(tmp_path / "in"), ["_b.csv", "c.csv"], str(tmp_path / "out"))
    assert [tuple(r) for r in lines.collect()] == [("a.csv", 0, "x")]


def test_station_without_shared_days_keeps_its_row(spark):
    cars = spark.createDataFrame([(DAY, 5)], "time timestamp_ntz, intensity long")
    air = spark.createDataFrame([("a", DAY, 5), ("b", DAY + dt.timedelta(1), 5)], "station string, time timestamp_ntz, no2 long")
    assert {tuple(r) for r in study.station_correlation(cars, air).collect()} == {("a", 1, None), ("b", 0, None)}


def test_daily_jobs_return_their_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    joined, value = study.daily_correlation(spark, folder, output=scratch)
    assert joined.columns == ["day", "traffic", "no2"] and value.first() == study.correlation(joined).first()
    assert [r.day for r in study.traffic_pooled_daily_mean_job(spark, folder, limit=3).collect()] == [1, 2, 3]
    assert [r.day for r in study.no2_pooled_daily_mean_job(spark, folder, limit=2).collect()] == [1, 2]


def test_says_what_is_missing_to_learn(spark):
    profiles = spark.createDataFrame([("a", 1.0, 1, [1.0]), ("b", 1.0, 1, [1.0])], "sensor string, level double, n long, profile array<double>")
    with pytest.raises(ValueError, match="1 different"):
        models.profile_clusters(profiles, 2)
    cars = spark.createDataFrame([(DAY, 5)], "time timestamp_ntz, intensity long")
    air = spark.createDataFrame([(DAY, 5)], "time timestamp_ntz, no2 long")
    with pytest.raises(ValueError, match="all 1 dates"):
        models.no2_from_traffic(cars, air)
