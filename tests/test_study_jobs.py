"""Folder-scan questions, the daily join, correlations and the linear fit."""

from __future__ import annotations

import pytest

from tests.compare import assert_frame_matches_sql, rows_of
from urbanpulse.plans import study as s

CASES = [
    (s.sensor_mean_sentinel_job, s.SENSOR_MEAN_SENTINEL_SQL),
    (s.sensor_daily_mean_sentinel_job, s.SENSOR_DAILY_MEAN_SENTINEL_SQL),
    (s.sensor_positive_peak_day_job, s.SENSOR_POSITIVE_PEAK_DAY_SQL),
    (s.one_sensor_positive_peak_job, s.ONE_SENSOR_POSITIVE_PEAK_SQL),
    (s.daily_join_job, s.DAILY_JOIN_SQL),
    (s.daily_correlation_job, s.DAILY_CORRELATION_SQL),
    (s.hourly_correlation_job, s.HOURLY_CORRELATION_SQL),
    (s.station_correlation_job, s.STATION_CORRELATION_SQL),
    (s.daily_linear_fit_job, s.DAILY_LINEAR_FIT_SQL),
    (s.lagged_correlation_job, s.LAGGED_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, job, sql):
    assert_frame_matches_sql(job(spark, sf01), duck_sf01, sql, rel=1e-7)


@pytest.mark.parametrize(
    "job,sql",
    [
        (s.top_sensors_job, s.TOP_SENSORS_SQL),
        (s.one_sensor_daily_mean_job, s.ONE_SENSOR_DAILY_MEAN_SQL),
        (s.traffic_pooled_daily_mean_job, f"SELECT * FROM ({s.TRAFFIC_DAILY_SQL}) ORDER BY day"),
        (s.no2_pooled_daily_mean_job, f"SELECT * FROM ({s.NO2_DAILY_SQL}) ORDER BY day"),
    ],
    ids=["top_sensors", "one_sensor_daily", "traffic_daily", "no2_daily"],
)
def test_ordered_answers(spark, sf01, duck_sf01, job, sql):
    df = job(spark, sf01)
    got = rows_of(df.toPandas(), df.columns)
    want = rows_of(duck_sf01.execute(sql).df(), df.columns)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9)
            else:
                assert a == b


def test_excluded_file_is_left_out(spark, sf01):
    first = spark.read.parquet(f"{sf01}/traffic_lines.parquet").select("file_name").first().file_name
    base = first.rsplit("/", 1)[-1]
    kept = s.ingest_traffic_folder(spark, sf01, exclude_files=[base])
    assert kept.filter(kept.file_name == first).count() == 0
    everything = s.ingest_traffic_folder(spark, sf01)
    assert everything.filter(everything.file_name == first).count() > 0


def test_study_writes_every_answer(spark, sf01, scratch):
    manifest = {r.answer: r.n_rows for r in s.traffic_no2_study(spark, sf01, output=scratch).collect()}
    assert set(manifest) == set(s.STUDY_ANSWERS)
    assert manifest["top_sensors"] == 15
    assert manifest["correlation"] == 1
    assert spark.read.parquet(f"{scratch}/daily_join").count() == manifest["daily_join"]
