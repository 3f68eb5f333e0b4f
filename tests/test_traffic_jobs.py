"""Traffic jobs (offset-notation feed) against independent DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_frame_matches_sql
from urbanpulse.plans import traffic as t

CASES = [
    (t.sensor_mean_job, t.SENSOR_MEAN_TRUNCATED_SQL),
    (t.sensor_extremes_job, t.SENSOR_EXTREMES_SQL),
    (t.sensor_daily_mean_range_job, t.SENSOR_DAILY_MEAN_RANGE_SQL),
    (t.sensor_busiest_day_job, t.SENSOR_BUSIEST_DAY_SQL),
    (t.weekday_profile_job, t.WEEKDAY_PROFILE_SQL),
    (t.sensor_weekday_mean_job, t.SENSOR_WEEKDAY_MEAN_SQL),
    (t.weekday_hour_profile_job, t.WEEKDAY_HOUR_PROFILE_SQL),
    (t.day_hour_mean_job, t.DAY_HOUR_MEAN_SQL),
    (t.daily_peak_hour_job, t.DAILY_PEAK_HOUR_SQL),
    (t.sensor_day_hour_mean_job, t.SENSOR_DAY_HOUR_MEAN_SQL),
    (t.sensor_hour_profile_job, t.SENSOR_HOUR_PROFILE_SQL),
    (t.validity_summary_job, t.VALIDITY_SUMMARY_SQL),
    (t.readings_dedup_job, t.READINGS_DEDUP_SQL),
    (t.file_audit_job, t.FILE_AUDIT_SQL),
    (t.arrival_delay_job, t.ARRIVAL_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, job, sql):
    assert_frame_matches_sql(job(spark, sf01), duck_sf01, sql)


def test_median_within_rank_error(spark, sf01, duck_sf01):
    from urbanpulse.sources.traffic import TRAFFIC_READINGS_SQL

    got = {r["sensor"]: (r["median"], r["n"]) for r in t.sensor_median_approx_job(spark, sf01).collect()}
    vals = duck_sf01.execute(
        f"SELECT sensor, list(intensity ORDER BY intensity) FROM ({TRAFFIC_READINGS_SQL}) "
        "WHERE intensity <> -1 AND intensity <= 5000 GROUP BY sensor"
    ).fetchall()
    assert len(vals) == len(got)
    for sensor, values in vals:
        median, n = got[sensor]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(r - 0.5 * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_sensors_close_to_exact(spark, sf01, duck_sf01):
    from urbanpulse.sources.traffic import TRAFFIC_READINGS_SQL

    got = {r["day"]: r["n_sensors"] for r in t.daily_distinct_sensors_approx_job(spark, sf01).collect()}
    exact = dict(
        duck_sf01.execute(f"SELECT day(time), count(DISTINCT sensor) FROM ({TRAFFIC_READINGS_SQL}) GROUP BY 1").fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_key_value_lines_written(spark, sf01, scratch):
    result = t.sensor_busiest_day_job(spark, sf01, output=scratch)
    lines = [r.value for r in spark.read.text(f"{scratch}/lines").collect()]
    assert len(lines) == result.count()
    key, value = lines[0].split("\t")
    assert key.startswith('"') and value.startswith("[")


def test_sensor_mean_lines_put_mean_first(spark, sf01, scratch):
    t.sensor_mean_job(spark, sf01, output=scratch)
    first = spark.read.text(f"{scratch}/lines").first().value
    mean, sensor = first.split("\t")
    int(mean)
    assert sensor.startswith('"') and sensor.endswith('"')
