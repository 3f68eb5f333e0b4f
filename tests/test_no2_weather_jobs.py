"""NO2 text feeds and weather observations against DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_frame_matches_sql
from urbanpulse.plans import no2 as n
from urbanpulse.plans import weather as w
from urbanpulse.sources.no2 import NO2_HOURLY_READINGS_SQL, NO2_LINE_READINGS_SQL

CASES = [
    (n.ingest_no2_lines, NO2_LINE_READINGS_SQL),
    (n.ingest_no2_hourly_lines, NO2_HOURLY_READINGS_SQL),
    (n.station_daily_mean_job, n.STATION_DAILY_MEAN_SQL),
    (n.station_peak_day_job, n.STATION_PEAK_DAY_SQL),
    (n.station_daily_coverage_job, n.STATION_DAILY_COVERAGE_SQL),
    (n.station_extremes_job, n.STATION_EXTREMES_SQL),
    (n.daily_peak_hour_job, n.DAILY_PEAK_HOUR_SQL),
    (n.station_weekday_mean_job, n.STATION_WEEKDAY_MEAN_SQL),
    (n.weekday_profile_job, n.WEEKDAY_PROFILE_SQL),
    (w.ingest_weather_lines, w.INGEST_WEATHER_SQL),
    (w.by_wind_speed_job, w.BY_WIND_SPEED_SQL),
    (n.station_hour_profile_job, n.STATION_HOUR_PROFILE_SQL),
    (w.station_daily_summary_job, w.STATION_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, job, sql):
    assert_frame_matches_sql(job(spark, sf01), duck_sf01, sql)


def test_quantiles_within_rank_error(spark, sf01, duck_sf01):
    got = {r["station"]: r for r in n.station_quantiles_approx_job(spark, sf01).collect()}
    vals = duck_sf01.execute(
        f"SELECT station, list(no2 ORDER BY no2) FROM ({NO2_LINE_READINGS_SQL}) GROUP BY station"
    ).fetchall()
    assert len(vals) == len(got)
    for station, values in vals:
        row = got[station]
        size = len(values)
        assert row["n"] == size
        for name, p in n.STATION_PERCENTILES.items():
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - p * size) for r in ranks) <= 0.01 * size + 1


def test_quarantine_holds_rejected_non_blank_lines(spark, sf01, scratch):
    n.ingest_no2_lines(spark, sf01, output=scratch)
    quarantine = spark.read.parquet(f"{scratch}/lines/is_reading=false")
    readings = spark.read.parquet(f"{scratch}/lines/is_reading=true")
    lines = spark.read.parquet(f"{sf01}/no2_lines.parquet")
    blank = lines.filter(lines.line.rlike(r"^\s*$")).count()
    assert quarantine.count() + readings.count() + blank == lines.count()
    assert quarantine.filter(quarantine.line == "nombre,fecha,NO2").count() >= 1
