"""Document feeds against DuckDB SQL at sf0.01, plus export round trips."""

from __future__ import annotations

import pytest

from tests.compare import assert_frame_matches_sql, rows_of
from urbanpulse.plans import documents as d

CASES = [
    (d.dedup_first_job, d.DEDUP_FIRST_SQL),
    (d.dedup_mean_job, d.DEDUP_MEAN_SQL),
    (d.mean_null_as_zero_job, d.MEAN_NULL_AS_ZERO_SQL),
    (d.docs_sensor_daily_mean_job, d.DOCS_SENSOR_DAILY_MEAN_SQL),
    (d.sources_daily_reconcile_job, d.SOURCES_DAILY_RECONCILE_SQL),
    (d.station_docs_count_job, d.STATION_DOCS_COUNT_SQL),
    (d.flatten_export_job, d.FLATTEN_EXPORT_SQL),
    (d.station_docs_peak_day_job, d.STATION_DOCS_PEAK_DAY_SQL),
    (d.station_docs_quality_job, d.STATION_DOCS_QUALITY_SQL),
    (d.no2_docs_export_job, d.NO2_DOCS_EXPORT_SQL),
    (d.no2_docs_station_daily_mean_job, d.NO2_DOCS_STATION_DAILY_MEAN_SQL),
    (d.unified_no2_job, d.UNIFIED_NO2_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, job, sql):
    assert_frame_matches_sql(job(spark, sf01), duck_sf01, sql)


def test_reading_lists(spark, sf01, duck_sf01):
    df = d.reading_lists_job(spark, sf01)
    got = {r.sensor: list(r.readings) for r in df.collect()}
    want = {s: list(v) for s, v in duck_sf01.execute(d.READING_LISTS_SQL).fetchall()}
    assert got == want


def test_dedup_mean_lines_ordered_by_sensor(spark, sf01, scratch):
    result = d.dedup_mean_job(spark, sf01, output=scratch)
    lines = [r.value for r in spark.read.text(f"{scratch}/lines").collect()]
    sensors = [line.split(" ", 1)[1] for line in lines]
    assert sensors == sorted(sensors)
    assert len(lines) == result.count()


def test_station_export_reads_back_with_the_no2_reader(spark, sf01, scratch):
    from urbanpulse.sources.lines import read_text_folder
    from urbanpulse.sources.no2 import no2_line_readings

    flat = d.flatten_export_job(spark, sf01, output=scratch)
    back = no2_line_readings(read_text_folder(spark, f"{scratch}/csv"))
    expected = flat.filter(
        flat.no2.isNotNull() & ~flat.nombre.contains(",") & ~flat.nombre.contains('"')
        & flat.fecha.rlike(r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}$")
    )
    got = rows_of(back.select("station", "no2").toPandas(), ["station", "no2"])
    want = rows_of(expected.select("nombre", "no2").toPandas(), ["nombre", "no2"])
    assert sorted(got) == sorted(want)
    header = spark.read.text(f"{scratch}/csv").first().value
    assert header == "nombre,fecha,NO2"
    assert spark.read.parquet(f"{scratch}/merged_count").first().n == spark.read.parquet(f"{sf01}/station_docs.parquet").count()
