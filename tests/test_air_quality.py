"""The air-quality index, by hand and against SQL."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from tests.compare import assert_frame_matches_sql
from urbanpulse.plans.air_quality import AIR_QUALITY_INDEX_SQL, air_quality_index, air_quality_index_job, station_pollutants


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW station_docs AS SELECT * FROM read_parquet('{data_root}/{tables}/station_docs.parquet')")
    assert con.execute(AIR_QUALITY_INDEX_SQL).fetchall()
    assert_frame_matches_sql(air_quality_index_job(spark, f"{data_root}/{tables}"), con, AIR_QUALITY_INDEX_SQL)


def _reading(day, hour, **values):
    return {"FECHA_COMPLETA": f"2023-05-{day:02}T{hour:02}:30:00.000", **values}


def test_levels_by_hand(spark):
    """Made-up readings: bounds met exactly, ties, repeated hours, missing values and a mean over midnight."""
    a = [_reading(1, 0, NO2=40, O3=50), _reading(1, 1, NO2=41, O3=51), _reading(1, 2, NO2=None, PM10=20.1), _reading(1, 3, PM10=19.9)]
    a += [_reading(1, 4, NO2=10), _reading(1, 4, NO2=500), _reading(2, 2, PM10=60.2), _reading(2, 3, PM10=19.8), _reading(1, 5), {"NO2": 900}]
    docs = [(1, "a", None, json.dumps(a)), (2, "a", "x", json.dumps(a[0])), (3, "b", "x", "[]"), (4, "b", "x", None), (5, "b", "x", '[3, "x"]')]
    rows = air_quality_index(station_pollutants(spark.createDataFrame(docs, "doc_id long, coleccion string, nombre string, lecturas string"))).collect()
    assert {(r.station, r.hour.day, r.hour.hour): (r.level, r.pollutant) for r in rows} == {
        ("a", 1, 0): (1, "NO2"),
        ("a", 1, 1): (2, "NO2"),
        ("a", 1, 2): (2, "PM10"),
        ("a", 1, 3): (1, "PM10"),  # the mean of 20.1 and 19.9 is not above 20
        ("a", 1, 4): (6, "NO2"),
        ("a", 2, 2): (3, "PM10"),  # 19.9 and 60.2: the hour 24 hours before is out
        ("a", 2, 3): (2, "PM10"),  # 60.2 and 19.8 make exactly 40
    }
    assert all(isinstance(r.hour, dt.datetime) for r in rows)
