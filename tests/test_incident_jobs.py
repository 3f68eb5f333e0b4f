"""Outages, unusual readings, exceedances, the hourly panel and the forecast."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frame_matches_sql
from tests.conftest import FEED_TABLES
from urbanpulse.plans import incidents, study, traffic
from urbanpulse.sources.traffic import instant_readings

CASES = [
    (incidents.exceedance_hours_job, incidents.EXCEEDANCE_HOURS_SQL),
    (incidents.sensor_outages_job, incidents.SENSOR_OUTAGES_SQL),
    (incidents.unusual_readings_job, incidents.UNUSUAL_READINGS_SQL),
    (study.city_hourly_panel_job, study.CITY_HOURLY_PANEL_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{tables}/{name}.parquet')")
    assert_frame_matches_sql(job(spark, f"{data_root}/{tables}"), con, sql)


def test_forecast_beats_each_sensors_mean(spark, sf01, scratch):
    start = dt.datetime(2023, 5, 25)
    rows = incidents.week_forecast_job(spark, sf01, start, scratch)
    error = spark.read.parquet(f"{scratch}/error").first()[0]
    past = traffic.offset_readings(spark, sf01).filter((F.col("time") < start) & (F.col("intensity") != -1) & (F.col("intensity") <= 5000))
    hourly = past.groupBy("sensor", F.to_date("time"), F.hour("time")).agg(F.avg("intensity").alias("v"))
    plain = rows.join(hourly.groupBy("sensor").agg(F.avg("v").alias("mean")), "sensor")
    assert plain.count() == rows.count() > 0
    assert error < plain.agg(F.avg(F.abs(F.col("actual") - F.col("mean")))).first()[0]


def test_delay_compares_instants(spark):
    """Made-up lines: one instant in two notations, a late reading, and a file named without a time."""
    late = "2023-05-01T05:10:00Z;7;URB;3;1;2;N"
    same = ["2023-05-01T06:00:00Z;7;URB;3;1;2;N", "2023-05-01T08:00:00+02:00;7;URB;3;1;2;N"]
    rows = [("f/2023-05-01T08H15m.csv", i, line) for i, line in enumerate([*same, late])] + [("f/other.csv", 0, late)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    found = {r.delay_hours: r.n for r in traffic.arrival_delay_histogram(instant_readings(lines)).collect()}
    assert found == {0: 2, 1: 1, None: 1}


def test_exact_text_in_published_objects(spark, scratch):
    """Outer blanks stay, and an object that holds only its header is listed."""
    rows = [(" 7 ", dt.datetime(2023, 5, 1), 1)]
    readings = spark.createDataFrame(rows, "sensor string, time timestamp_ntz, intensity bigint").repartition(3)
    manifest = traffic.publish_readings(readings, f"{scratch}/out")
    assert manifest.agg(F.sum("n_rows")).first()[0] == 1
    stored = spark.read.format("binaryFile").load(f"{scratch}/out").count()
    assert manifest.count() == stored
    assert spark.read.option("header", True).csv(f"{scratch}/out").first().sensor == " 7 "


def test_one_bad_element_costs_only_itself(spark):
    """A made-up document whose array also holds a number and a null."""
    from urbanpulse.operators.quality import station_docs_quality
    from urbanpulse.sources.documents import flatten_station_docs

    text = '[{"FECHA_COMPLETA": "2023-05-01T00:00:00.000", "NO2": 23}, 5, null, {"NO2": null}]'
    docs = spark.createDataFrame([(1, "c", "A", text)], "doc_id bigint, coleccion string, nombre string, lecturas string")
    assert [tuple(r) for r in flatten_station_docs(docs).collect()] == [("A", "2023-05-01T00:00:00.000", 23)]
    assert tuple(station_docs_quality(docs).first()) == ("c", 1, 0, 4, 3, 1, 0)


def test_json_text_of_unusual_line_ends(spark):
    from urbanpulse.functions import json_value

    assert spark.createDataFrame([("a b",)], "v string").select(json_value("v")).first()[0] == '"a b"'
