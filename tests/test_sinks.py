"""Writers: published datasets, re-runnable ingests, exports and key/value lines."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from urbanpulse.functions import json_value, key_value_line
from urbanpulse.plans import documents as d
from urbanpulse.plans import traffic as t
from urbanpulse.plans import weather as w


def test_published_manifest_accounts_for_every_reading(spark, sf01, scratch):
    manifest = t.publish_dataset_job(spark, sf01, target=f"{scratch}/published")
    readings = t.offset_readings(spark, sf01).count()
    assert manifest.agg(F.sum("n_rows")).first()[0] == readings
    assert manifest.select("file_path").distinct().count() == manifest.count()
    header = spark.read.text(f"{scratch}/published").filter(F.col("value").startswith("sensor")).first().value
    assert header == "sensor,time,intensity"
    back = spark.read.option("header", True).csv(f"{scratch}/published")
    assert back.count() == readings


def test_ingest_rerun_gives_the_same_tables(spark, sf01, scratch):
    first = sorted(map(tuple, t.ingest_traffic_lines(spark, sf01, output=scratch).collect()))
    quarantine = spark.read.parquet(f"{scratch}/lines/is_reading=false").count()
    second = sorted(map(tuple, t.ingest_traffic_lines(spark, sf01, output=scratch).collect()))
    assert first == second
    assert spark.read.parquet(f"{scratch}/lines/is_reading=false").count() == quarantine > 0
    lines = spark.read.parquet(f"{sf01}/traffic_lines.parquet")
    blank = lines.filter(F.col("line").rlike(r"^\s*$")).count()
    assert len(first) + quarantine + blank == lines.count()


def test_weather_quarantine_keeps_positions(spark, sf01, scratch):
    rows = w.ingest_weather_lines(spark, sf01, output=scratch)
    quarantine = spark.read.parquet(f"{scratch}/lines/is_reading=false")
    assert set(quarantine.columns) >= {"file_name", "line_no"}
    assert quarantine.join(rows, ["file_name", "line_no"]).count() == 0


def test_no2_export_replaces_earlier_output(spark, sf01, scratch):
    once = d.no2_docs_export_job(spark, sf01, output=scratch).count()
    twice = d.no2_docs_export_job(spark, sf01, output=scratch).count()
    assert once == twice == spark.read.parquet(f"{sf01}/no2_docs.parquet").count()


def test_key_value_lines_encode_each_field_as_json(spark):
    df = spark.createDataFrame([("101", 2, 15.5, None)], "sensor string, day int, mean double, extra string")
    line = df.select(key_value_line(["sensor", "day"], ["mean", "extra"]).alias("v")).first().v
    key, value = line.split("\t")
    assert json.loads(key) == ["101", 2]
    assert json.loads(value) == [15.5, None]
    scalar = df.select(json_value("day").alias("v")).first().v
    assert scalar == "2"


def test_published_readings_read_back_exactly(spark, sf01, scratch):
    t.publish_dataset_job(spark, sf01, target=f"{scratch}/out")
    back = spark.read.option("header", True).schema("sensor string, time string, intensity bigint").csv(f"{scratch}/out")
    back = back.select("sensor", F.col("time").cast("timestamp_ntz").alias("time"), "intensity")
    readings = t.offset_readings(spark, sf01).select("sensor", "time", "intensity")
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_station_export_then_text_reader_gives_the_document_peaks(spark, sf01, scratch):
    """The export-then-peak chain equals the direct peak, for names the CSV keeps intact."""
    from urbanpulse.plans import no2 as n
    from urbanpulse.sources.lines import read_text_folder
    from urbanpulse.sources.no2 import no2_line_readings

    d.flatten_export_job(spark, sf01, output=scratch)
    chain = n.station_peak_day(no2_line_readings(read_text_folder(spark, f"{scratch}/csv")))
    direct = d.station_docs_peak_day_job(spark, sf01).filter(~F.col("station").rlike('[,"]'))
    got = sorted((r.station, round(r.mean, 9), r.day) for r in chain.collect())
    want = sorted((r.station, round(r.mean, 9), r.day) for r in direct.collect())
    assert got == want
