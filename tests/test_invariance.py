"""Results do not depend on input order, partitioning or the session time zone."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from urbanpulse.functions import date_parts
from urbanpulse.operators.ordering import first_rows
from urbanpulse.plans import documents as d
from urbanpulse.plans import study as s
from urbanpulse.plans import traffic as t
from urbanpulse.sources.documents import TRAFFIC_DOC_SCHEMA, scan_documents, traffic_doc_readings
from urbanpulse.sources.traffic import traffic_readings


def _collect(df):
    """Rows in a fixed order; floats rounded, since summation order may change the last bits."""
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_order_and_partitioning_do_not_change_results(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/traffic_lines.parquet")
    shuffled = lines.repartition(7).orderBy(F.rand(11))
    for job in (t.sensor_busiest_day, t.sensor_extremes, t.daily_peak_hour, t.weekday_hour_profile):
        assert _collect(job(traffic_readings(lines))) == _collect(job(traffic_readings(shuffled)))
    docs = spark.read.parquet(f"{sf01}/traffic_docs.parquet")
    a = d.first_documents(traffic_doc_readings(docs))
    b = d.first_documents(traffic_doc_readings(docs.repartition(5).orderBy(F.rand(3))))
    assert _collect(a) == _collect(b)


def test_session_time_zone_does_not_change_results(spark, sf01):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Europe/Madrid"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            docs = traffic_doc_readings(spark.read.parquet(f"{sf01}/traffic_docs.parquet"))
            results.append(
                (
                    _collect(t.sensor_busiest_day_job(spark, sf01)),
                    _collect(s.sensor_positive_peak_day_job(spark, sf01)),
                    _collect(d.docs_sensor_daily_mean(d.first_documents(docs))),
                    _collect(t.arrival_delay_job(spark, sf01)),
                    _collect(d.first_documents(docs).select("sensor", F.unix_seconds("instant"), "doc_id")),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]


def test_documents_scanned_from_json_lines(spark):
    # Made-up documents exported as JSON Lines, with an extra field to prune.
    folder = tempfile.mkdtemp(prefix="docs-json-")
    rows = [
        {"doc_id": 1, "hora": "2023-05-01T08:00:00+02:00", "sensor": "101", "intensidad": 10, "extra": "x"},
        {"doc_id": 2, "hora": "2023-05-01T06:00:00Z", "sensor": "101", "intensidad": 12},
    ]
    with open(f"{folder}/part-0.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    docs = scan_documents(spark, folder, TRAFFIC_DOC_SCHEMA, ["doc_id", "hora", "sensor", "intensidad"])
    kept = d.first_documents(traffic_doc_readings(docs)).collect()
    assert [(r.sensor, r.intensity, r.doc_id) for r in kept] == [("101", 10, 1)]


def test_date_parts_and_first_rows(spark):
    df = spark.createDataFrame([("2023-05-04T10:11:12",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    p = df.select(date_parts("t").alias("p")).first().p
    assert (p.year, p.month, p.day, p.hour, p.minute, p.second) == (2023, 5, 4, 10, 11, 12)
    series = spark.createDataFrame([(d, float(d)) for d in range(31, 0, -1)], "day int, traffic double")
    assert [r.day for r in first_rows(series, ["day"], 30).collect()] == list(range(1, 31))
