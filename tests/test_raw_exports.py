"""Jobs that start from raw exports: snapshot folders, JSON Lines and collections stored apart."""

from __future__ import annotations

import json
import os

from urbanpulse.plans import documents as d
from urbanpulse.plans import study
from urbanpulse.plans import traffic as t
from urbanpulse.sources.lines import read_text_folder


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_folder_becomes_the_line_table_of_the_traffic_jobs(spark, scratch):
    reading = "1;2023-05-01T08:00:00+02:00;x;5"
    _write(f"{scratch}/in/a día/50%+1.csv", f"head\n\n{reading}\r\n{reading}")
    _write(f"{scratch}/in/left out.csv", "head\n")
    lines = t.folder_to_lines_job(spark, f"{scratch}/in", ["left out.csv"], f"{scratch}/out")
    name = "a día/50%+1.csv"
    assert sorted(map(tuple, lines.collect())) == [(name, 0, "head"), (name, 1, ""), (name, 2, reading + "\r"), (name, 3, reading)]
    assert study.top_sensors_job(spark, f"{scratch}/out").columns


def test_typed_documents_and_quarantine(spark, scratch):
    # Made-up lines, two of them damaged on purpose.
    docs = [
        {"doc_id": 1, "HORA": "2023-05-01T08:00:00+02:00", "sensor": " 7 ", "intensidad": -1},
        {"sensor": "7", "HORA": "2023-05-01T06:00:00Z", "doc_id": 2, "intensidad": None},
        {"doc_id": 3, "HORA": "yesterday"},
    ]
    _write(f"{scratch}/in/a.json", "\n".join([*map(json.dumps, docs), "", '{"doc_id": 4, "sen', "[1]"]))
    rows = d.ingest_traffic_documents(spark, f"{scratch}/in", f"{scratch}/out").orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in rows] == [
        (1, "2023-05-01T08:00:00+02:00", " 7 ", -1),
        (2, "2023-05-01T06:00:00Z", "7", None),
        (3, "yesterday", None, None),
    ]
    assert rows[0].instant == rows[1].instant and rows[2].instant is None
    stored = spark.read.parquet(f"{scratch}/out/traffic_docs.parquet")
    assert {r.line for r in stored.where("not is_reading").collect()} == {'{"doc_id": 4, "sen', "[1]"}
    assert {r.doc_id for r in d.dedup_first_job(spark, f"{scratch}/out").collect()} == {1, 2}


def test_collections_with_different_fields_merge(spark, scratch):
    _write(f"{scratch}/in/coleccion=007/a.json", '{"doc_id": 1, "lecturas": "[]"}\n{"doc_id": 1, "lecturas": "[]"}\n')
    _write(f"{scratch}/in/coleccion=Camí/a.json", '{"doc_id": 2, "nombre": "Camí"}\n')
    for _ in range(2):
        merged = d.merge_collections_job(spark, f"{scratch}/in", output=f"{scratch}/out")
        assert sorted(map(tuple, merged.collect())) == [("007", 1, None, "[]"), ("007", 1, None, "[]"), ("Camí", 2, "Camí", None)]
    assert d.station_docs_count_job(spark, f"{scratch}/out").first().n == 3
    assert d.merge_collections_job(spark, f"{scratch}/in", ["Camí"]).count() == 1


def test_lines_are_numbered_where_they_are_read(spark, scratch):
    """Also where Spark would not choose to send the small side of a join around."""
    _write(f"{scratch}/numbered/day 1/a+b.csv", "x\n\ny\n")
    _write(f"{scratch}/numbered/c.csv", "z")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = read_text_folder(spark, f"{scratch}/numbered")
        assert sorted(map(tuple, lines.collect())) == [("c.csv", 0, "z"), ("day 1/a+b.csv", 0, "x"), ("day 1/a+b.csv", 1, ""), ("day 1/a+b.csv", 2, "y")]
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
