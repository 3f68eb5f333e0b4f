"""Streaming jobs and first-wins merges: restarts, replays, batch equivalence.

Snapshot files and documents are made up for these tests and landed in a
fresh folder by the test itself.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from urbanpulse.operators.aggregates import grouped_mean
from urbanpulse.operators.validity import apply_range_rule
from urbanpulse.plans import documents as d
from urbanpulse.plans import traffic as t
from urbanpulse.sources.documents import traffic_doc_readings
from urbanpulse.sources.lines import read_text_folder
from urbanpulse.sources.traffic import traffic_readings
from urbanpulse.streaming import documents as sd
from urbanpulse.streaming import traffic as st
from urbanpulse.streaming.first_wins import append_new_keys, merge_batches, read_first_wins

HEADER = "fecha_hora;id_sensor;tipo_elem;intensidad;ocupacion;carga;error"


def _snapshot(hour: int, extra: list[str] | None = None, crlf: bool = False) -> str:
    end = "\r" if crlf else ""
    lines = [HEADER + end]
    for sensor, value in [("101", 100 + hour), ("101", 5001), ("7", -1), ("7", hour)]:
        lines.append(f"2023-05-01T{hour:02d}:00:00+02:00;{sensor};URB;{value};1;2;N{end}")
    lines.extend(extra or [])
    return "\n".join(lines) + "\n"


def _land(folder: str, files: dict[str, str], start: int) -> None:
    for i, (name, content) in enumerate(files.items()):
        path = os.path.join(folder, "feed00", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


FIRST = {
    "2023-05-01T01H00m.csv": _snapshot(1),
    "2023-05-01T02H00m.csv": _snapshot(2, ["garbage line", "2023-05-01T24:00:00+02:00;9;URB;5;1;2;N"]),
}
# A late reading (hour 0) arrives with the third file, which also ends lines with CR.
LATER = {
    "2023-05-01T03H00m.csv": _snapshot(3, ["2023-05-01T00:30:00+02:00;7;URB;40;1;2;N"], crlf=True),
    "2023-05-01T04H00m.csv": _snapshot(4),
}


def _same(a, b):
    cols = a.columns
    return sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.select(*cols).collect()))


def test_text_folder_reader_numbers_lines(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(landing, FIRST, 0)
    lines = read_text_folder(spark, landing)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert got[("feed00/2023-05-01T01H00m.csv", 0)] == HEADER
    assert got[("feed00/2023-05-01T02H00m.csv", 5)] == "garbage line"
    assert sorted(n for name, n in got if name.endswith("T01H00m.csv")) == [0, 1, 2, 3, 4]
    only = read_text_folder(spark, landing, exclude=["2023-05-01T01H00m.csv"])
    assert {r.file_name for r in only.select("file_name").distinct().collect()} == {"feed00/2023-05-01T02H00m.csv"}


def test_ingest_survives_a_restart(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
    _land(landing, FIRST, 0)
    st.start_ingest(spark, landing, out, files_per_trigger=1)
    first = st.ingested_readings(spark, out).count()
    _land(landing, LATER, 10)
    st.start_ingest(spark, landing, out, files_per_trigger=1)
    result = st.ingested_readings(spark, out)
    expected = traffic_readings(read_text_folder(spark, landing))
    assert result.count() > first
    assert _same(result, expected)
    quarantine = st.quarantined_lines(spark, out)
    assert quarantine.filter(F.col("line") == "garbage line").count() == 1
    assert quarantine.filter(F.col("line").startswith("2023-05-01T24")).count() == 1


def test_running_means_count_late_readings_once(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="means-")
    _land(landing, FIRST, 0)
    st.start_sensor_daily_mean(spark, landing, out, files_per_trigger=1)
    _land(landing, LATER, 10)
    st.start_sensor_daily_mean(spark, landing, out, files_per_trigger=1)
    st.start_sensor_daily_mean(spark, landing, out, files_per_trigger=1)
    result = st.sensor_daily_mean_result(spark, out)
    batch = grouped_mean(
        apply_range_rule(traffic_readings(read_text_folder(spark, landing))).withColumn("day", F.dayofmonth("time")),
        ["sensor", "day"],
        "intensity",
        count_name="n",
    )
    assert _same(result, batch)
    day_hour_out = tempfile.mkdtemp(prefix="dayhour-")
    st.start_day_hour_mean(spark, landing, day_hour_out, files_per_trigger=2)
    assert _same(
        st.day_hour_mean_result(spark, day_hour_out),
        t.day_hour_mean(traffic_readings(read_text_folder(spark, landing))),
    )


DOCS = [
    (1, "2023-05-01T08:00:00+02:00", "101", 10),
    (2, "2023-05-01T06:00:00Z", "101", 11),
    (3, "2023-05-01T09:00:00+02:00", "101", None),
    (4, "2023-05-01T07:00:00.000Z", "101", 12),
    (5, "2023-05-02T01:00:00+02:00", "7", 3),
    (6, "sin dato", "7", 4),
    (7, "2023-05-01T23:00:00Z", "7", 99),
]
SCHEMA = "doc_id bigint, hora string, sensor string, intensidad bigint"


def test_first_document_stream_emits_each_key_once(spark):
    landing, out = tempfile.mkdtemp(prefix="docs-"), tempfile.mkdtemp(prefix="firsts-")
    for i, chunk in enumerate([DOCS[:2], DOCS[2:5]]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i}")
    sd.start_first_documents(spark, landing, out, files_per_trigger=1)
    spark.createDataFrame(DOCS[5:], SCHEMA).coalesce(1).write.parquet(f"{landing}/b2")
    sd.start_first_documents(spark, landing, out, files_per_trigger=1)
    got = sd.first_documents_result(spark, out)
    expected = d.first_documents(traffic_doc_readings(spark.createDataFrame(DOCS, SCHEMA)))
    assert got.count() == got.select("sensor", "instant").distinct().count()
    assert _same(got, expected)
    assert sorted(r.doc_id for r in got.collect()) == [1, 3, 5]


def test_merge_is_idempotent_and_resumable(spark):
    from urbanpulse.functions.calendar import utc_date

    docs = traffic_doc_readings(spark.createDataFrame(DOCS, SCHEMA))
    root = tempfile.mkdtemp(prefix="upsert-") + "/current"
    keys, values, bucket = ["sensor", "instant"], ["intensity"], ("date", utc_date("instant"))
    batches = [(i, (lambda lo=lo: docs.filter((F.col("doc_id") >= lo) & (F.col("doc_id") < lo + 3)))) for i, lo in enumerate([1, 4, 7])]
    assert merge_batches(spark, batches[:2], root, keys, "doc_id", values, bucket) == [0, 1]
    before = sorted(map(tuple, read_first_wins(spark, root, keys, "doc_id", values).collect()))
    append_new_keys(batches[1][1](), root, 1, keys, "doc_id", values, bucket)
    assert sorted(map(tuple, read_first_wins(spark, root, keys, "doc_id", values).collect())) == before
    assert merge_batches(spark, batches, root, keys, "doc_id", values, bucket) == [2]
    final = read_first_wins(spark, root, keys, "doc_id", values)
    assert _same(final, d.first_documents(docs))


def test_no2_document_stream_matches_batch(spark):
    from urbanpulse.sources.no2 import no2_doc_readings

    rows = [(i, f"4600{i % 3}", f"2023-05-0{1 + i % 2}T0{i % 10}:00:00.000", i * 3) for i in range(1, 13)]
    rows += [(20, None, "2023-05-01T00:00:00.000", 5), (21, "46000", "2023-05-01 00:00", 5), (22, "46000", "2023-05-01T00:00:00.000", None)]
    schema = "doc_id bigint, id_est string, fecha string, no2 bigint"
    landing, out = tempfile.mkdtemp(prefix="no2docs-"), tempfile.mkdtemp(prefix="no2means-")
    spark.createDataFrame(rows[:7], schema).coalesce(1).write.parquet(f"{landing}/b0")
    sd.start_no2_docs_daily_mean(spark, landing, out, files_per_trigger=1)
    spark.createDataFrame(rows[7:], schema).coalesce(1).write.parquet(f"{landing}/b1")
    sd.start_no2_docs_daily_mean(spark, landing, out, files_per_trigger=1)
    expected = d.no2_docs_station_daily_mean(no2_doc_readings(spark.createDataFrame(rows, schema)))
    assert _same(sd.no2_docs_daily_mean_result(spark, out), expected)


def test_compaction_keeps_running_means_exact(spark):
    from urbanpulse.streaming.tables import compact

    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="compact-")
    _land(landing, FIRST, 0)
    st.start_sensor_daily_mean(spark, landing, out, files_per_trigger=1)
    assert compact(spark, out, ["sensor", "day"], ["mean", "n"]) == 1
    _land(landing, LATER, 10)
    st.start_sensor_daily_mean(spark, landing, out, files_per_trigger=1)
    result = st.sensor_daily_mean_result(spark, out)
    batch = grouped_mean(
        apply_range_rule(traffic_readings(read_text_folder(spark, landing))).withColumn("day", F.dayofmonth("time")),
        ["sensor", "day"],
        "intensity",
        count_name="n",
    )
    assert _same(result, batch)
    assert compact(spark, out, ["sensor", "day"], ["mean", "n"]) == 3
    assert _same(st.sensor_daily_mean_result(spark, out), batch)


def test_excluded_files_are_never_opened(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(landing, FIRST, 0)
    # A deliberately corrupt compressed file, made up for this test: opening it fails.
    with open(os.path.join(landing, "feed00", "broken.csv.gz"), "wb") as fh:
        fh.write(b"not compressed data")
    kept = read_text_folder(spark, landing, exclude=["broken.csv.gz"])
    assert {r.file_name for r in kept.select("file_name").distinct().collect()} == {f"feed00/{n}" for n in FIRST}


def test_large_files_and_odd_names(spark):
    """One file over many splits keeps its line numbers, and names come back as they are on disk."""
    landing = tempfile.mkdtemp(prefix="landing-")
    names = ["a b+c%20d.csv", "día 1.csv"]
    _land(landing, {name: "\n".join(f"{i};{name}" for i in range(5000)) for name in names}, 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        rows = read_text_folder(spark, landing).collect()
        left = read_text_folder(spark, landing, exclude=names[:1]).select("file_name").distinct().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 10_000
    assert all(r.line == f"{r.line_no};{r.file_name.removeprefix('feed00/')}" for r in rows)
    assert [r.file_name for r in left] == [f"feed00/{names[1]}"]


def test_uncommitted_batches_are_invisible(spark):
    from urbanpulse.streaming.tables import read_batches, write_batch

    root = tempfile.mkdtemp(prefix="batches-")
    assert read_batches(spark, root) is None
    for batch in (0, 1):
        write_batch(spark.range(3), root, batch)
    os.remove(os.path.join(root, "epoch=1", "_SUCCESS"))
    assert read_batches(spark, root).count() == 3


def test_upsert_of_many_batches_and_of_none(spark, sf01, tmp_path):
    whole = d.dedup_first_job(spark, sf01)
    assert _same(d.upsert_documents_job(spark, sf01, batch_rows=5000).select(*whole.columns), whole)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/traffic_docs.parquet")
    assert d.upsert_documents_job(spark, str(tmp_path)).collect() == []
