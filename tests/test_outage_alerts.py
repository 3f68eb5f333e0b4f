"""Outage alerts of a stream: against SQL, and over restarts, replays and late files."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tests.compare import assert_frame_matches_sql, rows_of
from urbanpulse.streaming import outages

START = dt.datetime(2023, 5, 1, 8)


def _name(minutes):
    return f"f/{START + dt.timedelta(minutes=minutes):%Y-%m-%dT%HH%Mm}.csv"


def _line(sensor, minutes, intensity=5):
    return f"{START + dt.timedelta(minutes=minutes):%Y-%m-%dT%H:%M:%S}+02:00;{sensor};URB;{intensity};1;2;N"


def _take(spark, files, output, batch_id):
    rows = [(name, i, line) for name, lines in files for i, line in enumerate(lines)]
    outages.take_files(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), output, batch_id)


def _alerts(spark, output):
    """Sensor, then minutes after the start at which it was raised, last heard and cleared."""
    at = lambda t: t and round((t - dt.timedelta(hours=-2) - START).total_seconds() / 60)
    frame = outages.outage_alerts(spark, output)
    return sorted((s, *(at(t) for t in times)) for s, *times in rows_of(frame.toPandas(), frame.columns))


@pytest.mark.parametrize("tables,share", [("sf0.001", 1), ("sf0.001", 7), ("odd", 3)])
def test_batches_of_any_size_match_sql(spark, data_root, scratch, tables, share):
    """The stored lines in one batch, or in several of consecutive files."""
    path = f"{data_root}/{tables}/traffic_lines.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW traffic_lines AS SELECT * FROM read_parquet('{path}')")
    lines = spark.read.parquet(path)
    names = sorted(n for (n,) in con.execute("SELECT DISTINCT file_name FROM traffic_lines").fetchall())
    size = -(-len(names) // share)
    for batch in range(share):
        own = names[batch * size : (batch + 1) * size]
        outages.take_files(lines.where(lines.file_name.between(own[0], own[-1])), scratch, batch)
    assert con.execute(outages.OUTAGE_ALERTS_SQL).fetchall()
    assert_frame_matches_sql(outages.outage_alerts(spark, scratch), con, outages.OUTAGE_ALERTS_SQL)


def test_raises_clears_and_replays(spark, scratch):
    """Made-up files every half hour: a falls silent and returns, b never gave a valid reading, c stays silent."""
    files = [(_name(0), [_line("a", 0), _line("b", 0, -1), _line("c", -10)]), (_name(30), [_line("x", 30)]), (_name(60), [_line("x", 60)])]
    _take(spark, files, scratch, 0)
    assert _alerts(spark, scratch) == [("c", 60, -10, None)]
    for _ in range(2):  # the second time as after a crash
        _take(spark, [(_name(90), [_line("x", 90), _line("b", 90, 5001)])], scratch, 1)
        assert _alerts(spark, scratch) == [("a", 90, 0, None), ("c", 60, -10, None)]
    _take(spark, [(_name(120), [_line("a", 110), _line("x", 120)]), (_name(300), [_line("a", 10)])], scratch, 2)
    assert _alerts(spark, scratch) == [("a", 90, 0, 120), ("a", 300, 110, None), ("c", 60, -10, None), ("x", 300, 120, None)]


def test_late_and_unnamed_files(spark, scratch):
    """A file of an earlier time counts for the next judgement; one without a time does not count."""
    _take(spark, [(_name(0), [_line("a", 0)]), (_name(90), [_line("b", 90)])], scratch, 0)
    assert _alerts(spark, scratch) == [("a", 90, 0, None)]
    _take(spark, [("f/readme.csv", [_line("a", 100)])], scratch, 1)
    assert _alerts(spark, scratch) == [("a", 90, 0, None)]
    _take(spark, [(_name(60), [_line("a", 50)])], scratch, 2)
    _take(spark, [(_name(105), [_line("b", 105)])], scratch, 3)
    assert _alerts(spark, scratch) == [("a", 90, 0, 90)]


def test_stream_survives_restarts(spark, tmp_path):
    """The stream stops after each file; the second file lacks sensor a."""
    landing, output = tmp_path / "landing", str(tmp_path / "out")
    (landing / "f").mkdir(parents=True)
    expected = {0: [], 90: [("a", 90, 0, None)], 120: [("a", 90, 0, 120)]}
    for minutes, alerts in expected.items():
        (landing / _name(minutes)).write_text("\n".join(_line(sensor, minutes) for sensor in "ab" if (sensor, minutes) != ("a", 90)))
        outages.start_outage_alerts(spark, str(landing), output)
        assert _alerts(spark, output) == alerts
