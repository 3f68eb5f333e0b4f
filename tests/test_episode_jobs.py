"""Episodes, traffic during them, versions of the daily mean and matching names."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from tests.compare import assert_frame_matches_sql
from tests.conftest import FEED_TABLES
from urbanpulse.functions.names import plain_name
from urbanpulse.plans import episodes, matching, versions

CASES = [
    (episodes.alert_episodes_job, episodes.ALERT_EPISODES_SQL),
    (episodes.traffic_during_alerts_job, episodes.TRAFFIC_DURING_ALERTS_SQL),
    (versions.daily_mean_versions_job, versions.DAILY_MEAN_VERSIONS_SQL),
    (matching.station_name_matches_job, matching.STATION_NAME_MATCHES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{tables}/{name}.parquet')")
    assert con.execute(sql).fetchall()
    assert_frame_matches_sql(job(spark, f"{data_root}/{tables}"), con, sql)


def _at(day, hour, minute=0):
    return dt.datetime(2023, 5, day, hour, minute)


def test_runs_cross_midnight_and_end_at_gaps(spark):
    """Made-up readings: one run over midnight, a gap, a run that is too short, and values at the limit."""
    rows = [("A", _at(1, 22), 60), ("A", _at(1, 23, 10), 80), ("A", _at(1, 23, 50), 90), ("A", _at(2, 0), 85), ("A", _at(2, 1), 50)]
    rows += [("A", _at(2, h), 70) for h in (3, 4, 6, 7)] + [("B", _at(3, h), 51) for h in (5, 6, 7)] + [("C", _at(3, 1), 9)]
    no2 = spark.createDataFrame(rows, "station string, time timestamp_ntz, no2 long")
    found = episodes.alert_episodes(no2)
    assert {tuple(r) for r in found.collect()} == {("A", _at(1, 22), _at(2, 0), 3, 85.0, _at(1, 23)), ("B", _at(3, 5), _at(3, 7), 3, 51.0, _at(3, 5))}
    readings = [(_at(1, 23, 59), 10), (_at(2, 0, 59), 30), (_at(2, 1), 100), (_at(3, 5), 60)]
    hourly = episodes.hourly_totals(spark.createDataFrame(readings, "time timestamp_ntz, intensity long"))
    during = {r.station: tuple(r)[1:] for r in episodes.traffic_during(found, no2.select("station").distinct(), hourly).collect()}
    assert during == {"A": (1, 2, 20.0, 80.0), "B": (1, 1, 60.0, 140 / 3), "C": (0, 0, None, 50.0)}
    none = episodes.traffic_during(found, no2.select("station").distinct(), hourly.where("n < 0")).collect()
    assert {tuple(r)[2:] for r in none} == {(0, None, None)}


def test_means_as_they_stood(spark):
    """A made-up date of which readings arrive on three days, and a file without a delivery time."""
    rows = [("f/2023-05-01T09H00m.csv", 10), ("f/2023-05-01T09H15m.csv", 20), ("f/2023-05-03T00H15m.csv", 60), ("f/2023-05-04T00H15m.csv.gz", 999)]
    readings = spark.createDataFrame([(f, _at(1, 8), v) for f, v in rows], "file_name string, time timestamp_ntz, intensity long")
    found = versions.daily_mean_versions(readings)
    day = lambda d: dt.date(2023, 5, d)
    assert {tuple(r) for r in found.collect()} == {(day(1), day(1), 15.0, 2), (day(1), day(3), 30.0, 3)}
    as_of = lambda d: [tuple(r) for r in versions.daily_mean_as_of(found, day(d)).collect()]
    assert as_of(2) == [(day(1), 15.0, 2)] and as_of(5) == [(day(1), 30.0, 3)]
    assert versions.daily_mean_as_of(found, dt.date(2023, 4, 30)).collect() == []


def test_finds_every_similar_name(spark):
    """Made-up names, altered at random, against a comparison of all pairs."""
    dice = random.Random(2)
    names = ["".join(dice.choice("abcde ") for _ in range(dice.randrange(1, 25))).strip() for _ in range(150)]

    def altered(name):
        letters = list(name)
        for _ in range(dice.randrange(len(name) // 2 + 1)):
            at = dice.randrange(len(letters) + 1)
            letters[at : at + dice.choice([0, 1, 1])] = dice.choice(["", "a", "b", "x"])
        return "".join(letters)

    left, right = [(n,) for n in names], [(altered(n),) for n in names] + [(None,), ("  ",)]
    found = {(r.left_name, r.right_name) for r in matching.similar_names(spark.createDataFrame(left, "n string"), spark.createDataFrame(right, "n string")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE l (x VARCHAR); CREATE TABLE r (y VARCHAR)")
    con.executemany("INSERT INTO l VALUES (?)", left)
    con.executemany("INSERT INTO r VALUES (?)", right)
    con.execute(r"CREATE VIEW p AS SELECT DISTINCT x, y, trim(regexp_replace(x, ' +', ' ', 'g')) a, trim(regexp_replace(y, ' +', ' ', 'g')) b FROM l, r")
    expected = set(con.execute("SELECT x, y FROM p WHERE a <> '' AND b <> '' AND 10 * levenshtein(a, b) <= 3 * greatest(length(a), length(b))").fetchall())
    assert found == expected and len(found) > 60


def test_plain_names_and_quotes(spark):
    names = spark.createDataFrame([(" PLAZA  de España\t",), ("Ávila",), ("ÁVILA",)], "n string")
    assert [r[0] for r in names.select(plain_name("n")).collect()] == ["plaza de espana", "avila", "avila"]
    lines = ['"Sol, Norte",2023-05-01T00:00:00.000,5', "Sur,x,2023-05-01", "nombre,fecha,NO2", '"",2023-05-01', "a,2023-05-01,b,2023-05-02"]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.name for r in matching.text_export_names(table).collect()} == {"Sol, Norte", "Sur,x", "", "a"}
