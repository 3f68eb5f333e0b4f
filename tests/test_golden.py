"""Small hand-built feeds with hand-worked results.

The rows are made up for these tests.  They separate the validity rules,
tie-breaking, time notations and the missing-versus-null distinction.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from urbanpulse.functions import day_hour_time, fractional_time, offset_local_time, zoneless_prefix_time
from urbanpulse.plans import documents as d
from urbanpulse.plans import no2 as n
from urbanpulse.plans import study as s
from urbanpulse.plans import traffic as t
from urbanpulse.plans import weather as w
from urbanpulse.sources.no2 import no2_hourly_readings, no2_line_readings
from urbanpulse.sources.traffic import folder_readings, traffic_readings
from urbanpulse.sources.weather import weather_rows

TRAFFIC_ROWS = """2023-05-01T00:15:00+02:00;101;x;10
2023-05-01T00:30:00+02:00;101;x;21
2023-05-01T08:00:00+02:00;101;x;-1
2023-05-02T08:00:00+02:00;101;x;5000
2023-05-02T09:00:00+02:00;101;x;5001
2023-05-01T08:00:00+02:00;111;x;15
2023-05-08T08:00:00+02:00;111;x;15
2023-05-03T10:00:00+02:00;20;x;0
2023-05-03T10:00:00+02:00;30;x;-1
2023-05-03T11:00:00+02:00;30;x;-1
2023-06-01T09:00:00+02:00;40;x;4
2023-06-01T09:00:00+02:00;40;x;9
2023-02-30T10:00:00+02:00;50;x;-2
not-a-time;50;x;-3
2023-05-04T10:00:00+02:00;101;x;12.0
2023-05-04T10:00:00+02:00;101""".split("\n")

HEADER = "HORA;sensor;unused;intensidad"

NO2_TEXT = """nombre,fecha,NO2
north,2023-05-01T00:00:00.000,10
north,2023-05-01T01:00:00.000,20
south,2023-05-01T00:00:00.000,60
north,2023-05-02T00:00:00.000,15
south,2023-05-03T00:00:00.5,45
south,2023-05-31T00:00:00.000000,-1
north,2023-05-02T01:00:00.000,None
north,2023-05-02T02:00:00.000,
north,2023-05-02T03:00:00.000,12.0
north,2023-05-02T04:00:00,99"""

HOURLY_TEXT = """NO2,fecha,estacion
10,01/05/2023H00,north
20,08/05/2023H07,north
60,1/5/2023H7,south
8,07/05/2023H23,south
9,07/05/2023H24,south
,02/05/2023H01,north"""

WEATHER_TEXT = "\n".join(
    [
        "x\tx\tx\t20\tx\t1010\tx\tx\tx\t3.5",
        "x\tx\tx\t23\tx\t1013\tx\tx\tx\t3.50",
        "x\tx\tx\t-2\tx\t990\tx\tx\tx\t12",
        "x\tx\tx\t20.5\tx\t1000\tx\tx\tx\t3.5",
        "x\tx\tx\t20\tx\t1000",
    ]
)


def lines_of(spark, files: dict[str, list[str]]):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def one_file(spark):
    return lines_of(spark, {"feed/a.csv": [HEADER, *TRAFFIC_ROWS]})


@pytest.fixture(scope="module")
def several_files(spark):
    """The same rows spread over four files, each starting with a header."""
    files = {f"feed/part{i}.csv": [HEADER, *TRAFFIC_ROWS[i::4]] for i in range(4)}
    return lines_of(spark, files)


def _order(x):
    return tuple((v is None, str(v)) for v in x)


def rows(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=_order)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def test_integer_sensor_mean_ignores_time(one_file):
    got = rows(t.sensor_mean_truncated(traffic_readings(one_file, None)))
    assert got == sorted([("101", 1677), ("111", 15), ("20", 0), ("40", 6), ("50", -2)])


def test_sentinel_sensor_mean(several_files):
    got = rows(s.sensor_mean_sentinel(folder_readings(several_files).filter(~F.col("intensity").isin(-1, 5000))), ["sensor", "mean"])
    assert got == [("101", 1677.333333), ("111", 15.0), ("20", 0.0), ("40", 6.5)]


def test_extremes_keep_sensor_without_valid_reading(one_file):
    got = rows(t.sensor_extremes(traffic_readings(one_file)))
    assert got == [
        ("101", 5000, ts("2023-05-02 08:00"), 10, ts("2023-05-01 00:15")),
        ("111", 15, ts("2023-05-01 08:00"), 15, ts("2023-05-01 08:00")),
        ("20", 0, ts("2023-05-03 10:00"), 0, ts("2023-05-03 10:00")),
        ("30", None, None, None, None),
        ("40", 9, ts("2023-06-01 09:00"), 4, ts("2023-06-01 09:00")),
    ]


def test_daily_mean_and_busiest_day(one_file):
    readings = traffic_readings(one_file)
    assert rows(t.sensor_daily_mean(readings)) == [
        ("101", 1, 15.5), ("101", 2, 5000.0), ("111", 1, 15.0), ("111", 8, 15.0), ("20", 3, 0.0), ("40", 1, 6.5)
    ]
    assert rows(t.sensor_busiest_day(readings)) == [("101", 5000.0, 2), ("111", 15.0, 8), ("20", 0.0, 3), ("40", 6.5, 1)]


def test_positive_peak_prefers_smallest_day(several_files):
    readings = folder_readings(several_files).filter(~F.col("intensity").isin(-1, 5000))
    assert rows(s.sensor_positive_peak_day(readings)) == [
        ("101", 5001.0, 2), ("111", 15.0, 1), ("20", 0.0, None), ("40", 6.5, 1)
    ]


def test_weekday_means_use_no_rule(one_file):
    readings = traffic_readings(one_file)
    assert rows(t.sensor_weekday_mean(readings)) == [
        ("101", 0, 10.0), ("101", 1, 5000.5), ("111", 0, 15.0), ("20", 2, 0.0), ("30", 2, -1.0), ("40", 3, 6.5)
    ]
    assert rows(t.weekday_profile(readings)) == [(0, 12.5), (1, 5000.5), (2, -0.5), (3, 6.5)]


def test_day_hour_mean_and_peak_hour_truncate_before_comparing(one_file):
    readings = traffic_readings(one_file)
    assert rows(t.day_hour_mean(readings)) == [(1, 0, 15), (1, 8, 15), (1, 9, 6), (2, 8, 5000), (3, 10, 0), (8, 8, 15)]
    assert rows(t.daily_peak_hour(readings)) == [(1, 15, 8), (2, 5000, 8), (3, 0, 10), (8, 15, 8)]


def test_pooled_daily_traffic_shares_day_of_month(several_files):
    readings = folder_readings(several_files).filter(~F.col("intensity").isin(-1, 5000))
    assert rows(s.traffic_daily_series(readings)) == [(1, 11.8), (2, 5001.0), (3, 0.0), (8, 15.0)]


def test_excluded_file_is_never_read(several_files):
    kept = folder_readings(several_files, ["part0.csv"])
    assert kept.filter(F.col("file_name") == "feed/part0.csv").count() == 0
    assert kept.count() > 0


def test_no2_text_series_join_and_correlation(spark, several_files):
    no2 = no2_line_readings(lines_of(spark, {"export/no2.csv": NO2_TEXT.split("\n")}))
    assert rows(n.station_daily_mean(no2)) == [
        ("north", 1, 15.0), ("north", 2, 15.0), ("south", 1, 60.0), ("south", 3, 45.0), ("south", 31, -1.0)
    ]
    assert rows(n.station_peak_day(no2)) == [("north", 15.0, 2), ("south", 60.0, 1)]
    no2_daily = s.no2_daily_series(no2)
    assert rows(no2_daily) == [(1, 30.0), (2, 15.0), (3, 45.0), (31, -1.0)]
    traffic = folder_readings(several_files).filter(~F.col("intensity").isin(-1, 5000))
    joined = s.daily_join(s.traffic_daily_series(traffic), no2_daily)
    assert rows(joined) == [(1, 11.8, 30.0), (2, 5001.0, 15.0), (3, 0.0, 45.0)]
    assert rows(s.correlation(joined)) == [(-0.867047,)]


def test_correlation_is_null_when_undefined(spark):
    one = spark.createDataFrame([(1, 5.0, 3.0)], "day int, traffic double, no2 double")
    constant = spark.createDataFrame([(1, 5.0, 3.0), (2, 5.0, 4.0)], "day int, traffic double, no2 double")
    assert s.correlation(one).first().correlation is None
    assert s.correlation(constant).first().correlation is None
    fit = s.daily_linear_fit(constant).first()
    assert fit.n == 2 and fit.slope is None and fit.intercept is None and fit.r2 is None


def test_linear_fit_recovers_a_line(spark):
    pts = spark.createDataFrame([(i, float(i), 3.0 + 2.0 * i) for i in range(1, 6)], "day int, traffic double, no2 double")
    fit = s.daily_linear_fit(pts).first()
    assert fit.n == 5
    assert fit.slope == pytest.approx(2.0) and fit.intercept == pytest.approx(3.0) and fit.r2 == pytest.approx(1.0)


def test_hourly_no2_weekday_profile(spark):
    hourly = no2_hourly_readings(lines_of(spark, {"hourly/h.csv": HOURLY_TEXT.split("\n")}))
    assert rows(n.weekday_profile(hourly)) == [(0, 37.5), (6, 8.0)]


def test_weather_by_exact_wind_speed(spark):
    weather = weather_rows(lines_of(spark, {"w/obs.tsv": WEATHER_TEXT.split("\n")}))
    assert rows(w.by_wind_speed(weather)) == sorted([(3.5, 21.5, 1011.5), (12.0, -2.0, 990.0)], key=_order)


TRAFFIC_DOCS = [
    (1, "2023-05-01T02:00:00+02:00", "101", 10),
    (2, "2023-05-01T00:00:00Z", "101", 99),
    (3, "2023-05-01T03:00:00+02:00", "101", -1),
    (4, "2023-05-01T02:00:00+02:00", "111", None),
    (5, "2023-05-01T02:00:00+02:00", "111", 7),
    (6, "2023-05-01T03:00:00+02:00", "111", 6000),
    (7, "2023-05-01T03:00:00+02:00", "20", None),
    (8, "sin dato", "20", 5),
    (9, "2023-05-01T03:00:00+02:00", None, 5),
]


@pytest.fixture(scope="module")
def doc_firsts(spark):
    from urbanpulse.sources.documents import traffic_doc_readings

    docs = spark.createDataFrame(TRAFFIC_DOCS, "doc_id bigint, hora string, sensor string, intensidad bigint")
    return d.first_documents(traffic_doc_readings(docs))


def test_first_document_wins_even_when_null(doc_firsts):
    kept = sorted(r.doc_id for r in doc_firsts.collect())
    assert kept == [1, 3, 4, 6, 7]
    assert rows(d.dedup_mean_truncated(doc_firsts)) == [("101", 4), ("111", 6000)]
    assert rows(d.mean_null_as_zero(doc_firsts)) == [("101", 4.5), ("111", 3000.0), ("20", 0.0)]
    assert {r.sensor: list(r.readings) for r in d.reading_lists(doc_firsts).collect()} == {"101": [-1, 10], "111": [6000]}


def test_document_days_are_local(doc_firsts):
    assert rows(d.docs_sensor_daily_mean(doc_firsts)) == [("101", 1, 4.5), ("111", 1, 6000.0)]


STATION_DOCS = [
    (1, "c1", "north", '[{"FECHA_COMPLETA":"2023-05-01T00:00:00.000","NO2":10},{"FECHA_COMPLETA":"2023-05-01T01:00:00.000","NO2":null},{"FECHA_COMPLETA":"2023-05-01T02:00:00.000"}]'),
    (2, "c2", "south", '{"FECHA_COMPLETA":"2023-05-01T00:00:00.000","NO2":60}'),
    (3, "c2", "empty", "[]"),
    (4, "c1", "bare", None),
    (5, "c2", "junk", "not json at all"),
    (6, "c1", None, '[{"FECHA_COMPLETA":"2023-05-01T00:00:00.000","NO2":7}]'),
]


def test_station_docs_missing_key_is_not_a_null(spark):
    docs = spark.createDataFrame(STATION_DOCS, "doc_id bigint, coleccion string, nombre string, lecturas string")
    from urbanpulse.sources.documents import flatten_station_docs

    assert rows(flatten_station_docs(docs)) == [
        ("north", "2023-05-01T00:00:00.000", 10),
        ("north", "2023-05-01T01:00:00.000", None),
        ("south", "2023-05-01T00:00:00.000", 60),
    ]
    merged = d.union_collections([docs, docs])
    assert d.station_docs_count(merged).first().n == 12
    from urbanpulse.operators.quality import station_docs_quality

    # c1: north, bare (null lecturas) and an unnamed document; c2: south, [] and unparsable text.
    assert rows(station_docs_quality(docs)) == [("c1", 3, 1, 4, 1, 1, 1), ("c2", 3, 1, 1, 0, 0, 0)]


def test_flat_no2_export_writes_none(spark):
    docs = spark.createDataFrame(
        [("a", "1", "2023-05-01T00:00:00.000", 10), ("b", "1", "2023-05-01T01:00:00.000", None)],
        "_id string, id_est string, fecha string, no2 bigint",
    )
    assert sorted(r.line for r in d.no2_docs_export_lines(docs).collect()) == [
        "1,2023-05-01T00:00:00.000,10",
        "1,2023-05-01T01:00:00.000,None",
    ]


TIME_CASES = [
    # text, offset, folder, fractional, day/hour
    ("2023-03-26T02:00:00+02:00", True, True, False, False),
    ("2023-3-26T2:00:00+0200", True, True, False, False),
    ("2023-03-26T02:00:00-03:00", True, False, False, False),
    ("2023-03-26T02:00:00Z", True, False, False, False),
    ("2023-03-26T02:00:00", False, True, False, False),
    ("2023-03-26T02:00:00.000", False, False, True, False),
    ("26/03/2023H02", False, False, False, True),
    ("2023-02-30T02:00:00+02:00", False, False, False, False),
    ("2023", False, False, False, False),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid"])
def test_time_notations_keep_wall_clock(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "s string").select(
            "s",
            offset_local_time("s").cast("string").alias("a"),
            zoneless_prefix_time("s").cast("string").alias("b"),
            fractional_time("s").cast("string").alias("c"),
            day_hour_time("s").cast("string").alias("d"),
        )
        got = {r.s: (r.a, r.b, r.c, r.d) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for text, *expect in TIME_CASES:
        for value, ok in zip(got[text], expect):
            if ok:
                assert value is not None and value.startswith("2023-03-26 02:00:00"), (text, value)
            else:
                assert value is None, (text, value)
