"""Physical plans: everything stays in the JVM, filters reach the scan, no cartesian products."""

from __future__ import annotations

import pytest

from urbanpulse.plans import documents as d
from urbanpulse.plans import no2 as n
from urbanpulse.plans import study as s
from urbanpulse.plans import traffic as t
from urbanpulse.plans.common import folder_scan_readings

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

JOBS = [
    t.sensor_weekday_mean_job,
    t.weekday_hour_profile_job,
    t.validity_summary_job,
    t.file_audit_job,
    t.sensor_median_approx_job,
    s.sensor_positive_peak_day_job,
    s.top_sensors_job,
    s.daily_join_job,
    s.daily_correlation_job,
    s.hourly_correlation_job,
    s.station_correlation_job,
    s.daily_linear_fit_job,
    s.lagged_correlation_job,
    n.station_daily_coverage_job,
    n.station_extremes_job,
    n.station_quantiles_approx_job,
    d.dedup_first_job,
    d.reading_lists_job,
    d.sources_daily_reconcile_job,
    d.station_docs_quality_job,
    d.station_docs_peak_day_job,
]


def plan_of(df) -> str:
    """The formatted physical plan, with scan metadata printed in full."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf01, job):
    text = plan_of(job(spark, sf01))
    for word in FORBIDDEN:
        assert word not in text, word


def test_only_needed_columns_are_read(spark, sf01):
    text = plan_of(t.sensor_weekday_mean_job(spark, sf01))
    assert "ReadSchema: struct<line:string>" in text


def test_file_exclusion_reaches_the_scan(spark, sf01):
    text = plan_of(folder_scan_readings(spark, sf01, ("2023-05-09T07H30m.csv",)))
    assert "StringEndsWith(file_name,/2023-05-09T07H30m.csv)" in text
    assert "GreaterThan(line_no,0)" in text


def test_hot_keys_are_pre_aggregated(spark, sf01):
    """Every exchange of a grouped mean is fed by a partial aggregation."""
    text = plan_of(t.sensor_day_hour_mean_job(spark, sf01))
    assert "partial_avg" in text and "partial_count" in text
    extremes = plan_of(t.sensor_extremes(t.offset_readings(spark, sf01)))
    assert "SortAggregate" not in extremes
    assert "partial_max_by" in extremes or "partial_max" in extremes


def test_series_joins_broadcast_the_bounded_side(spark, sf01):
    assert "BroadcastHashJoin" in plan_of(s.daily_join_job(spark, sf01))
