"""Every job with a SQL statement of its result, over the copy of the feeds
that holds nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_frame_matches_sql
from tests.conftest import FEED_TABLES
from tests.test_document_jobs import CASES as DOCUMENT_CASES
from tests.test_no2_weather_jobs import CASES as NO2_WEATHER_CASES
from tests.test_study_jobs import CASES as STUDY_CASES
from tests.test_traffic_jobs import CASES as TRAFFIC_CASES

CASES = TRAFFIC_CASES + STUDY_CASES + NO2_WEATHER_CASES + DOCUMENT_CASES


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.rsplit(".", 1)[-1] + "." + c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    assert_frame_matches_sql(job(spark, odd_dir), duck_odd, sql, rel=1e-7)
