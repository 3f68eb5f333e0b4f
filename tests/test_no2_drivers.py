"""The effects of traffic and weather on NO2, against a plain least-squares fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from urbanpulse.operators.correlate import least_squares
from urbanpulse.plans.study import CITY_HOURLY_PANEL_SQL, NO2_DRIVERS, no2_drivers_fit, no2_drivers_fit_job

PANEL = "hour int, traffic double, no2 double, temperature double, pressure double, wind_max double"


def test_matches_a_plain_fit(spark, sf01, duck_sf01):
    columns = ", ".join(NO2_DRIVERS)
    panel = duck_sf01.execute(f"SELECT {columns}, no2 FROM ({CITY_HOURLY_PANEL_SQL})").df().dropna().to_numpy(dtype=float)
    x, y = np.column_stack([np.ones(len(panel)), panel[:, :-1]]), panel[:, -1]
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - x @ expected) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    row = no2_drivers_fit_job(spark, sf01).first()
    assert row.n == len(panel) > 100
    assert list(row)[1:] == pytest.approx([*expected, r2], rel=1e-6)


def _panel(spark, no2, wind=lambda i: i % 7, n=60):
    rows = [(i, float(i % 5 * 100), float(no2(i)), float(i % 11), 1000.0 + i % 3, float(wind(i))) for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, 1.0, 1.0, 1.0, 1.0), (n, 1.0, None, 1.0, 1.0, 1.0)], PANEL)


def test_known_effects_come_back(spark):
    row = no2_drivers_fit(_panel(spark, lambda i: 7 + 0.1 * (i % 5 * 100) - 2 * (i % 11) + 3 * (i % 3) - 4 * (i % 7))).first()
    assert list(row) == pytest.approx([60, 7 - 3000, 0.1, -2, 3, -4, 1], rel=1e-6)


def test_fits_that_are_not_unique(spark):
    constant = no2_drivers_fit(_panel(spark, lambda i: 12.1)).first()
    assert constant.n == 60 and constant.r2 is None and math.isclose(constant.intercept, 12.1) and constant.wind_effect == 0
    for panel in (_panel(spark, float, lambda i: 0.1), _panel(spark, float, lambda i: i % 11 / 3 + i % 3), _panel(spark, float, n=4), _panel(spark, float, n=0)):
        row = no2_drivers_fit(panel).first()
        assert row.n == panel.dropna().count() and set(list(row)[1:]) == {None}


def test_names_and_order_follow_the_caller(spark):
    df = spark.createDataFrame([(float(i), float(i * i), 2.0 * i + 1) for i in range(9)], "a double, b double, y double")
    fit = least_squares(df, "y", ["b", "a"])
    assert list(fit) == ["n", "intercept", "b", "a", "r2"] and fit["a"] == pytest.approx(2) and fit["b"] == pytest.approx(0, abs=1e-9)
