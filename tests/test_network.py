"""Station outages, breaks and forecasts in force on made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from aridity.operators import network, rainfall, validity


def test_outages_up_to_the_last_day_of_the_network(spark):
    days = [(1, dt.date(2024, 3, d)) for d in (1, 2, 5, 6)] + [(2, dt.date(2024, 3, 8))]
    found = network.station_outages(spark.createDataFrame(days, "station_id long, day date")).collect()
    assert {tuple(r) for r in found} == {(1, dt.date(2024, 3, 3), dt.date(2024, 3, 4), 2, False),
                                         (1, dt.date(2024, 3, 7), dt.date(2024, 3, 8), 2, True)}
    assert network.station_outages(spark.createDataFrame([], "station_id long, day date")).count() == 0


def test_breaks(spark):
    """The worked example, planted shifts, steady noise, equal values and a single month."""
    rng = np.random.default_rng(0)
    noise = rng.normal(0, 1, 80).round(6)
    series = {1: [1, 2, 1, 5, 6, 5], 2: 5.0 * (np.arange(80) >= 50), 3: noise, 4: [2.0] * 5, 5: [1.0],
              6: noise[::-1], 7: noise + 100}
    month = lambda i: dt.date(2000 + i // 12, i % 12 + 1, 1)
    rows = [(k, month(i), float(x)) for k, v in series.items() for i, x in enumerate(v)]
    df = spark.createDataFrame(rows, "station_id long, month date, x double")
    r = {r.station_id: r for r in network.series_breaks(df, "station_id", "month", "x").collect()}
    assert r.keys() == {1, 2, 3, 4, 6, 7}
    assert (r[1].n, r[1].k, r[1].last_before) == (6, 9, month(2))
    assert r[1].mean_before == pytest.approx(4 / 3) and r[1].mean_after == pytest.approx(16 / 3)
    assert r[1].p == pytest.approx(min(1, 2 * np.exp(-6 * 81 / (216 + 36))))
    assert r[2].is_break and (r[2].k, r[2].last_before) == (50 * 30, month(49))
    assert not r[3].is_break and (r[4].k, r[4].last_before, r[4].p) == (0, month(0), 1.0)
    assert r[3].k == r[6].k == r[7].k and r[3].last_before == r[7].last_before


def test_forecast_in_force_changes_the_day_after_delivery(spark):
    """An old issue delivered late never outdoes a newer one, and missing values stay missing."""
    at = lambda m, d, h=12: dt.datetime(2024, m, d, h, tzinfo=dt.timezone.utc)
    rows = [(dt.date(2024, 1, 1), 1, at(1, 10), 50.0), (dt.date(2024, 2, 1), 1, at(3, 5), -1.0),
            (dt.date(2024, 2, 1), 1, at(3, 5), -1.0), (dt.date(2024, 1, 1), 1, at(3, 9), 70.0),
            (dt.date(2024, 2, 1), 1, at(3, 12, 0), 30.0)]
    fc = spark.createDataFrame([(0, 0, lead, issue, t, p, p, p) for issue, lead, t, p in rows],
                               "ix int, iy int, lead int, issue date, issued_at timestamp, below double, normal double, above double")
    days = spark.createDataFrame([(0, 0, dt.date(2024, 3, d)) for d in range(1, 16)], "ix int, iy int, day date")
    held = validity.forecast_in_force(days, validity.validity_periods(fc)).collect()
    found = {r.day.day: (r.issue.month, r.below) for r in held}
    assert len(held) == 15
    assert found == {d: (1, 50.0) if d <= 5 else (2, None) if d <= 12 else (2, 30.0) for d in range(1, 16)}


def test_changes_between_loads(spark):
    """Made-up loads of one cell: repeat, older version, change undone the same day, value lost."""
    at = lambda d, h: dt.datetime(2024, 5, d, h, tzinfo=dt.timezone.utc)
    loads = [(1, at(1, 1), 10.0), (1, at(1, 1), 10.0), (3, at(2, 1), 10.0), (2, at(3, 1), 99.0), (4, at(4, 1), 12.0),
             (5, at(4, 2), 10.0), (6, at(5, 1), -999.0), (7, at(6, 1), None), (8, at(7, 1), 0.0)]
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), *row) for row in loads],
                               "cell_id long, month date, version int, loaded_at timestamp, precip double")
    found = {r.load_day.day: (r.kind, r.old_precip, r.new_precip) for r in rainfall.grid_changes(df).collect()}
    assert found == {1: ("added", None, 10.0), 5: ("changed", 10.0, None), 7: ("changed", None, 0.0)}
