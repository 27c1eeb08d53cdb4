"""Driest seasons, stored rain quantiles and cell centres, against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aridity.operators import rainfall, spatial
from aridity.plans import impact
from aridity.plans import rainfall as plans
from aridity.plans.common import level2_zones
from tests.conftest import table_dir

ROOT = table_dir("sf0.01")


def zone_rain(spark):
    return plans.cell_rain(spark, ROOT).filter("precip is not null").toPandas()


def test_driest_seasons_brute_force(spark):
    rain = zone_rain(spark).groupby(["place_code", "month"])["precip"].mean()
    totals = {}
    for (zone, month), _ in rain.items():
        season = [rain.get((zone, (pd.Timestamp(month) + pd.DateOffset(months=k)).date())) for k in range(3)]
        if None not in season:
            totals.setdefault((zone, month.month), {})[month] = round(sum(season), 6)
    want = {}
    for (zone, period), seasons in totals.items():
        mean = np.mean(list(seasons.values()))
        for month, total in seasons.items():
            if (rank := 1 + sum(t < total for t in seasons.values())) <= 10:
                want[zone, month] = (period, total, 100 * total / mean, rank)
    got = {(r.place_code, r.first_month): r[2:] for r in plans.driest_seasons(spark, ROOT).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for key, values in got.items():
        assert list(values) == pytest.approx(list(want[key]), abs=2e-6)


def test_tied_and_incomplete_seasons(spark):
    """Twelve equal years all share rank 1; a missing month takes three seasons away."""
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(12 * 12)]
    rows = [("Z", m, 0.0 if m.month < 6 else 5.0) for m in months if m != dt.date(2005, 7, 1)]
    seasons = rainfall.driest_seasons(spark.createDataFrame(rows, "place_code string, month date, rain double"))
    found = {r["first_month"]: (r["rank"], r["share"]) for r in seasons.collect()}
    assert found[dt.date(2003, 1, 1)] == (1, None) and found[dt.date(2003, 6, 1)] == (1, 100.0)
    assert sum(m.month == 1 for m in found) == 12 and sum(m.month == 6 for m in found) == 11
    assert not {dt.date(2005, 5, 1), dt.date(2005, 6, 1), dt.date(2005, 7, 1)} & found.keys()
    assert "WindowGroupLimit" in seasons._jdf.queryExecution().executedPlan().toString()


def test_quantiles_take_in_years_one_by_one(spark, scratch):
    """Within the allowed rank error of all values, whether written at once or year by year."""
    values = {k: np.sort(v) for k, v in zone_rain(spark).assign(p=lambda d: [m.month for m in d.month])
              .groupby(["place_code", "p"])["precip"].apply(np.array).items()}
    years = sorted({r[0] for r in plans.grid(spark, ROOT, ["precip"]).select(F.year("month")).distinct().collect()})
    plans.write_rain_sketches(spark, ROOT, scratch, years[:-2])
    part = {r.place_code: r.n for r in plans.read_rain_quantiles(spark, scratch).where("period = 1").collect()}
    for year in [*years[-2:], years[-1]]:  # the last one twice
        plans.write_rain_sketches(spark, ROOT, scratch, [year])
    for result in (plans.read_rain_quantiles(spark, scratch), plans.rain_quantiles(spark, ROOT)):
        rows = result.collect()
        assert {(r.place_code, r.period) for r in rows} == values.keys()
        for r in rows:
            x = values[r.place_code, r.period]
            assert r.n == len(x) and (r.period != 1 or r.n > part[r.place_code])
            for column, q in rainfall.QUANTILES.items():
                low, high = np.searchsorted(x, r[column]) / len(x), np.searchsorted(x, r[column], side="right") / len(x)
                assert low <= q + 0.02 + 1 / len(x) and high >= q - 0.02 - 1 / len(x) and x[0] <= r[column] <= x[-1]


def test_a_large_group_keeps_the_rank_error(spark):
    rows = spark.range(300_000).selectExpr("'Z' place_code", "make_date(2000 + int(id % 20), 3, 1) month",
                                           "double(hash(id)) precip")
    x = np.sort([r[0] for r in rows.select("precip").collect()])
    r = rainfall.merged_quantiles(rainfall.rain_sketches(rows)).first()
    for column, q in rainfall.QUANTILES.items():
        assert abs(np.searchsorted(x, r[column]) / len(x) - q) < 0.01


def test_cells_lie_where_their_newest_month_says(spark):
    """A made-up cell that moved from inside a zone to the far north."""
    zones = level2_zones(spark, ROOT)
    inside = impact.clip_to_zones(spark, ROOT).first()
    moved = spark.createDataFrame([(1, inside.lat, inside.lon), (1, 89.0, inside.lon), (2, 89.0, 0.0)],
                                  "cell_id long, lat double, lon double")
    assert [tuple(r) for r in spatial.clip_to_zones(moved, zones, "cell_id").collect()] == [(1, inside.lat, inside.lon)]


def test_trigger_and_history_label_cells_alike(spark):
    root = table_dir("odd")
    labels = {r.cell_id: r.place_code for r in impact.grid_labels(spark, root).collect()}
    zones = {r.place_code for r in impact.spi_trigger(spark, root).collect()}
    assert zones == set(labels.values())
    assert {r.place_code for r in impact.spi_trigger_history(spark, root).collect()} <= zones
    newest = {}
    for r in spark.read.parquet(f"{root}/grid_monthly.parquet").select("cell_id", "month", "version", "loaded_at", "lat", "lon").collect():
        newest[r.cell_id] = max(newest.get(r.cell_id, r[1:]), r[1:])
    places = spark.createDataFrame([(c, *r[-2:]) for c, r in newest.items()], "cell_id long, lat double, lon double")
    want = spatial.rasterize_zones(places, level2_zones(spark, root), ["cell_id"])
    assert labels == {r.cell_id: r.place_code for r in want.collect()}
