"""Rules that only odd input shows: ended spells, long calendars, damaged geometry, ties,
repeated headers, lattices of one row, and cells recorded at several places. The inputs are
made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aridity.functions.codes import score_or_default
from aridity.functions.palmer_kernels import spells
from aridity.operators import foodsec as fs
from aridity.operators import spatial
from aridity.operators import triggers as tr
from aridity.operators.dims import with_calendar
from aridity.plans import foodsecurity, forecasts, impact
from aridity.sources.zones import parse_geometry
from tests.conftest import table_dir


@pytest.mark.parametrize("z, pdsi", [
    ([-3, -3, -3, 2, 4], [-1, -1.897, -2.701609, 0.666667, 1.931333]),     # a dry spell ends
    ([3, 3, -1, -4], [1, 1.897, -0.333333, -1.632333]),                    # a wet spell ends
    ([-3, -3, -3, 1, -2], [-1, -1.897, -2.701609, -2.09001, -2.541406]),   # an abatement stops
    ([1, -0.5, -3], [0.333333, -0.166667, -1.1495]),                       # an open month
])
def test_months_follow_the_spell_they_turn_out_to_belong_to(z, pdsi):
    assert spells(np.array(z, float))["pdsi"] == pytest.approx(pdsi, abs=1e-5)


def test_long_calendars_reach_every_row(spark):
    dates = spark.range(30_000).select((F.col("id") % 25_000).alias("issue"))
    zones = spark.createDataFrame([("A",), ("B",), (None,)], "place_code string")
    out = with_calendar(zones, dates, ["issue"])
    assert out.count() == out.distinct().count() == 3 * 25_000


def test_damaged_geometry_is_null(spark):
    ring = "[[0,0],[1,0],[1,1],[0,0]]"
    rows = [(0, f'{{"type":"Polygon","coordinates":[{ring}]}}'),
            (1, '{"type":"Polygon","coordinates":[[[0,0],[1],[1,1],[0,0]]]}'), (2, "no geometry"), (3, None)]
    df = spark.createDataFrame(rows, "k int, g string").where(parse_geometry(F.col("g")).isNotNull())
    assert [r.k for r in df.collect()] == [0]


def test_scores_are_plain_decimals(spark):
    rows = [("2",), (" 2.5 ",), (".5",), ("nan",), ("inf",), ("2f",), ("1e3",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(score_or_default(F.col("t")))
    assert [r[0] for r in df.collect()] == [2, 2.5, 0.5] + [0.1] * 6


def test_overlaps_equal_up_to_rounding_tie(spark):
    day = dt.date(2024, 2, 1)
    overlay = spark.createDataFrame([(1, "Z", 7.108199999999995), (2, "Z", 7.108199999999995),
                                     (3, "Z", 7.108199999999994), (4, "Z", 7.1)],
                                    "area_id long, place_code string, overlap double")
    ipc = spark.createDataFrame([(1, day, "CS", 2), (2, day, "CS", 1), (3, day, "CS", 4), (4, day, "CS", 5)],
                                "area_id long, issue date, product string, phase int")
    assert {r.area_id for r in fs.dominant_zone(overlay, ipc).collect()} == {1, 2, 3}
    row = fs.ipc_history(overlay, overlay, ipc).first()
    assert (row.worst_phase, row.largest_phase) == (5, 4)


def test_livestock_tables_with_repeated_and_blank_headers(spark):
    heads = ["Poor", "Fair", "Good", "Poor", None, ""]
    cells = [(1, 1, 0, i, h, h) for i, h in enumerate(heads)]
    cells += [(1, 1, 1, i, h, t) for i, (h, t) in enumerate(zip(heads, ["Abcd", "Efgh", None, "Ijkl,Mnop", "x", "y"]))]
    df = spark.createDataFrame(cells, "doc_id long, table_no int, row_no int, col_no int, header string, text string")
    codes = {r.county: r.code for r in fs.bulletin_status(df).collect()}
    assert codes["Abcd"] == codes["Ijkl"] == codes["Mnop"] == fs.LIVESTOCK_CODES["Poor"]
    assert codes["Efgh"] == fs.LIVESTOCK_CODES["Fair"] and len(codes) == 4


def test_lattice_of_one_row_has_a_spacing(spark):
    df = spark.createDataFrame([(0, 3, 10.0, 5.0), (2, 3, 11.0, 5.0)], "ix int, iy int, lon double, lat double")
    row = spatial.with_lattice(df, df).first()
    assert (row.dx, row.dy) == (0.5, 1.0)


def test_cells_at_several_places_keep_one_row_per_month(spark):
    root = table_dir("odd")
    spliced = forecasts.splice_forecast(spark, root)
    assert spliced.count() == spliced.select("cell_id", "month").distinct().count()
    values = forecasts.regrid_bilinear(spark, root)
    assert values.where("value is not null").count() >= 300


def test_exposed_people_are_those_on_hazardous_cells(spark):
    day = dt.date(2024, 1, 1)
    cells = spark.createDataFrame([(1, day, 1, 0.9, 10.0), (2, day, 1, 0.89, 5.0), (3, day, 1, 1.0, 7.0)],
                                  "cell_id long, issue date, lead int, hazard double, cell_pop double")
    labels = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "cell_id long, place_code string")
    zones = spark.createDataFrame([("A",), ("B",), ("C",)], "place_code string")
    out = tr.raster_exposure(cells, labels, ["cell_id"], ["issue", "lead"], zones)
    assert {r.place_code: r.exposed for r in out.collect()} == {"A": 10, "B": 7, "C": 0}
    assert impact.raster_exposure(spark, table_dir("sf0.01")).where("exposed > 0").count() > 0


def test_stations_open_the_gate_only_when_triggered(spark):
    out = impact.gate_by_station(spark, table_dir("sf0.01"))
    assert out.where("gate is not null and affected > 0").count() == 0
    assert {r.gate for r in out.select("gate").distinct().collect()} >= {"no_station", "station_quiet"}


def test_payload_holds_the_last_issue_alone(spark):
    root = table_dir("sf0.01")
    last = foodsecurity.ipc_outlook(spark, root).agg(F.max("issue")).first()[0]
    zones = {r.place_code for r in foodsecurity.ipc_outlook(spark, root).where(F.col("issue") == last).collect()}
    docs = foodsecurity.indicator_payload(spark, root).where("indicator = 'ipc_ml1'").collect()
    assert docs and all(code in "".join(d.payload for d in docs) for code in zones)
