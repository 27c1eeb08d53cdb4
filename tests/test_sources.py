"""Source readers and clean-up expressions: raster round trip, attribute tables, masks,
units."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aridity.functions.codes import mask_values, normalize_units
from aridity.sources import catalog
from aridity.sources.raster import grid_scan
from aridity.sources.tables import table_scan
from aridity.sources.zones import zone_scan_rejects

@pytest.mark.parametrize("north_up", [True, False])
def test_raster_rows_become_cells(spark, north_up):
    """A made-up raster of three by two cells in two bands, stored from either side."""
    bands = {"p": [[1.0, None, 3.0], [4.0, 5.0, None]], "q": [[0.0, None, None], [None, 7.0, None]]}
    first = (10, 21, 30.0, 5.0, 0.5, 0.25) if north_up else (10, 20, 30.0, 4.75, 0.5, 0.25)
    rows = [("k", b, i if north_up else 1 - i, v, *first) for b, band in bands.items() for i, v in enumerate(band)]
    df = spark.createDataFrame(rows, "key string, band string, row int, values array<double>, ix0 int, iy0 int, "
                                     "lon0 double, lat0 double, dx double, dy double")
    found = {tuple(r) for r in grid_scan(df, ["p", "q"], ["key"], north_up).collect()}
    assert found == {("k", 10, 21, 30.0, 5.0, 1.0, 0.0), ("k", 12, 21, 31.0, 5.0, 3.0, None),
                     ("k", 10, 20, 30.0, 4.75, 4.0, None), ("k", 11, 20, 30.5, 4.75, 5.0, 7.0)}


def test_table_scan_semicolon_csv(spark, scratch):
    path = f"{scratch}/crops.csv"
    # Made-up crop-zone table in the delivered layout.
    with open(path, "w") as fh:
        fh.write("ADM2_PCODE;Crop_season;Crop_group\nET000101;meher;1\nET000404;northern ;3\n")
    df = table_scan(spark, path, "ADM2_PCODE string, Crop_season string, Crop_group int",
                    sep=";", rename={"ADM2_PCODE": "place_code", "Crop_group": "crop_group"})
    rows = {r.place_code: (r.Crop_season, r.crop_group) for r in df.collect()}
    assert rows == {"ET000101": ("meher", 1), "ET000404": ("northern ", 3)}


def test_mask_values_keeps_rows_and_zeros(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, -999.0, 12.5, -1.0, float("nan"), None]], "v double")
    out = [r.m for r in df.select(mask_values(F.col("v"), ">=", 0.0).alias("m")).collect()]
    assert out == [0.0, None, 12.5, None, None, None]


def test_normalize_units(spark):
    df = spark.createDataFrame([(1.0, " IN"), (2.0, "mm"), (3.0, "inch")], "v double, u string")
    got = [r.mm for r in df.select(normalize_units(F.col("v"), "precip", F.col("u")).alias("mm")).collect()]
    assert got == pytest.approx([25.4, 2.0, 76.2])
    t = spark.createDataFrame([(212.0, "F"), (273.15, "k"), (20.0, " degC")], "v double, u string")
    got = [r.c for r in t.select(normalize_units(F.col("v"), "temp", F.col("u")).alias("c")).collect()]
    assert got == pytest.approx([100.0, 0.0, 20.0])
    bad = spark.createDataFrame([(1.0, "cm")], "v double, u string")
    with pytest.raises(Exception, match="unknown precip unit"):
        bad.select(normalize_units(F.col("v"), "precip", F.col("u"))).collect()


def delivery(*headers: str, value: int = 40) -> str:
    """A made-up forecast text with one block of one cell per header."""
    return "xmlns:cpt=http://example.invalid/\ncpt:nfields=3\n" + "".join(
        f"{h}\n 35.5\n 4.5 {value + i}\n" for i, h in enumerate(headers)) + " " * 60


@pytest.fixture()
def files(spark):
    first = "cpt:field=p, cpt:C=1, cpt:clim_prob=0.33{}, cpt:nrow=1, cpt:ncol=1, cpt:units=%, cpt:missing=-1"
    bodies = {
        "own_Mar-May_Feb2022_r1.tsv": (delivery(first.format(", cpt:T=2022-03"), "cpt:C=2, cpt:clim_prob=0.34"), 1),
        "late_Mar-May_Feb2022_r1.tsv": (delivery(first.format(""), "cpt:C=2, cpt:T=2023-06", value=50), 2),
        "none_Jan-Mar_Nov2022_r1.tsv": (delivery(first.format(""), value=60), 3),
        "again_Mar-May_Feb2022_r1.tsv": (delivery(first.format(", cpt:T=2022-03"), value=70), 4),
        "twice_Mar-May_Feb2022_r1.tsv": (delivery(first.format(", cpt:C=3"), value=80), 5),
    }
    return spark.createDataFrame([(n, dt.datetime(2023, 1, day), len(b), b) for n, (b, day) in bodies.items()],
                                 "file_name string, received_at timestamp, size_bytes long, body string")


def test_only_true_links_count(spark):
    pages = [(1, "<a data-href='https://no.invalid/1' HREF = \"https://a.invalid/x\">"),
             (2, "<a\nhref='/local'><a href='https://a.invalid/x'><a href='https://b.invalid'>"),
             (3, "<a xhref='https://c.invalid'>"), (4, None), (5, "<a href=''> <a href='see http://d.invalid'>")]
    found = catalog.link_catalog(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert {tuple(r) for r in found} == {("https://a.invalid/x", 1), ("see http://d.invalid", 5)}


def test_zones_without_a_usable_outline(spark):
    """Made-up zones: null, no JSON, a point, an open ring too short to hold an area, and a good one."""
    outlines = [None, "{", '{"type":"Point","coordinates":[1,2]}', '{"type":"Polygon","coordinates":[[[0,0],[1,1],[0,0]]]}',
                '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}']
    zones = spark.createDataFrame([(f"Z{i}", "P", "n", 2, "XXX", g) for i, g in enumerate(outlines)],
                                  "place_code string, parent_code string, name string, admin_level int, country string, geometry string")
    assert {r.place_code: r.reason for r in zone_scan_rejects(zones).collect()} == {
        "Z0": "no_geometry", "Z1": "unparsable_geometry", "Z2": "unparsable_geometry", "Z3": "unparsable_geometry"}
