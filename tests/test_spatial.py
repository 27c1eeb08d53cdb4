"""Spatial joins against a brute-force Python model, on made-up shapes with concave
outlines, holes, shared borders and points on edges, and on the zone tables."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from aridity.operators import spatial
from aridity.sources.zones import polygon_scan, zone_scan
from tests.conftest import table_dir

# Made-up zones: A is a concave L shape, B a square with a square hole, C shares A's
# east edge, D is a two-part multipolygon.
SHAPES = {
    "A": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 2], [2, 2], [2, 4], [0, 4], [0, 0]]]},
    "B": {"type": "Polygon", "coordinates": [[[6, 0], [10, 0], [10, 4], [6, 4], [6, 0]],
                                             [[7, 1], [9, 1], [9, 3], [7, 3], [7, 1]]]},
    "C": {"type": "Polygon", "coordinates": [[[4, 0], [6, 0], [6, 2], [4, 2], [4, 0]]]},
    "D": {"type": "MultiPolygon", "coordinates": [[[[0, 6], [1, 6], [1, 7], [0, 7], [0, 6]]],
                                                  [[[3, 6], [4, 6], [4, 7], [3, 7], [3, 6]]]]},
}


def zones_df(spark):
    rows = [(k, "P", k, 2, "XXX", json.dumps(v)) for k, v in SHAPES.items()]
    raw = spark.createDataFrame(rows, "place_code string, parent_code string, name string, "
                                      "admin_level int, country string, geometry string")
    return zone_scan(raw, 2)


def edges(geom):
    parts = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
    for part in parts:
        for ring in part:
            for a, b in zip(ring[:-1], ring[1:]):
                yield part, a, b


def on_edge(x, y, a, b):
    cross = (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0])
    return cross == 0 and min(a[0], b[0]) <= x <= max(a[0], b[0]) \
        and min(a[1], b[1]) <= y <= max(a[1], b[1])


def inside_interior(x, y, geom):
    """Even-odd rule per part, strict (points on any edge are outside)."""
    if any(on_edge(x, y, a, b) for _, a, b in edges(geom)):
        return False
    parts = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
    for part in parts:
        n = 0
        for ring in part:
            for a, b in zip(ring[:-1], ring[1:]):
                if (a[1] > y) != (b[1] > y):
                    xc = a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                    if x < xc:
                        n += 1
        if n % 2 == 1:
            return True
    return False


def grid_points():
    pts = [(i, x / 2, y / 2) for i, (x, y) in enumerate(
        (x, y) for x in range(-1, 22) for y in range(-1, 16))]
    rnd = random.Random(3)
    pts += [(1000 + i, rnd.uniform(-1, 11), rnd.uniform(-1, 8)) for i in range(300)]
    return pts


def test_strict_containment_matches_brute_force(spark):
    pts = grid_points()
    df = spark.createDataFrame(pts, "pid long, lon double, lat double")
    got = {(r.pid, r.place_code) for r in
           spatial.point_in_zone(df, zones_df(spark), "pid").collect()}
    want = {(pid, k) for pid, x, y in pts for k, g in SHAPES.items() if inside_interior(x, y, g)}
    assert got == want


def test_halfopen_labels_each_border_point_once(spark):
    pts = grid_points()
    df = spark.createDataFrame(pts, "pid long, lon double, lat double")
    labels = {r.pid: r.place_code for r in
              spatial.rasterize_zones(df, zones_df(spark), ["pid"]).collect()}
    for pid, x, y in pts:
        # The labelling equals strict containment of the point nudged east, then north.
        want = [k for k, g in SHAPES.items() if inside_interior(x + 1e-9, y + 1e-12, g)]
        assert labels.get(pid) == (max(want) if want else None), (x, y)


def test_closed_containment_keeps_borders_and_hole_edges(spark):
    pts = [(1, 2.0, 3.0), (2, 4.0, 1.0), (3, 8.0, 2.0), (4, 7.0, 2.0), (5, 5.0, 5.0)]
    df = spark.createDataFrame(pts, "pid long, lon double, lat double")
    kept = {r.pid for r in spatial.clip_to_zones(df, zones_df(spark), "pid").collect()}
    assert kept == {1, 2, 4}


def test_polygon_intersects_touching_and_holes(spark):
    # E sits inside B's hole without touching it; F touches A at one vertex only.
    others = {
        "E": {"type": "Polygon", "coordinates": [[[7.5, 1.5], [8.5, 1.5], [8.5, 2.5], [7.5, 2.5], [7.5, 1.5]]]},
        "F": {"type": "Polygon", "coordinates": [[[-1, -1], [0, -1], [0, 0], [-1, 0], [-1, -1]]]},
        "G": {"type": "Polygon", "coordinates": [[[1, 1], [7, 1], [7, 1.5], [1, 1.5], [1, 1]]]},
    }
    rows = [(i, json.dumps(g)) for i, g in enumerate(others.values())]
    polys = polygon_scan(spark.createDataFrame(rows, "area_id long, geometry string"), ["area_id"])
    pairs = {(r.area_id, r.place_code) for r in
             spatial.zone_intersects(polys, ["area_id"], zones_df(spark), ["place_code"]).collect()}
    assert pairs == {(1, "A"), (2, "A"), (2, "B"), (2, "C")}


def test_overlay_areas(spark):
    rows = [(1, json.dumps({"type": "Polygon", "coordinates": [[[1, 1], [7, 1], [7, 3], [1, 3], [1, 1]]]}))]
    polys = polygon_scan(spark.createDataFrame(rows, "area_id long, geometry string"), ["area_id"])
    ov = {r.place_code: r.overlap for r in
          spatial.zone_overlay(polys, ["area_id"], zones_df(spark), ["place_code"]).collect()}
    # A: [1,4]x[1,2] plus [1,2]x[2,3]; C: [4,6]x[1,2]; B: [6,7]x[1,3] minus hole [7,7]x...
    assert ov["A"] == pytest.approx(3.0 + 1.0)
    assert ov["C"] == pytest.approx(2.0)
    assert ov["B"] == pytest.approx(2.0)
    areas = {r.place_code: r.area for r in spatial.polygon_area(zones_df(spark), ["place_code"]).collect()}
    assert areas == pytest.approx({"A": 12.0, "B": 12.0, "C": 4.0, "D": 2.0})


def test_zone_tables_brute_force(spark):
    """Station assignment on the real zone table equals the Python model."""
    root = table_dir("sf0.01")
    zones = spark.read.parquet(f"{root}/zones.parquet").filter("admin_level = 2 AND geometry IS NOT NULL")
    shapes = {r.place_code: json.loads(r.geometry) for r in zones.collect()}
    stations = spark.read.parquet(f"{root}/stations.parquet").select("station_id", "lon", "lat")
    got = {(r.station_id, r.place_code) for r in
           spatial.point_in_zone(stations, zone_scan(zones, 2), "station_id").collect()}
    want = {(r.station_id, k) for r in stations.collect() for k, g in shapes.items()
            if inside_interior(r.lon, r.lat, g)}
    assert got == want


def test_overlay_of_tiled_zones_adds_up(spark):
    """An IPC polygon inside the tiled region: its overlaps over all zones sum to its area."""
    root = table_dir("sf0.01")
    zones = zone_scan(spark.read.parquet(f"{root}/zones.parquet"), 2)
    total = sum(r.area for r in spatial.polygon_area(zones, ["place_code"]).collect())
    box = zones.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).collect()[0]
    x0, y0, x1, y1 = box
    inner = {"type": "Polygon", "coordinates": [[[x0 + 0.3, y0 + 0.3], [x1 - 0.3, y0 + 0.3],
                                                 [x1 - 0.3, y1 - 0.3], [x0 + 0.3, y1 - 0.3],
                                                 [x0 + 0.3, y0 + 0.3]]]}
    polys = polygon_scan(spark.createDataFrame([(1, json.dumps(inner))],
                                               "area_id long, geometry string"), ["area_id"])
    ov = spatial.zone_overlay(polys, ["area_id"], zones, ["place_code"])
    got = ov.agg(F.sum("overlap")).collect()[0][0]
    assert total > 0
    if zones.filter(F.col("geom").isNotNull()).count() == zones.count():
        assert got == pytest.approx((x1 - x0 - 0.6) * (y1 - y0 - 0.6), rel=1e-6)
