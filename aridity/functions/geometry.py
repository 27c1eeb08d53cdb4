"""Planar geometry on polygon columns, without a geometry library.

A polygon column has type ``array<array<array<struct<x:double,y:double>>>>``: parts →
rings → vertices, first ring of a part outer, later rings holes, rings closed. The
predicates here are Spark higher-order-function expressions, evaluated row by row on the
candidate polygon pairs that a tile equi-join and a bounding-box filter leave (points are
tested relationally in :func:`aridity.operators.spatial.points_in_zones`).

Conventions:

* ``strict``   – interior only; a point on any edge or vertex is outside.
* ``closed``   – interior or boundary (hole borders belong to the polygon).
* ``halfopen`` – a point on an edge counts as inside exactly when the point moved an
  infinitesimal step east, then north, is inside. Shared borders of a tiling therefore
  give every point exactly one polygon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(T.ArrayType(RING))


def ring_edges_sql(ring: str) -> str:
    """Edges of a closed ring as structs (x1, y1, x2, y2)."""
    return (f"zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1), "
            f"(va, vb) -> named_struct('x1', va.x, 'y1', va.y, 'x2', vb.x, 'y2', vb.y))")


def geom_edges_sql(geom: str) -> str:
    """All edges of a polygon column, flattened."""
    return (f"flatten(transform({geom}, gp -> flatten(transform(gp, gr -> "
            f"{ring_edges_sql('gr')}))))")


def _cross(e: str, px: str, py: str) -> str:
    return f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"


def _crosses_ray(e: str, px: str, py: str) -> str:
    # The edge straddles the horizontal line through the point (upper end exclusive)
    # and the point lies strictly west of it: even-odd ray cast to the east. A point on
    # the edge counts as east of it, as if moved an infinitesimal step east.
    return (f"((({e}.y1 > {py}) != ({e}.y2 > {py})) AND "
            f"(CASE WHEN {e}.y2 > {e}.y1 THEN {_cross(e, px, py)} > 0 "
            f"ELSE {_cross(e, px, py)} < 0 END))")


def _on_edge(e: str, px: str, py: str) -> str:
    return (f"({_cross(e, px, py)} = 0 AND {px} BETWEEN least({e}.x1, {e}.x2) AND "
            f"greatest({e}.x1, {e}.x2) AND {py} BETWEEN least({e}.y1, {e}.y2) AND "
            f"greatest({e}.y1, {e}.y2))")


def _halfopen_sql(geom: str, px: str, py: str) -> str:
    crossings = (f"aggregate(hp, 0, (hacc, hr) -> hacc + size(filter({ring_edges_sql('hr')}, "
                 f"he -> {_crosses_ray('he', px, py)})))")
    return f"exists({geom}, hp -> {crossings} % 2 = 1)"


def _on_boundary_sql(geom: str, px: str, py: str) -> str:
    return (f"exists({geom}, bp -> exists(bp, br -> exists({ring_edges_sql('br')}, "
            f"be -> {_on_edge('be', px, py)})))")


def contains_point(geom: str, px: str, py: str, mode: str = "strict") -> Column:
    """Whether the polygon column ``geom`` holds the point (``px``, ``py``)."""
    inside = _halfopen_sql(geom, px, py)
    if mode == "halfopen":
        return F.expr(inside)
    border = _on_boundary_sql(geom, px, py)
    if mode == "strict":
        return F.expr(f"({inside}) AND NOT ({border})")
    if mode == "closed":
        return F.expr(f"({inside}) OR ({border})")
    raise ValueError(f"unknown containment mode {mode!r}")


def segments_meet_sql(e: str, f: str) -> str:
    """SQL: the closed segments in struct columns ``e`` and ``f`` share a point."""
    return _segments_meet(e, f)


def holds_a_vertex(a: str, b: str) -> Column:
    """One polygon holds the first vertex of some part of the other (half-open rule)."""
    a_in_b = f"exists({a}, ap -> {_halfopen_sql(b, 'ap[0][0].x', 'ap[0][0].y')})"
    b_in_a = f"exists({b}, bp2 -> {_halfopen_sql(a, 'bp2[0][0].x', 'bp2[0][0].y')})"
    return F.expr(f"({a_in_b}) OR ({b_in_a})")


def _segments_meet(e: str, f: str) -> str:
    def orient(ax, ay, bx, by, cx, cy):
        return f"signum(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"

    o1 = orient(f"{e}.x1", f"{e}.y1", f"{e}.x2", f"{e}.y2", f"{f}.x1", f"{f}.y1")
    o2 = orient(f"{e}.x1", f"{e}.y1", f"{e}.x2", f"{e}.y2", f"{f}.x2", f"{f}.y2")
    o3 = orient(f"{f}.x1", f"{f}.y1", f"{f}.x2", f"{f}.y2", f"{e}.x1", f"{e}.y1")
    o4 = orient(f"{f}.x1", f"{f}.y1", f"{f}.x2", f"{f}.y2", f"{e}.x2", f"{e}.y2")
    boxes = (f"(least({e}.x1, {e}.x2) <= greatest({f}.x1, {f}.x2) AND "
             f"least({f}.x1, {f}.x2) <= greatest({e}.x1, {e}.x2) AND "
             f"least({e}.y1, {e}.y2) <= greatest({f}.y1, {f}.y2) AND "
             f"least({f}.y1, {f}.y2) <= greatest({e}.y1, {e}.y2))")
    return (f"({o1} * {o2} <= 0 AND {o3} * {o4} <= 0 AND "
            f"(NOT ({o1} = 0 AND {o2} = 0 AND {o3} = 0 AND {o4} = 0) OR {boxes}))")


def _ring_signed_area_sql(ring: str) -> str:
    return (f"aggregate({ring_edges_sql(ring)}, 0D, (sacc, se) -> "
            f"sacc + (se.x1 * se.y2 - se.x2 * se.y1) / 2)")


def oriented(geom: str) -> Column:
    """Outer rings counter-clockwise, holes clockwise."""
    return F.expr(
        f"transform({geom}, op -> transform(op, (orr, oi) -> CASE "
        f"WHEN (oi = 0) = ({_ring_signed_area_sql('orr')} >= 0) THEN orr "
        f"ELSE reverse(orr) END))")


def area(oriented_geom: str) -> Column:
    """Planar area of an oriented polygon column, holes subtracted."""
    return F.expr(
        f"aggregate({oriented_geom}, 0D, (aacc, ap) -> aacc + aggregate(ap, 0D, "
        f"(racc, ar) -> racc + {_ring_signed_area_sql('ar')}))")
