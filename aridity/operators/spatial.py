"""Spatial joins and zonal aggregation.

Points and polygons meet through a tile equi-join: each polygon lists the tiles its
bounding box covers (a small table, broadcast by the planner when its size allows),
each point computes its own tile, and only candidates inside the box are tested – by
joining the zone's edges in the point's tile row and counting ray crossings. Polygon
pairs keep a candidate only in the tile holding the lower-left corner of the two boxes'
intersection, so no pair is emitted twice and no distinct is needed; their exact tests
are higher-order-function predicates on both edge lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions import geometry as G

DEFAULT_TILE_DEG = 1.0


def _tile(v: Column, tile: float) -> Column:
    return F.floor(v / F.lit(tile)).cast("long")


def zone_tiles(zones: DataFrame, key: str, tile: float = DEFAULT_TILE_DEG) -> DataFrame:
    """(key, tx, ty, box) for every tile a polygon's bounding box covers."""
    return zones.select(
        key, "xmin", "ymin", "xmax", "ymax",
        F.explode(F.sequence(_tile(F.col("xmin"), tile), _tile(F.col("xmax"), tile))).alias("tx"),
    ).select("*", F.explode(F.sequence(_tile(F.col("ymin"), tile),
                                       _tile(F.col("ymax"), tile))).alias("ty"))


def zone_edges(zones: DataFrame, tile: float = DEFAULT_TILE_DEG) -> DataFrame:
    """(place_code, part, ty, x1, y1, x2, y2): every polygon edge, once per tile row its
    y-range spans. A horizontal ray from a point meets only edges of its own tile row."""
    parts = zones.select("place_code", F.posexplode("geom").alias("part", "rings"))
    rings = parts.select("place_code", "part", F.explode("rings").alias("ring"))
    edges = rings.select("place_code", "part", F.inline(F.expr(G.ring_edges_sql("ring"))))
    lo = _tile(F.least("y1", "y2"), tile)
    hi = _tile(F.greatest("y1", "y2"), tile)
    return edges.select("place_code", "part", F.explode(F.sequence(lo, hi)).alias("ty"),
                        "x1", "y1", "x2", "y2")


def points_in_zones(points: DataFrame, zones: DataFrame, px: str = "lon", py: str = "lat",
                    mode: str = "strict", tile: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Every (point, place_code) with the point inside the zone under ``mode``
    (``strict``, ``closed`` or ``halfopen``; see :mod:`aridity.functions.geometry`).
    ``points`` should be distinct rows; its columns identify a point.

    Relational even-odd test: candidate (point, zone) pairs come from the tile join on
    bounding boxes; each candidate meets only the zone's edges in its tile row (equi-join
    on zone and row), and ray crossings are counted per polygon part by a grouped
    aggregate. Work per point is bounded by the edges of one tile row, not the whole
    outline, and every step is code-generated.
    """
    tiles = zone_tiles(zones, "place_code", tile)
    cols = points.columns
    cand = (points.withColumn("_tx", _tile(F.col(px), tile))
            .withColumn("_ty", _tile(F.col(py), tile))
            .join(tiles.withColumnRenamed("tx", "_tx").withColumnRenamed("ty", "_ty"),
                  ["_tx", "_ty"])
            .filter(F.col(px).between(F.col("xmin"), F.col("xmax"))
                    & F.col(py).between(F.col("ymin"), F.col("ymax")))
            .select(*cols, "place_code", "_ty"))
    edges = zone_edges(zones, tile).withColumnRenamed("ty", "_ty")
    pairs = cand.join(edges, ["place_code", "_ty"])
    x, y = F.col(px), F.col(py)
    cross = (F.col("x2") - F.col("x1")) * (y - F.col("y1")) \
        - (F.col("y2") - F.col("y1")) * (x - F.col("x1"))
    straddles = (F.col("y1") > y) != (F.col("y2") > y)
    west = F.when(F.col("y2") > F.col("y1"), cross > 0).otherwise(cross < 0)
    on_edge = ((cross == 0) & x.between(F.least("x1", "x2"), F.greatest("x1", "x2"))
               & y.between(F.least("y1", "y2"), F.greatest("y1", "y2")))
    per_part = pairs.groupBy(*cols, "place_code", "part").agg(
        F.sum((straddles & west).cast("int")).alias("_n"),
        F.max(on_edge.cast("int")).alias("_on"))
    per_zone = per_part.groupBy(*cols, "place_code").agg(
        F.max((F.col("_n") % 2 == 1).cast("int")).alias("_in"), F.max("_on").alias("_on"))
    inside = F.col("_in") == 1
    border = F.col("_on") == 1
    keep = {"halfopen": inside, "strict": inside & ~border, "closed": inside | border}
    if mode not in keep:
        raise ValueError(f"unknown containment mode {mode!r}")
    return per_zone.filter(keep[mode]).select(*cols, "place_code")

def point_in_zone(points: DataFrame, zones: DataFrame, key: str, px: str = "lon",
                  py: str = "lat") -> DataFrame:
    """(key, place_code) for points strictly inside a zone; border points match nothing."""
    pts = points.select(key, px, py)
    return points_in_zones(pts, zones, px, py, "strict").select(key, "place_code")


def rasterize_zones(cells: DataFrame, zones: DataFrame, keys: list[str], px: str = "lon",
                    py: str = "lat") -> DataFrame:
    """One zone label per cell centre: half-open borders, larger place_code on a clash."""
    pts = cells.select(*keys, px, py).distinct()
    hits = points_in_zones(pts, zones, px, py, "halfopen")
    return hits.groupBy(*keys).agg(F.max("place_code").alias("place_code"))


def clip_to_zones(cells: DataFrame, zones: DataFrame, key: str, px: str = "lon",
                  py: str = "lat") -> DataFrame:
    """Cells whose centre lies in some zone or on its border, once each. A cell recorded at several
    centres is kept only at those inside."""
    pts = cells.select(key, py, px).distinct()
    return points_in_zones(pts, zones, px, py, "closed").select(key, py, px).distinct()


# --------------------------------------------------------------------------- polygons

def polygon_pairs(a: DataFrame, a_key: list[str], b: DataFrame, b_key: list[str],
                  tile: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Candidate pairs of polygons whose closed bounding boxes overlap, each pair once."""
    ta = zone_tiles(a.select(F.struct(*a_key).alias("_ka"), "xmin", "ymin", "xmax", "ymax"),
                    "_ka", tile)
    tb = zone_tiles(b.select(F.struct(*b_key).alias("_kb"), "xmin", "ymin", "xmax", "ymax"),
                    "_kb", tile)
    ta = ta.select("_ka", "tx", "ty", *[F.col(c).alias(f"a_{c}") for c in
                                        ("xmin", "ymin", "xmax", "ymax")])
    tb = tb.select("_kb", "tx", "ty", *[F.col(c).alias(f"b_{c}") for c in
                                        ("xmin", "ymin", "xmax", "ymax")])
    lo_x = F.greatest("a_xmin", "b_xmin")
    lo_y = F.greatest("a_ymin", "b_ymin")
    pairs = (ta.join(tb, ["tx", "ty"])
             .filter((lo_x <= F.least("a_xmax", "b_xmax")) & (lo_y <= F.least("a_ymax", "b_ymax")))
             .filter((F.col("tx") == _tile(lo_x, tile)) & (F.col("ty") == _tile(lo_y, tile))))
    return pairs.select(*[F.col(f"_ka.{k}").alias(k) for k in a_key],
                        *[F.col(f"_kb.{k}").alias(k) for k in b_key],
                        F.least("a_ymin", "b_ymin").alias("_y0"))


# Width (degrees) of the x-bands that split polygon edges for the overlap integral.
OVERLAY_BAND_DEG = 0.25


def _banded_edges(df: DataFrame, key: list[str], prefix: str, band: float,
                  keep_vertical: bool = False) -> DataFrame:
    """Oriented edges of each polygon (vertical ones only with ``keep_vertical``), once
    per x-band they span."""
    o = with_oriented_edges(df, key, prefix)
    e = o.select(*key, F.inline(f"{prefix}_edges"))
    if not keep_vertical:
        e = e.filter(F.col("x1") != F.col("x2"))
    lo = F.floor(F.least("x1", "x2") / F.lit(band)).cast("long")
    hi = F.floor(F.greatest("x1", "x2") / F.lit(band)).cast("long")
    return e.select(*key, F.explode(F.sequence(lo, hi)).alias("_xb"),
                    *[F.col(c).alias(f"{prefix}{c}") for c in ("x1", "y1", "x2", "y2")])


def zone_intersects(a: DataFrame, a_key: list[str], b: DataFrame, b_key: list[str],
                    band: float = OVERLAY_BAND_DEG) -> DataFrame:
    """Pairs of polygons whose closed regions share a point (touching counts).

    Either two edges meet – found by joining both polygons' edges on (pair, x-band), so an
    edge meets only the other outline's edges in its band – or, when no edges meet, one
    polygon holds a vertex of the other (tested on one vertex per part); a polygon inside
    a hole of the other touches nothing.
    """
    pairs = polygon_pairs(a, a_key, b, b_key)
    ea = _banded_edges(a, a_key, "a", band, keep_vertical=True)
    eb = _banded_edges(b, b_key, "b", band, keep_vertical=True)
    j = pairs.join(ea, a_key).join(eb, [*b_key, "_xb"])
    j = j.select(*a_key, *b_key,
                 F.struct(*[F.col(f"a{c}").alias(c) for c in ("x1", "y1", "x2", "y2")]).alias("ie"),
                 F.struct(*[F.col(f"b{c}").alias(c) for c in ("x1", "y1", "x2", "y2")]).alias("jf"))
    crossing = j.filter(F.expr(G.segments_meet_sql("ie", "jf"))).select(*a_key, *b_key)
    ga = a.select(*a_key, F.col("geom").alias("_ga"))
    gb = b.select(*b_key, F.col("geom").alias("_gb"))
    nested = (pairs.join(ga, a_key).join(gb, b_key)
              .filter(G.holds_a_vertex("_ga", "_gb")).select(*a_key, *b_key))
    return crossing.unionByName(nested).distinct()


def with_oriented_edges(df: DataFrame, key: list[str], prefix: str) -> DataFrame:
    o = df.select(*key, G.oriented("geom").alias(f"{prefix}_geom"))
    return o.select(*key, F.expr(G.geom_edges_sql(f"{prefix}_geom")).alias(f"{prefix}_edges"),
                    G.area(f"{prefix}_geom").alias(f"{prefix}_area"))


# Rounding error of an overlap relative to the summed sizes of its pieces, which is how much
# two polygons that only touch may seem to share.
OVERLAP_ERROR = 1e-14


def zone_overlay(a: DataFrame, a_key: list[str], b: DataFrame, b_key: list[str],
                 band: float = OVERLAY_BAND_DEG) -> DataFrame:
    """Planar overlap area of every polygon pair with a positive-area intersection,
    with both polygons' own areas (``a_area``, ``b_area``).

    With w(e) = +1 for an edge running west and −1 for one running east, a polygon's
    indicator is the w-weighted count of its edges above a point, so the intersection
    area is Σ_e Σ_f w(e)·w(f)·∫ min(y_e(x), y_f(x)) dx over the x-range two edges share
    (exact for straight edges: split where they cross). Edges are cut into x-bands and
    each band integrates only its own interval, so the sum is unchanged while an edge
    meets only the other polygon's edges in the same band: an equi-join on
    (pair, band) and a grouped sum, not every edge pair of the two outlines.
    """
    pairs = polygon_pairs(a, a_key, b, b_key)
    ea = _banded_edges(a, a_key, "a", band)
    eb = _banded_edges(b, b_key, "b", band)
    j = pairs.join(ea, a_key).join(eb, [*b_key, "_xb"])
    x_lo = F.greatest(F.least("ax1", "ax2"), F.least("bx1", "bx2"), F.col("_xb") * F.lit(band))
    x_hi = F.least(F.greatest("ax1", "ax2"), F.greatest("bx1", "bx2"),
                   (F.col("_xb") + 1) * F.lit(band))
    j = j.select(*a_key, *b_key, "_y0", "ax1", "ay1", "ax2", "ay2", "bx1", "by1", "bx2", "by2",
                 x_lo.alias("_lo"), x_hi.alias("_hi")).filter(F.col("_hi") > F.col("_lo"))

    def y_at(p: str, x: str) -> F.Column:
        return (F.col(f"{p}y1") - F.col("_y0") + (F.col(x) - F.col(f"{p}x1"))
                * (F.col(f"{p}y2") - F.col(f"{p}y1")) / (F.col(f"{p}x2") - F.col(f"{p}x1")))

    w = (F.when(F.col("ax2") < F.col("ax1"), 1.0).otherwise(-1.0)
         * F.when(F.col("bx2") < F.col("bx1"), 1.0).otherwise(-1.0))
    j = j.select(*a_key, *b_key, (F.col("_hi") - F.col("_lo")).alias("_dx"),
                 y_at("a", "_lo").alias("_el"), y_at("a", "_hi").alias("_eh"),
                 y_at("b", "_lo").alias("_fl"), y_at("b", "_hi").alias("_fh"), w.alias("_w"))
    dl, dh = F.col("_el") - F.col("_fl"), F.col("_eh") - F.col("_fh")
    # Where the edges cross inside the interval, t is the crossing as a fraction of it.
    t = dl / (dl - dh)
    y_cross = F.col("_el") + (F.col("_eh") - F.col("_el")) * t
    no_cross = F.col("_dx") * (F.least("_el", "_fl") + F.least("_eh", "_fh")) / 2
    crossing = F.col("_dx") * (t * (F.least("_el", "_fl") + y_cross)
                               + (F.lit(1.0) - t) * (y_cross + F.least("_eh", "_fh"))) / 2
    piece = F.col("_w") * F.when(dl * dh >= 0, no_cross).otherwise(crossing)
    overlap = j.groupBy(*a_key, *b_key).agg(
        F.sum(piece).alias("overlap"), F.sum(F.abs(piece)).alias("_moved"))
    areas_a = polygon_area(a, a_key).withColumnRenamed("area", "a_area")
    areas_b = polygon_area(b, b_key).withColumnRenamed("area", "b_area")
    return (overlap.filter(F.col("overlap") > OVERLAP_ERROR * F.col("_moved"))
            .join(areas_a, a_key).join(areas_b, b_key)
            .select(*a_key, *b_key, "overlap", "a_area", "b_area"))


def polygon_area(df: DataFrame, key: list[str]) -> DataFrame:
    return with_oriented_edges(df, key, "p").select(*key, F.col("p_area").alias("area"))


# --------------------------------------------------------------------------- lattices

def lattice_spec(cells: DataFrame) -> Column:
    """Origin and spacing of a regular lattice from its rows' (ix, iy, lon, lat).

    One aggregate over the lattice rows, returned as a scalar-subquery struct with
    fields ``x0, dx, y0, dy`` (evaluated once, attached to rows without a join).
    """
    # A lattice of one row or column has no spacing of its own; one degree serves.
    one = F.lit(1.0)
    dx = F.coalesce(F.try_divide(F.max("lon") - F.min("lon"), F.max("ix") - F.min("ix")), one)
    dy = F.coalesce(F.try_divide(F.max("lat") - F.min("lat"), F.max("iy") - F.min("iy")), one)
    spec = cells.agg(dx.alias("dx"), dy.alias("dy"), F.min("lon").alias("lon0"),
                     F.min("ix").alias("ix0"), F.min("lat").alias("lat0"),
                     F.min("iy").alias("iy0"))
    return spec.select(F.struct(
        (F.col("lon0") - F.col("ix0") * F.col("dx")).alias("x0"), F.col("dx"),
        (F.col("lat0") - F.col("iy0") * F.col("dy")).alias("y0"), F.col("dy"))).scalar()


def with_lattice(df: DataFrame, lattice: DataFrame) -> DataFrame:
    """``df`` with the ``x0, dx, y0, dy`` columns of :func:`lattice_spec` of ``lattice``."""
    spec = lattice_spec(lattice)
    return df.withColumns({k: spec.getField(k) for k in ("x0", "dx", "y0", "dy")})


def lattice_cell(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Lattice cell holding a point, half-open with west and south edges inclusive.

    Needs the ``x0, dx, y0, dy`` columns of :func:`with_lattice`.
    """
    ix = F.floor((lon - F.col("x0")) / F.col("dx") + F.lit(0.5)).cast("int")
    iy = F.floor((lat - F.col("y0")) / F.col("dy") + F.lit(0.5)).cast("int")
    return ix, iy


def bilinear_corners(lon: Column, lat: Column) -> Column:
    """The four (ix, iy, weight) corners around a point; a point on a lattice line uses
    that line twice with zero weight on the far side. Needs :func:`with_lattice`."""
    fx = (lon - F.col("x0")) / F.col("dx")
    fy = (lat - F.col("y0")) / F.col("dy")
    i0, j0 = F.floor(fx).cast("int"), F.floor(fy).cast("int")
    tx, ty = fx - i0, fy - j0
    i1 = F.when(tx == 0, i0).otherwise(i0 + 1)
    j1 = F.when(ty == 0, j0).otherwise(j0 + 1)

    def corner(i, j, w):
        return F.struct(i.alias("cix"), j.alias("ciy"), w.alias("w"))

    one = F.lit(1.0)
    return F.array(corner(i0, j0, (one - tx) * (one - ty)), corner(i1, j0, tx * (one - ty)),
                   corner(i0, j1, (one - tx) * ty), corner(i1, j1, tx * ty))


def zonal_stats(values: DataFrame, labels: DataFrame, key: str, t: str, value: str) -> DataFrame:
    """Per zone and time: labelled cell rows, mean and exact median of non-null values."""
    joined = values.join(labels, key)
    group = ["place_code", t]
    stats = joined.groupBy(*group).agg(F.count(F.lit(1)).alias("n_cells"), F.avg(value).alias("mean"))
    return stats.join(exact_median(joined, group, value), group, "left")


def exact_median(rows: DataFrame, group: list[str], value: str, width: float = 1.0) -> DataFrame:
    """Exact ``median`` of the non-null values of each group, however large it is.

    Values are first counted per range of ``width``; only the one or two ranges that hold the
    middle are then looked at value by value, so no task holds the values of a whole group.
    """
    counts = (rows.filter(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.col("_v") / width)))
    ranges = counts.groupBy(*group, "_range").agg(F.sum("_n").alias("_in"))
    whole = Window.partitionBy(*group)
    total, upto = F.sum("_in").over(whole), F.sum("_in").over(whole.orderBy("_range"))
    # The two middle ranks, counted from 1; they are the same in groups of odd size.
    middle = (ranges.select(*group, "_range", (upto - F.col("_in")).alias("_before"), upto.alias("_upto"),
                            F.ceil(total / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high"))
              .filter((F.col("_before") < F.col("_high")) & (F.col("_upto") >= F.col("_low")))
              .drop("_upto"))
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_range").orderBy("_v"))
    near = counts.join(middle, [*group, "_range"]).withColumn("_rank", rank)
    lower = F.min(F.when(F.col("_rank") >= F.col("_low"), F.col("_v")))
    upper = F.min(F.when(F.col("_rank") >= F.col("_high"), F.col("_v")))
    return near.groupBy(*group).agg(((lower + upper) / 2).alias("median"))


def zonal_fraction(values: DataFrame, labels: DataFrame, keys: list[str], group: list[str],
                   passes: Column) -> DataFrame:
    """Per group and zone: all labelled cells, those passing, and the percentage.

    Missing values count in the denominator and never pass.
    """
    joined = values.join(labels, keys)
    agg = joined.groupBy(*group, "place_code").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.coalesce(passes, F.lit(False)), F.lit(1))).alias("n_pass"))
    return agg.withColumn("pct", F.lit(100.0) * F.col("n_pass") / F.col("n_cells"))
