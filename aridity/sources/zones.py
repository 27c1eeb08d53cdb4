"""GeoJSON polygons → typed multipolygon columns with bounding boxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POLY_SCHEMA = "struct<coordinates: array<array<array<double>>>>"
_MULTI_SCHEMA = "struct<coordinates: array<array<array<array<double>>>>>"


def parse_geometry(text: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text → parts → rings → struct(x, y).

    A Polygon becomes a MultiPolygon of one part. Anything unparsable, empty, or with a
    vertex lacking two coordinates gives NULL.
    """
    kind = F.get_json_object(text, "$.type")
    poly = F.from_json(text, _POLY_SCHEMA).getField("coordinates")
    multi = F.from_json(text, _MULTI_SCHEMA).getField("coordinates")
    raw = F.when(kind == "Polygon", F.array(poly)).when(kind == "MultiPolygon", multi)
    typed = F.transform(raw, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y")))))
    ok = F.forall(typed, lambda part: (F.size(part) > 0) & F.forall(
        part, lambda ring: (F.size(ring) >= 4) & F.forall(
            ring, lambda v: v["x"].isNotNull() & v["y"].isNotNull())))
    return F.when((F.size(typed) > 0) & ok, typed)


def with_bbox(df: DataFrame, geom: str = "geom") -> DataFrame:
    pts = F.flatten(F.flatten(F.col(geom)))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return df.select("*", F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                     F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


ZONE_COLUMNS = ["place_code", "parent_code", "name", "admin_level", "country", "geom",
                "xmin", "ymin", "xmax", "ymax"]


def _parsed(zones: DataFrame, admin_level: int | None) -> DataFrame:
    if admin_level is not None:
        zones = zones.filter(F.col("admin_level") == admin_level)
    return zones.withColumn("geom", parse_geometry(F.col("geometry")))


def zone_scan(zones: DataFrame, admin_level: int | None = 2) -> DataFrame:
    """Zones of one admin level with typed geometry and bounding box; unusable
    geometry is dropped (see :func:`zone_scan_rejects`)."""
    parsed = _parsed(zones, admin_level).filter(F.col("geom").isNotNull())
    return with_bbox(parsed).select(*ZONE_COLUMNS)


def zone_scan_rejects(zones: DataFrame, admin_level: int | None = 2) -> DataFrame:
    """Zones whose geometry is missing or unparsable, with the reason."""
    parsed = _parsed(zones, admin_level).filter(F.col("geom").isNull())
    reason = F.when(F.col("geometry").isNull(), F.lit("no_geometry")).otherwise(
        F.lit("unparsable_geometry"))
    return parsed.select("place_code", "admin_level", "country", reason.alias("reason"))


def polygon_scan(df: DataFrame, keep: list[str]) -> DataFrame:
    """Any table with a GeoJSON ``geometry`` column → typed geometry and box."""
    parsed = df.withColumn("geom", parse_geometry(F.col("geometry"))) \
        .filter(F.col("geom").isNotNull())
    return with_bbox(parsed).select(*keep, "geom", "xmin", "ymin", "xmax", "ymax")
