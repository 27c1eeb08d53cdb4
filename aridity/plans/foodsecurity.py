"""Jobs over the food-security classification, hotspot scores, drought bulletins and crop
yields, and the verification of alerts against harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.operators import foodsec as fs
from aridity.operators import spatial
from aridity.operators import verify as vf
from aridity.plans.common import level2_zones, population, table
from aridity.sources import sinks
from aridity.sources.zones import polygon_scan

IPC_KEEP = ["area_id", "issue", "product", "phase", "country"]


def ipc_polygons(spark: SparkSession, root: str, products: list[str] | None = None) -> DataFrame:
    """Food-security polygons with typed geometry and bounding boxes; with ``products``, only
    theirs that have a valid phase."""
    areas = table(spark, root, "ipc_areas")
    if products:
        areas = areas.filter(F.col("product").isin(products) & fs.valid_phase(F.col("phase")).isNotNull())
    return polygon_scan(areas, IPC_KEEP)


def zone_intersects(spark: SparkSession, root: str, products: list[str] | None = None) -> DataFrame:
    """(area_id, place_code) for every IPC polygon and level-2 zone sharing a point."""
    return spatial.zone_intersects(ipc_polygons(spark, root, products), ["area_id"],
                                   level2_zones(spark, root), ["place_code"])


def zone_overlay(spark: SparkSession, root: str, products: list[str] | None = None) -> DataFrame:
    """Planar overlap of each IPC polygon with each level-2 zone, and the zone's area."""
    ov = spatial.zone_overlay(ipc_polygons(spark, root, products), ["area_id"],
                              level2_zones(spark, root), ["place_code"])
    return ov.select("area_id", "place_code", "overlap", F.col("b_area").alias("zone_area"),
                     F.try_divide(F.col("overlap"), F.col("b_area")).alias("area_share"))


def dominant_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's largest-overlap IPC polygon per issue and product (ties kept)."""
    return fs.dominant_zone(zone_overlay(spark, root), table(spark, root, "ipc_areas"))


def ipc_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Worst valid near (ML1) and far (ML2) projected phase touching each zone."""
    return fs.ipc_outlook(zone_intersects(spark, root, ["ML1", "ML2"]), table(spark, root, "ipc_areas"))


def ipc_history(spark: SparkSession, root: str) -> DataFrame:
    """Current phase per zone and issue, by worst touching and by largest overlap."""
    return fs.ipc_history(zone_intersects(spark, root, ["CS"]), zone_overlay(spark, root, ["CS"]),
                          table(spark, root, "ipc_areas"))


def ipc_exposed_population(spark: SparkSession, root: str) -> DataFrame:
    """People per phase and issue, with the crisis share against 10 % and 20 %."""
    zones2 = table(spark, root, "zones").filter(F.col("admin_level") == 2)
    return fs.ipc_exposed_population(ipc_history(spark, root), population(spark, root), zones2)


def hotspot_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sector hotspot scores, maximum per zone at admin levels 2, 1 and 0."""
    return fs.hotspot_rollup(table(spark, root, "hotspot_scores"),
                             table(spark, root, "zones")).drop("country")


def bulletin_status(spark: SparkSession, root: str) -> DataFrame:
    """County statuses extracted from drought bulletin tables."""
    return fs.bulletin_status(table(spark, root, "bulletin_cells"))


def bulletin_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Highest bulletin code per document, indicator and zone."""
    zones2 = table(spark, root, "zones").filter(F.col("admin_level") == 2)
    return fs.bulletin_indicators(bulletin_status(spark, root), zones2)


def indicator_payload(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard documents for indicators without a lead time: the near and far IPC
    outlook of the last issue, and the hotspot scores per level."""
    zones = table(spark, root, "zones")
    country = zones.select("place_code", "country")
    ipc = ipc_outlook(spark, root).join(country, "place_code")
    last = table(spark, root, "ipc_areas").filter(F.col("product").isin("ML1", "ML2")).agg(F.max("issue"))
    ipc = ipc.filter(F.col("issue") == last.scalar())
    ipc_rows = ipc.select("country", F.lit(2).alias("admin_level"), "place_code", F.inline(
        F.array(F.struct(F.lit("ipc_ml1").alias("indicator"),
                         F.col("ml1").cast("double").alias("amount")),
                F.struct(F.lit("ipc_ml2").alias("indicator"),
                         F.col("ml2").cast("double").alias("amount")))))
    hot = fs.hotspot_rollup(table(spark, root, "hotspot_scores"), zones).select(
        "country", "admin_level", "place_code",
        F.concat(F.lit("hotspot_"), F.col("sector")).alias("indicator"),
        F.col("score").alias("amount"))
    return sinks.indicator_payload(ipc_rows.unionByName(hot))


# --------------------------------------------------------------------------- yields

def _yields(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "crop_yields")


def yield_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Yield z-score per zone, crop and year, with the anomaly flag below -0.5."""
    return vf.yield_zscore(_yields(spark, root))


def yield_detrended_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Z-score of each yield's gap to its trailing five-year mean."""
    return vf.yield_detrended_anomaly(_yields(spark, root))


def next_year_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's yield in year y with its yield in exactly year y + 1."""
    return vf.next_year_pairs(_yields(spark, root))


def _alert_pairs(spark: SparkSession, root: str) -> DataFrame:
    return vf.alert_pairs(ipc_history(spark, root), vf.yield_zscore(_yields(spark, root)))


def alert_skill(spark: SparkSession, root: str) -> DataFrame:
    """Contingency of October alerts against next-year maize yield drops."""
    return vf.alert_skill(_alert_pairs(spark, root))


def anomaly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of yield z-scores below fixed cuts, and their histogram."""
    return vf.anomaly_distribution(vf.yield_zscore(_yields(spark, root)))


def class_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of next-year yield z-scores per October phase."""
    return vf.class_density(_alert_pairs(spark, root))
