"""The state of every zone in one table, for a situation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.plans import foodsecurity, impact
from aridity.plans.common import population, table
from aridity.plans.forecasts import last_issue

# Leads (months) at which a forecast trigger calls for action.
LEADS = (0, 3)


def zone_situation(spark: SparkSession, root: str) -> DataFrame:
    """One row per level-2 zone: first lead that triggers in the last forecast, people
    affected, cells in rain deficit, food-security phases of the last issue and the highest
    hotspot score. What a zone lacks is NULL."""
    zones = impact.zones_level2(spark, root).dropDuplicates(["place_code"]).select(
        "place_code", "name", "country")
    people = population(spark, root).select("place_code", "population")
    fired = (F.col("issue") == last_issue(spark, root)) & F.col("lead").between(*LEADS) \
        & (F.col("triggered") == 1)
    leads = (impact.area_trigger(spark, root).filter(fired)
             .groupBy("place_code").agg(F.min("lead").alias("first_lead")))
    rain = impact.spi_trigger(spark, root).select("place_code", F.col("pct").alias("spi_pct"))
    last_ipc = F.col("issue") == table(spark, root, "ipc_areas", ["issue"]).agg(F.max("issue")).scalar()
    now = foodsecurity.ipc_history(spark, root).filter(last_ipc).select(
        "place_code", F.col("worst_phase").alias("ipc_now"))
    outlook = foodsecurity.ipc_outlook(spark, root).filter(last_ipc).select(
        "place_code", F.col("ml1").alias("ipc_near"), F.col("ml2").alias("ipc_far"))
    hotspots = (foodsecurity.hotspot_rollup(spark, root).filter(F.col("admin_level") == 2)
                .groupBy("place_code").agg(F.max("score").alias("hotspot")))
    for part in (people, leads, rain, now, outlook, hotspots):
        zones = zones.join(part, "place_code", "left")
    affected = F.when(F.col("first_lead").isNotNull(), F.col("population")) \
        .when(F.col("population").isNotNull(), F.lit(0.0))
    return zones.select("place_code", "name", "country", "population", "first_lead",
                        affected.alias("affected"), "spi_pct", "ipc_now", "ipc_near", "ipc_far",
                        "hotspot")
