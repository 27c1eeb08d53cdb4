"""Drought triggers and impact: zone rules, people affected, alerts, roll-ups.

Thresholds are compared in integers where a share "at the limit" must fire
(``100·n_pass >= area_pct·n_cells``), so floating-point rounding never flips a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridity.operators import spatial
from aridity.operators.dims import with_calendar
from aridity.operators.timeaxis import ZERO_OUTLOOK_LEAD

# Country trigger settings: cell probability (percent) a forecast cell must exceed, and
# the share of a zone's cells (percent) that must do so.
COUNTRY_SETTINGS = [
    ("ETH", 45.0, 30),
    ("KEN", 45.0, 30),
    ("UGA", 30.0, 10),
    ("ZMB", 45.0, 30),
]
# Zone-mean probability above which the probability trigger fires.
MEAN_PROBABILITY_THRESHOLD = 40.0
INDICATORS = ["population_affected", "alert_threshold"]


def country_settings(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("country", T.StringType()),
                           T.StructField("cell_prob", T.DoubleType()),
                           T.StructField("area_pct", T.IntegerType())])
    return spark.createDataFrame(COUNTRY_SETTINGS, schema)


def share_at_least(n_pass: str, n_cells: str, pct) -> F.Column:
    """``100·n_pass >= pct·n_cells`` without a floating-point division."""
    pct_col = pct if isinstance(pct, F.Column) else F.lit(pct)
    return F.col(n_pass) * 100 >= pct_col * F.col(n_cells)


def dry_members(members: DataFrame, quantile: float) -> DataFrame:
    """Percent of forecast members drier than the hindcast, per issue, lead and cell, as ``below``.

    The limit is the ``quantile`` of the hindcast totals of the same cell, lead and calendar
    month of issue. Members without a total do not count; ``below`` is NULL without a hindcast.
    """
    run = Window.partitionBy("cell_id", "lead", F.month("issue"))
    past = F.when(F.col("hindcast"), F.col("prec"))
    return (members.filter(F.col("prec").isNotNull())
            .withColumn("_limit", F.percentile(past, quantile).over(run))
            .filter(~F.col("hindcast"))
            .groupBy("cell_id", "lead", "issue")
            .agg((F.lit(100.0) * F.avg((F.col("prec") < F.col("_limit")).cast("int"))).alias("below")))


def area_trigger(fc: DataFrame, labels: DataFrame, zone_country: DataFrame,
                 settings: DataFrame, cell: tuple[str, ...] = ("ix", "iy")) -> DataFrame:
    """Per issue, lead and zone: percent of labelled cells whose ``below`` exceeds the
    country's cell probability; fires when that share reaches the country's area ratio.
    ``cell`` names the columns that identify a cell."""
    lab = labels.join(zone_country, "place_code").join(F.broadcast(settings), "country")
    joined = fc.select("issue", "lead", *cell, "below").join(lab, list(cell))
    # Keyed by (issue, lead, zone) only, so joins on that key downstream reuse this
    # aggregate's partitioning; country and area ratio are constant per zone.
    agg = joined.groupBy("issue", "lead", "place_code").agg(
        F.first("country").alias("country"), F.first("area_pct").alias("area_pct"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.coalesce(F.col("below") > F.col("cell_prob"), F.lit(False))).alias("n_pass"))
    return agg.select(
        "issue", "lead", "place_code", "country",
        (F.lit(100.0) * F.col("n_pass") / F.col("n_cells")).alias("pct"),
        F.when(share_at_least("n_pass", "n_cells", F.col("area_pct")), 1).otherwise(0)
        .alias("triggered"))


def probability_trigger(fc: DataFrame, zones: DataFrame,
                        threshold: float = MEAN_PROBABILITY_THRESHOLD) -> DataFrame:
    """Zone mean of ``below`` over strictly contained cell centres; fires strictly above
    ``threshold`` (a NULL mean never fires)."""
    cells = fc.select("ix", "iy", "lon", "lat").distinct()
    inside = spatial.points_in_zones(cells, zones, "lon", "lat", "strict").select(
        "ix", "iy", "place_code")
    joined = fc.select("issue", "lead", "ix", "iy", "below").join(inside, ["ix", "iy"])
    agg = joined.groupBy("issue", "lead", "place_code").agg(F.avg("below").alias("mean_prob"))
    return agg.withColumn("triggered", F.when(F.col("mean_prob") > threshold, 1).otherwise(0))


def population_affected(population: DataFrame, triggers: DataFrame,
                        issue_leads: DataFrame) -> DataFrame:
    """Population × trigger for every issue, lead and zone with population.

    Every (issue, lead) × zone is an output row.
    """
    grid = with_calendar(population.select("place_code", "population"), issue_leads,
                         ["issue", "lead"])
    t = triggers.select("issue", "lead", "place_code", "triggered")
    joined = grid.join(t, ["issue", "lead", "place_code"], "left")
    return joined.select("issue", "lead", "place_code", "population",
                         (F.col("population") * F.coalesce(F.col("triggered"), F.lit(0)))
                         .alias("affected"))


def affected_share(affected: DataFrame, zones: DataFrame) -> DataFrame:
    """Affected people over population per level-1 parent, as a fraction."""
    parents = zones.select("place_code", "parent_code")
    agg = (affected.join(parents, "place_code")
           .groupBy("issue", "lead", F.col("parent_code").alias("place_code"))
           .agg(F.sum("affected").alias("affected"), F.sum("population").alias("population")))
    return agg.withColumn("share", F.when(F.col("population") > 0,
                                          F.col("affected") / F.col("population"))
                          .otherwise(F.lit(0.0)))


def alert_flag(amount: F.Column) -> F.Column:
    return F.when(F.coalesce(amount > 0, F.lit(False)), 1).otherwise(0)


def alert_threshold(affected: DataFrame) -> DataFrame:
    return affected.select("issue", "lead", "place_code",
                           alert_flag(F.col("affected")).alias("alert"))


def zero_outlook(plan: DataFrame, zones2: DataFrame) -> DataFrame:
    """Zero affected and no alert in every level-2 zone for far leads of the plan."""
    far = plan.filter(F.col("lead") >= ZERO_OUTLOOK_LEAD)
    rows = far.join(zones2.select("country", "place_code"), "country")
    return rows.select("country", "season", "run_month", "lead", "place_code",
                       F.explode(F.array(*[F.lit(i) for i in INDICATORS])).alias("indicator"),
                       F.lit(0.0).alias("amount"))


def admin_hierarchy(zones: DataFrame) -> DataFrame:
    """adm2 → adm1 → adm0 codes for every level-2 zone."""
    l2 = zones.filter(F.col("admin_level") == 2)
    l1 = zones.filter(F.col("admin_level") == 1).select(
        F.col("place_code").alias("adm1"), F.col("parent_code").alias("adm0"))
    return (l2.select(F.col("place_code").alias("adm2"), F.col("parent_code").alias("adm1"), "name")
            .join(l1, "adm1", "left")
            .select("adm2", "adm1", "adm0", "name"))


def admin_rollup(affected: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Affected and population summed to admin levels 2, 1 and 0 per issue and lead,
    with one grouping-sets aggregate (one shuffle for all levels)."""
    j = affected.join(hierarchy.select("adm2", "adm1", "adm0"),
                      affected["place_code"] == hierarchy["adm2"])
    agg = j.groupingSets(
        [["issue", "lead", "adm0", "adm1", "adm2"], ["issue", "lead", "adm0", "adm1"],
         ["issue", "lead", "adm0"]],
        "issue", "lead", "adm0", "adm1", "adm2",
    ).agg(F.sum("affected").alias("affected"), F.sum("population").alias("population"),
          (F.grouping("adm1") * 2 + F.grouping("adm2")).alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    code = F.when(F.col("_g") == 0, F.col("adm2")).when(F.col("_g") == 1, F.col("adm1")) \
        .otherwise(F.col("adm0"))
    return agg.select("issue", "lead", level.alias("admin_level"), code.alias("place_code"),
                      "affected", "population")


def combine_triggers(spi: DataFrame, prob: DataFrame) -> DataFrame:
    """Either-or and both scenarios of the SPI and probability triggers per zone."""
    right = prob.select("place_code", F.col("triggered").alias("prob_triggered"))
    j = spi.select("place_code", F.col("triggered").alias("spi_triggered")) \
        .join(right, "place_code", "left") \
        .withColumn("prob_triggered", F.coalesce("prob_triggered", F.lit(0)))
    return j.select("place_code", "spi_triggered", "prob_triggered",
                    F.greatest("spi_triggered", "prob_triggered").alias("one"),
                    F.least("spi_triggered", "prob_triggered").alias("both"))


def gate_by_station(exposure: DataFrame, mapping: DataFrame, station_flags: DataFrame) -> DataFrame:
    """Keep a zone's exposure only when it maps to a station that is present and
    triggered; unmapped zones, ``no_station`` and absent or quiet stations give 0."""
    m = mapping.select("place_code", "station")
    f = station_flags.select("issue", "lead", "station",
                             F.col("trigger").alias("station_trigger"))
    j = exposure.join(m, "place_code", "left").join(f, ["issue", "lead", "station"], "left")
    ok = (F.col("station").isNotNull() & (F.col("station") != "no_station")
          & (F.coalesce(F.col("station_trigger"), F.lit(0)) == 1))
    reason = (F.when(F.col("station").isNull(), F.lit("unmapped"))
              .when(F.col("station") == "no_station", F.lit("no_station"))
              .when(F.col("station_trigger").isNull(), F.lit("station_absent"))
              .when(F.col("station_trigger") != 1, F.lit("station_quiet")))
    return j.select("issue", "lead", "place_code", "station",
                    F.when(ok, F.col("affected")).otherwise(F.lit(0.0)).alias("affected"),
                    reason.alias("gate"))


def raster_exposure(cells: DataFrame, labels: DataFrame, keys: list[str], group: list[str],
                    zones: DataFrame, hazard: str = "hazard", population: str = "cell_pop",
                    weight: float = 1.0, hazard_min: float = 0.9) -> DataFrame:
    """Σ population × weight over cells whose hazard is at least ``hazard_min``, per
    group and zone; zones without such a cell get 0."""
    hit = cells.join(labels, keys).filter(F.col(hazard) >= hazard_min)
    sums = hit.groupBy(*group, "place_code").agg(
        F.sum(F.col(population) * F.lit(weight)).alias("exposed"))
    frame = with_calendar(zones.select("place_code"), cells, group)
    return frame.join(sums, [*group, "place_code"], "left").select(
        *group, "place_code", F.coalesce("exposed", F.lit(0.0)).alias("exposed"))
