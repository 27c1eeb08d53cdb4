"""Jobs of the monthly drought outlook: zones, cell labels, triggers, people affected,
alerts, roll-ups and the dashboard documents.

The flagship :func:`drought_outlook` is one lazy plan for every country, season, issue
and lead: the season calendar becomes rows (joined to issues on the calendar month),
the forecast cells are labelled with zones once, and every trigger is a ``groupBy`` of
labelled cells. Nothing loops on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.functions.codes import normalize_place_code
from aridity.operators import clean
from aridity.operators import indices as I
from aridity.operators import spatial
from aridity.operators import timeaxis as ta
from aridity.operators import triggers as tr
from aridity.operators import verify as vf
from aridity.plans.climate import precip_sums
from aridity.plans.common import cell_places, forecasts, grid, level2_zones, population, table
from aridity.plans.forecasts import last_issue, splice_forecast
from aridity.sources import sinks
from aridity.sources.zones import zone_scan as _zone_scan
from aridity.sources.zones import zone_scan_rejects

# Crop group selected by :func:`season_filter`.
DEFAULT_CROP_GROUP = 3


def zone_scan(spark: SparkSession, root: str, admin_level: int = 2) -> DataFrame:
    """Zones of one admin level as typed multipolygons with bounding boxes."""
    return _zone_scan(table(spark, root, "zones"), admin_level)


def zone_rejects(spark: SparkSession, root: str, admin_level: int = 2) -> DataFrame:
    """Zones of one admin level without usable geometry, with the reason."""
    return zone_scan_rejects(table(spark, root, "zones"), admin_level)


def zones_level2(spark: SparkSession, root: str) -> DataFrame:
    """All level-2 zone rows (with or without geometry)."""
    return table(spark, root, "zones").filter(F.col("admin_level") == 2)


def forecast_cells(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "forecast_grid", ["ix", "iy", "lon", "lat"]).distinct()


def forecast_labels(spark: SparkSession, root: str) -> DataFrame:
    """(ix, iy, place_code) for every forecast cell whose centre lies in a level-2 zone."""
    return spatial.rasterize_zones(forecast_cells(spark, root), level2_zones(spark, root),
                                   ["ix", "iy"])


def rasterize_zones(spark: SparkSession, root: str) -> DataFrame:
    """One level-2 zone label per forecast cell centre."""
    return forecast_labels(spark, root)


def clip_to_zones(spark: SparkSession, root: str) -> DataFrame:
    """Monthly grid cells whose centre lies inside or on the border of a level-2 zone."""
    cells = table(spark, root, "grid_monthly", ["cell_id", "lat", "lon"])
    return spatial.clip_to_zones(cells, level2_zones(spark, root), "cell_id")


def grid_labels(spark: SparkSession, root: str) -> DataFrame:
    """The level-2 zone of each monthly grid cell, by its centre in its newest month."""
    return spatial.rasterize_zones(cell_places(spark, root), level2_zones(spark, root), ["cell_id"])


def zonal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and exact median of monthly grid rain per level-2 zone and month."""
    values = grid(spark, root, ["precip"]).select("cell_id", "month", "precip")
    return spatial.zonal_stats(values, grid_labels(spark, root), "cell_id", "month", "precip")


# Probability a forecast cell's below-normal category must exceed in zonal_fraction.
FRACTION_CELL_PROBABILITY = 45.0


def zonal_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each zone's forecast cells with below-normal probability above 45."""
    fc = forecasts(spark, root).select("issue", "lead", "ix", "iy", "below")
    return spatial.zonal_fraction(fc, forecast_labels(spark, root), ["ix", "iy"],
                                  ["issue", "lead"], F.col("below") > FRACTION_CELL_PROBABILITY)


def _zone_country(spark: SparkSession, root: str) -> DataFrame:
    return zones_level2(spark, root).select("place_code", "country")


def area_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Zones whose share of forecast cells above the country's cell probability reaches
    the country's area ratio, per issue and lead."""
    return tr.area_trigger(forecasts(spark, root), forecast_labels(spark, root),
                           _zone_country(spark, root), tr.country_settings(spark))


def probability_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Zone mean of below-normal probability over strictly contained cell centres."""
    return tr.probability_trigger(forecasts(spark, root), level2_zones(spark, root))


def population_current(spark: SparkSession, root: str) -> DataFrame:
    """One population figure per zone, from its most recent estimate."""
    return population(spark, root)


def _issue_leads(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "forecast_grid", ["issue", "lead"])


def population_affected(spark: SparkSession, root: str) -> DataFrame:
    """People under the area trigger per zone, issue and lead."""
    return tr.population_affected(population(spark, root), area_trigger(spark, root),
                                  _issue_leads(spark, root))


def affected_share(spark: SparkSession, root: str) -> DataFrame:
    """Affected people as a fraction of the population per level-1 zone."""
    return tr.affected_share(population_affected(spark, root), zones_level2(spark, root))


def alert_threshold(spark: SparkSession, root: str) -> DataFrame:
    """1 where anyone is affected, per zone, issue and lead."""
    return tr.alert_threshold(population_affected(spark, root))


def admin_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """adm2, adm1 and adm0 codes of every level-2 zone."""
    return tr.admin_hierarchy(table(spark, root, "zones"))


def admin_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Affected people and population at admin levels 2, 1 and 0."""
    return tr.admin_rollup(population_affected(spark, root), admin_hierarchy(spark, root))


def lead_time_plan(spark: SparkSession, root: str) -> DataFrame:
    """Country × season × run month × lead, with the forecast horizon in days."""
    return ta.lead_time_plan(table(spark, root, "season_calendar"))


def zero_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Zero affected and no alert in every zone for planned leads of four months or more."""
    return tr.zero_outlook(lead_time_plan(spark, root), zones_level2(spark, root))


def season_filter(spark: SparkSession, root: str,
                  crop_group: int = DEFAULT_CROP_GROUP) -> DataFrame:
    """Level-2 zones of one crop group, season label as stored."""
    return zones_level2(spark, root).filter(F.col("crop_group") == crop_group).select(
        "place_code", "country", "crop_group", "crop_season")


def place_code_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every stored place code of the attribute tables, rebuilt as prefix + padded digits."""
    codes = (table(spark, root, "zone_population", ["place_code"])
             .unionByName(table(spark, root, "hotspot_scores", ["place_code"]))
             .unionByName(table(spark, root, "crop_yields", ["place_code"]))
             .filter(F.col("place_code").isNotNull()).distinct())
    return codes.select("place_code", normalize_place_code(F.col("place_code")).alias("code"))


# --------------------------------------------------------------------------- outlook

def outlook(plan: DataFrame, issues: DataFrame, zones2: DataFrame, pop: DataFrame,
            triggers: DataFrame) -> DataFrame:
    """The outlook rows from its parts (see :func:`drought_outlook`).

    ``plan`` joins the issues on the calendar month (an equi-join on run_month), then
    the country's zones on country; near leads take the area trigger by (issue, lead,
    zone), far leads are zero.
    """
    runs = issues.select("issue", F.month("issue").alias("run_month")).distinct().join(
        plan, "run_month")
    near_runs = runs.filter(~F.col("zero_outlook"))
    near = (near_runs.join(zones2.select("place_code", "country"), "country")
            .join(pop.select("place_code", "population"), "place_code")
            .join(triggers.select("issue", "lead", "place_code", "triggered"),
                  ["issue", "lead", "place_code"], "left"))
    affected = F.col("population") * F.coalesce(F.col("triggered"), F.lit(0))
    near = near.select("issue", "country", "season", "lead", "place_code",
                       F.inline(F.array(
                           F.struct(F.lit("population_affected").alias("indicator"),
                                    affected.cast("double").alias("amount")),
                           F.struct(F.lit("alert_threshold").alias("indicator"),
                                    tr.alert_flag(affected).cast("double").alias("amount")))))
    far = (runs.filter(F.col("zero_outlook"))
           .join(zones2.select("place_code", "country"), "country")
           .select("issue", "country", "season", "lead", "place_code",
                   F.explode(F.array(*[F.lit(i) for i in tr.INDICATORS])).alias("indicator"),
                   F.lit(0.0).alias("amount")))
    return near.unionByName(far)


def drought_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The whole monthly outlook for every forecast issue, country, season and lead:
    people affected and alert per level-2 zone, zeros for far leads."""
    return outlook(lead_time_plan(spark, root), _issue_leads(spark, root),
                   zones_level2(spark, root), population(spark, root),
                   area_trigger(spark, root))


def write_outlook(outlook_rows: DataFrame, path: str) -> None:
    """Write the outlook partitioned by country and issue (dynamic partition overwrite,
    so re-running one issue replaces only that issue's folders)."""
    (outlook_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country", "issue").parquet(path))


def exposure_payload(spark: SparkSession, root: str) -> DataFrame:
    """One JSON exposure document per issue, country, lead and indicator."""
    return sinks.exposure_payload(drought_outlook(spark, root))


def lead_time_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per issue and country, the planned leads and whether any zone triggers."""
    return sinks.lead_time_payload(drought_outlook(spark, root))


# --------------------------------------------------------------------------- other triggers

def _raster_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each population cell once; of rows that disagree, the one with most people."""
    return clean.latest_by(table(spark, root, "population_raster"), ["cell_id"], ["population"],
                           ["lon", "lat"])


def raster_exposure(spark: SparkSession, root: str, weight: float = 1.0) -> DataFrame:
    """People on cells whose drought hazard reaches 0.9, per zone, issue and lead.

    Cells belong to the zone that holds their centre. Zones without such a cell get 0.
    """
    people = _raster_cells(spark, root).filter(F.col("population") >= 0)
    zones = level2_zones(spark, root)
    labels = spatial.rasterize_zones(people.select("cell_id", "lon", "lat"), zones, ["cell_id"])
    hazard = (table(spark, root, "hazard_raster").groupBy("cell_id", "issue", "lead")
              .agg(F.max("hazard").alias("hazard")))
    cells = hazard.join(
        people.select("cell_id", F.col("population").alias("cell_pop")), "cell_id")
    return tr.raster_exposure(cells, labels, ["cell_id"], ["issue", "lead"], zones, weight=weight)


# --------------------------------------------------------------------------- SPI trigger

# SPI below which a grid cell counts as dry, and the share of a zone's cells (percent)
# that fires the SPI trigger.
SPI_CELL_THRESHOLD = -1.0
SPI_AREA_PCT = 20


def spi_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Observed rain spliced with the last seasonal forecast → 3-month SPI at the last
    forecast month → share of each zone's cells below -1; fires at 20 %."""
    spliced = splice_forecast(spark, root)
    series = ta.densify(spliced.select("cell_id", "month", "precip"), ["cell_id"], "month",
                        ["precip"])
    x = ta.trailing_sum(I.clip_negative(F.col("precip")), ["cell_id"], "month", 3)
    target = F.add_months(last_issue(spark, root), 3)
    spi = (I.gamma_index(series.withColumn("x", x), ["cell_id"])
           .filter(F.col("month") == target).select("cell_id", "spi"))
    labelled = grid_labels(spark, root).join(spi, "cell_id", "left")
    agg = labelled.groupBy("place_code").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.coalesce(F.col("spi") < SPI_CELL_THRESHOLD, F.lit(False))).alias("n_pass"))
    return agg.select("place_code", target.alias("target_month"),
                      (F.lit(100.0) * F.col("n_pass") / F.col("n_cells")).alias("pct"),
                      F.when(tr.share_at_least("n_pass", "n_cells", SPI_AREA_PCT), 1)
                      .otherwise(0).alias("triggered"))


def spi_trigger_history(spark: SparkSession, root: str) -> DataFrame:
    """The SPI trigger in every month of the observed record, and how often it fires in each
    calendar month."""
    spi = I.gamma_index(precip_sums(spark, root), ["cell_id"]).filter(F.col("x").isNotNull())
    labels = grid_labels(spark, root)
    sizes = labels.groupBy("place_code").agg(F.count(F.lit(1)).alias("n_cells"))
    dry = F.count_if(F.coalesce(F.col("spi") < SPI_CELL_THRESHOLD, F.lit(False)))
    zones = (spi.select("cell_id", "month", "spi").join(labels, "cell_id")
             .groupBy("place_code", "month").agg(dry.alias("n_pass")).join(sizes, "place_code"))
    fired = F.when(tr.share_at_least("n_pass", "n_cells", SPI_AREA_PCT), 1).otherwise(0)
    return zones.select(
        "place_code", "month", (F.lit(100.0) * F.col("n_pass") / F.col("n_cells")).alias("pct"),
        fired.alias("triggered"),
        F.avg(fired).over(Window.partitionBy("place_code", F.month("month"))).alias("fired_share"))


def trigger_skill(spark: SparkSession, root: str) -> DataFrame:
    """How often the forecast trigger was followed by an observed drought, per country and lead."""
    season_end = ta.target_months(F.col("issue"), F.col("lead"))[1]
    forecast = area_trigger(spark, root).select(
        "country", "lead", "place_code", season_end.alias("month"), F.col("triggered").alias("fired"))
    observed = spi_trigger_history(spark, root).select(
        "place_code", "month", F.col("triggered").alias("drought"))
    return vf.trigger_skill(forecast.join(observed, ["place_code", "month"]), ["country", "lead"])


def combine_triggers(spark: SparkSession, root: str) -> DataFrame:
    """The SPI trigger with the probability trigger of the last issue at lead 1, for the
    either (one) and both scenarios."""
    prob = probability_trigger(spark, root)
    last = prob.filter((F.col("lead") == 1) & (F.col("issue") == last_issue(spark, root)))
    return tr.combine_triggers(spi_trigger(spark, root), last)


# --------------------------------------------------------------------------- station gate

def gate_by_station(spark: SparkSession, root: str) -> DataFrame:
    """People affected kept only in zones whose assigned station is present and triggered;
    unmapped zones, zones without a station and absent or quiet stations give 0."""
    assigned = table(spark, root, "zone_stations").withColumnRenamed("station_code", "station")
    flags = (assigned.select("station", F.inline("triggers")).groupBy("issue", "lead", "station")
             .agg(F.max("fc_trigger").alias("trigger")))
    return tr.gate_by_station(population_affected(spark, root), assigned, flags)


# --------------------------------------------------------------------------- ensemble

# Quantile of the hindcast that marks a dry member.
ENSEMBLE_QUANTILE = 0.33


def ensemble_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Drought trigger of the ensemble forecast per issue, lead and zone.

    A cell's probability is the share of forecast members below the 0.33 quantile of its
    hindcast; the country's cell probability and area ratio then decide each zone. One shuffle
    by cell and lead serves the revision merge, the hindcast quantile and the member count.
    """
    raw = table(spark, root, "forecast_members").repartition("cell_id", "lead")
    cells = _raster_cells(spark, root)
    labels = spatial.rasterize_zones(cells.select("cell_id", "lon", "lat"),
                                     level2_zones(spark, root), ["cell_id"])
    return tr.area_trigger(tr.dry_members(clean.members_current(raw), ENSEMBLE_QUANTILE), labels,
                           _zone_country(spark, root), tr.country_settings(spark), ("cell_id",))
