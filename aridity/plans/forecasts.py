"""Jobs over seasonal forecasts: current grid, text deliveries, catalogues, regridding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.operators import spatial
from aridity.operators import timeaxis as ta
from aridity.operators import verify as vf
from aridity.operators.dims import with_calendar
from aridity.plans.common import cell_places, forecasts, grid, monthly_series, table
from aridity.sources import catalog, cpt
from aridity.sources.zones import zone_scan

BANDS = ["below", "normal", "above", "prec"]
# Lengths in months of the seasons that forecasts target.
SEASONS = [1, 3]
# Monthly as-of dates of the issue lookup.
AS_OF_RANGE = ("2017-01-01", "2025-01-01")


def forecast_current(spark: SparkSession, root: str) -> DataFrame:
    """Current tercile forecast per issue, lead and cell; missing values as NULL."""
    return forecasts(spark, root)


def forecast_window(spark: SparkSession, root: str) -> DataFrame:
    """Target months and season label of every issue and lead."""
    return ta.forecast_window(table(spark, root, "forecast_grid", ["issue", "lead"]))


def cpt_forecast_scan(spark: SparkSession, root: str) -> DataFrame:
    """Forecast text deliveries as one row per file, category and grid point."""
    return cpt.cpt_forecast_scan(table(spark, root, "forecast_files"))


def cpt_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries rejected as empty, and malformed blocks."""
    return cpt.cpt_rejects(table(spark, root, "forecast_files"))


def cpt_series_scan(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries as one dated series per grid point and category."""
    return cpt.cpt_series_scan(table(spark, root, "forecast_files"))


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries by target season, issue month and region, with size flags."""
    return catalog.file_catalog(table(spark, root, "forecast_files",
                                      ["file_name", "received_at", "size_bytes"]))


def latest_issue(spark: SparkSession, root: str) -> DataFrame:
    """Newest usable issue per region on or before each monthly as-of date."""
    cat = catalog.file_catalog(table(spark, root, "forecast_files",
                                     ["file_name", "received_at", "size_bytes"]))
    return catalog.latest_issue(cat, *AS_OF_RANGE)


def link_catalog(spark: SparkSession, root: str, pattern: str = r"https?://") -> DataFrame:
    """First link matching ``pattern`` per stored page, deduplicated."""
    return catalog.link_catalog(table(spark, root, "pages", ["page_id", "html"]), pattern)


def grid_export(spark: SparkSession, root: str) -> DataFrame:
    """Forecast bands as dense north-up row arrays per issue and lead."""
    fc = forecasts(spark, root)
    ext = fc.groupBy("issue", "lead").agg(
        F.min("ix").alias("ix_min"), F.max("ix").alias("ix_max"),
        F.min("iy").alias("iy_min"), F.max("iy").alias("iy_max"))
    cells = fc.select("issue", "lead", "ix", "iy", F.inline(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).cast("double").alias("v")) for b in BANDS])))
    rows = cells.groupBy("issue", "lead", "band", "iy").agg(
        F.map_from_entries(F.collect_list(F.struct("ix", "v"))).alias("m"))
    frame = ext.select("issue", "lead", "ix_min", "ix_max", "iy_max",
                       F.explode(F.sequence("iy_min", "iy_max")).alias("iy"),
                       F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("band"))
    out = frame.join(rows, ["issue", "lead", "band", "iy"], "left")
    values = F.transform(F.sequence("ix_min", "ix_max"),
                         lambda i: F.try_element_at(F.col("m"), i))
    return out.select("issue", "lead", "band", (F.col("iy_max") - F.col("iy")).alias("row"),
                      values.alias("values"))


def clip_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Forecast cells inside the zones' total bounds, rounded outward to whole degrees."""
    zones = zone_scan(table(spark, root, "zones"), None)
    # One aggregate over the zones, used as a scalar subquery (no join).
    b = zones.agg(F.struct(F.floor(F.min("xmin")).alias("x0"), F.ceil(F.max("xmax")).alias("x1"),
                           F.floor(F.min("ymin")).alias("y0"), F.ceil(F.max("ymax")).alias("y1"))
                  ).scalar()
    fc = forecasts(spark, root)
    inside = fc.filter(F.col("lon").between(b.getField("x0"), b.getField("x1"))
                       & F.col("lat").between(b.getField("y0"), b.getField("y1")))
    return inside.select("issue", "lead", "ix", "iy", "lon", "lat", "below", "normal",
                         "above", "prec")


def _lead1(spark: SparkSession, root: str) -> DataFrame:
    return forecasts(spark, root).filter(F.col("lead") == 1)


def _grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "grid_monthly", ["cell_id", "lat", "lon"]).distinct()


def _cell_centres(spark: SparkSession, root: str) -> DataFrame:
    """One centre per grid cell: that of its newest row."""
    rows = table(spark, root, "grid_monthly", ["cell_id", "lat", "lon", "version", "loaded_at"])
    return (rows.groupBy("cell_id").agg(F.max(F.struct("loaded_at", "version", "lat", "lon")).alias("_r"))
            .select("cell_id", "_r.lat", "_r.lon"))


def _cells_on_lattice(cells: DataFrame, fc: DataFrame) -> DataFrame:
    """Each grid cell with the forecast lattice cell holding its centre."""
    on = spatial.with_lattice(cells, fc)
    ix, iy = spatial.lattice_cell(F.col("lon"), F.col("lat"))
    return on.select("cell_id", ix.alias("ix"), iy.alias("iy"))


def regrid_bilinear(spark: SparkSession, root: str) -> DataFrame:
    """Bilinear resampling of lead-1 seasonal rain onto the grid cell centres.

    Each target yields its four lattice corners; each (issue, target) is an output row, and
    the corner values arrive by an equi-join on (issue, ix, iy). A cell that the record
    places at several centres is a target at each of them.
    """
    fc = _lead1(spark, root)
    targets = spatial.with_lattice(_grid_cells(spark, root), fc)
    corners = targets.select("cell_id", "lat", "lon", F.inline(spatial.bilinear_corners(
        F.col("lon"), F.col("lat"))))
    issues = fc.groupBy("issue").agg(
        F.min("ix").alias("ix_min"), F.max("ix").alias("ix_max"),
        F.min("iy").alias("iy_min"), F.max("iy").alias("iy_max"))
    values = fc.select("issue", F.col("ix").alias("cix"), F.col("iy").alias("ciy"),
                       F.col("prec").alias("v"))
    per_issue = with_calendar(corners, issues, ["issue", "ix_min", "ix_max", "iy_min", "iy_max"])
    joined = per_issue.join(values, ["issue", "cix", "ciy"], "left")
    inside = (F.col("cix").between(F.col("ix_min"), F.col("ix_max"))
              & F.col("ciy").between(F.col("iy_min"), F.col("iy_max")))
    agg = joined.groupBy("issue", "cell_id", "lat", "lon").agg(
        F.sum(F.col("w") * F.col("v")).alias("_s"),
        F.count_if(inside & F.col("v").isNotNull()).alias("_n"))
    return agg.select("issue", "cell_id", F.when(F.col("_n") == 4, F.col("_s")).alias("value"))


def forecast_deficit(spark: SparkSession, root: str) -> DataFrame:
    """Lead-1 seasonal rain below its lower tercile, or below its mean by more than 2 mm."""
    fc = _lead1(spark, root).select("issue", "ix", "iy", "prec")
    w = Window.partitionBy("ix", "iy", F.month("issue"))
    s = fc.withColumn("_mean", F.avg("prec").over(w)) \
        .withColumn("_q33", F.percentile(F.col("prec"), 0.33).over(w))
    d_q = F.col("prec") - F.col("_q33")
    d_m = F.col("_mean") - F.col("prec")
    return s.select("issue", "ix", "iy", "prec", F.when(d_q < 0, d_q).alias("below_q33"),
                    F.when(d_m > 2, d_m).alias("below_mean"))


def forecast_bias(spark: SparkSession, root: str) -> DataFrame:
    """Observed mean seasonal rain minus the mean of positive lead-1 forecasts per cell."""
    fc = _lead1(spark, root)
    cells = _cells_on_lattice(_cell_centres(spark, root), fc)
    pairs = cells.join(fc.select("issue", "ix", "iy", "prec"), ["ix", "iy"])
    series = monthly_series(spark, root, ("precip",), ())
    obs = series.select("cell_id", "month", ta.trailing_sum(
        F.col("precip"), ["cell_id"], "month", 3).alias("obs"))
    per = pairs.withColumn("month", F.add_months("issue", 3)).join(obs, ["cell_id", "month"], "left")
    out = per.groupBy("cell_id").agg(
        F.avg("obs").alias("obs_mean"),
        F.avg(F.when(F.col("prec") > 0, F.col("prec"))).alias("fc_mean"))
    return out.withColumn("bias", F.col("obs_mean") - F.col("fc_mean"))


def forecast_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How often forecast dry seasons came true, per lead and class of probability.

    A season was dry when its observed total lies below the 0.33 quantile of the cell's totals
    over the same calendar months. Totals and quantiles are windows over each cell's series;
    forecasts meet them on the lattice cell and the length and last month of the season.
    """
    fc = forecasts(spark, root).filter(F.col("below").isNotNull())
    first, last = ta.target_months(F.col("issue"), F.col("lead"))
    length = F.months_between(last, first).cast("int") + 1
    fc = fc.select("lead", "ix", "iy", length.alias("months"), last.alias("month"), "below")
    series = monthly_series(spark, root, ("precip",), ())
    totals = series.select("cell_id", "month", "period", *[
        ta.trailing_sum(F.col("precip"), ["cell_id"], "month", n).alias(f"t{n}") for n in SEASONS])
    same_months = Window.partitionBy("cell_id", "period")
    seasons = totals.select("cell_id", "month", F.array(*[
        F.struct(F.lit(n).alias("months"), F.col(f"t{n}").alias("total"),
                 F.percentile(f"t{n}", 0.33).over(same_months).alias("limit"))
        for n in SEASONS]).alias("_seasons"))
    seasons = seasons.select("cell_id", "month", F.inline("_seasons")).filter(F.col("total").isNotNull())
    cells = _cells_on_lattice(cell_places(spark, root), forecasts(spark, root))
    observed = seasons.join(cells, "cell_id").select(
        "ix", "iy", "months", "month", (F.col("total") < F.col("limit")).alias("dry"))
    return vf.reliability(fc.join(observed, ["ix", "iy", "months", "month"]), "lead", "below", "dry")


def last_issue(spark: SparkSession, root: str):
    """The newest forecast issue, as a scalar subquery column."""
    return table(spark, root, "forecast_grid", ["issue"]).agg(F.max("issue")).scalar()


def splice_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Observed monthly rain with the last issue's lead-1 seasonal forecast appended,
    split evenly over its three months; an observed value wins where one exists."""
    fc_last = _lead1(spark, root).filter(F.col("issue") == last_issue(spark, root))
    cells = _cells_on_lattice(_cell_centres(spark, root), fc_last)
    fmonths = cells.join(fc_last.select("issue", "ix", "iy", "prec"), ["ix", "iy"]).select(
        "cell_id", F.explode(F.array(*[F.add_months("issue", k) for k in (1, 2, 3)]))
        .alias("month"), (F.col("prec") / 3).alias("fprec"), F.lit(True).alias("_fc"))
    obs = grid(spark, root, ["precip"]).select("cell_id", "month", "precip", F.lit(True).alias("_obs"))
    both = obs.join(fmonths, ["cell_id", "month"], "full_outer")
    use_obs = F.col("precip").isNotNull() | F.col("_fc").isNull()
    return both.select("cell_id", "month",
                       F.when(use_obs, F.col("precip")).otherwise(F.col("fprec")).alias("precip"),
                       F.when(use_obs, F.lit("obs")).otherwise(F.lit("forecast")).alias("source"))
