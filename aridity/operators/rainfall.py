"""Rain of zones and revisions of the gridded record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions.calendar import utc_date
from aridity.functions.codes import mask_values

#: Size of a quantile summary. Ranks are then off by well under one percent.
SKETCH_SIZE = 800
QUANTILES = {"q10": 0.1, "q33": 0.33, "q50": 0.5, "q67": 0.67, "q90": 0.9}


def grid_changes(grid: DataFrame) -> DataFrame:
    """What each load day changed in the current rain of a cell and month.

    A day's loads are reduced to their best row first; the state at its end is the best row so far.
    Exact repeats, older versions that arrive late and changes undone within a day change nothing.
    """
    best = F.max(F.struct("version", "loaded_at", "precip")).alias("_best")
    days = grid.groupBy("cell_id", "month", utc_date(F.col("loaded_at")).alias("load_day")).agg(best)
    order = Window.partitionBy("cell_id", "month").orderBy("load_day")
    states = days.select("load_day", "cell_id", "month", F.row_number().over(order).alias("_n"),
                         mask_values(F.max("_best").over(order).getField("precip")).alias("new_precip"))
    states = states.withColumn("old_precip", F.lag("new_precip").over(order))
    return (states.filter((F.col("_n") == 1) | ~F.col("new_precip").eqNullSafe(F.col("old_precip")))
            .select("load_day", "cell_id", "month",
                    F.when(F.col("_n") == 1, "added").otherwise("changed").alias("kind"), "old_precip", "new_precip"))


def driest_seasons(zone_rain: DataFrame, n: int = 10, months: int = 3) -> DataFrame:
    """The ``n`` driest seasons of each zone among those that start in the same calendar month.

    ``zone_rain`` has ``place_code``, ``month`` and ``rain``. Seasons that lack a month are left
    out; ties share a rank and are all kept.
    """
    known = zone_rain.filter("rain is not null")
    series = Window.partitionBy("place_code").orderBy("month")
    season = series.rowsBetween(0, months - 1)
    totals = known.select("place_code", F.col("month").alias("first_month"), F.month("month").alias("period"),
                          F.round(F.sum("rain").over(season), 6).alias("total"),
                          F.lead("month", months - 1).over(series).alias("_last"))
    totals = totals.filter(F.col("_last") == F.add_months("first_month", months - 1)).drop("_last")
    usual = totals.groupBy("place_code", "period").agg(F.avg("total").alias("_usual"))
    rank = F.rank().over(Window.partitionBy("place_code", "period").orderBy("total"))
    return (totals.withColumn("rank", rank).filter(F.col("rank") <= n).join(usual, ["place_code", "period"])
            .select("place_code", "first_month", "period", "total",
                    F.try_divide(100 * F.col("total"), F.col("_usual")).alias("share"), "rank"))


def rain_sketches(cell_rain: DataFrame) -> DataFrame:
    """A quantile summary of the rain of each zone's cells (``place_code``, ``month``, ``precip``)
    per year and calendar month."""
    return (cell_rain.filter("precip is not null")
            .groupBy("place_code", F.year("month").alias("year"), F.month("month").alias("period"))
            .agg(F.count("precip").alias("n"), F.kll_sketch_agg_double("precip", SKETCH_SIZE).alias("sketch")))


def merged_quantiles(sketches: DataFrame) -> DataFrame:
    """Quantiles per zone and calendar month over all years that have a summary."""
    merged = sketches.groupBy("place_code", "period").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    return merged.select("place_code", "period", "n", *[
        F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(c) for c, q in QUANTILES.items()])
