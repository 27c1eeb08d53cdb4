"""Jobs on rain per zone and on how the gridded record was revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.operators import rainfall
from aridity.plans.common import GRID_KEYS, grid, table
from aridity.plans.impact import grid_labels
from aridity.session import shared_folder


def cell_rain(spark: SparkSession, root: str) -> DataFrame:
    """Current monthly rain of every grid cell in a level-2 zone."""
    return grid(spark, root, ["precip"]).select("cell_id", "month", "precip").join(grid_labels(spark, root), "cell_id")


def grid_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each load added to or changed in the rainfall record."""
    return rainfall.grid_changes(table(spark, root, "grid_monthly", [*GRID_KEYS, "precip"]))


def driest_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The ten driest three-month seasons of each zone, per calendar month of their start."""
    monthly = cell_rain(spark, root).groupBy("place_code", "month").agg(F.avg("precip").alias("rain"))
    return rainfall.driest_seasons(monthly)


def write_rain_sketches(spark: SparkSession, root: str, path: str, years: list[int] | None = None) -> None:
    """Write the quantile summaries of ``years`` (default: all below ``root``), one folder a year.

    Writing a year again replaces its own summaries. Other years are neither read nor touched, apart
    from the small columns that tell where each cell lies.
    """
    rows = cell_rain(spark, root)
    if years is not None:
        rows = rows.filter(F.year("month").isin(years))
    (rainfall.rain_sketches(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def read_rain_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Rain quantiles per zone and calendar month from all summaries below ``path``."""
    return rainfall.merged_quantiles(spark.read.parquet(path))


def rain_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Rain quantiles per zone and calendar month, by way of one stored summary a year."""
    path = shared_folder(spark)
    write_rain_sketches(spark, root, path)
    return read_rain_quantiles(spark, path)
