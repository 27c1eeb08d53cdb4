"""Shared inputs of the jobs: checked table reads and the current views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.operators import clean
from aridity.operators.timeaxis import densify
from aridity.sources.tables import read_table
from aridity.sources.zones import zone_scan


def table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, name, columns)


GRID_KEYS = ["cell_id", "month", "version", "loaded_at"]


def grid(spark: SparkSession, root: str, payload: list[str] | None = None) -> DataFrame:
    """Current monthly grid: one row per cell and month (only ``payload`` columns)."""
    cols = None if payload is None else GRID_KEYS + list(payload)
    return clean.grid_current(table(spark, root, "grid_monthly", cols), payload)


def monthly_series(spark: SparkSession, root: str,
                   values: tuple[str, ...] = ("precip", "temp", "pet"),
                   carry: tuple[str, ...] = ("lat", "lon", "awc_in"),
                   loaded_before: str | None = None) -> DataFrame:
    """Dense monthly grid series from each cell's first January to its last December.

    Only ``values`` (NULL on filled months) and ``carry`` (per-cell attributes) are read
    from Parquet. The raw rows are hash-partitioned by cell once: the revision merge
    (keyed by cell and month), the calendar fill and every later window on the cell reuse
    that partitioning, so the whole index chain runs on a single shuffle. Cells are
    uniform in size (one row per month), so the cell key carries no skew. With ``loaded_before``
    (a time with its zone) the series is as it was known then.
    """
    payload = list(values) + list(carry)
    raw = table(spark, root, "grid_monthly", GRID_KEYS + payload)
    if loaded_before:
        raw = raw.filter(F.col("loaded_at") < F.lit(loaded_before).cast("timestamp"))
    return densify(clean.grid_current(raw.repartition("cell_id"), payload), ["cell_id"], "month", list(values),
                   carry=list(carry))


def cell_places(spark: SparkSession, root: str) -> DataFrame:
    """The centre of each grid cell in its newest month, as cells may be recorded at several."""
    newest = F.max(F.struct("month", "version", "loaded_at", "lat", "lon")).alias("_r")
    return (table(spark, root, "grid_monthly", [*GRID_KEYS, "lat", "lon"])
            .groupBy("cell_id").agg(newest).select("cell_id", "_r.lat", "_r.lon"))


def forecasts(spark: SparkSession, root: str) -> DataFrame:
    return clean.forecast_current(table(spark, root, "forecast_grid"))


def level2_zones(spark: SparkSession, root: str) -> DataFrame:
    return zone_scan(table(spark, root, "zones"), 2)


def readings(spark: SparkSession, root: str) -> DataFrame:
    return clean.gauge_ingest(table(spark, root, "gauge_obs"), table(spark, root, "stations"))


def daily(spark: SparkSession, root: str) -> DataFrame:
    return clean.gauge_daily(readings(spark, root), table(spark, root, "stations"))


def population(spark: SparkSession, root: str) -> DataFrame:
    return clean.population_current(table(spark, root, "zone_population"),
                                    table(spark, root, "zones"))

