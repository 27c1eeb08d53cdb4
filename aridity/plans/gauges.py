"""Jobs over the rain-gauge feed: cleaning, daily and monthly series, daily indices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.functions.calendar import date_of_slot, utc_date
from aridity.operators import clean, indices, network, pet, spatial, validity
from aridity.operators import timeaxis as ta
from aridity.plans.common import daily, level2_zones, readings, table
from aridity.session import cut_lineage

KEYS = ["station_id"]
# Calibration years of the daily station index.
DAILY_CALIBRATION = (2015, 2024)
DAILY_SCALE = 30
#: Stations whose daily series one task holds; sorting one of ten years takes up to 2 MB.
STATIONS_PER_TASK = 100


def gauge_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per station and time, in mm and °C; bad rows quarantined."""
    return readings(spark, root)


def gauge_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Readings rejected by :func:`gauge_ingest`, with the reason."""
    return clean.gauge_quarantine(table(spark, root, "gauge_obs"), table(spark, root, "stations"))


def write_gauge_ingest(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the cleaned readings and the quarantine table under ``out_dir``.

    The merged and flagged readings are computed once (checkpointed to the shared folder
    when one is configured) and split into the two tables.
    """
    flagged = cut_lineage(clean.flag_readings(table(spark, root, "gauge_obs"),
                                              table(spark, root, "stations")))
    clean.clean_readings(flagged).write.mode("overwrite").parquet(f"{out_dir}/gauge_readings")
    clean.rejected_readings(flagged).write.mode("overwrite").parquet(
        f"{out_dir}/gauge_quarantine")


def gauge_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rain and temperature per station and UTC day."""
    return daily(spark, root)


def gauge_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly station totals and mean temperature with the days behind them."""
    return clean.gauge_monthly(daily(spark, root))


def pet_hargreaves(spark: SparkSession, root: str) -> DataFrame:
    """Hargreaves daily PET per station day."""
    return pet.pet_hargreaves(daily(spark, root)).select("station_id", "day", "pet_mm")


def precipitation_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation concentration index per station and complete calendar year."""
    return indices.precipitation_concentration(daily(spark, root), KEYS, "precip_mm")


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily rain on every date of each station's whole years, NULL when absent.

    The days of a station are few bytes when shuffled but grow in the windows that follow, so
    the number of tasks comes from the number of stations, not from the shuffled size.
    """
    stations = table(spark, root, "stations", KEYS).count()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(stations / STATIONS_PER_TASK))
    days = daily(spark, root).select("station_id", "day", "precip_mm").repartition(tasks, *KEYS)
    return ta.densify(days, KEYS, "day", ["precip_mm"], unit="day")


def to_366day(spark: SparkSession, root: str) -> DataFrame:
    """Daily station series on a 366-day year with 29 February inserted in common years."""
    return ta.to_366day(daily_series(spark, root), KEYS, "precip_mm").select(
        "station_id", "year", "slot", "precip_mm", "inserted")


def to_gregorian(spark: SparkSession, root: str) -> DataFrame:
    """The 366-day series back on real dates; inserted days dropped."""
    slots = ta.to_366day(daily_series(spark, root), KEYS, "precip_mm")
    return ta.to_gregorian(slots, KEYS, "precip_mm")


def _daily_totals(spark: SparkSession, root: str, scale: int) -> DataFrame:
    """``scale``-day totals ``x`` per station on the 366-day year, with the slot as period."""
    slots = ta.to_366day(daily_series(spark, root), KEYS, "precip_mm") \
        .withColumn("_ord", F.col("year") * 400 + F.col("slot")) \
        .withColumn("period", F.col("slot"))
    x = ta.trailing_sum(indices.clip_negative(F.col("precip_mm")), KEYS, "_ord", scale)
    return slots.withColumn("x", x)


def _on_real_dates(spi: DataFrame) -> DataFrame:
    return (spi.filter(~F.col("inserted"))
            .select("station_id", date_of_slot(F.col("year"), F.col("slot")).alias("day"), "spi"))


def spi_daily(spark: SparkSession, root: str, scale: int = DAILY_SCALE) -> DataFrame:
    """Daily SPI over ``scale``-day totals per station, gamma fit per day slot."""
    return _on_real_dates(indices.gamma_index(_daily_totals(spark, root, scale), KEYS,
                                              calibration=DAILY_CALIBRATION))


def spi_daily_pearson(spark: SparkSession, root: str, scale: int = DAILY_SCALE) -> DataFrame:
    """Daily SPI with a Pearson III fit per day slot, which also rates totals of zero."""
    return _on_real_dates(indices.pearson_index(_daily_totals(spark, root, scale), KEYS,
                                                calibration=DAILY_CALIBRATION))


def validate_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Station-days with rain but no temperature or the reverse; stations without awc."""
    return ta.validate_alignment(daily(spark, root), table(spark, root, "stations"))


def point_in_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each station and the level-2 zone that strictly contains it."""
    stations = table(spark, root, "stations", ["station_id", "lon", "lat"])
    return spatial.point_in_zone(stations, level2_zones(spark, root), "station_id")


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each station stopped reporting, and which are silent now."""
    days = readings(spark, root).select("station_id", utc_date(F.col("obs_time")).alias("day")).distinct()
    return network.station_outages(days)


def station_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Whether and when the rain record of each station shifts."""
    return network.series_breaks(network.rain_departures(gauge_monthly(spark, root)), "station_id", "month", "x")


def forecast_in_force(spark: SparkSession, root: str) -> DataFrame:
    """The seasonal forecasts in force at each gauge on each day, one per lead, with the day's rain."""
    forecast = table(spark, root, "forecast_grid")
    ix, iy = spatial.lattice_cell(F.col("lon"), F.col("lat"))
    stations = spatial.with_lattice(table(spark, root, "stations", ["station_id", "lon", "lat"]), forecast)
    days = daily(spark, root).select("station_id", "day", "precip_mm").join(
        stations.select("station_id", ix.alias("ix"), iy.alias("iy")), "station_id")
    return validity.forecast_in_force(days, validity.validity_periods(forecast)).select(
        "station_id", "day", "lead", "precip_mm", "issue", *validity.PROBABILITIES)
