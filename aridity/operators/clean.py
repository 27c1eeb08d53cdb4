"""Current views of the raw feeds: one row per key, sentinels removed, units unified.

Every "latest row wins" rule is a ``groupBy(key).agg(max(struct(order…, payload…)))``:
the aggregate combines map-side, so a key that holds a large share of exact copies is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridity.functions import codes
from aridity.functions.calendar import days_in_month, month_start, utc_date


def latest_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    Remaining columns break full ties deterministically, so exact repeats count once.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in order + payload])


# --------------------------------------------------------------------------- gauges

_GAUGE_PAYLOAD = ["precip", "precip_unit", "tmin", "tmax", "tmean", "temp_unit", "qc_flag"]


def gauge_readings(obs: DataFrame) -> DataFrame:
    """One reading per station and observation time: the latest received revision."""
    return latest_by(obs, ["station_id", "obs_time"], ["received_at"], _GAUGE_PAYLOAD)


def _reject_reason(has_station: Column) -> Column:
    return (F.when(~has_station, F.lit("unknown_station"))
            .when(~codes.valid_precip_unit(F.col("precip_unit")), F.lit("bad_precip_unit"))
            .when(~codes.valid_temp_unit(F.col("temp_unit")), F.lit("bad_temp_unit")))


def flag_readings(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Current readings with ``reason`` set for those to quarantine (NULL to keep)."""
    known = stations.select("station_id").distinct().withColumn("_known", F.lit(True))
    return (gauge_readings(obs).join(known, "station_id", "left")
            .withColumn("reason", _reject_reason(F.col("_known").isNotNull())))


def clean_readings(flagged: DataFrame) -> DataFrame:
    """The kept readings of :func:`flag_readings`, in mm and °C."""
    return flagged.filter(F.col("reason").isNull()).select(
        "station_id", "obs_time", "received_at",
        codes.precip_to_mm(F.col("precip"), F.col("precip_unit")).alias("precip_mm"),
        codes.temp_to_celsius(F.col("tmin"), F.col("temp_unit")).alias("tmin_c"),
        codes.temp_to_celsius(F.col("tmax"), F.col("temp_unit")).alias("tmax_c"),
        codes.temp_to_celsius(F.col("tmean"), F.col("temp_unit")).alias("tmean_c"),
        "qc_flag",
    )


def rejected_readings(flagged: DataFrame) -> DataFrame:
    """The quarantined readings of :func:`flag_readings`, with the reason."""
    return flagged.filter(F.col("reason").isNotNull()).select(
        "station_id", "obs_time", "received_at", *_GAUGE_PAYLOAD, "reason")


def gauge_ingest(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Cleaned readings: mm and °C, sentinels and negative rain as NULL.

    A reading is quarantined when its station is unknown or a unit is missing or not
    recognised; see :func:`gauge_quarantine`.
    """
    return clean_readings(flag_readings(obs, stations))


def gauge_quarantine(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """The readings :func:`gauge_ingest` rejects, with the reason."""
    return rejected_readings(flag_readings(obs, stations))


def gauge_daily(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily station series from cleaned readings (UTC calendar days)."""
    daily = (readings.withColumn("day", utc_date(F.col("obs_time")))
             .groupBy("station_id", "day")
             .agg(F.sum("precip_mm").alias("precip_mm"),
                  F.min("tmin_c").alias("tmin_c"),
                  F.max("tmax_c").alias("tmax_c"),
                  F.avg("tmean_c").alias("tmean_c"),
                  F.count(F.lit(1)).alias("n_readings")))
    lat = stations.select("station_id", "lat")
    return daily.join(lat, "station_id", "left").select(
        "station_id", "day", "lat", "precip_mm", "tmin_c", "tmax_c", "tmean_c", "n_readings")


def gauge_monthly(daily: DataFrame) -> DataFrame:
    """Monthly station totals, mean temperature and the days behind them."""
    return (daily.withColumn("month", month_start(F.col("day")))
            .groupBy("station_id", "month")
            .agg(F.sum("precip_mm").alias("precip_mm"),
                 F.avg("tmean_c").alias("tmean_c"),
                 F.count("precip_mm").alias("n_days"))
            .withColumn("days_in_month", days_in_month(F.col("month")))
            .select("station_id", "month", "precip_mm", "tmean_c", "n_days", "days_in_month"))


# --------------------------------------------------------------------------- grid

GRID_CURRENT_COLUMNS = ["cell_id", "month", "lat", "lon", "precip", "temp", "pet", "awc_in",
                        "version", "loaded_at"]
# Payload of a grid row in tie-break order: among rows with the same version and load time
# the larger value wins, values before attributes. A job that carries only some columns
# keeps their relative order, so it picks the same values as the full merge.
GRID_PAYLOAD = ["precip", "temp", "pet", "awc_in", "lat", "lon"]


def grid_current(grid: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One current value per cell and month: highest version, then latest load.

    ``payload`` limits the carried columns (default: all), so a job reads from Parquet
    only the columns it uses.
    """
    keep = [c for c in GRID_PAYLOAD if c in (payload or GRID_PAYLOAD)]
    cur = latest_by(grid, ["cell_id", "month"], ["version", "loaded_at"], keep)
    clean_cols = {
        "lat": F.col("lat"), "lon": F.col("lon"),
        "precip": codes.mask_values(F.col("precip")),
        "temp": codes.mask_values(F.col("temp")),
        "pet": codes.mask_values(F.col("pet")),
        "awc_in": F.when(F.isnan("awc_in"), None).otherwise(F.col("awc_in")),
    }
    out = [c for c in GRID_CURRENT_COLUMNS if c in keep or c in ("cell_id", "month", "version",
                                                                   "loaded_at")]
    return cur.select(*[clean_cols[c].alias(c) if c in clean_cols else F.col(c) for c in out])


def merge_grid_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw grid rows into the current table.

    The result is :func:`grid_current` of the union, so replaying a batch, or merging
    rows that are already in the table, changes nothing; only the (cell, month) keys of
    the batch can change.
    """
    cols = [c for c in GRID_CURRENT_COLUMNS]
    return grid_current(current.select(*cols).unionByName(batch.select(*cols)))


# --------------------------------------------------------------------------- forecasts

FORECAST_COLUMNS = ["issue", "lead", "ix", "iy", "lon", "lat", "below", "normal", "above",
                    "prec", "issued_at"]


def _probability(col: str) -> Column:
    c = F.col(col)
    bad = c.isNull() | F.isnan(c) | (c < 0) | (c > 100)
    return F.when(bad, F.lit(None).cast("double")).otherwise(c).alias(col)


def forecast_current(forecast: DataFrame) -> DataFrame:
    """Latest issued tercile forecast per issue, lead and cell; −1 and out-of-range as NULL."""
    cur = latest_by(forecast, ["issue", "lead", "ix", "iy"], ["issued_at"],
                    ["lon", "lat", "below", "normal", "above", "prec"])
    prec = F.col("prec")
    return cur.select(
        "issue", "lead", "ix", "iy", "lon", "lat",
        _probability("below"), _probability("normal"), _probability("above"),
        F.when(F.isnan(prec) | (prec < 0), F.lit(None).cast("double")).otherwise(prec)
        .alias("prec"),
        "issued_at")


def members_current(members: DataFrame) -> DataFrame:
    """Latest received seasonal total per issue, lead, cell and ensemble member; negative
    totals as NULL."""
    cur = latest_by(members, ["cell_id", "issue", "lead", "member"], ["received_at"],
                    ["hindcast", "prec"])
    prec = F.col("prec")
    return cur.select("cell_id", "issue", "lead", "member", "hindcast",
                      F.when(F.isnan(prec) | (prec < 0), F.lit(None).cast("double"))
                      .otherwise(prec).alias("prec"))


# --------------------------------------------------------------------------- population

def population_current(population: DataFrame, zones: DataFrame) -> DataFrame:
    """Most recent non-null population per zone code (codes matched exactly)."""
    usable = (population.filter(F.col("population").isNotNull() & ~F.isnan("population"))
              .join(zones.select("place_code"), "place_code", "left_semi"))
    return latest_by(usable, ["place_code"], ["year", "population"], []).select(
        "place_code", "population", "year")
