"""Daily station totals kept current while gauge readings arrive.

Readings arrive as Parquet files in a landing folder. Each micro-batch

1. is added to an archive of readings, one partition per month of observation and batch, and
2. brings the daily rows of the months it touches up to date from all archived readings of those
   months, overwriting only their partitions.

So a reading corrects its own day however late it comes, and a revision replaces the earlier reading.
No watermark is set, as it would drop late readings; the archive is the state. A batch that is run
again after a failure replaces its own partitions, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridity.functions.calendar import month_start, utc_date
from aridity.operators import clean
from aridity.sources.tables import SCHEMAS, read_table

DAILY_COLUMNS = {"station_id": "long", "day": "date", "lat": "double", "precip_mm": "double", "tmin_c": "double",
                 "tmax_c": "double", "tmean_c": "double", "n_readings": "long"}


def readings_schema() -> T.StructType:
    return T.StructType([T.StructField(c, t) for c, t in SCHEMAS["gauge_obs"].items()])


def _replace(rows: DataFrame, keys: list[str], path: str) -> None:
    """Overwrite the partitions that ``rows`` has; each month is written by few tasks."""
    (rows.repartition("month", F.pmod(F.hash("station_id"), F.lit(8))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


def update_daily(batch: DataFrame, batch_id: int, stations: DataFrame, work_dir: str) -> None:
    """Archive one micro-batch of readings and renew the days of its months."""
    spark, archive = batch.sparkSession, f"{work_dir}/readings"
    month = month_start(utc_date(F.col("obs_time")))
    _replace(batch.withColumns({"month": month, "batch_id": F.lit(batch_id)}), ["month", "batch_id"], archive)
    stored = spark.read.schema(readings_schema().add("month", "date").add("batch_id", "long")).parquet(archive)
    # One value per month of the record: few enough to name in the scan's filter.
    months = [r["month"] for r in stored.filter(F.col("batch_id") == batch_id).select("month").distinct().collect()]
    if months:
        touched = clean.gauge_ingest(stored.filter(F.col("month").isin(months)), stations)
        days = clean.gauge_daily(touched, stations).withColumn("month", month_start(F.col("day")))
        _replace(days, ["month"], f"{work_dir}/daily")


def incremental_daily(spark: SparkSession, landing_dir: str, root: str, work_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every file of readings in ``landing_dir`` not yet processed, then stop.

    ``root`` holds the stations table. ``work_dir`` holds the checkpoint, the archive and the output
    (``daily``); it must be a shared folder that survives restarts.
    """
    reader = spark.readStream.schema(readings_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stations = read_table(spark, root, "stations")
    (reader.parquet(landing_dir).writeStream
     .foreachBatch(lambda batch, batch_id: update_daily(batch, batch_id, stations, work_dir))
     .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())


def read_daily(spark: SparkSession, work_dir: str) -> DataFrame:
    """The daily table kept by :func:`incremental_daily`."""
    schema = ", ".join(f"{c} {t}" for c, t in DAILY_COLUMNS.items())
    return spark.read.schema(f"{schema}, month date").parquet(f"{work_dir}/daily").drop("month")
