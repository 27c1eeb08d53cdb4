"""The daily gauge table kept by the stream equals the one computed at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aridity.plans import gauges
from aridity.streaming import gauges as streaming
from tests.conftest import table_dir
from tests.reference import assert_same

SCHEMA = "station_id long, obs_time timestamp, received_at timestamp, precip double, precip_unit string, " \
         "tmin double, tmax double, tmean double, temp_unit string, qc_flag string, remarks string"


def reading(day: str, received: str, rain: float, station: int = 1) -> tuple:
    """A made-up daily report."""
    return station, f"{day} 06:00:00", f"{received} 07:00:00", rain, "mm", 10.0, 20.0, 15.0, "C", None, None


def land(spark, rows: list[tuple], folder: str) -> None:
    names = [f.name for f in streaming.readings_schema()]
    df = spark.createDataFrame(rows, SCHEMA.replace(" timestamp", " string"))
    df = df.withColumns({c: F.to_timestamp(c) for c in ("obs_time", "received_at")})
    df.select(*names).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def stations(spark, scratch):
    spark.read.parquet(f"{table_dir('sf0.001')}/stations.parquet").limit(1) \
        .withColumn("station_id", F.lit(1).cast("long")).write.parquet(f"{scratch}/stations.parquet")
    return scratch


def test_late_and_revised_readings_correct_their_day(spark, stations):
    landing, work = f"{stations}/landing", f"{stations}/work"

    def rain():
        streaming.incremental_daily(spark, landing, stations, work)
        return {str(r.day): (r.precip_mm, r.n_readings) for r in streaming.read_daily(spark, work).collect()}

    land(spark, [reading("2024-01-05", "2024-01-05", 3.0), reading("2024-03-01", "2024-03-01", 1.0),
                 reading("2024-03-01", "2024-03-01", 1.0, station=99)], landing)
    assert rain() == {"2024-01-05": (3.0, 1), "2024-03-01": (1.0, 1)}
    land(spark, [reading("2024-01-05", "2024-06-01", 7.0), reading("2024-01-06", "2024-06-01", 2.0),
                 reading("2024-03-01", "2024-03-01", 1.0)], landing)
    want = {"2024-01-05": (7.0, 1), "2024-01-06": (2.0, 1), "2024-03-01": (1.0, 1)}
    assert rain() == want
    land(spark, [reading("2024-01-05", "2024-02-01", 5.0)], landing)  # an older revision that comes later
    assert rain() == want == rain()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_the_whole_table(spark, scratch, folder):
    """Three batches in the order of arrival, the second stopped half-way and run again."""
    root, landing, work = table_dir(folder), f"{scratch}/landing", f"{scratch}/work"
    rows = spark.read.parquet(f"{root}/gauge_obs.parquet")
    first, second = rows.select(F.percentile_approx("received_at", [0.5, 0.9])).first()[0]
    at = F.col("received_at")
    rows.filter(at <= first).write.parquet(f"{landing}/a")
    streaming.incremental_daily(spark, f"{landing}/*", root, work)
    rows.filter((at > first) & (at <= second)).coalesce(1).write.parquet(f"{landing}/b")
    replace, calls = streaming._replace, []

    def stopped(df, keys, path):
        calls.append(path)
        if path.endswith("daily"):
            raise RuntimeError("stopped after archiving")
        replace(df, keys, path)

    with pytest.MonkeyPatch.context() as m:
        m.setattr(streaming, "_replace", stopped)
        with pytest.raises(Exception, match="stopped after archiving"):
            streaming.incremental_daily(spark, f"{landing}/*", root, work)
    assert len(calls) == 2 and os.path.exists(f"{work}/daily")
    rows.filter(at > second).write.parquet(f"{landing}/c")
    streaming.incremental_daily(spark, f"{landing}/*", root, work, max_files_per_trigger=1)
    assert_same(streaming.read_daily(spark, work), gauges.gauge_daily(spark, root).toPandas(), ["station_id", "day"])
