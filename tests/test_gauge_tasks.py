"""How the daily series of many stations are dealt out."""

from __future__ import annotations

import datetime as dt

from aridity.plans import gauges


def test_tasks_grow_with_the_stations(spark, scratch, monkeypatch):
    n = spark.sparkContext.defaultParallelism + 5
    noon = dt.datetime(2020, 3, 1, 12)
    spark.createDataFrame([(i, noon, noon, 1.0, "mm", None, None, 20.0, "C", None, None) for i in range(n)],
                          "station_id long, obs_time timestamp, received_at timestamp, precip double, precip_unit string, "
                          "tmin double, tmax double, tmean double, temp_unit string, qc_flag string, remarks string") \
        .write.parquet(f"{scratch}/gauge_obs.parquet")
    spark.createDataFrame([(i, f"S{i}", 5.0, 5.0, 10.0, 5.0, "ETH", dt.date(2000, 1, 1)) for i in range(n)],
                          "station_id long, name string, lat double, lon double, elevation_m double, awc_in double, "
                          "country string, opened date").write.parquet(f"{scratch}/stations.parquet")
    monkeypatch.setattr(gauges, "STATIONS_PER_TASK", 1, raising=False)
    days = gauges.spi_daily(spark, scratch)
    assert days.rdd.getNumPartitions() == n and days.count() == 366 * n
