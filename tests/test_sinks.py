"""Writers and the current-grid upsert."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from aridity.operators import clean
from aridity.plans import climate, impact, store
from aridity.sources import sinks
from tests.conftest import table_dir

ROOT = table_dir("odd")


def test_grid_upsert_is_idempotent(spark):
    raw = spark.read.parquet(f"{ROOT}/grid_monthly.parquet")
    whole = clean.grid_current(raw)
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    merged = clean.merge_grid_current(clean.grid_current(first), second)
    replayed = clean.merge_grid_current(merged, second)
    again = clean.merge_grid_current(whole, raw)
    for df in (merged, replayed, again):
        assert df.exceptAll(whole).count() == 0 and whole.exceptAll(df).count() == 0


def test_index_table_written_partitioned_with_metadata(spark, scratch):
    store.write_index(spark, ROOT, f"{scratch}/index")
    assert glob.glob(f"{scratch}/index/variable=spi_gamma_03/*.parquet")
    back = spark.read.parquet(f"{scratch}/index")
    field = [f for f in back.schema.fields if f.name == "value"][0]
    assert field.dataType.simpleString() == "float"
    assert field.metadata["valid_max"] == 3.09 and "long_name" in field.metadata
    assert back.count() == store.index_sink(spark, ROOT).count()


def test_outlook_and_payloads_written(spark, scratch):
    out = impact.drought_outlook(spark, table_dir("sf0.01"))
    impact.write_outlook(out, f"{scratch}/outlook")
    assert glob.glob(f"{scratch}/outlook/country=*/issue=*/*.parquet")
    sinks.write_payloads(impact.exposure_payload(spark, table_dir("sf0.01")),
                         f"{scratch}/payloads", ["country"])
    line = open(glob.glob(f"{scratch}/payloads/country=*/*.json")[0]).readline()
    assert "exposurePlaceCodes" in json.loads(json.loads(line)["payload"])
    sinks.zone_table_csv(impact.zonal_fraction(spark, table_dir("sf0.01")), f"{scratch}/csv")
    header = open(glob.glob(f"{scratch}/csv/*.csv")[0]).readline().strip()
    assert header.split(",")[:3] == ["issue", "lead", "place_code"]


def test_grid_current_written_by_year(spark, scratch):
    climate.write_grid_current(climate.grid_current(spark, ROOT), f"{scratch}/grid")
    back = spark.read.parquet(f"{scratch}/grid")
    assert back.count() == climate.grid_current(spark, ROOT).count()
    assert back.filter(F.col("year") != F.year("month")).count() == 0


def test_suite_written_by_index_as_float(spark, scratch):
    store.write_suite(spark, table_dir("sf0.01"), f"{scratch}/suite")
    assert sorted(p.split("=")[-1] for p in glob.glob(f"{scratch}/suite/index=*")) == [
        "pnp", "spei", "spi"]
    back = spark.read.parquet(f"{scratch}/suite")
    assert [f.dataType.simpleString() for f in back.schema.fields if f.name == "value"] == ["float"]
    names = {r.variable for r in back.select("variable").distinct().collect()}
    assert {"spi_gamma_03", "spei_pearson_24", "pnp_06"} <= names


def test_gauge_ingest_written_once_into_two_tables(spark, scratch):
    from aridity.plans import gauges
    gauges.write_gauge_ingest(spark, ROOT, f"{scratch}/gauges")
    kept = spark.read.parquet(f"{scratch}/gauges/gauge_readings")
    rejected = spark.read.parquet(f"{scratch}/gauges/gauge_quarantine")
    readings = spark.read.parquet(f"{ROOT}/gauge_obs.parquet").select("station_id", "obs_time").distinct()
    assert kept.count() + rejected.count() == readings.count()
    assert kept.count() == gauges.gauge_ingest(spark, ROOT).count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0
