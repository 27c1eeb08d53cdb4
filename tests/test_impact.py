"""Outlook, triggers, payloads, streaming, stores and text parsing: rules and laws."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from aridity.operators import foodsec as fs
from aridity.operators import triggers as tr
from aridity.plans import climate, gauges, impact, store
from tests.conftest import table_dir

ROOT = table_dir("sf0.01")
ODD = table_dir("odd")
KEY = ["issue", "country", "season", "lead", "place_code", "indicator"]


@pytest.fixture(scope="module")
def outlook(spark):
    return impact.drought_outlook(spark, ROOT).cache()


def test_outlook_rows_are_unique_and_consistent(spark, outlook):
    assert outlook.count() == outlook.select(*KEY).distinct().count()
    wide = (outlook.groupBy(*KEY[:-1]).pivot("indicator", ["population_affected", "alert_threshold"])
            .agg(F.first("amount")))
    bad = wide.filter((F.col("alert_threshold") == 1) != (F.col("population_affected") > 0))
    assert bad.count() == 0
    far = outlook.filter(F.col("lead") >= 4).agg(F.max(F.abs("amount"))).collect()[0][0]
    assert far in (None, 0.0)


def test_outlook_near_leads_follow_area_trigger(spark, outlook):
    pop = {r.place_code: r.population for r in impact.population_current(spark, ROOT).collect()}
    trig = {(r.issue, r.lead, r.place_code): r.triggered
            for r in impact.area_trigger(spark, ROOT).collect()}
    rows = outlook.filter((F.col("lead") < 4) & (F.col("indicator") == "population_affected"))
    for r in rows.collect():
        assert r.amount == pop[r.place_code] * trig.get((r.issue, r.lead, r.place_code), 0)


def test_rollup_keeps_totals(spark):
    roll = impact.admin_rollup(spark, ROOT)
    per = roll.groupBy("issue", "lead", "admin_level").agg(F.sum("affected").alias("a"),
                                                          F.sum("population").alias("p"))
    spread = per.groupBy("issue", "lead").agg((F.max("a") - F.min("a")).alias("da"),
                                              (F.max("p") - F.min("p")).alias("dp"))
    assert spread.filter((F.abs("da") > 1e-6) | (F.abs("dp") > 1e-6)).count() == 0


def test_exposure_payload_documents(spark):
    docs = impact.exposure_payload(spark, ROOT).collect()
    assert docs
    for d in docs:
        doc = json.loads(d.payload)
        codes = [e["placeCode"] for e in doc["exposurePlaceCodes"]]
        assert codes == sorted(codes) and len(codes) == len(set(codes))
        assert doc["adminLevel"] == 2 and doc["disasterType"] == "drought"
        assert doc["leadTime"] == f"{d.lead}-month" and doc["date"] == d.issue.isoformat()
        assert ("eventName" in doc) == (d.lead >= 4)


def test_lead_time_payload_sorted(spark):
    for d in impact.lead_time_payload(spark, ROOT).collect():
        leads = [int(e["leadTime"].split("-")[0]) for e in json.loads(d.payload)]
        assert leads == sorted(leads)


def test_probability_trigger_fires_strictly_above(spark):
    fc = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 0, 0, 0.5, 0.5, 40.0), (dt.date(2024, 1, 1), 1, 1, 0, 1.5, 0.5, 40.0),
         (dt.date(2024, 2, 1), 1, 0, 0, 0.5, 0.5, 40.5), (dt.date(2024, 3, 1), 1, 0, 0, 0.5, 0.5, None)],
        "issue date, lead int, ix int, iy int, lon double, lat double, below double")
    zone = spark.createDataFrame(
        [("Z", [[[(0.0, 0.0), (2.0, 0.0), (2.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]], 0.0, 0.0, 2.0, 1.0)],
        "place_code string, geom array<array<array<struct<x:double,y:double>>>>, "
        "xmin double, ymin double, xmax double, ymax double")
    got = {r.issue.month: r.triggered for r in tr.probability_trigger(fc, zone).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_area_trigger_fires_at_the_limit(spark):
    # 10 cells of a UGA zone (area 10 %, cell probability 30): exactly one above fires.
    fc = spark.createDataFrame([(dt.date(2024, 1, 1), 1, i, 0, 31.0 if i == 0 else None)
                                for i in range(10)],
                               "issue date, lead int, ix int, iy int, below double")
    labels = spark.createDataFrame([(i, 0, "U1") for i in range(10)], "ix int, iy int, place_code string")
    zc = spark.createDataFrame([("U1", "UGA")], "place_code string, country string")
    r = tr.area_trigger(fc, labels, zc, tr.country_settings(spark)).collect()[0]
    assert r.pct == pytest.approx(10.0) and r.triggered == 1


def test_fit_store_refuses_overwrite_and_missing_scale(spark, scratch):
    path = f"{scratch}/fits"
    params = store.fit_params(spark, ROOT, [3])
    store.save_fit_params(params, path)
    with pytest.raises(store.FitStoreError):
        store.save_fit_params(params, path)
    store.save_fit_params(params, path, overwrite=True)
    with pytest.raises(Exception, match="no stored fit"):
        store.load_fit_params(spark, path, [3, 6]).count()
    scored = store.fit_params_store(spark, ROOT, f"{scratch}/fits2")
    direct = climate.spi_gamma(spark, ROOT).filter(F.col("month") >= F.lit("2017-01-01").cast("date"))
    joined = scored.join(direct.withColumnRenamed("spi", "d"), ["cell_id", "month"])
    assert joined.count() == direct.count()
    assert joined.filter(F.abs(F.col("spi") - F.col("d")) > 1e-9).count() == 0
    assert joined.filter(F.col("spi").isNull() != F.col("d").isNull()).count() == 0


def test_calendar_round_trip_on_dirty_tables(spark):
    back = gauges.to_gregorian(spark, ODD)
    series = gauges.daily_series(spark, ODD).select("station_id", "day", "precip_mm")
    assert back.exceptAll(series).count() == 0 and series.exceptAll(back).count() == 0


def test_result_independent_of_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = climate.spi_pearson(spark, ODD).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = climate.spi_pearson(spark, ODD).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    def key(r):
        return (r.cell_id, r.month)

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert key(x) == key(y)
        assert (x.spi is None and y.spi is None) or abs(x.spi - y.spi) < 1e-12


# Made-up forecast delivery: two blocks, the second inherits nrow/ncol/missing; a short
# file and a block with a wrong row length.
BODY = """xmlns:cpt=http://example.invalid/cpt/v10/
cpt:ncats=3
cpt:field=prcp, cpt:C=1, cpt:clim_prob=0.2, cpt:T=2020-01-01, cpt:nrow=2, cpt:ncol=2, cpt:missing=-1.0
21.0 23.0
-17.0 25.5 -1.0
-19.0 28.5 55.0
cpt:field=prcp, cpt:C=2, cpt:clim_prob=0.3
21.0 23.0
-17.0 30.0 31.0
-19.0 32.0 33.0
cpt:field=prcp, cpt:C=3, cpt:clim_prob=0.5
21.0 23.0
-17.0 30.0
-19.0 32.0 33.0
"""


def test_bulletin_status_rules(spark):
    # Made-up bulletin tables: vegetation with a continuation row, livestock, drought
    # status, and an unrelated table.
    cells = [
        (1, 1, 0, 0, "Category", "Category"), (1, 1, 0, 1, "VCI", "VCI"), (1, 1, 0, 2, "County", "County"),
        (1, 1, 1, 0, "Category", "Severe vegetation"), (1, 1, 1, 2, "County", "Lamo, Abc (Kora)"),
        (1, 1, 2, 0, "Category", None), (1, 1, 2, 2, "County", " Tana "),
        (1, 2, 0, 0, "Livestock", "Livestock"), (1, 2, 0, 1, "Poor", "Poor"),
        (1, 2, 0, 2, "Fair", "Fair"), (1, 2, 0, 3, "Good", "Good"),
        (1, 2, 1, 0, "Livestock", "Cattle"), (1, 2, 1, 1, "Poor", "Lamo, Kora"),
        (1, 2, 1, 3, "Good", "Tana"),
        (1, 3, 0, 0, "Drought status", "Drought status"), (1, 3, 0, 4, "County", "County"),
        (1, 3, 1, 0, "Drought status", "Alarm"), (1, 3, 1, 4, "County", "Kora"),
        (1, 3, 2, 0, "Drought status", None), (1, 3, 2, 4, "County", "Lamo"),
        (1, 4, 0, 0, "Table", "Rainfall"), (1, 4, 1, 0, "Table", "Tana"),
    ]
    df = spark.createDataFrame(cells, "doc_id long, table_no int, row_no int, col_no int, "
                                      "header string, text string")
    got = {(r.indicator, r.county, r.code) for r in fs.bulletin_status(df).collect()}
    assert got == {("vegetation", "Lamo", 2), ("vegetation", "Kora", 2), ("vegetation", "Tana", 2),
                   ("livestock", "Lamo", 1), ("livestock", "Kora", 1), ("livestock", "Tana", 3),
                   ("drought_status", "Kora", 3), ("drought_status", "Lamo", 3)}
