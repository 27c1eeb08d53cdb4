"""Stored grid and fits, and the ensemble trigger, on small made-up or dirty inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aridity.operators import clean
from aridity.operators import triggers as tr
from aridity.plans import climate, impact, store
from tests.conftest import table_dir

ROOT = table_dir("odd")


def test_grid_batch_changes_only_its_own_cells(spark, scratch):
    raw = spark.read.parquet(f"{ROOT}/grid_monthly.parquet")
    path = f"{scratch}/grid"
    climate.write_grid_current(clean.grid_current(raw), path)

    def values():
        rows = spark.read.parquet(path).select("cell_id", "month", "precip").collect()
        found = {(r.cell_id, r.month): r.precip for r in rows}
        assert len(found) == len(rows)
        return found

    before = values()
    some = sorted({c for c, m in before if c is not None and m and m.year == 2000})[:2]
    batch = (raw.where(F.col("cell_id").isin(some) & (F.year("month") == 2000))
             .withColumn("version", F.lit(99)).withColumn("precip", F.lit(1234.5)))
    touched = {(r.cell_id, r.month) for r in batch.select("cell_id", "month").collect()}
    assert touched
    for _ in range(2):
        climate.upsert_grid_current(batch, path)
        after = values()
        assert after.keys() == before.keys()
        assert {k for k in after if after[k] == 1234.5} == touched
        assert all(after[k] == before[k] for k in after.keys() - touched)


def test_stored_pearson_fits_score_like_fresh_ones(spark, scratch):
    store.save_fit_params(store.fit_params(spark, ROOT, [3]), f"{scratch}/fits")
    fits = store.load_fit_params(spark, f"{scratch}/fits", [3])
    scored = store.score_with_params(climate.precip_sums(spark, ROOT, 3), fits, 3,
                                     distribution="pearson").select("cell_id", "month", "spi")
    fresh = climate.spi_pearson(spark, ROOT).select("cell_id", "month", F.col("spi").alias("fresh"))
    both = scored.join(fresh, ["cell_id", "month"])
    differ = F.col("spi").isNull() != F.col("fresh").isNull()
    assert both.where("spi is not null").count() > 0
    assert both.where(differ | (F.abs(F.col("spi") - F.col("fresh")) > 1e-6)).count() == 0


def test_dry_members_against_the_hindcast(spark):
    when = dt.datetime(2024, 5, 2)
    past = [(1, dt.date(2000 + y, 5, 1), 0, 0, True, float(y), when) for y in range(101)]
    other_month = [(1, dt.date(2000 + y, 6, 1), 0, 0, True, 1000.0, when) for y in range(101)]
    issue = dt.date(2124, 5, 1)
    now = [(1, issue, 0, 0, False, 32.0, when), (1, issue, 0, 1, False, 33.0, when),
           (1, issue, 0, 2, False, 90.0, when), (1, issue, 0, 3, False, -999.0, when),
           (1, issue, 0, 4, False, 90.0, when),
           (1, issue, 0, 4, False, 5.0, when + dt.timedelta(days=1)),  # revised
           (2, issue, 0, 0, False, 5.0, when)]  # no hindcast
    members = spark.createDataFrame(past + other_month + now, "cell_id long, issue date, lead int, "
                                    "member int, hindcast boolean, prec double, received_at timestamp")
    found = {r.cell_id: r.below for r in tr.dry_members(clean.members_current(members), 0.33).collect()}
    assert found == {1: 50.0, 2: None}


def test_ensemble_trigger_covers_every_forecast_issue(spark):
    root = table_dir("sf0.01")
    out = impact.ensemble_trigger(spark, root)
    issues = spark.read.parquet(f"{root}/forecast_members.parquet").where("not hindcast")
    assert out.select("issue", "lead").distinct().count() == issues.select("issue", "lead").distinct().count()
    assert out.count() == out.select("issue", "lead", "place_code").distinct().count()
    assert out.where("pct < 0 or pct > 100 or triggered not in (0, 1)").count() == 0
