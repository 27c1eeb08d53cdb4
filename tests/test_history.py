"""Jobs that look back over the record: drought events, replayed triggers, forecast skill,
updates with saved fits, and the zone report that gathers their newest values."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aridity.operators import indices
from aridity.plans import climate, forecasts, gauges, impact, situation, store
from aridity.plans.common import cell_places
from tests.conftest import DATA_DIR, table_dir

ROOT = table_dir("sf0.01")


def test_drought_events_end_at_wet_and_missing_months(spark):
    values = [0.2, -0.4, -1.3, -0.1, 0.0, -0.9, None, -1.1]
    rows = [(7, dt.date(2020 + (9 + i) // 12, (9 + i) % 12 + 1, 1), v) for i, v in enumerate(values)]
    rows += [(8, dt.date(2020, 1, 1), -2.0), (8, dt.date(2020, 3, 1), -2.0)]     # a month is absent
    got = indices.drought_events(spark.createDataFrame(rows, "cell_id long, month date, spi double"),
                                 "cell_id").orderBy("cell_id", "first_month").collect()
    assert [(r.cell_id, r.first_month, r.last_month, r.months, r.peak_month, r.ongoing) for r in got] == [
        (7, dt.date(2020, 11, 1), dt.date(2021, 1, 1), 3, dt.date(2020, 12, 1), False),
        (7, dt.date(2021, 5, 1), dt.date(2021, 5, 1), 1, dt.date(2021, 5, 1), True),
        (8, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, dt.date(2020, 1, 1), False),
        (8, dt.date(2020, 3, 1), dt.date(2020, 3, 1), 1, dt.date(2020, 3, 1), True)]
    assert [round(r.severity, 9) for r in got] == [1.8, 1.1, 2.0, 2.0]


def test_forecast_reliability_brute_force(spark):
    fc = forecasts.forecast_current(spark, ROOT).toPandas().dropna(subset=["below"])
    rain = {(r.cell_id, r.month): r.precip for r in climate.densify(spark, ROOT).collect()
            if r.precip is not None}
    cells = forecasts._cells_on_lattice(cell_places(spark, ROOT),
                                        forecasts.forecast_current(spark, ROOT)).collect()

    def total(cell, first, months):
        at = [dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1)
              for k in range(months)]
        found = [rain.get((cell, m)) for m in at]
        return None if None in found else sum(found)

    groups = {}
    for f in fc.itertuples():
        step, months = (1 if f.lead <= 1 else 2), (1 if f.lead == 0 else 3)
        n = f.issue.year * 12 + f.issue.month - 1 + step
        for c in cells:
            if (c.ix, c.iy) != (f.ix, f.iy):
                continue
            first = dt.date(n // 12, n % 12 + 1, 1)
            seen = total(c.cell_id, first, months)
            if seen is None:
                continue
            past = [t for y in range(1980, 2026)
                    if (t := total(c.cell_id, first.replace(year=y), months)) is not None]
            dry = seen < np.quantile(past, 0.33)
            groups.setdefault((f.lead, min(int(f.below // 10) * 10, 90)), []).append((f.below, dry))
    got = {(r.lead, r.prob_class): r for r in forecasts.forecast_reliability(spark, ROOT).collect()}
    assert got.keys() == groups.keys() and {lead for lead, _ in got} == {0, 1, 2, 3, 4}
    for key, pairs in groups.items():
        p, d = np.array(pairs, dtype=float).T
        assert got[key].n == len(pairs)
        assert [got[key].mean_prob, got[key].dry_share, got[key].brier] == pytest.approx(
            [p.mean(), 100 * d.mean(), ((p / 100 - d) ** 2).mean()])


def test_replayed_trigger_and_skill_brute_force(spark):
    labels = dict(impact.grid_labels(spark, ROOT).toPandas()[["cell_id", "place_code"]].values)
    totals = climate.sum_to_scale(spark, ROOT).where("total is not null").toPandas()
    spi = {(r.cell_id, r.month): r.spi for r in climate.spi_gamma(spark, ROOT).collect()}
    dry = {}
    for r in totals.itertuples():
        if r.cell_id in labels:
            value = spi[r.cell_id, r.month]
            dry.setdefault((labels[r.cell_id], r.month), []).append(value is not None and value < -1)
    size = {z: list(labels.values()).count(z) for z in set(labels.values())}
    want = {k: 100 * sum(v) / size[k[0]] for k, v in dry.items()}
    got = {(r.place_code, r.month): r for r in impact.spi_trigger_history(spark, ROOT).collect()}
    assert got.keys() == want.keys()
    for (zone, month), r in got.items():
        same = [want[k] >= 20 for k in want if k[0] == zone and k[1].month == month.month]
        assert r.pct == pytest.approx(want[zone, month]) and r.triggered == (want[zone, month] >= 20)
        assert r.fired_share == pytest.approx(np.mean(same))

    ends = {(r.issue, r.lead): r.last_month for r in forecasts.forecast_window(spark, ROOT).collect()}
    counts = {}
    for r in impact.area_trigger(spark, ROOT).collect():
        seen = got.get((r.place_code, ends[r.issue, r.lead]))
        if seen:
            key = r.country, r.lead
            counts.setdefault(key, []).append((r.triggered, seen.triggered))
    skill = {(r.country, r.lead): r for r in impact.trigger_skill(spark, ROOT).collect()}
    assert skill.keys() == counts.keys()
    for key, pairs in counts.items():
        r = skill[key]
        assert [r.tp, r.fp, r.fn, r.tn] == [pairs.count(p) for p in ((1, 1), (1, 0), (0, 1), (0, 0))]
        assert r.hit_rate == (r.tp / (r.tp + r.fn) if r.tp + r.fn else None)
        assert r.false_alarm_ratio == (r.fp / (r.tp + r.fp) if r.tp + r.fp else None)


def test_daily_pearson_index_has_the_days_of_the_gamma_index(spark):
    gamma = gauges.spi_daily(spark, ROOT).toPandas()
    pearson = gauges.spi_daily_pearson(spark, ROOT).toPandas()
    both = gamma.merge(pearson, on=["station_id", "day"], suffixes=("_g", "_p"))
    assert len(both) == len(gamma) == len(pearson)
    assert both.spi_p.notna().any() and both.spi_p.abs().max() <= 3.09


def test_late_revisions_do_not_shift_updated_values(spark, scratch):
    raw = spark.read.parquet(f"{ROOT}/grid_monthly.parquet")
    revised = (raw.where("year(month) = 2005").withColumn("precip", F.lit(900.0))
               .withColumn("version", F.lit(99).cast(raw.schema["version"].dataType))
               .withColumn("loaded_at", F.lit("2019-05-01 00:00:00").cast(raw.schema["loaded_at"].dataType)))
    raw.unionByName(revised).write.parquet(f"{scratch}/grid_monthly.parquet")

    def pearson(root):
        rows = store.spi_update(spark, root).where("distribution = 'pearson'").collect()
        return {(r.cell_id, r.month, r.scale): r.spi for r in rows}

    before, after = pearson(ROOT), pearson(scratch)
    assert before == after and any(v is not None for v in before.values())
    assert min(m for _, m, _ in before) == dt.date(2018, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_zone_is_reported_once(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    rows = situation.zone_situation(spark, root).collect()
    zones = {r.place_code for r in impact.zones_level2(spark, root).collect()}
    assert len(rows) == len(zones) and {r.place_code for r in rows} == zones
    for r in rows:
        people = r.population if r.first_lead is not None else 0.0
        assert r.affected == (None if r.population is None else people)
