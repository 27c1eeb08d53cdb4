"""Derived jobs against brute-force pandas versions computed from their inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aridity.operators import spatial
from aridity.plans import climate, forecasts, foodsecurity, impact
from aridity.plans.common import grid, table
from tests.conftest import table_dir

ROOT = table_dir("sf0.01")


def frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def same(a: pd.DataFrame, b: pd.DataFrame, cols, tol=1e-9):
    assert len(a) == len(b)
    for c in cols:
        x, y = a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float)
        assert np.allclose(x, y, rtol=tol, atol=tol, equal_nan=True), c


def test_index_suite_equals_single_index_jobs(spark):
    suite = climate.index_suite(spark, ROOT).filter(F.col("scale") == 3)
    single = {("spi", "gamma"): (climate.spi_gamma, "spi"), ("spi", "pearson"): (climate.spi_pearson, "spi"),
              ("spei", "gamma"): (climate.spei_gamma, "spei"), ("spei", "pearson"): (climate.spei_pearson, "spei")}
    for (index, dist), (fn, col) in single.items():
        a = frame(suite.filter((F.col("index") == index) & (F.col("distribution") == dist))
                  .select("cell_id", "month", "value"), ["cell_id", "month"])
        b = frame(fn(spark, ROOT), ["cell_id", "month"])
        if index == "spei":
            # Cells without any PET: the single job gives NULL, the suite falls back to
            # Thornthwaite PET from temperature.
            with_pet = b.groupby("cell_id")[col].transform(lambda v: v.notna().any())
            assert a[~with_pet.to_numpy()].value.notna().any() or with_pet.all()
            a, b = a[with_pet.to_numpy()].reset_index(drop=True), b[with_pet].reset_index(drop=True)
        same(a.rename(columns={"value": col}), b, [col], 1e-7)
    pnp = frame(suite.filter(F.col("index") == "pnp").select("cell_id", "month", "value"),
                ["cell_id", "month"])
    same(pnp.rename(columns={"value": "pnp"}), frame(climate.percent_of_normal(spark, ROOT),
                                                    ["cell_id", "month"]), ["pnp"])


def test_series_error_brute_force(spark):
    g = climate.spi_gamma(spark, ROOT).toPandas()
    p = climate.spi_pearson(spark, ROOT).toPandas()
    m = g.merge(p, on=["cell_id", "month"], suffixes=("_a", "_b"))
    m = m[(m.month >= pd.Timestamp("2017-01-01").date()) & (m.month <= pd.Timestamp("2024-12-01").date())]
    rows = []
    for cell, s in m.groupby("cell_id"):
        a, b = s.spi_a.to_numpy(dtype=float), s.spi_b.to_numpy(dtype=float)
        missing = np.isnan(a) | np.isnan(b)
        rmse = np.nan if missing.any() else math.sqrt(np.mean((a - b) ** 2))
        changes = int((missing | (np.sign(a) != np.sign(b))).sum())
        rows.append((cell, rmse, changes))
    want = pd.DataFrame(rows, columns=["cell_id", "rmse", "sign_changes"]).sort_values("cell_id")
    got = frame(climate.series_error(spark, ROOT), ["cell_id"])
    assert list(got.cell_id) == list(want.cell_id)
    same(got, want.reset_index(drop=True), ["rmse", "sign_changes"], 1e-7)


def test_dominant_zone_brute_force(spark):
    ov = foodsecurity.zone_overlay(spark, ROOT).toPandas()
    ipc = table(spark, ROOT, "ipc_areas", ["area_id", "issue", "product", "phase"]).toPandas()
    m = ov.merge(ipc, on="area_id")
    best = m.groupby(["place_code", "issue", "product"]).overlap.transform("max")
    want = set(map(tuple, m[m.overlap == best][["place_code", "issue", "product", "area_id"]].values))
    got = {(r.place_code, r.issue, r["product"], r.area_id)
           for r in foodsecurity.dominant_zone(spark, ROOT).collect()}
    assert got == want


def test_zonal_stats_and_fraction_brute_force(spark):
    labels = impact.grid_labels(spark, ROOT).toPandas()
    g = grid(spark, ROOT, ["precip"]).toPandas().merge(labels, on="cell_id")
    want = g.groupby(["place_code", "month"]).agg(
        n_cells=("precip", "size"), mean=("precip", "mean"), median=("precip", "median")).reset_index()
    got = frame(impact.zonal_stats(spark, ROOT), ["place_code", "month"])
    same(got, want.sort_values(["place_code", "month"]).reset_index(drop=True),
         ["n_cells", "mean", "median"])
    fl = impact.forecast_labels(spark, ROOT).toPandas()
    fc = forecasts.forecast_current(spark, ROOT).toPandas().merge(fl, on=["ix", "iy"])
    fc["pass"] = (fc.below > 45).astype(int)
    want = fc.groupby(["issue", "lead", "place_code"]).agg(n_cells=("pass", "size"),
                                                           n_pass=("pass", "sum")).reset_index()
    want["pct"] = 100.0 * want.n_pass / want.n_cells
    got = frame(impact.zonal_fraction(spark, ROOT), ["issue", "lead", "place_code"])
    same(got, want.sort_values(["issue", "lead", "place_code"]).reset_index(drop=True),
         ["n_cells", "n_pass", "pct"])


def test_exact_median_of_even_odd_tied_and_single_groups(spark):
    groups = {"even": [1.2, 1.9, 7.5, 40.0], "odd": [3.0, -2.5, 0.25], "tied": [5.0] * 6 + [6.5] * 5,
              "split": [0.1, 0.2, 99.0, 99.5], "single": [8.0], "missing": [None, None, 4.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values],
                                 "g string, v double")
    got = {r.g: r.median for r in spatial.exact_median(rows, ["g"], "v").collect()}
    assert got == pytest.approx({k: np.median([v for v in values if v is not None])
                                 for k, values in groups.items()})


def test_affected_share_and_combined_triggers(spark):
    pa = impact.population_affected(spark, ROOT).toPandas()
    zones = table(spark, ROOT, "zones").toPandas()
    parents = zones[zones.admin_level == 2][["place_code", "parent_code"]]
    m = pa.merge(parents, on="place_code").groupby(["issue", "lead", "parent_code"]).agg(
        affected=("affected", "sum"), population=("population", "sum")).reset_index()
    m["share"] = np.where(m.population > 0, m.affected / m.population.where(m.population > 0, 1), 0.0)
    got = frame(impact.affected_share(spark, ROOT), ["issue", "lead", "place_code"])
    want = m.rename(columns={"parent_code": "place_code"}).sort_values(
        ["issue", "lead", "place_code"]).reset_index(drop=True)
    same(got, want, ["affected", "population", "share"])
    spi = {r.place_code: r.triggered for r in impact.spi_trigger(spark, ROOT).collect()}
    last = table(spark, ROOT, "forecast_grid", ["issue"]).agg(F.max("issue")).first()[0]
    prob = {r.place_code: r.triggered for r in impact.probability_trigger(spark, ROOT).collect()
            if r.issue == last and r.lead == 1}
    for r in impact.combine_triggers(spark, ROOT).collect():
        s, p = spi[r.place_code], prob.get(r.place_code, 0)
        assert (r.spi_triggered, r.prob_triggered, r.one, r.both) == (s, p, max(s, p), min(s, p))


def test_ipc_outlook_and_exposure_brute_force(spark):
    pairs = foodsecurity.zone_intersects(spark, ROOT).toPandas()
    ipc = table(spark, ROOT, "ipc_areas", ["area_id", "issue", "product", "phase"]).toPandas()
    m = pairs.merge(ipc, on="area_id")
    m = m[m.phase.between(1, 5)]
    ml1 = m[m["product"] == "ML1"].groupby(["issue", "place_code"]).phase.max().rename("ml1")
    ml2 = m[m["product"] == "ML2"].groupby(["issue", "place_code"]).phase.max().rename("ml2")
    want = pd.concat([ml1, ml2], axis=1).dropna(subset=["ml1"]).fillna({"ml2": 0}).reset_index()
    got = frame(foodsecurity.ipc_outlook(spark, ROOT), ["issue", "place_code"])
    want = want.sort_values(["issue", "place_code"]).reset_index(drop=True)
    assert list(zip(got.issue, got.place_code)) == list(zip(want.issue, want.place_code))
    same(got, want, ["ml1", "ml2"])
    hist = foodsecurity.ipc_history(spark, ROOT).toPandas()
    pop = impact.population_current(spark, ROOT).toPandas()
    zones = table(spark, ROOT, "zones").toPandas()
    pop2 = pop[pop.place_code.isin(zones[zones.admin_level == 2].place_code)]
    total = pop2.population.sum()
    h = hist.merge(pop2[["place_code", "population"]], on="place_code", how="left").fillna({"population": 0})
    per = h.groupby(["issue", "worst_phase"]).population.sum().reset_index()
    per["share"] = per.population / total
    got = frame(foodsecurity.ipc_exposed_population(spark, ROOT), ["issue", "phase"])
    per = per.sort_values(["issue", "worst_phase"]).reset_index(drop=True)
    same(got, per, ["population", "share"])
    crisis = per[per.worst_phase >= 3].groupby("issue").share.sum()
    for r in got.itertuples():
        assert r.crisis_share == pytest.approx(crisis.get(r.issue, 0.0))


def test_alert_skill_and_density_brute_force(spark):
    hist = foodsecurity.ipc_history(spark, ROOT).toPandas()
    z = foodsecurity.yield_zscore(spark, ROOT).toPandas()
    alerts = hist[pd.to_datetime(hist.issue).dt.month == 10].assign(
        year=lambda d: pd.to_datetime(d.issue).dt.year)[["place_code", "year", "worst_phase"]]
    truth = z[(z.crop == "maize") & z.z.notna()].assign(year=lambda d: d.year - 1)[["place_code", "year", "z"]]
    pairs = alerts.dropna().merge(truth, on=["place_code", "year"])
    pred, true = pairs.worst_phase >= 3, pairs.z < -0.2
    got = {r.place_code: (r.tp, r.fp, r.fn, r.tn) for r in foodsecurity.alert_skill(spark, ROOT).collect()}
    assert got[None] == (int((pred & true).sum()), int((pred & ~true).sum()),
                         int((~pred & true).sum()), int((~pred & ~true).sum()))
    dens = foodsecurity.class_density(spark, ROOT).toPandas()
    for phase, s in pairs.groupby("worst_phase"):
        v = s.z.to_numpy()
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert (dens.phase == phase).sum() == 0
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        row = dens[(dens.phase == phase) & (dens.x.round(6) == 0.5)].density.iloc[0]
        want = np.mean(np.exp(-((0.5 - v) / h) ** 2 / 2) / (h * math.sqrt(2 * math.pi)))
        assert row == pytest.approx(want)


def test_regrid_bilinear_brute_force(spark):
    fc = forecasts.forecast_current(spark, ROOT).filter("lead = 1").toPandas()
    cells = table(spark, ROOT, "grid_monthly", ["cell_id", "lat", "lon"]).distinct().toPandas()
    dx = (fc.lon.max() - fc.lon.min()) / (fc.ix.max() - fc.ix.min())
    dy = (fc.lat.max() - fc.lat.min()) / (fc.iy.max() - fc.iy.min())
    x0 = fc.lon.min() - fc.ix.min() * dx
    y0 = fc.lat.min() - fc.iy.min() * dy
    got = {(r.issue, r.cell_id): r.value for r in forecasts.regrid_bilinear(spark, ROOT).collect()}
    for issue, f in fc.groupby("issue"):
        val = {(int(a), int(b)): v for a, b, v in zip(f.ix, f.iy, f.prec)}
        for c in cells.itertuples():
            fx, fy = (c.lon - x0) / dx, (c.lat - y0) / dy
            i0, j0 = math.floor(fx), math.floor(fy)
            tx, ty = fx - i0, fy - j0
            corners = [(i0, j0, (1 - tx) * (1 - ty)), (i0 + (tx > 0), j0, tx * (1 - ty)),
                       (i0, j0 + (ty > 0), (1 - tx) * ty), (i0 + (tx > 0), j0 + (ty > 0), tx * ty)]
            inside = all(f.ix.min() <= i <= f.ix.max() and f.iy.min() <= j <= f.iy.max()
                         for i, j, _ in corners)
            vals = [val.get((i, j)) for i, j, _ in corners]
            ok = inside and all(v is not None and not np.isnan(v) for v in vals)
            want = sum(w * v for (_, _, w), v in zip(corners, vals)) if ok else None
            have = got[(issue, c.cell_id)]
            assert (have is None) == (want is None) and (want is None or abs(have - want) < 1e-9)


def test_apply_series_runs_the_callback_per_cell(spark):
    out = climate.apply_series(spark, ROOT).toPandas().sort_values(["cell_id", "month"])
    src = grid(spark, ROOT, ["precip", "pet"]).toPandas()
    dense = climate.densify(spark, ROOT).toPandas()[["cell_id", "month", "precip", "pet"]]
    assert len(out) == len(dense) and len(src) > 0
    for cell, s in dense.sort_values(["cell_id", "month"]).groupby("cell_id"):
        cum = np.cumsum((s.precip - s.pet).fillna(0.0).to_numpy())
        o = out[out.cell_id == cell]
        assert np.allclose(o.cum_surplus.to_numpy(), cum)
        assert np.allclose(o.running_min.to_numpy(), np.minimum.accumulate(cum))
