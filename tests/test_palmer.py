"""Palmer jobs on the grid tables: the one-pass window chain equals the grouped
definitions, the soil account conserves water, and the spell state is coherent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aridity.operators import palmer as P
from aridity.plans import palmer
from tests.conftest import table_dir

ROOT = table_dir("odd")
KEYS = ["cell_id"]


def mismatches(a, b, keys, cols):
    j = a.alias("a").join(b.alias("b"), keys, "full_outer")
    cond = " OR ".join(f"NOT (a.{c} <=> b.{c}) AND (a.{c} IS NULL OR b.{c} IS NULL "
                       f"OR abs(a.{c} - b.{c}) > 1e-9)" for c in cols)
    return j.filter(cond).count()


def test_window_chain_equals_grouped_definitions(spark):
    bal = palmer._balance(spark, ROOT)
    coefs = P.cafec(bal, KEYS)
    dep = P.departure(bal, coefs, KEYS)
    k = P.k_factor(dep, KEYS)
    z = P.z_index(dep, k, KEYS).select("cell_id", "month", "z")
    assert mismatches(coefs, palmer.palmer_cafec(spark, ROOT), ["cell_id", "period"],
                      ["alpha", "beta", "gamma", "delta"]) == 0
    assert mismatches(k, palmer.palmer_k_factor(spark, ROOT), ["cell_id", "period"],
                      ["d_mean", "k"]) == 0
    assert mismatches(z, palmer.palmer_z_index(spark, ROOT), ["cell_id", "month"], ["z"]) == 0


def test_soil_account_conserves_water(spark):
    bal = palmer._balance(spark, ROOT).filter(F.col("et").isNotNull())
    gap = F.abs(F.col("p_in") - (F.col("et") + F.col("r") + F.col("ro") - F.col("l")))
    assert bal.filter(gap > 1e-9).count() == 0
    assert bal.filter((F.col("pro") + F.col("pr") - F.col("awc")) > 1e-9).count() == 0


def test_spell_state_is_coherent(spark):
    s = palmer.palmer_phdi_pmdi(spark, ROOT).filter(F.col("x3").isNotNull())
    assert s.filter((F.col("pe") < 0) | (F.col("pe") > 100)).count() == 0
    assert s.filter((F.col("x1") < 0) | (F.col("x2") > 0)).count() == 0
    assert s.filter((F.col("x3") != 0) & (F.col("phdi") != F.col("x3"))).count() == 0


def z_series(spark, *series: list[float | None]):
    """Made-up monthly Z of one cell per list."""
    rows = [(cell, dt.date(1990 + i // 12, i % 12 + 1, 1), z) for cell, values in enumerate(series)
            for i, z in enumerate(values)]
    return spark.createDataFrame(rows, "cell_id long, month date, z double")


def test_rescaled_z_keeps_its_sign(spark):
    """Low and high are the third and the last but two of 100 sorted values."""
    z = z_series(spark, [-1.0, 2.0, 0.0], [-1.0, 2.0, 0.0], [-1.0, 2.0, 0.0])
    pdsi = [(0, -2.0 + i * 0.05) for i in range(100)]      # from -2 to 2.95: -1.9 and 2.9
    pdsi += [(1, 0.5 + i * 0.01) for i in range(100)]      # never dry: 0.52 and 1.48
    pdsi += [(2, -9.0 + i * 0.01) for i in range(100)]     # never wet: -8.98 and -8.02
    scaled = P.rescale_z(z, spark.createDataFrame(pdsi, "cell_id long, pdsi double"), KEYS)
    found = {c: [r.z for r in scaled.filter(F.col("cell_id") == c).orderBy("month").collect()] for c in range(3)}
    assert found[0] == pytest.approx([-4 / 1.9, 8 / 2.9, 0.0])
    assert found[1] == pytest.approx([-1.0, 8 / 1.48, 0.0])
    assert found[2] == pytest.approx([-4 / 8.98, 2.0, 0.0])


def test_self_calibrated_index_has_no_turned_months(spark):
    both = palmer.palmer_scpdsi(spark, ROOT).join(
        palmer.palmer_z_index(spark, ROOT).withColumnRenamed("z", "first"), ["cell_id", "month"])
    assert both.filter("scpdsi is not null").count() > 0
    assert both.filter("signum(z) <> signum(first)").count() == 0


def test_duration_factors_and_spells_of_a_steady_record(spark):
    """Twenty years of Z = 1, then twenty of Z = -1. The most extreme sum of L months is L or -L: a
    line through zero with slope 1 or -1, so m is a quarter and b is 0. The index is then 4 Z."""
    z = z_series(spark, [1.0] * 240 + [-1.0] * 240)
    factors = P.duration_factors(z, KEYS)
    r = factors.first()
    assert [r.m_wet, r.b_wet, r.m_dry, r.b_dry] == pytest.approx([0.25, 0, 0.25, 0])
    spells = [s.pdsi for s in P.spell_pass(z, KEYS, factors=factors).orderBy("month").collect()]
    assert spells == pytest.approx([4.0] * 240 + [-4.0] * 240)


def test_duration_factors_of_sums_with_an_offset(spark):
    """One month of Z = -3 in a record of Z = -1: the driest sum of L months is -(L + 2), so m is a
    quarter and b is a half. No sum is wet."""
    r = P.duration_factors(z_series(spark, [-1.0] * 100 + [-3.0] + [-1.0] * 100), KEYS).first()
    assert [r.m_dry, r.b_dry] == pytest.approx([0.25, 0.5]) and r.m_wet is None
