"""Known answers of the index, evapotranspiration and Palmer formulas, and their laws.

Inputs are tiny series built here; expected values were computed by hand or with an
independent scalar script from the published formulas.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from aridity.functions import palmer_kernels as K
from aridity.functions.special import clipped_index_np, gamma_p_np, lgamma_np
from aridity.operators import indices as I
from aridity.operators import timeaxis as ta

SAMPLE = [12.0, 30.0, 45.0, 51.0, 78.0, 120.0]


def one_month_series(spark, values, cell=1):
    """One calendar month (January) over consecutive years starting in 2000."""
    rows = [(cell, 2000 + i, 1, dt.date(2000 + i, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "cell_id long, year int, period int, month date, x double")


def by_year(df, col):
    return [r[col] for r in df.orderBy("year").collect()]


def close(actual, expected, tol=1e-6):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        if e is None:
            assert a is None
        else:
            assert a is not None and abs(a - e) <= tol, (actual, expected)


def test_trailing_sum_needs_every_month(spark):
    values = [3, 4, 6, 2, 1, 3, 5, 8, 5]
    rows = [(1, dt.date(2000, m + 1, 1), float(v)) for m, v in enumerate(values)]
    df = spark.createDataFrame(rows, "cell_id long, month date, precip double")
    out = ta.sum_to_scale(df, ["cell_id"], "month", "precip", 3)
    close([r.total for r in out.orderBy("month").collect()],
          [None, None, 13, 12, 9, 6, 9, 16, 18])


def test_gamma_fit_known_answer(spark):
    fit = I.gamma_fit(one_month_series(spark, SAMPLE), ["cell_id"]).collect()[0]
    close([fit.alpha, fit.beta, fit.prob_zero], [2.324215, 24.094161, 0.0])


def test_spi_gamma_known_answer(spark):
    out = I.gamma_index(one_month_series(spark, SAMPLE), ["cell_id"])
    close(by_year(out, "spi"), [-1.634502, -0.632316, -0.097667, 0.081606, 0.748997, 1.535522])


def test_spi_gamma_zero_year(spark):
    s = one_month_series(spark, SAMPLE + [0.0])
    close(by_year(I.gamma_index(s, ["cell_id"]), "spi"),
          [-0.890357, -0.335056, 0.095609, 0.251543, 0.861392, 1.612525, None])
    mass = by_year(I.gamma_index(s, ["cell_id"], zeros="mass"), "spi")
    close(mass[-1:], [-1.067571])


def test_spi_gamma_is_unit_free_and_monotone(spark):
    a = by_year(I.gamma_index(one_month_series(spark, SAMPLE), ["cell_id"]), "spi")
    b = by_year(I.gamma_index(one_month_series(spark, [v * 25.4 for v in SAMPLE]), ["cell_id"]),
                "spi")
    close(a, b, 1e-9)
    assert a == sorted(a)


def test_lmoments_known_answer(spark):
    s = one_month_series(spark, SAMPLE)
    lm = I.lmoments(s, ["cell_id", "period"], "x").collect()[0]
    close([lm.l1, lm.l2, lm.t3], [56.0, 23.0, 0.243478])


def test_lmoments_need_four_values(spark):
    lm = I.lmoments(one_month_series(spark, SAMPLE[:3]), ["cell_id", "period"], "x").collect()[0]
    assert lm.n == 3 and lm.l1 is None and lm.t3 is None


def test_pearson_fit_known_answer(spark):
    fit = I.pearson_fit(one_month_series(spark, SAMPLE), ["cell_id"]).collect()[0]
    close([fit.loc, fit.scale, fit.skew, fit.prob_zero], [56.0, 43.568689, 1.466763, 0.0])


def test_spi_pearson_known_answer(spark):
    out = I.pearson_index(one_month_series(spark, SAMPLE), ["cell_id"])
    close(by_year(out, "spi"), [-1.239735, -0.460009, -0.019518, 0.130258, 0.693775, 1.365410])


def test_pearson_fit_null_below_four_nonzero(spark):
    fit = I.pearson_fit(one_month_series(spark, [0.0, 0.0, 5.0, 7.0, 9.0]), ["cell_id"]).collect()[0]
    assert fit.loc is None and fit.scale is None and fit.prob_zero is None


def test_normal_quantile_and_clip():
    p = np.array([0.5, 0.975, 0.025, 1e-10, 0.0, 1.0, np.nan])
    z = clipped_index_np(p)
    assert z[0] == 0.0 and abs(z[1] - 1.959963985) < 1e-8 and abs(z[2] + 1.959963985) < 1e-8
    assert z[3] == -3.09 and z[4] == -3.09 and z[5] == 3.09 and np.isnan(z[6])


def test_special_functions():
    assert abs(lgamma_np(np.array([0.5]))[0] - math.lgamma(0.5)) < 1e-12
    assert abs(lgamma_np(np.array([123.4]))[0] - math.lgamma(123.4)) < 1e-9
    # P(1, x) = 1 - exp(-x); P(a, x) for a large shape stays accurate.
    assert abs(gamma_p_np(np.array([1.0]), np.array([2.0]))[0] - (1 - math.exp(-2))) < 1e-12
    big = gamma_p_np(np.array([5000.0]), np.array([5000.0]))[0]
    assert 0.49 < big < 0.51


def test_incomplete_gamma_branches_agree():
    """The asymptotic expansion used for very large shapes agrees with the exact series."""
    from aridity.functions import special
    rng = np.random.default_rng(5)
    for shape in (1000.0, 1e4, 1e5):
        a = np.full(4000, shape)
        x = a * (1 + rng.uniform(-12, 12, 4000) / np.sqrt(shape))
        exact = special._gamma_p_large(a, x)
        assert np.max(np.abs(special._gamma_p_asymptotic(a, x) - exact)) < 1e-8


def test_precipitation_concentration_uniform_rain(spark):
    days = [(1, dt.date(2001, 1, 1) + dt.timedelta(d), 1.0) for d in range(365)]
    df = spark.createDataFrame(days, "station_id long, day date, precip_mm double")
    out = I.precipitation_concentration(df, ["station_id"], "precip_mm").collect()[0]
    close([out.pci], [8.340026])


def test_precipitation_concentration_incomplete_year_is_null(spark):
    days = [(1, dt.date(2001, 1, 1) + dt.timedelta(d), 1.0) for d in range(300)]
    df = spark.createDataFrame(days, "station_id long, day date, precip_mm double")
    assert I.precipitation_concentration(df, ["station_id"], "precip_mm").collect()[0].pci is None


def test_water_balance_known_answer():
    out = K.water_balance(np.array([1.0, 4.0]), np.array([3.0, 1.0]), 5.0)
    close([out[k][0] for k in ("et", "l", "pl", "pr")], [2.8, 1.8, 2.6, 0.0])
    close([out[k][1] for k in ("et", "r", "ro", "pr", "pl")], [1.0, 1.8, 1.2, 1.8, 0.64])


def test_water_balance_conserves_water():
    rng = np.random.default_rng(7)
    p, pet = rng.gamma(2.0, 1.5, 240), rng.gamma(3.0, 1.0, 240)
    p[17] = np.nan
    out = K.water_balance(p, pet, 6.3)
    ok = np.isfinite(p)
    lhs = p[ok]
    rhs = (out["et"] + out["r"] + out["ro"] - out["l"])[ok]
    assert np.allclose(lhs, rhs)
    assert np.isnan(out["et"][17])


def test_pdsi_known_answer():
    close(list(K.spells(np.array([-3.0, -3.0, -3.0]))["pdsi"]), [-1.0, -1.897, -2.701609])


def test_pdsi_wet_spell_and_gap():
    out = K.spells(np.array([3.0, np.nan, 3.0, 3.0]))
    close([out["pdsi"][0], out["pdsi"][2]], [1.0, 1.897])
    assert np.isnan(out["pdsi"][1])
