"""The Palmer drought family on Spark.

Sequential recursions (the soil water account and the spell tracker) run as NumPy
kernels per series through :func:`apply_series`; the climatology between them – CAFEC
coefficients, the climatic weight K, the Z index, PDSI percentiles and the duration-factor
regressions – are ordinary grouped aggregates and windows on the series keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions import palmer_kernels as K
from aridity.functions.statistics import correlation
from aridity.operators.series import apply_series

MM_PER_INCH = 25.4
BALANCE_TERMS = ["et", "pr", "r", "ro", "pro", "l", "pl"]
SPELL_OUTPUTS = "pdsi double, phdi double, pmdi double, x1 double, x2 double, x3 double, " \
                "pe double"
# Spell lengths (months) of the duration-factor regression, the correlation it must
# reach before the longest lengths stop being dropped, and the fewest points kept.
DURATION_LENGTHS = [3, 6, 9, 12, 18, 24, 30, 36, 42, 48]
DURATION_MIN_CORR = 0.85
DURATION_MIN_POINTS = 4
# Wet extremes above this multiple of the 98th percentile of the sums are outliers.
WET_CAP = 1.25
# Positions (fractions of the record) of the PDSI percentiles used to rescale Z.
SC_LOW, SC_HIGH = 0.02, 0.98


def water_balance(series: DataFrame, keys: list[str], order: str = "month",
                  passthrough: list[str] | None = None) -> DataFrame:
    """ET, PR, R, RO, PRO, L and PL per month from ``p_in``, ``pet_in`` and ``awc``;
    ``passthrough`` input columns are returned alongside."""
    def fn(pdf: pd.DataFrame):
        awc = pdf["awc"].dropna()
        return K.water_balance(pdf["p_in"].to_numpy(dtype=float, na_value=np.nan),
                               pdf["pet_in"].to_numpy(dtype=float, na_value=np.nan),
                               float(awc.iloc[0]) if len(awc) else float("nan"))
    ddl = ", ".join(f"{t} double" for t in BALANCE_TERMS)
    return apply_series(series, keys, order, fn, ["p_in", "pet_in", "awc"], ddl,
                        passthrough=passthrough)


def _ratio(num: Column, den: Column) -> Column:
    """num / den with 0/0 = 1 and x/0 = 0."""
    return F.when(den != 0, num / den).when(num == 0, F.lit(1.0)).otherwise(F.lit(0.0))


def cafec(balance: DataFrame, keys: list[str]) -> DataFrame:
    """alpha, beta, gamma, delta per series and calendar month from the means of months
    where every term exists (whole record)."""
    terms = ["p_in", "pet_in", *BALANCE_TERMS]
    complete = F.lit(True)
    for t in terms:
        complete = complete & F.col(t).isNotNull()
    m = {t: F.avg(F.when(complete, F.col(t))).alias(t) for t in terms}
    agg = balance.groupBy(*keys, "period").agg(*m.values(), F.count_if(complete).alias("_n"))
    ok = F.col("_n") > 0
    return agg.select(
        *keys, "period",
        F.when(ok, _ratio(F.col("et"), F.col("pet_in"))).alias("alpha"),
        F.when(ok, _ratio(F.col("r"), F.col("pr"))).alias("beta"),
        F.when(ok, _ratio(F.col("ro"), F.col("pro"))).alias("gamma"),
        F.when(ok, _ratio(F.col("l"), F.col("pl"))).alias("delta"))


def departure(balance: DataFrame, coefs: DataFrame, keys: list[str]) -> DataFrame:
    """Monthly departure d = P − (α·PET + β·PR + γ·PRO − δ·PL)."""
    j = balance.join(coefs, [*keys, "period"], "left")
    cafec_p = (F.col("alpha") * F.col("pet_in") + F.col("beta") * F.col("pr")
               + F.col("gamma") * F.col("pro") - F.col("delta") * F.col("pl"))
    return j.withColumn("d", F.col("p_in") - cafec_p)


def k_factor(dep: DataFrame, keys: list[str]) -> DataFrame:
    """Climatic weight K per series and calendar month (d_mean = mean |d|)."""
    agg = dep.groupBy(*keys, "period").agg(
        F.avg(F.abs("d")).alias("d_mean"), F.avg("pet_in").alias("_pet"), F.avg("r").alias("_r"),
        F.avg("ro").alias("_ro"), F.avg("p_in").alias("_p"), F.avg("l").alias("_l"))
    t = F.try_divide(F.col("_pet") + F.col("_r") + F.col("_ro"), F.col("_p") + F.col("_l"))
    kp = F.lit(1.5) * F.log10(F.try_divide(t + F.lit(2.8), F.col("d_mean"))) + F.lit(0.5)
    agg = agg.withColumn("_kp", kp)
    w = Window.partitionBy(*keys)
    total = F.sum(F.col("d_mean") * F.col("_kp")).over(w)
    complete = (F.count_if(F.col("d_mean").isNotNull() & F.col("_kp").isNotNull()).over(w) == 12)
    return agg.select(*keys, "period", "d_mean",
                      F.when(complete, F.lit(17.67) * F.col("_kp") / total).alias("k"))


def z_index(dep: DataFrame, kf: DataFrame, keys: list[str]) -> DataFrame:
    return dep.join(kf.select(*keys, "period", "k"), [*keys, "period"], "left") \
        .withColumn("z", F.col("k") * F.col("d"))


def spell_pass(zs: DataFrame, keys: list[str], order: str = "month", z: str = "z",
               factors: DataFrame | None = None) -> DataFrame:
    """Spell tracking over ``z``: PDSI with Palmer's factors, or the calibrated
    recursion with each series' own ``m_wet, b_wet, m_dry, b_dry`` from ``factors``."""
    inputs = [z]
    calibrated = factors is not None
    src = zs.select(*keys, order, F.col(z).alias(z))
    if factors is not None:
        src = src.join(factors.select(*keys, "m_wet", "b_wet", "m_dry", "b_dry"), keys, "left")
        inputs = [z, "m_wet", "b_wet", "m_dry", "b_dry"]

    def fn(pdf: pd.DataFrame):
        zv = pdf[z].to_numpy(dtype=float, na_value=np.nan)
        if not calibrated:
            return K.spells(zv)
        f = pdf[["m_wet", "b_wet", "m_dry", "b_dry"]].iloc[0]
        if f.isna().any():
            return {k: np.full(len(zv), np.nan) for k in
                    ("pdsi", "phdi", "pmdi", "x1", "x2", "x3", "pe")}
        return K.spells(zv, float(f.m_wet), float(f.b_wet), float(f.m_dry), float(f.b_dry),
                        u_wet=float(f.m_wet) / 2, u_dry=float(f.m_dry) / 2, start=K.SPELL_FLOOR)
    return apply_series(src, keys, order, fn, inputs, SPELL_OUTPUTS)


def rescale_z(zs: DataFrame, pdsi: DataFrame, keys: list[str], order: str = "month") -> DataFrame:
    """Z multiplied by −4/low for negative values and 4/high otherwise, where low and
    high are the sorted PDSI at positions ⌊0.02n⌋ and ⌊0.98n⌋ of the whole record.

    A side whose percentile does not lie on that side of zero keeps its Z: a record that is
    never dry says nothing about the scale of dry months, and Z never changes its sign."""
    w = Window.partitionBy(*keys).orderBy("pdsi")
    ranked = (pdsi.filter(F.col("pdsi").isNotNull())
              .withColumn("_i", F.row_number().over(w) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    pct = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_i") == F.floor(F.col("_n") * SC_LOW), F.col("pdsi"))).alias("_low"),
        F.max(F.when(F.col("_i") == F.floor(F.col("_n") * SC_HIGH), F.col("pdsi"))).alias("_high"))
    j = zs.join(pct, keys, "left")
    neg = F.when(F.col("_low") < 0, F.lit(-4.0) / F.col("_low")).otherwise(F.lit(1.0))
    pos = F.when(F.col("_high") > 0, F.lit(4.0) / F.col("_high")).otherwise(F.lit(1.0))
    return j.withColumn("z", F.when(F.col("z") < 0, F.col("z") * neg)
                        .otherwise(F.col("z") * pos)).drop("_low", "_high")


def duration_factors(zs: DataFrame, keys: list[str], order: str = "month") -> DataFrame:
    """Wet and dry duration factors (m, b) per series from extreme Z sums.

    For each spell length L the wet extreme is the largest positive trailing L-month Z
    sum below 1.25 × the 98th percentile of those sums, and the dry extreme the smallest.
    A line is fitted to extreme against L, dropping the longest lengths until the correlation (negated for dry) reaches 0.85 or four points
    remain; the line is moved through the most extreme residual and divided by ±4.
    All sums, extremes and regressions are window and grouped aggregates.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    wide = zs.select(*keys, *[
        F.when(F.count("z").over(w.rowsBetween(1 - n, 0)) == n,
               F.sum("z").over(w.rowsBetween(1 - n, 0))).alias(f"s{n}")
        for n in DURATION_LENGTHS])
    sums = wide.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("li"), F.lit(float(n)).alias("length"), F.col(f"s{n}").alias("s"))
        for i, n in enumerate(DURATION_LENGTHS)])))
    # The wet extreme ignores outliers: the largest positive sum below 1.25 × the 98th
    # percentile of that length's sums.
    by_length = Window.partitionBy(*keys, "li")
    sums = sums.withColumn("_cap", F.lit(WET_CAP) * F.percentile("s", 0.98).over(by_length))
    wet = F.max(F.when((F.col("s") > 0) & (F.col("s") < F.col("_cap")), F.col("s")))
    ext = sums.groupBy(*keys, "li", "length").agg(wet.alias("wet"), F.min("s").alias("dry"))
    long = ext.select(*keys, "li", "length", F.inline(F.array(
        F.struct(F.lit("wet").alias("side"), F.col("wet").alias("y")),
        F.struct(F.lit("dry").alias("side"), F.col("dry").alias("y")))))
    long = long.filter(F.col("y").isNotNull())
    sizes = F.array(*[F.lit(k) for k in range(DURATION_MIN_POINTS, len(DURATION_LENGTHS) + 1)])
    fits_in = long.select("*", F.explode(sizes).alias("k")).filter(F.col("li") < F.col("k"))
    fits = fits_in.groupBy(*keys, "side", "k").agg(
        F.regr_slope("y", "length").alias("slope"), F.regr_intercept("y", "length").alias("icpt"),
        correlation("y", "length").alias("r"), F.count(F.lit(1)).alias("pts"))
    signed = F.when(F.col("side") == "dry", -F.col("r")).otherwise(F.col("r"))
    good = (signed >= DURATION_MIN_CORR) | (F.col("k") == DURATION_MIN_POINTS)
    chosen = (fits.filter(good & (F.col("pts") == F.col("k")))
              .groupBy(*keys, "side").agg(F.max_by(F.struct("k", "slope", "icpt"), "k").alias("f")))
    chosen = chosen.select(*keys, "side", "f.k", "f.slope", "f.icpt")
    resid = long.join(chosen, [*keys, "side"]).filter(F.col("li") < F.col("k")).withColumn(
        "res", F.col("y") - (F.col("slope") * F.col("length") + F.col("icpt")))
    shifted = resid.groupBy(*keys, "side", "slope", "icpt").agg(
        F.max("res").alias("_hi"), F.min("res").alias("_lo"))
    div = F.when(F.col("side") == "dry", F.lit(-4.0)).otherwise(F.lit(4.0))
    shift = F.when(F.col("side") == "dry", F.col("_lo")).otherwise(F.col("_hi"))
    mb = shifted.select(*keys, "side", (F.col("slope") / div).alias("m"),
                        ((F.col("icpt") + shift) / div).alias("b"))
    return mb.groupBy(*keys).agg(
        F.max(F.when(F.col("side") == "wet", F.col("m"))).alias("m_wet"),
        F.max(F.when(F.col("side") == "wet", F.col("b"))).alias("b_wet"),
        F.max(F.when(F.col("side") == "dry", F.col("m"))).alias("m_dry"),
        F.max(F.when(F.col("side") == "dry", F.col("b"))).alias("b_dry"))


def climate_terms(balance: DataFrame, keys: list[str]) -> DataFrame:
    """CAFEC coefficients, departure d, D = mean |d|, K and Z on every month, as windows.

    The balance is hash-partitioned by series once; every window below (by series and
    calendar month, or by series) reuses that partitioning, so the kernel output is read
    once and nothing is joined back.
    """
    b = balance.repartition(*keys)
    by_period = Window.partitionBy(*keys, "period")
    by_series = Window.partitionBy(*keys)
    terms = ["p_in", "pet_in", *BALANCE_TERMS]
    complete = F.lit(True)
    for t in terms:
        complete = complete & F.col(t).isNotNull()
    means = {t: F.avg(F.when(complete, F.col(t))).over(by_period) for t in terms}
    ok = F.count_if(complete).over(by_period) > 0
    b = b.select("*", *[F.when(ok, _ratio(means[n], means[d])).alias(c) for c, n, d in (
        ("alpha", "et", "pet_in"), ("beta", "r", "pr"), ("gamma", "ro", "pro"),
        ("delta", "l", "pl"))])
    b = b.withColumn("d", F.col("p_in") - (
        F.col("alpha") * F.col("pet_in") + F.col("beta") * F.col("pr")
        + F.col("gamma") * F.col("pro") - F.col("delta") * F.col("pl")))
    t_ratio = F.try_divide(
        F.avg("pet_in").over(by_period) + F.avg("r").over(by_period) + F.avg("ro").over(by_period),
        F.avg("p_in").over(by_period) + F.avg("l").over(by_period))
    b = b.select("*", F.avg(F.abs("d")).over(by_period).alias("d_mean"), t_ratio.alias("_t"),
                 F.count(F.lit(1)).over(by_period).alias("_rows"))
    b = b.withColumn("_kp", F.lit(1.5) * F.log10(F.try_divide(F.col("_t") + F.lit(2.8),
                                                              F.col("d_mean"))) + F.lit(0.5))
    # Each calendar month counts once in the sums over the series: divide by its rows.
    has = (F.col("d_mean").isNotNull() & F.col("_kp").isNotNull()).cast("double")
    b = b.select("*", F.sum(F.col("d_mean") * F.col("_kp") / F.col("_rows")).over(by_series)
                 .alias("_dk"), F.sum(has / F.col("_rows")).over(by_series).alias("_months"))
    k = F.when(F.abs(F.col("_months") - F.lit(12.0)) < F.lit(1e-9),
               F.lit(17.67) * F.col("_kp") / F.col("_dk"))
    return b.withColumn("k", k).withColumn("z", F.col("k") * F.col("d")) \
        .drop("_t", "_rows", "_kp", "_dk", "_months")
