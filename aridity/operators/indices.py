"""Standardized drought indices: SPI, SPEI and percent of normal, gamma and Pearson III.

Input is a dense series ``(series keys…, year, period, step, x)`` where ``x`` is the
trailing sum at the chosen scale. Fits are window aggregates over
``(series keys…, period)``; that partitioning is compatible with the series keys, so the
whole chain – trailing sums, calibration, fit and index – runs on one shuffle of the
series. Only the final transform – the incomplete gamma or Pearson III CDF and the
clipped normal quantile – leaves the JVM, as one Arrow-batched kernel per distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions.special import (gamma_index_mass_udf, gamma_index_udf, lgamma,
                                       pearson_index_udf)
from aridity.operators.timeaxis import trailing_sum

# Default calibration years of the monthly indices.
CALIBRATION = (1998, 2016)


def _null() -> Column:
    return F.lit(None).cast("double")


def clip_negative(c: Column) -> Column:
    """Negative values as 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def with_calibration(df: DataFrame, series_keys: list[str], start: int, end: int,
                     fallback: bool = True) -> DataFrame:
    """Flag calibration rows. With ``fallback``, a range that starts before a series'
    first year or ends more than one year after its last uses the whole record."""
    whole = Window.partitionBy(*series_keys)
    first = F.min("year").over(whole)
    last = F.max("year").over(whole)
    in_range = F.col("year").between(start, end)
    if fallback:
        use_all = (F.lit(start) < first) | (F.lit(end) > last + 1)
        return df.withColumn("_in_cal", use_all | in_range)
    return df.withColumn("_in_cal", in_range)


# --------------------------------------------------------------------------- gamma

def _gamma_terms(x: Column, in_cal: Column) -> dict[str, Column]:
    xs = F.when(in_cal & (x > 0), x)
    return {
        "_n_pos": F.count(xs),
        "_mean": F.avg(xs),
        "_meanlog": F.avg(F.log(xs)),
        "_zeros": F.count(F.when(x == 0, F.lit(1))),
        "_years": F.count(F.lit(1)),
    }


def _gamma_params() -> dict[str, Column]:
    a = F.log(F.col("_mean")) - F.col("_meanlog")
    ok = (F.col("_n_pos") >= 1) & (a > 0)
    alpha = F.when(ok, (F.lit(1.0) + F.sqrt(F.lit(1.0) + F.lit(4.0 / 3.0) * a)) / (F.lit(4.0) * a))
    return {
        "_alpha": alpha,
        "_beta": F.when(ok, F.col("_mean") / alpha),
        "_q": F.col("_zeros") / F.col("_years"),
    }


def gamma_fit(series: DataFrame, series_keys: list[str], x: str = "x",
              calibration: tuple[int, int] = CALIBRATION) -> DataFrame:
    """Gamma shape ``alpha``, scale ``beta`` and zero probability per series and period.

    ``alpha`` and ``beta`` use the non-zero calibration sums; the zero probability is the
    zero count over the whole record divided by the years in the record.
    """
    cal = with_calibration(series, series_keys, *calibration)
    terms = _gamma_terms(F.col(x), F.col("_in_cal"))
    agg = cal.groupBy(*series_keys, "period").agg(*[c.alias(k) for k, c in terms.items()])
    params = _gamma_params()
    return agg.select(*series_keys, "period", *[c.alias(k.lstrip("_")) for k, c in params.items()]) \
        .withColumnRenamed("q", "prob_zero")


def gamma_index(series: DataFrame, series_keys: list[str], x: str = "x",
                calibration: tuple[int, int] = CALIBRATION, out: str = "spi",
                zeros: str = "null") -> DataFrame:
    """Gamma-based standardized index of ``x`` for every row of a dense series.

    Φ⁻¹(q + (1 − q)·P(alpha, x/beta)), clipped to ±3.09. A zero sum gives NULL, or
    Φ⁻¹(q) with ``zeros="mass"``.
    """
    cal = with_calibration(series, series_keys, *calibration)
    w = Window.partitionBy(*series_keys, "period")
    terms = _gamma_terms(F.col(x), F.col("_in_cal"))
    fitted = cal.select("*", *[c.over(w).alias(k) for k, c in terms.items()])
    fitted = fitted.select("*", *[c.alias(k) for k, c in _gamma_params().items()])
    kernel = gamma_index_mass_udf if zeros == "mass" else gamma_index_udf
    value = kernel(F.col(x), F.col("_alpha"), F.col("_beta"), F.col("_q"))
    drop = list(terms) + ["_in_cal", "_alpha", "_beta", "_q"]
    return fitted.withColumn(out, value).drop(*drop)


# --------------------------------------------------------------------------- L-moments

def _ranked(df: DataFrame, group: list[str], value: Column) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(value.asc_nulls_last())
    return df.withColumn("_v", value).withColumn("_i", (F.row_number().over(w) - 1).cast("double"))


def _lmoment_terms() -> dict[str, Column]:
    v, i = F.col("_v"), F.col("_i")
    return {
        "_n": F.count(v),
        "_nz": F.count(F.when(v > 0, v)),
        "_z": F.count(F.when(v == 0, v)),
        "_b0": F.avg(v),
        "_s1": F.sum(i * v),
        "_s2": F.sum(i * (i - 1) * v),
    }


def _lmoments() -> dict[str, Column]:
    n = F.col("_n").cast("double")
    b0 = F.col("_b0")
    b1 = F.col("_s1") / (n * (n - 1))
    b2 = F.col("_s2") / (n * (n - 1) * (n - 2))
    ok = F.col("_n") >= 4
    l2 = F.lit(2.0) * b1 - b0
    return {
        "l1": F.when(ok, b0),
        "l2": F.when(ok, l2),
        "t3": F.when(ok & (l2 != 0), (F.lit(6.0) * b2 - F.lit(6.0) * b1 + b0) / l2),
    }


def lmoments(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Sample L-moments λ1, λ2 and τ3 of ``value`` per group; NULL below four values."""
    ranked = _ranked(values, group, F.col(value))
    terms = _lmoment_terms()
    agg = ranked.groupBy(*group).agg(*[c.alias(k) for k, c in terms.items()])
    return agg.select(*group, F.col("_n").alias("n"),
                      *[c.alias(k) for k, c in _lmoments().items()])


def _with_pearson_params(df: DataFrame) -> DataFrame:
    """Add prob_zero, loc, scale and skew from the L-moment sums, in staged projections
    so each intermediate is computed once. The shape ``_a`` has no value where τ3 is 0, which
    the normal distribution covers, and is 0 where τ3 is ±1, which has no fit."""
    lm = _lmoments()
    df = df.select("*", *[c.alias(k) for k, c in lm.items()])
    t3 = F.col("t3")
    at = F.abs(t3)
    t_small = F.lit(3 * math.pi) * t3 * t3
    a_small = F.try_divide(
        F.lit(1.0) + F.lit(0.2906) * t_small,
        t_small + F.lit(0.1882) * F.pow(t_small, 2) + F.lit(0.0442) * F.pow(t_small, 3))
    t_big = F.lit(1.0) - at
    a_big = (F.lit(0.36067) * t_big - F.lit(0.59567) * F.pow(t_big, 2)
             + F.lit(0.25361) * F.pow(t_big, 3)) / (
        F.lit(1.0) - F.lit(2.78861) * t_big + F.lit(2.56096) * F.pow(t_big, 2)
        - F.lit(0.77045) * F.pow(t_big, 3))
    df = df.withColumn("_a", F.when(at < F.lit(1.0 / 3.0), a_small).otherwise(a_big))
    df = df.withColumn("_lg", lgamma(F.col("_a")) - lgamma(F.col("_a") + F.lit(0.5)))
    a, l2 = F.col("_a"), F.col("l2")
    normal = at <= F.lit(1e-6)
    ok = (F.col("_nz") >= 4) & t3.isNotNull()
    scale = F.when(normal, l2 * F.lit(math.sqrt(math.pi))).otherwise(
        l2 * F.sqrt(F.lit(math.pi) * a) * F.exp(F.col("_lg")))
    skew = F.when(normal, F.lit(0.0)).otherwise(F.try_divide(F.signum(t3) * F.lit(2.0), F.sqrt(a)))
    return df.select(
        "*",
        F.when(ok, F.col("_z") / F.col("_n")).alias("_p0"),
        F.when(ok, F.col("l1")).alias("_loc"),
        F.when(ok, scale).alias("_scale"),
        F.when(ok, skew).alias("_skew"),
    ).drop("l1", "l2", "t3", "_a", "_lg")


def pearson_fit(series: DataFrame, series_keys: list[str], x: str = "x",
                calibration: tuple[int, int] = CALIBRATION) -> DataFrame:
    """Pearson III location, scale, skew and zero probability per series and period,
    from the L-moments of the calibration sums (zeros included)."""
    cal = with_calibration(series, series_keys, *calibration)
    group = [*series_keys, "period"]
    ranked = _ranked(cal, group, F.when(F.col("_in_cal"), F.col(x)))
    agg = ranked.groupBy(*group).agg(*[c.alias(k) for k, c in _lmoment_terms().items()])
    return _with_pearson_params(agg).select(
        *group, F.col("_p0").alias("prob_zero"), F.col("_loc").alias("loc"),
        F.col("_scale").alias("scale"), F.col("_skew").alias("skew"))


def pearson_index(series: DataFrame, series_keys: list[str], x: str = "x",
                  calibration: tuple[int, int] = CALIBRATION, out: str = "spi") -> DataFrame:
    """Pearson III standardized index of ``x`` for every row of a dense series."""
    cal = with_calibration(series, series_keys, *calibration)
    group = [*series_keys, "period"]
    ranked = _ranked(cal, group, F.when(F.col("_in_cal"), F.col(x)))
    w = Window.partitionBy(*group)
    terms = _lmoment_terms()
    fitted = ranked.select("*", *[c.over(w).alias(k) for k, c in terms.items()])
    fitted = _with_pearson_params(fitted)
    value = pearson_index_udf(F.col(x), F.col("_p0"), F.col("_loc"), F.col("_scale"),
                              F.col("_skew"))
    drop = list(terms) + ["_v", "_i", "_in_cal", "_p0", "_loc", "_scale", "_skew"]
    return fitted.withColumn(out, value).drop(*drop)


# --------------------------------------------------------------------------- others

def percent_of_normal(series: DataFrame, series_keys: list[str], x: str = "x",
                      calibration: tuple[int, int] = CALIBRATION, out: str = "pnp") -> DataFrame:
    """Ratio of ``x`` to its calibration mean for the same period (1 is normal)."""
    cal = with_calibration(series, series_keys, *calibration, fallback=False)
    w = Window.partitionBy(*series_keys, "period")
    mean = F.avg(F.when(F.col("_in_cal"), F.col(x))).over(w)
    return (cal.withColumn("_mean", mean)
            .withColumn(out, F.when(F.col("_mean") > 0, F.col(x) / F.col("_mean")))
            .drop("_mean", "_in_cal"))


def spei_input(precip: Column, pet: Column) -> Column:
    """Monthly water balance offset to stay positive: max(P, 0) − PET + 1000."""
    return F.when(precip.isNotNull() & pet.isNotNull(),
                  clip_negative(precip) - pet + F.lit(1000.0))


def precipitation_concentration(daily: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Precipitation concentration index per series and calendar year.

    100·Σ month² / (Σ month)² over complete years of daily rain; NULL for a year with a
    missing day or a zero total.
    """
    d = F.col("day")
    monthly = (daily.withColumn("year", F.year(d)).withColumn("m", F.month(d))
               .groupBy(*keys, "year", "m")
               .agg(F.sum(value).alias("total"), F.count(value).alias("n_days")))
    yearly = monthly.groupBy(*keys, "year").agg(
        F.sum("n_days").alias("n_days"),
        F.sum(F.col("total") * F.col("total")).alias("sq"),
        F.sum("total").alias("annual"))
    days_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                              F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    complete = (F.col("n_days") == days_in_year) & (F.col("annual") > 0)
    return yearly.select(*keys, "year", F.when(
        complete, F.lit(100.0) * F.col("sq") / (F.col("annual") * F.col("annual"))).alias("pci"))


def scaled_sums(series: DataFrame, keys: list[str], order: str, value: Column,
                scales: list[int], prefix: str) -> list[Column]:
    """Trailing sums of ``value`` at several scales; one window operator evaluates all."""
    return [trailing_sum(value, keys, order, s).alias(f"{prefix}{s}") for s in scales]


# Index below which a run of dry months counts as a drought.
DROUGHT_INDEX = -1.0


def drought_events(index: DataFrame, key: str, value: str = "spi") -> DataFrame:
    """Runs of consecutive months below 0 that fall below ``DROUGHT_INDEX`` at least once.

    A missing month or value ends a run. ``severity`` is the sum of the index with its sign
    turned; ``ongoing`` marks a run after which the series has no value.
    """
    series = Window.partitionBy(key)
    known = index.filter(F.col(value).isNotNull()).select(
        key, "month", value, F.max("month").over(series).alias("_last"))
    number = F.year("month") * 12 + F.month("month")
    runs = known.filter(F.col(value) < 0).withColumn(
        "_run", number - F.row_number().over(series.orderBy("month")))
    return (runs.groupBy(key, "_run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"), F.sum(-F.col(value)).alias("severity"),
        F.min(F.struct(value, "month")).alias("_peak"), F.max("_last").alias("_last"))
        .filter(F.col(f"_peak.{value}") < DROUGHT_INDEX)
        .select(key, "first_month", "last_month", "months", "severity",
                F.col(f"_peak.{value}").alias("peak"), F.col("_peak.month").alias("peak_month"),
                (F.col("last_month") == F.col("_last")).alias("ongoing")))


# --------------------------------------------------------------------------- arrays of years

def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def indices_of_years(groups: DataFrame, keys: list[str], standardized: Column) -> DataFrame:
    """Every month's ``normal`` (see :func:`percent_of_normal`) and, where ``standardized``
    holds, its ``gamma`` and ``pearson`` index (:func:`gamma_index`, :func:`pearson_index`).

    Each row of ``groups`` holds one calendar month of a series as the array ``years`` of
    (month, in_cal, x). The fits are sums over that array, made once per row.
    """
    cal = F.transform(F.filter("years", lambda y: y["in_cal"] & y["x"].isNotNull()),
                      lambda y: y["x"])
    g = groups.select("*", F.array_sort(cal).alias("_cal"), F.size("years").alias("_years"),
                      F.size(F.filter("years", lambda y: y["x"] == 0)).alias("_zeros"))
    g = g.select("*", F.filter("_cal", lambda v: v > 0).alias("_pos"), F.size("_cal").alias("_n"))

    def ranked(weight: Callable[[Column], Column]) -> Column:
        return _total(F.transform("_cal", lambda v, i: weight(i.cast("double")) * v))

    g = g.select(
        "*", F.size("_pos").alias("_n_pos"), F.size("_pos").alias("_nz"),
        F.try_divide(_total(F.col("_pos")), F.size("_pos")).alias("_mean"),
        F.try_divide(_total(F.transform("_pos", lambda v: F.log(v))), F.size("_pos"))
        .alias("_meanlog"),
        F.size(F.filter("_cal", lambda v: v == 0)).alias("_z"),
        F.try_divide(_total(F.col("_cal")), F.col("_n")).alias("_b0"),
        ranked(lambda i: i).alias("_s1"), ranked(lambda i: i * (i - 1)).alias("_s2"))
    g = _with_pearson_params(g.select("*", *[c.alias(k) for k, c in _gamma_params().items()]))
    fit = ["_alpha", "_beta", "_q", "_p0", "_loc", "_scale", "_skew", "_b0"]
    rows = g.select(*keys, *fit, F.inline("years"))
    x = F.when(standardized, F.col("x"))
    return rows.select(
        *keys, "month", F.when(F.col("_b0") > 0, F.col("x") / F.col("_b0")).alias("normal"),
        gamma_index_udf(x, "_alpha", "_beta", "_q").alias("gamma"),
        pearson_index_udf(x, "_p0", "_loc", "_scale", "_skew").alias("pearson"))
