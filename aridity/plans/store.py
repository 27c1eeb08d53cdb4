"""Persisted results: the fitted distribution parameters and the written index tables.

Fits are expensive to recompute over a long record and must stay fixed while new months
arrive, so they are saved once per cell, time scale and calendar month and re-applied to
new data by an equi-join on (cell, period). Index tables are written as single-precision
values partitioned by variable, with the long name and valid range in the column
metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.functions.special import INDEX_BOUND, gamma_index_udf, pearson_index_udf
from aridity.operators import indices as I
from aridity.plans.climate import (KEYS, SCALE, index_suite, precip_sums, precip_sums_by_scale,
                                   spi_gamma)
from aridity.session import shared_folder
from aridity.sources import sinks

# Time scales whose fits are stored, and the first month scored with stored fits.
STORED_SCALES = [1, 3, 6, 12]
SCORE_FROM = "2017-01-01"
# First month of the regular update, whose fits are made from what was loaded before it.
UPDATE_FROM = "2018-01-01"
PARAM_COLUMNS = ["cell_id", "timescale", "period", "alpha", "beta", "prob_zero", "loc",
                 "scale", "skew"]


class FitStoreError(RuntimeError):
    """The parameter store already exists, or lacks a requested time scale."""


def fit_params(spark: SparkSession, root: str, scales: list[int] | None = None,
               loaded_before: str | None = None) -> DataFrame:
    """Gamma and Pearson III fits per cell, time scale and calendar month; with
    ``loaded_before``, from the record as it was known at that time."""
    sums = precip_sums_by_scale(spark, root, scales or STORED_SCALES, loaded_before)
    keys = [*KEYS, "timescale"]
    gamma = I.gamma_fit(sums, keys).drop("prob_zero")
    return gamma.join(I.pearson_fit(sums, keys), [*keys, "period"]).select(*PARAM_COLUMNS)


def save_fit_params(params: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the parameter table; an existing table is kept unless ``overwrite``."""
    mode = "overwrite" if overwrite else "errorifexists"
    try:
        params.write.mode(mode).partitionBy("timescale").parquet(path)
    except Exception as exc:
        if not overwrite and "already exists" in str(exc).lower():
            raise FitStoreError(f"fit parameters already stored at {path}") from exc
        raise


def load_fit_params(spark: SparkSession, path: str, scales: list[int]) -> DataFrame:
    """Stored fits of the requested scales. Reading fails (when the plan runs) if any
    requested scale has no stored fit."""
    stored = spark.read.parquet(path).select(*PARAM_COLUMNS)
    have = stored.agg(F.collect_set("timescale")).scalar()
    missing = F.array_except(F.array(*[F.lit(s) for s in scales]), have)
    checked = F.when(F.size(missing) == 0, F.col("timescale")).otherwise(
        F.raise_error(F.concat(F.lit("no stored fit for time scale(s) "),
                               F.array_join(missing, ","))))
    return stored.withColumn("timescale", checked).filter(F.col("timescale").isin(scales))


def score_with_params(series: DataFrame, params: DataFrame, scale: int,
                      x: str = "x", out: str = "spi", distribution: str = "gamma") -> DataFrame:
    """Index of ``x`` with the stored fit of a ``distribution``, ``gamma`` or ``pearson``.

    A gamma index still takes the zero probability from the scored series (zero sums over
    the years of the record); a Pearson III index takes the stored one.
    """
    both = with_stored_fits(series.withColumn("timescale", F.lit(scale)), params, x)
    return both.withColumn(out, F.col(f"_{distribution}")).drop("_gamma", "_pearson", "timescale")


def with_stored_fits(series: DataFrame, params: DataFrame, x: str = "x") -> DataFrame:
    """``series``, which has a ``timescale``, with the indices ``_gamma`` and ``_pearson`` of ``x``."""
    keys = [*KEYS, "timescale", "period"]
    w = Window.partitionBy(*keys)
    q = F.count(F.when(F.col(x) == 0, F.lit(1))).over(w) / F.count(F.lit(1)).over(w)
    fit = ["alpha", "beta", "prob_zero", "loc", "scale", "skew"]
    j = series.withColumn("_q", q).join(params.select(*keys, *fit), keys, "left")
    return (j.withColumn("_gamma", gamma_index_udf(x, "alpha", "beta", "_q"))
            .withColumn("_pearson", pearson_index_udf(x, "prob_zero", "loc", "scale", "skew"))
            .drop("_q", *fit))


def fit_params_store(spark: SparkSession, root: str, store_path: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Fit, save and reload, then score months from 2017 on at scale 3.

    The fits are written to ``store_path`` (refusing to overwrite unless asked), or to a new
    folder below the session's shared one, and read back: scoring uses what is stored.
    """
    store_path = store_path or shared_folder(spark)
    save_fit_params(fit_params(spark, root), store_path, overwrite)
    params = load_fit_params(spark, store_path, [SCALE])
    scored = score_with_params(precip_sums(spark, root, SCALE), params, SCALE)
    return scored.filter(F.col("month") >= F.lit(SCORE_FROM).cast("date")).select(
        "cell_id", "month", "spi")


def spi_update(spark: SparkSession, root: str, store_path: str | None = None,
               overwrite: bool = False) -> DataFrame:
    """SPI of the months since ``UPDATE_FROM`` with fits saved before them.

    The fits come from the record as it was known then, so later revisions of the calibration
    years do not shift values. They are stored and read back as in :func:`fit_params_store`.
    """
    store_path = store_path or shared_folder(spark)
    save_fit_params(fit_params(spark, root, loaded_before=f"{UPDATE_FROM} 00:00:00+00:00"),
                    store_path, overwrite)
    params = load_fit_params(spark, store_path, STORED_SCALES)
    scored = with_stored_fits(precip_sums_by_scale(spark, root, STORED_SCALES), params)
    return (scored.filter(F.col("month") >= F.lit(UPDATE_FROM).cast("date"))
            .select("cell_id", "month", F.col("timescale").alias("scale"), F.inline(F.array(*[
                F.struct(F.lit(d).alias("distribution"), F.col(f"_{d}").alias("spi"))
                for d in ("gamma", "pearson")]))))


# --------------------------------------------------------------------------- index tables

INDEX_VARIABLE = "spi_gamma_03"
INDEX_LONG_NAME = "Standardized Precipitation Index (gamma), 3-month"


def index_sink(spark: SparkSession, root: str) -> DataFrame:
    """The 3-month gamma SPI rows as they are written: float values, name and range."""
    return sinks.index_rows(spi_gamma(spark, root), INDEX_VARIABLE, "spi",
                            -INDEX_BOUND, INDEX_BOUND)


def write_index(spark: SparkSession, root: str, path: str) -> None:
    """Write the 3-month gamma SPI table partitioned by variable."""
    sinks.index_sink(index_sink(spark, root), path, INDEX_LONG_NAME)


def suite_rows(suite: DataFrame) -> DataFrame:
    """Index-suite rows as written: a variable name per index, distribution and scale
    (e.g. ``spei_pearson_06``, ``pnp_03``), single-precision values, and the valid range
    (±3.09 for the standardized indices, open for percent of normal)."""
    name = F.concat_ws("_", F.col("index"), F.col("distribution"),
                       F.lpad(F.col("scale").cast("string"), 2, "0"))
    bounded = F.col("index") != "pnp"
    return suite.select(
        "cell_id", "month", "index", name.alias("variable"),
        F.col("value").cast("float").alias("value"),
        F.when(bounded, F.lit(-INDEX_BOUND)).alias("valid_min"),
        F.when(bounded, F.lit(INDEX_BOUND)).alias("valid_max"))


def write_suite(spark: SparkSession, root: str, path: str) -> None:
    """Write the index suite partitioned by index, as float32 with a long name and the
    valid range of the standardized indices in the column metadata."""
    meta = {"long_name": "drought index (see variable)", "valid_min": -INDEX_BOUND,
            "valid_max": INDEX_BOUND}
    rows = suite_rows(index_suite(spark, root))
    (rows.withColumn("value", F.col("value").alias("value", metadata=meta))
     .write.mode("overwrite").partitionBy("index").parquet(path))
