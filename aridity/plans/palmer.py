"""Palmer drought jobs over the monthly grid: water balance, CAFEC, K, Z, PDSI and its
hydrological, modified and self-calibrated variants.

Inputs are the densified current grid in inches (precipitation and PET ÷ 25.4) with the
cell's available water capacity. The calibration is the whole record: the classic
1931–1990 window lies before the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.operators import palmer as P
from aridity.plans.common import monthly_series
from aridity.session import cut_lineage

KEYS = ["cell_id"]


def palmer_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Dense monthly P and PET in inches with the cell's capacity (inches)."""
    s = monthly_series(spark, root, ("precip", "pet"), ("awc_in",))
    awc = F.max("awc_in").over(Window.partitionBy(*KEYS))
    return s.select("cell_id", "month", "year", "period",
                    (F.col("precip") / P.MM_PER_INCH).alias("p_in"),
                    (F.col("pet") / P.MM_PER_INCH).alias("pet_in"), awc.alias("awc"))


def _balance(spark: SparkSession, root: str) -> DataFrame:
    """Inputs and balance terms from one kernel pass (inputs pass through the kernel, so
    later aggregates and joins share its output instead of re-running it)."""
    return P.water_balance(palmer_inputs(spark, root), KEYS,
                           passthrough=["year", "period", "p_in", "pet_in", "awc"])


def palmer_water_balance(spark: SparkSession, root: str) -> DataFrame:
    """Two-layer soil account per cell and month, in inches."""
    return P.water_balance(palmer_inputs(spark, root), KEYS)


def _terms(spark: SparkSession, root: str) -> DataFrame:
    return P.climate_terms(_balance(spark, root), KEYS)


def palmer_cafec(spark: SparkSession, root: str) -> DataFrame:
    """CAFEC coefficients per cell and calendar month."""
    return _terms(spark, root).groupBy("cell_id", "period").agg(
        *[F.max(c).alias(c) for c in ("alpha", "beta", "gamma", "delta")])


def palmer_k_factor(spark: SparkSession, root: str) -> DataFrame:
    """Climatic weighting factor K per cell and calendar month."""
    return _terms(spark, root).groupBy("cell_id", "period").agg(
        F.max("d_mean").alias("d_mean"), F.max("k").alias("k"))


def _z(spark: SparkSession, root: str) -> DataFrame:
    return _terms(spark, root)


def _z_checkpointed(spark: SparkSession, root: str) -> DataFrame:
    """Z for jobs that run several spell passes over it: checkpointed to the shared
    folder (when one is configured) so each pass starts from stored Z."""
    return cut_lineage(_z(spark, root).select("cell_id", "month", "z"))


def palmer_z_index(spark: SparkSession, root: str) -> DataFrame:
    """Moisture anomaly Z per cell and month."""
    return _z(spark, root).select("cell_id", "month", "z")


def _pdsi(spark: SparkSession, root: str) -> DataFrame:
    return P.spell_pass(_z(spark, root).select("cell_id", "month", "z"), KEYS)


def palmer_pdsi(spark: SparkSession, root: str) -> DataFrame:
    """Palmer Drought Severity Index per cell and month."""
    return _pdsi(spark, root).select("cell_id", "month", "pdsi")


def palmer_phdi_pmdi(spark: SparkSession, root: str) -> DataFrame:
    """Hydrological (PHDI) and modified (PMDI) Palmer indices with the spell state."""
    return _pdsi(spark, root).select("cell_id", "month", "phdi", "pmdi", "x1", "x2", "x3", "pe")


def palmer_scpdsi(spark: SparkSession, root: str) -> DataFrame:
    """Self-calibrated PDSI: Z rescaled by the 2nd and 98th PDSI percentiles, then the
    spell pass repeated; PHDI, PMDI and Z returned are the rescaled ones."""
    z = _z_checkpointed(spark, root)
    first = P.spell_pass(z, KEYS)
    scaled = P.rescale_z(z, first.select("cell_id", "pdsi"), KEYS)
    again = P.spell_pass(scaled, KEYS)
    return again.join(scaled.select("cell_id", "month", "z"), ["cell_id", "month"]).select(
        "cell_id", "month", F.col("pdsi").alias("scpdsi"), "phdi", "pmdi", "z")


def palmer_duration_factors(spark: SparkSession, root: str) -> DataFrame:
    """Per-cell wet and dry duration factors (m, b) from extreme Z sums."""
    return P.duration_factors(_z(spark, root).select("cell_id", "month", "z"), KEYS)


def palmer_calibrated_spells(spark: SparkSession, root: str) -> DataFrame:
    """The spell recursion with each cell's own duration factors."""
    z = _z_checkpointed(spark, root)
    factors = P.duration_factors(z, KEYS)
    return P.spell_pass(z, KEYS, factors=factors).select(
        "cell_id", "month", "pdsi", "phdi", "pmdi", "x3", "pe")
