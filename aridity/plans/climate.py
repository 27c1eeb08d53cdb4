"""Jobs over the gridded monthly climate record: current view, calendar, fits, indices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.operators import clean
from aridity.operators import indices as I
from aridity.operators import pet as P
from aridity.operators.timeaxis import month_axis as _month_axis
from aridity.operators.timeaxis import series_profile as _series_profile
from aridity.operators.timeaxis import trailing_sum
from aridity.plans.common import grid, monthly_series, table

KEYS = ["cell_id"]
SCALE = 3
# Time scales (months) and calibration of the full index suite.
SUITE_SCALES = [1, 2, 3, 6, 9, 12, 24]


def grid_current(spark: SparkSession, root: str) -> DataFrame:
    """One current value per cell and month (highest version, latest load)."""
    return grid(spark, root)


def write_grid_current(current: DataFrame, path: str) -> None:
    """Write the current grid partitioned by year; re-running overwrites only the years
    present (dynamic partition overwrite), each as a whole."""
    (current.withColumn("year", F.year("month")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))


def upsert_grid_current(batch: DataFrame, path: str) -> None:
    """Merge raw grid rows by cell and month into the table that :func:`write_grid_current`
    made at ``path``.

    Only the years of the batch are read and rewritten, with all their other cells; new files
    replace the old ones when all are complete. Merging a batch again changes nothing. Rows
    without a month are left out.
    """
    batch = batch.filter(F.col("month").isNotNull())
    years = [row[0] for row in batch.select(F.year("month")).distinct().collect()]
    stored = batch.sparkSession.read.parquet(path).filter(F.col("year").isin(years))
    write_grid_current(clean.merge_grid_current(stored, batch), path)


def densify(spark: SparkSession, root: str) -> DataFrame:
    """Every month of each cell's whole years, NULL where the record has no row."""
    return monthly_series(spark, root, ("precip", "temp", "pet"), ()).select(
        "cell_id", "month", "year", "period", "step", "precip", "temp", "pet")


def sum_to_scale(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    """Trailing ``scale``-month precipitation total, NULL unless every month exists."""
    s = monthly_series(spark, root, ("precip",), ())
    return s.select("cell_id", "month",
                    trailing_sum(F.col("precip"), KEYS, "month", scale).alias("total"))


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Zero and valid counts of monthly precipitation per cell and calendar month."""
    return _series_profile(monthly_series(spark, root, ("precip",), ()), KEYS, "precip")


def month_axis(spark: SparkSession, root: str) -> DataFrame:
    """Month starts of each cell's record as days since 1800-01-01."""
    return _month_axis(monthly_series(spark, root, ("precip",), ()), KEYS)


def precip_sums(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    """Dense series with ``x`` = trailing sum of precipitation clipped at 0."""
    s = monthly_series(spark, root, ("precip",), ())
    return s.withColumn("x", trailing_sum(I.clip_negative(F.col("precip")), KEYS, "month", scale))


def precip_sums_by_scale(spark: SparkSession, root: str, scales: list[int],
                         loaded_before: str | None = None) -> DataFrame:
    """The sums ``x`` of :func:`precip_sums` at several scales, one row per ``timescale``."""
    s = monthly_series(spark, root, ("precip",), (), loaded_before)
    sums = s.select("cell_id", "month", "year", "period",
                    *I.scaled_sums(s, KEYS, "month", I.clip_negative(F.col("precip")), scales, "x"))
    return sums.select("cell_id", "month", "year", "period", F.inline(F.array(*[
        F.struct(F.lit(n).alias("timescale"), F.col(f"x{n}").alias("x")) for n in scales])))


def spei_sums(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    s = monthly_series(spark, root, ("precip", "pet"), ())
    return s.withColumn("x", trailing_sum(I.spei_input(F.col("precip"), F.col("pet")),
                                          KEYS, "month", scale))


def gamma_fit(spark: SparkSession, root: str) -> DataFrame:
    """Gamma shape and scale of 3-month precipitation per cell and calendar month."""
    return I.gamma_fit(precip_sums(spark, root), KEYS)


def lmoments(spark: SparkSession, root: str) -> DataFrame:
    """L-moments of monthly precipitation (negatives as 0) per cell and calendar month."""
    s = monthly_series(spark, root, ("precip",), ()).withColumn(
        "v", I.clip_negative(F.col("precip")))
    return I.lmoments(s, ["cell_id", "period"], "v")


def pearson_fit(spark: SparkSession, root: str) -> DataFrame:
    """Pearson III parameters of 3-month precipitation per cell and calendar month."""
    return I.pearson_fit(precip_sums(spark, root), KEYS)


def spi_gamma(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    """SPI with a gamma fit, every cell and month."""
    return I.gamma_index(precip_sums(spark, root, scale), KEYS).select("cell_id", "month", "spi")


def spi_pearson(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    """SPI with a Pearson III fit, every cell and month."""
    return I.pearson_index(precip_sums(spark, root, scale), KEYS).select("cell_id", "month", "spi")


def drought_events(spark: SparkSession, root: str) -> DataFrame:
    """Past droughts of every cell, with length, severity and peak, from the 3-month SPI."""
    return I.drought_events(spi_pearson(spark, root), "cell_id")


def spei_gamma(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    """SPEI with a gamma fit on P − PET + 1000."""
    return I.gamma_index(spei_sums(spark, root, scale), KEYS, out="spei").select(
        "cell_id", "month", "spei")


def spei_pearson(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    """SPEI with a Pearson III fit on P − PET + 1000."""
    return I.pearson_index(spei_sums(spark, root, scale), KEYS, out="spei").select(
        "cell_id", "month", "spei")


def percent_of_normal(spark: SparkSession, root: str, scale: int = SCALE) -> DataFrame:
    """3-month precipitation as a ratio to its calibration mean."""
    s = monthly_series(spark, root, ("precip",), ()).withColumn(
        "x", trailing_sum(F.col("precip"), KEYS, "month", scale))
    return I.percent_of_normal(s, KEYS).select("cell_id", "month", "pnp")


def daylight_hours(spark: SparkSession, root: str) -> DataFrame:
    """Mean day length per grid latitude, leap flag and month."""
    return P.daylight_hours(table(spark, root, "grid_monthly", ["lat"]))


def pet_thornthwaite(spark: SparkSession, root: str) -> DataFrame:
    """Thornthwaite PET from grid temperature and latitude."""
    return P.pet_thornthwaite(monthly_series(spark, root, ("temp",), ("lat",)), KEYS,
                              latitudes=table(spark, root, "grid_monthly", ["lat"])).select(
        "cell_id", "month", "pet_mm")


def climatology(spark: SparkSession, root: str, q: float = 0.33) -> DataFrame:
    """Mean and linearly interpolated ``q`` quantile of monthly rain per cell and month."""
    g = grid(spark, root, ["precip"]).filter(F.col("precip").isNotNull())
    return (g.groupBy("cell_id", F.month("month").alias("period"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("precip").alias("mean"),
                 F.percentile(F.col("precip"), q).alias("q33")))


def series_error(spark: SparkSession, root: str, first: str = "2017-01-01",
                 last: str = "2024-12-01") -> DataFrame:
    """RMSE and sign disagreement between gamma and Pearson SPI per cell."""
    s = precip_sums(spark, root)
    a = I.gamma_index(s, KEYS, out="a")
    both = I.pearson_index(a, KEYS, out="b").filter(
        F.col("month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    diff2 = F.pow(F.col("a") - F.col("b"), 2)
    any_null = F.col("a").isNull() | F.col("b").isNull()
    changed = any_null | (F.signum("a") != F.signum("b"))
    return both.groupBy("cell_id").agg(
        F.when(F.count_if(any_null) == 0, F.sqrt(F.avg(diff2))).alias("rmse"),
        F.count_if(changed).alias("sign_changes"))


def with_effective_pet(series: DataFrame, latitudes: DataFrame) -> DataFrame:
    """PET from the table, or Thornthwaite from temperature for cells with none at all."""
    has_pet = F.max(F.col("pet").isNotNull().cast("int")).over(Window.partitionBy(*KEYS)) == 1
    s = P.pet_thornthwaite(series, KEYS, out="_thw", latitudes=latitudes)
    return s.withColumn("pet_eff", F.when(has_pet, F.col("pet")).otherwise(F.col("_thw"))) \
        .drop("_thw")


def index_suite(spark: SparkSession, root: str, scales: list[int] | None = None) -> DataFrame:
    """SPI and SPEI (gamma, Pearson) and percent of normal at every scale, one long table.

    The sums of all scales are columns of one pass over the series. Each cell and calendar
    month then gathers its years (one value a year), and every fit is made on such an array: no
    scale sorts or shuffles rows of its own.
    """
    scales = scales or SUITE_SCALES
    base = with_effective_pet(monthly_series(spark, root, ("precip", "temp", "pet"), ("lat",)),
                              table(spark, root, "grid_monthly", ["lat"]))
    spi_in = I.clip_negative(F.col("precip"))
    spei_in = I.spei_input(F.col("precip"), F.col("pet_eff"))
    sums = I.with_calibration(base, KEYS, *I.CALIBRATION).select(
        "cell_id", "period", "month", "_in_cal",
        F.col("year").between(*I.CALIBRATION).alias("_in_years"),
        *I.scaled_sums(base, KEYS, "month", spi_in, scales, "spi_"),
        *I.scaled_sums(base, KEYS, "month", spei_in, scales, "spei_"),
        *I.scaled_sums(base, KEYS, "month", F.col("precip"), scales, "pnp_"))
    names = [(index, s) for index in ("spi", "spei", "pnp") for s in scales]
    years = sums.groupBy("cell_id", "period").agg(*[
        F.collect_list(F.struct("month", F.col("_in_years" if index == "pnp" else "_in_cal")
                                .alias("in_cal"), F.col(f"{index}_{s}").alias("x")))
        .alias(f"{index}_{s}") for index, s in names])
    long = years.select("cell_id", F.inline(F.array(*[
        F.struct(F.lit(index).alias("index"), F.lit(s).alias("scale"),
                 F.col(f"{index}_{s}").alias("years")) for index, s in names])))
    relative = F.col("index") == "pnp"
    values = I.indices_of_years(long, ["cell_id", "index", "scale"], ~relative)

    def value(distribution: str | None, column: str) -> Column:
        return F.struct(F.lit(distribution).cast("string").alias("distribution"),
                        F.col(column).alias("value"))

    return values.select("cell_id", "month", "index", "scale", F.inline(
        F.when(relative, F.array(value(None, "normal")))
        .otherwise(F.array(value("gamma", "gamma"), value("pearson", "pearson"))))) \
        .select("cell_id", "month", "index", "distribution", "scale", "value")


def apply_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-cell running water surplus and its record minimum via :func:`apply_series`.

    The callback sees one cell's month-ordered frame with two inputs (precipitation and
    PET) and returns two outputs: the cumulative surplus P − PET since the start of the
    record and the running minimum of that curve (a drawdown baseline).
    """
    import numpy as np

    from aridity.operators.series import apply_series as run_series

    def surplus(pdf):
        d = (pdf["precip"] - pdf["pet"]).fillna(0.0).to_numpy()
        cum = np.cumsum(d)
        return {"cum_surplus": cum, "running_min": np.minimum.accumulate(cum)}

    s = monthly_series(spark, root, ("precip", "pet"), ()).select("cell_id", "month", "precip",
                                                                  "pet")
    return run_series(s, KEYS, "month", surplus, ["precip", "pet"],
                        "cum_surplus double, running_min double")
