"""Time axis: dense calendars, trailing sums, the 366-day year, forecast windows.

Series are long DataFrames ``(keys…, t, values…)``. :func:`densify` fills gaps inside
one window partition (``lead`` to the next present step, then ``explode(sequence)``),
so it costs one shuffle on the series keys and no calendar join; the trailing windows
that follow reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions.calendar import date_of_slot, is_leap, months_between_int, slot_366


def densify(df: DataFrame, keys: list[str], t: str, values: list[str],
            carry: list[str] | None = None, unit: str = "month") -> DataFrame:
    """Every step from 1 January of each series' first year to the end of its last year.

    ``values`` are NULL on inserted steps; ``carry`` columns (per-series attributes such
    as coordinates) are copied from the neighbouring present row. Adds ``year``,
    ``period`` (month 1–12, or day of year) and ``step`` (0 at the first 1 January).
    """
    carry = carry or []
    w = Window.partitionBy(*keys).orderBy(t)
    whole = Window.partitionBy(*keys)
    tc = F.col(t)
    if unit == "month":
        step_back = F.add_months(F.lead(t).over(w), -1)
        year_end = F.make_date(F.year(tc), F.lit(12), F.lit(1))
        interval = F.expr("interval 1 month")
    elif unit == "day":
        step_back = F.date_sub(F.lead(t).over(w), 1)
        year_end = F.make_date(F.year(tc), F.lit(12), F.lit(31))
        interval = F.expr("interval 1 day")
    else:
        raise ValueError(f"unknown unit {unit!r}")
    start = F.when(F.row_number().over(w) == 1, F.trunc(tc, "year")).otherwise(tc)
    end = F.coalesce(step_back, year_end)
    bounds = df.select(
        *keys, *carry, *values, tc.alias("_t0"),
        F.trunc(F.min(tc).over(whole), "year").alias("_origin"),
        start.alias("_start"), end.alias("_end"))
    spans = bounds.select(
        *keys, *carry, *values, "_t0", "_origin",
        F.explode(F.sequence(F.col("_start"), F.col("_end"), interval)).alias(t))
    present = F.col(t) == F.col("_t0")
    if unit == "month":
        period = F.month(t)
        step = months_between_int(F.col(t), F.col("_origin"))
    else:
        period = F.dayofyear(t)
        step = F.datediff(F.col(t), F.col("_origin"))
    return spans.select(
        *keys, F.col(t), F.year(t).alias("year"), period.alias("period"), step.alias("step"),
        *carry, *[F.when(present, F.col(v)).alias(v) for v in values])


def trailing_sum(value: Column, keys: list[str], order: str, scale: int) -> Column:
    """Sum of the last ``scale`` steps including this one; NULL unless all exist."""
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - scale, 0)
    return F.when(F.count(value).over(frame) == scale, F.sum(value).over(frame))


def sum_to_scale(series: DataFrame, keys: list[str], order: str, value: str,
                 scale: int, out: str = "total") -> DataFrame:
    return series.withColumn(out, trailing_sum(F.col(value), keys, order, scale))


def month_axis(series: DataFrame, keys: list[str], epoch: str = "1800-01-01") -> DataFrame:
    """Days from the epoch to the first day of each month of a dense monthly series."""
    return series.select(*keys, "month",
                         F.datediff(F.col("month"), F.lit(epoch).cast("date")).alias("days"))


def series_profile(series: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per series and calendar period: years, valid and zero counts, probability of zero."""
    prof = series.groupBy(*keys, "period").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.count(value).alias("n_valid"),
        F.count_if(F.col(value) == 0).alias("n_zero"))
    return prof.select(
        *keys, "period", "n_years", "n_valid", "n_zero",
        F.when(F.col("n_valid") > 0, F.col("n_zero") / F.col("n_valid")).alias("prob_zero"),
        (F.col("n_valid") > 0).alias("has_data"))


# --------------------------------------------------------------------------- 366-day year

def to_366day(daily: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Dense daily series → (keys, year, slot 1–366, value, inserted).

    Common years gain slot 60 (29 February) as the mean of 28 February and 1 March.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    d = F.col("day")
    common_feb28 = ~is_leap(F.year(d)) & (F.month(d) == 2) & (F.dayofmonth(d) == 28)
    own = F.struct(slot_366(d).alias("slot"), F.col(value).alias(value),
                   F.lit(False).alias("inserted"))
    added = F.struct(F.lit(60).alias("slot"),
                     ((F.col(value) + F.col("_next")) / 2).alias(value),
                     F.lit(True).alias("inserted"))
    rows = F.when(common_feb28, F.array(own, added)).otherwise(F.array(own))
    with_next = daily.withColumn("_next", F.lead(value).over(w))
    return with_next.select(*keys, F.year(d).alias("year"), F.inline(rows))


def to_gregorian(slots: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Back to real dates; the inserted 29 February of common years is dropped."""
    day = date_of_slot(F.col("year"), F.col("slot"))
    return slots.select(*keys, day.alias("day"), value).filter(F.col("day").isNotNull())


# --------------------------------------------------------------------------- forecasts

def target_months(issue: Column, lead: Column) -> tuple[Column, Column]:
    """First and last target month: lead 0 → +1; lead 1 → +1…+3; lead ≥ 2 → +2…+4."""
    first = F.add_months(issue, F.when(lead <= 1, 1).otherwise(2))
    last = F.add_months(issue, F.when(lead == 0, 1).when(lead == 1, 3).otherwise(4))
    return first, last


def forecast_window(forecast: DataFrame) -> DataFrame:
    """Target months and label (e.g. ``Mar-May_Feb2022``) per issue and lead."""
    pairs = forecast.select("issue", "lead").distinct()
    first, last = target_months(F.col("issue"), F.col("lead"))
    label = F.concat(F.date_format(first, "MMM"), F.lit("-"), F.date_format(last, "MMM"),
                     F.lit("_"), F.date_format(F.col("issue"), "MMMyyyy"))
    return pairs.select("issue", "lead", first.alias("first_month"),
                        last.alias("last_month"), label.alias("label"))


# Forecast horizon in days per lead month.
LEAD_HORIZON_DAYS = {0: 30, 1: 30, 2: 60, 3: 90, 4: 120}
# Leads at or beyond this many months get a zero outlook.
ZERO_OUTLOOK_LEAD = 4


def lead_time_plan(calendar: DataFrame) -> DataFrame:
    """Season calendar → one row per country, season, run month and lead."""
    lead = F.regexp_extract(F.trim(F.col("lead_label")), r"^(\d+)", 1)
    horizon = F.lit(None).cast("int")
    for k in sorted(LEAD_HORIZON_DAYS, reverse=True):
        horizon = F.when(F.col("lead") == k, F.lit(LEAD_HORIZON_DAYS[k])).otherwise(horizon)
    return (calendar.select("country", "season", "run_month",
                            F.explode(F.array_distinct("leads")).alias("lead_label"))
            .select("country", "season", "run_month",
                    F.when(lead != "", lead.cast("int")).alias("lead"))
            .filter(F.col("lead").isNotNull())
            .distinct()
            .select("country", "season", "run_month", "lead", horizon.alias("horizon_days"),
                    (F.col("lead") >= ZERO_OUTLOOK_LEAD).alias("zero_outlook")))


# --------------------------------------------------------------------------- alignment

def validate_alignment(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Station-days with rain but no temperature or the reverse, and stations without awc."""
    no_rain, no_temperature = F.col("precip_mm").isNull(), F.col("tmean_c").isNull()
    one_sided = daily.filter(no_rain != no_temperature).select(
        "station_id", "day",
        F.when(no_rain, F.lit("precip")).otherwise(F.lit("temp")).alias("missing"))
    awc = stations.filter(F.col("awc_in").isNull() | F.isnan("awc_in")).select(
        "station_id", F.lit(None).cast("date").alias("day"), F.lit("awc").alias("missing"))
    return one_sided.unionByName(awc)
