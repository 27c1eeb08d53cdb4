"""Which forecast was in force on a day, as it was known that morning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions.calendar import utc_date
from aridity.operators.timeaxis import target_months

PROBABILITIES = ("below", "normal", "above")


def validity_periods(forecast: DataFrame) -> DataFrame:
    """For each cell, lead and target month the forecasts that were ever in force there, with the
    days ``from_day`` to ``until_day`` (excluded, NULL for the last).

    In force is the newest issue, then its latest delivery. In the order of delivery that is every
    row that outdoes all before it, until the next such row. Deliveries count from the day after.
    """
    first, last = target_months(F.col("issue"), F.col("lead"))
    rows = forecast.select(
        "ix", "iy", "lead", "issue", "issued_at", utc_date(F.col("issued_at")).alias("_day"), *PROBABILITIES,
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    order = Window.partitionBy("ix", "iy", "lead", "month").orderBy("issued_at", "issue", *PROBABILITIES)
    newest = F.max(F.struct("issue", "issued_at")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    records = rows.withColumn("_newest", newest).filter(F.struct("issue", "issued_at") == F.col("_newest"))
    periods = records.withColumn("from_day", F.date_add("_day", 1)) \
        .withColumn("until_day", F.lead("from_day").over(order))
    return periods.filter("until_day is null or until_day > from_day").select(
        "ix", "iy", "lead", "month", "from_day", "until_day", "issue",
        # NULL also for NaN, which Spark orders above all numbers
        *[F.when(F.col(c).between(0, 100), F.col(c)).alias(c) for c in PROBABILITIES])


def forecast_in_force(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Each row of ``days`` (with ``ix``, ``iy`` and ``day``) with the forecast in force per lead.

    The interval join looks up the month first, so a day meets only the few periods of its own
    cell and month.
    """
    held = days.withColumn("month", F.trunc("day", "month")).join(periods, ["ix", "iy", "month"])
    return held.filter((F.col("day") >= F.col("from_day"))
                       & (F.col("until_day").isNull() | (F.col("day") < F.col("until_day"))))
