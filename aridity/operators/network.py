"""Health of the gauge network: silent stations, and records that shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Probability below which a shift counts as a break.
BREAK_LEVEL = 0.05


def station_outages(days: DataFrame) -> DataFrame:
    """Every longest run of days without a reading, from a station's first reading to the last day
    of the whole network. ``days`` has one row per station and day with a reading."""
    last = days.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    gaps = days.select("station_id", F.date_add("day", 1).alias("first_day"),
                       F.coalesce(F.date_sub(following, 1), last).alias("last_day"),
                       following.isNull().alias("ongoing")).filter("first_day <= last_day")
    return gaps.select("station_id", "first_day", "last_day",
                       (F.datediff("last_day", "first_day") + 1).alias("days"), "ongoing")


def rain_departures(monthly: DataFrame) -> DataFrame:
    """Mean daily rain ``x`` of each station's months less its usual value in that calendar month."""
    rate = F.col("precip_mm") / F.col("n_days")
    usual = F.avg(rate).over(Window.partitionBy("station_id", F.month("month")))
    return monthly.filter("n_days > 0").select("station_id", "month", F.round(rate - usual, 6).alias("x"))


def series_breaks(series: DataFrame, key: str, t: str, value: str) -> DataFrame:
    """Pettitt's test for one shift in each series, gaps ignored.

    The sum of signs of all differences across a cut equals the running sum of how many more values
    lie below than above each value before it. So two ranks and one running sum replace the
    comparison of all pairs. Series with fewer than two values have no row.
    """
    whole = Window.partitionBy(key)
    surplus = F.rank().over(whole.orderBy(value)) - F.rank().over(whole.orderBy(F.desc(value)))
    running = (series.select(key, t, value, surplus.cast("long").alias("_s"), F.count(F.lit(1)).over(whole).alias("n"))
               .withColumn("_u", F.abs(F.sum("_s").over(whole.orderBy(t)))))
    # The largest sum; of equal ones the earliest.
    cut = F.min(F.struct((-F.col("_u")).alias("u"), F.col(t).alias("t"))).over(whole)
    parts = running.filter("n > 1").withColumn("_cut", cut)
    before = F.col(t) <= F.col("_cut.t")
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    p = F.least(F.lit(1.0), 2 * F.exp(-6 * k * k / (n * n * n + n * n)))
    return (parts.groupBy(key, "n", F.col("_cut.t").alias("last_before"), (-F.col("_cut.u")).alias("k"))
            .agg(F.avg(F.when(before, F.col(value))).alias("mean_before"),
                 F.avg(F.when(~before, F.col(value))).alias("mean_after"))
            .select(key, "n", "last_before", "k", p.alias("p"), (p < BREAK_LEVEL).alias("is_break"),
                    "mean_before", "mean_after"))
