"""Every row of one table with every row of a calendar, as a bucketed join.

Some outputs are, by definition, "every zone for every forecast issue and lead". The
calendar is repeated once per bucket and the rows are dealt over the buckets, so the join
has a key, neither side is gathered in one place, and the calendar may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 32


def with_calendar(rows: DataFrame, calendar: DataFrame, columns: list[str],
                  buckets: int = BUCKETS) -> DataFrame:
    """``rows``, each repeated for every distinct ``calendar[columns]``."""
    dates = calendar.select(*columns).distinct().withColumn(
        "_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    dealt = rows.withColumn("_bucket", F.pmod(F.hash(*rows.columns), F.lit(buckets)))
    return dealt.join(dates, "_bucket").drop("_bucket")


def scalar(df: DataFrame, expr: Column) -> Column:
    """A single aggregate of ``df`` as a scalar subquery column."""
    return df.agg(expr.alias("_v")).scalar()
