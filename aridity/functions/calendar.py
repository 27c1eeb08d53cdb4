"""Calendar expressions: UTC dates, month arithmetic and the 366-day year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def days_in_month(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def slot_366(d: Column) -> Column:
    """Position of a date in a 366-day year: common years skip slot 60 (29 February)."""
    doy = F.dayofyear(d)
    return F.when(~is_leap(F.year(d)) & (doy >= 60), doy + 1).otherwise(doy)


def date_of_slot(year: Column, slot: Column) -> Column:
    """Inverse of :func:`slot_366`; NULL for slot 60 of a common year."""
    common_shift = F.when(~is_leap(year) & (slot > 60), slot - 2).otherwise(slot - 1)
    real = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), common_shift)
    return F.when(~is_leap(year) & (slot == 60), F.lit(None).cast("date")).otherwise(real)


def months_between_int(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later`` (both first days of a month)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
