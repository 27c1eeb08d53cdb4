"""Clean-up expressions for codes, units and sentinels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit spellings accepted by the gauge feed, compared trimmed and lower-cased.
PRECIP_UNITS_MM = ["mm"]
PRECIP_UNITS_INCH = ["in", "inch"]
TEMP_UNITS_C = ["c", "degc"]
TEMP_UNITS_F = ["f"]
TEMP_UNITS_K = ["k"]
# Sentinel the feeds use for a missing number.
MISSING_SENTINEL = -999.0


def unit_key(col: Column) -> Column:
    return F.lower(F.trim(col))


def _converted(value: Column, kind: str, unit: Column) -> Column:
    """Value in mm (``precip``) or °C (``temp``); every unit not named here counts as those."""
    key = unit_key(unit)
    if kind == "precip":
        return F.when(key.isin(*PRECIP_UNITS_INCH), value * F.lit(25.4)).otherwise(value)
    return (F.when(key.isin(*TEMP_UNITS_F), (value - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0))
            .when(key.isin(*TEMP_UNITS_K), value - F.lit(273.15)).otherwise(value))


def precip_to_mm(value: Column, unit: Column) -> Column:
    """Millimetres from a reading in mm or inches; sentinel and negatives become NULL."""
    return mask_values(_converted(mask_values(value), "precip", unit), ">=", 0.0, ())


def temp_to_celsius(value: Column, unit: Column) -> Column:
    """Degrees Celsius from °C, °F or K; the sentinel becomes NULL."""
    return _converted(mask_values(value), "temp", unit)


def valid_precip_unit(unit: Column) -> Column:
    return F.coalesce(unit_key(unit).isin(*(PRECIP_UNITS_MM + PRECIP_UNITS_INCH)), F.lit(False))


def valid_temp_unit(unit: Column) -> Column:
    return F.coalesce(unit_key(unit).isin(*(TEMP_UNITS_C + TEMP_UNITS_F + TEMP_UNITS_K)),
                      F.lit(False))


def normalize_place_code(code: Column, width: int = 6) -> Column:
    """Country prefix (letters, upper-cased) plus the digits left-padded to ``width``.

    White space is removed first; longer digit runs are kept whole. NULL when no letters
    lead or no digits follow them.
    """
    compact = F.upper(F.regexp_replace(code, r"\s+", ""))
    prefix = F.regexp_extract(compact, r"^([A-Z]+)", 1)
    digits = F.regexp_extract(compact, r"^[A-Z]+([0-9]+)", 1)
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.when((prefix == "") | (digits == ""), F.lit(None).cast("string")) \
        .otherwise(F.concat(prefix, padded))


def score_or_default(text: Column, default: float = 0.1) -> Column:
    """A typed-in score read as a number; blank, n/a and all text but plain decimals give
    ``default``."""
    number = F.trim(text)
    plain = number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.coalesce(F.when(plain, number.try_cast("double")), F.lit(default))


def mask_values(col: Column, op: str | None = None, threshold: float | None = None,
                sentinels: tuple[float, ...] = (MISSING_SENTINEL,)) -> Column:
    """NULL for sentinels, NaN and values failing ``col <op> threshold``; the row stays.

    ``op`` is one of ``<``, ``<=``, ``>``, ``>=`` (the comparison a value must pass) or
    None for sentinels only. True zeros are values, not missing.
    """
    bad = F.isnan(col)
    if sentinels:
        bad = bad | col.isin(*[F.lit(float(s)) for s in sentinels])
    if op is not None:
        passes = {"<": col < threshold, "<=": col <= threshold, ">": col > threshold,
                  ">=": col >= threshold}[op]
        bad = bad | ~passes
    return F.when(bad, F.lit(None).cast("double")).otherwise(col)


def normalize_units(col: Column, kind: str, unit: Column) -> Column:
    """Precipitation to mm (from mm, in, inch) or temperature to °C (from C, degC, F, K).

    Unit names are compared trimmed and case-insensitively; an unknown or missing unit
    stops the query with an error naming it (use the quarantine path of the gauge ingest
    to keep such rows out instead).
    """
    known = {"precip": valid_precip_unit, "temp": valid_temp_unit}.get(kind)
    if not known:
        raise ValueError(f"unknown quantity {kind!r}")
    return F.when(known(unit), _converted(col, kind, unit)).otherwise(
        F.raise_error(F.concat(F.lit(f"unknown {kind} unit: "), F.coalesce(unit, F.lit("NULL")))))
