"""Declared schemas of the raw input tables, and a checked reader.

Every job reads its inputs through :func:`read_table`, which prunes to the declared
columns and fails early when a column is missing or has an incompatible type, so a
schema drift surfaces when the plan is built instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DT, _B = T.TimestampType(), T.DateType(), T.BooleanType()

SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "gauge_obs": {
        "station_id": _L, "obs_time": _TS, "received_at": _TS, "precip": _D,
        "precip_unit": _S, "tmin": _D, "tmax": _D, "tmean": _D, "temp_unit": _S,
        "qc_flag": _S, "remarks": _S,
    },
    "stations": {
        "station_id": _L, "name": _S, "lat": _D, "lon": _D, "elevation_m": _D,
        "awc_in": _D, "country": _S, "opened": _DT,
    },
    "grid_monthly": {
        "cell_id": _L, "lat": _D, "lon": _D, "month": _DT, "precip": _D, "temp": _D,
        "pet": _D, "awc_in": _D, "source": _S, "version": _I, "loaded_at": _TS,
    },
    "forecast_grid": {
        "issue": _DT, "lead": _I, "ix": _I, "iy": _I, "lon": _D, "lat": _D,
        "below": _D, "normal": _D, "above": _D, "prec": _D, "issued_at": _TS,
    },
    "forecast_files": {
        "file_name": _S, "received_at": _TS, "size_bytes": _L, "body": _S,
    },
    "zones": {
        "place_code": _S, "parent_code": _S, "name": _S, "admin_level": _I,
        "country": _S, "crop_season": _S, "crop_group": _I, "geometry": _S,
    },
    "zone_population": {"place_code": _S, "year": _I, "population": _D, "source": _S},
    "hotspot_scores": {
        "place_code": _S, "general": _S, "water": _S, "nutrition": _S, "health": _S,
    },
    "crop_yields": {
        "place_code": _S, "year": _I, "crop": _S, "yield_t_ha": _D, "area_ha": _D,
    },
    "ipc_areas": {
        "area_id": _L, "issue": _DT, "product": _S, "phase": _I, "geometry": _S,
        "country": _S,
    },
    "bulletin_cells": {
        "doc_id": _L, "table_no": _I, "row_no": _I, "col_no": _I, "header": _S,
        "text": _S,
    },
    "season_calendar": {
        "country": _S, "season": _I, "run_month": _I, "leads": T.ArrayType(_S),
    },
    "population_raster": {"cell_id": _L, "lon": _D, "lat": _D, "population": _D},
    "hazard_raster": {"cell_id": _L, "issue": _DT, "lead": _I, "hazard": _D},
    "forecast_members": {
        "cell_id": _L, "issue": _DT, "lead": _I, "member": _I, "hindcast": _B, "prec": _D,
        "received_at": _TS,
    },
    "zone_stations": {
        "place_code": _S, "station_code": _S,
        "triggers": T.ArrayType(T.StructType([
            T.StructField("issue", _DT), T.StructField("lead", _I), T.StructField("fc_trigger", _I)])),
    },
    "pages": {"page_id": _L, "url": _S, "html": _S},
}

# Type pairs that read compatibly (the stored type may be narrower than declared).
_WIDENING = {
    (T.IntegerType, T.LongType), (T.ShortType, T.IntegerType), (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType), (T.LongType, T.DoubleType),
    (T.TimestampNTZType, T.TimestampType),
}


class SchemaError(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Validate ``df`` against the declared schema and cast to the declared types."""
    declared = SCHEMAS[name]
    wanted = columns or list(declared)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col in wanted:
        if col not in actual:
            problems.append(f"missing column {col}")
            continue
        want, have = declared[col], actual[col]
        if type(want) is not type(have) and (type(have), type(want)) not in _WIDENING:
            if not (isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType)):
                problems.append(f"{col}: stored {have.simpleString()}, "
                                f"declared {want.simpleString()}")
    if problems:
        raise SchemaError(f"table {name}: " + "; ".join(problems))
    return df.select(*[df[c].cast(declared[c]).alias(c) for c in wanted])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one raw table under ``root``, pruned to ``columns`` and schema-checked."""
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, name, columns)


def table_scan(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "csv",
               sep: str = ",", header: bool = True,
               rename: dict[str, str] | None = None) -> DataFrame:
    """Attribute tables delivered as CSV (comma or semicolon) or JSON records, read with
    an explicit schema (no inference pass over the data) and renamed to our names."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = reader.option("header", str(header).lower()).option("sep", sep).csv(path)
    elif fmt == "json":
        df = reader.json(path)
    elif fmt == "parquet":
        df = reader.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    return df
