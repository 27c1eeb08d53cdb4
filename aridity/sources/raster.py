"""Raster rows to lattice cells.

A raster band arrives as one row per lattice row with an array of values, as the grid export writes
it or as decoded from a delivered raster. :func:`grid_scan` turns it into one row per cell with the
cell's centre. Each row explodes on its own, so rasters of any size spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where a raster lies: lattice place and centre of the first cell of row 0, and cell size in degrees.
PLACEMENT = ("ix0", "iy0", "lon0", "lat0", "dx", "dy")


def grid_scan(rows: DataFrame, bands: list[str], keys: list[str], north_up: bool = True) -> DataFrame:
    """Rows (``keys``, ``band``, ``row``, ``values``, PLACEMENT) to cells (``keys``, ``ix``, ``iy``,
    ``lon``, ``lat`` and one column per band).

    ``values`` runs from west to east, and rows from north to south, or from south to north where
    ``north_up`` is false. Cells that are NULL in all bands have no row. ``bands`` names the bands to
    keep, which saves a pass over the data to find them.
    """
    up = F.lit(-1 if north_up else 1) * F.col("row")
    cells = rows.filter(F.col("band").isin(bands)).select(
        *keys, "band", *PLACEMENT, up.alias("_up"), F.posexplode("values").alias("_right", "_value"))
    cells = cells.filter("_value is not null").select(
        *keys, (F.col("ix0") + F.col("_right")).cast("int").alias("ix"), (F.col("iy0") + F.col("_up")).cast("int").alias("iy"),
        (F.col("lon0") + F.col("_right") * F.col("dx")).alias("lon"),
        (F.col("lat0") + F.col("_up") * F.col("dy")).alias("lat"), "band", "_value")
    # All bands of a cell have the same centre, up to the rounding of their own placements.
    centre = [F.min(c).alias(c) for c in ("lon", "lat")]
    return cells.groupBy(*keys, "ix", "iy").agg(
        *centre, *[F.max(F.when(F.col("band") == b, F.col("_value"))).alias(b) for b in bands])
