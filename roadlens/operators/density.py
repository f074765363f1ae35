"""Density surface: spread weighted points onto a grid with a kernel."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def density_grid(
    points: DataFrame,
    keys: list[str],
    lat: str = "lat",
    lon: str = "lon",
    weight: str = "count",
    cell: float = 1.0,
    radius: float = 2.0,
) -> DataFrame:
    """Spread each point's weight over nearby grid cells.

    Cell ``(iy, ix)`` covers ``[iy*cell, (iy+1)*cell)`` latitude by
    ``[ix*cell, (ix+1)*cell)`` longitude. A point adds
    ``weight * (1 - d^2 / radius^2)`` to every cell whose centre lies at planar
    distance ``d < radius`` (in degrees). Each term is rounded to millionths, half
    away from zero, and summed as whole millionths, so the result does not depend
    on row order. Each point only visits the cells of its own neighbourhood
    (a square of about ``(2 * radius / cell + 3)^2`` cells), generated in place.
    """
    reach = int(math.ceil(radius / cell)) + 1
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    base_y = F.floor(F.col(lat) / F.lit(cell))
    base_x = F.floor(F.col(lon) / F.lit(cell))
    spread = (
        points.select(*keys, lat, lon, weight, base_y.alias("_by"), base_x.alias("_bx"))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dx", F.explode(offsets))
        .withColumn("iy", (F.col("_by") + F.col("_dy")).cast("long"))
        .withColumn("ix", (F.col("_bx") + F.col("_dx")).cast("long"))
    )
    cy = (F.col("iy").cast("double") + F.lit(0.5)) * F.lit(cell)
    cx = (F.col("ix").cast("double") + F.lit(0.5)) * F.lit(cell)
    d2 = (F.col(lat) - cy) * (F.col(lat) - cy) + (F.col(lon) - cx) * (F.col(lon) - cx)
    r2 = F.lit(radius * radius)
    term = F.round(F.col(weight).cast("double") * (F.lit(1.0) - d2 / r2) * F.lit(1_000_000.0), 0).cast("long")
    return (
        spread.where(d2 < r2)
        .groupBy(*keys, "iy", "ix")
        .agg(F.sum(term).cast("long").alias("weight"))
    )
