"""Dimension lookups with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only if it has at most this many rows.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``dim`` if it has at most ``max_rows`` rows, else leave it to the planner.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large
    table; past the bound the join falls back to a shuffle join chosen by Spark.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_centroid(
    df: DataFrame,
    centroids: DataFrame,
    key: str = "state",
    default: tuple[float, float] = (0.0, 0.0),
) -> DataFrame:
    """Attach ``lat``/``lon`` of ``df[key]`` from the centroid table.

    The match is exact (case and spaces count). A miss or a null key gets the
    ``default`` point. The centroid table must be unique on its key.
    """
    dim = centroids.select(
        F.col("state").alias("_dim_key"), F.col("lat").alias("_dim_lat"), F.col("lon").alias("_dim_lon")
    )
    joined = df.join(bounded_broadcast(dim), F.col(key) == F.col("_dim_key"), "left")
    return joined.withColumn("lat", F.coalesce("_dim_lat", F.lit(float(default[0])))).withColumn(
        "lon", F.coalesce("_dim_lon", F.lit(float(default[1])))
    ).drop("_dim_key", "_dim_lat", "_dim_lon")


def matches_dimension(df: DataFrame, dim: DataFrame, key: str, dim_key: str = "state") -> DataFrame:
    """Add ``_matched``: whether ``df[key]`` equals some ``dim[dim_key]`` exactly."""
    keys = dim.select(F.col(dim_key).alias("_dim_key")).distinct().withColumn("_matched", F.lit(True))
    joined = df.join(bounded_broadcast(keys), F.col(key) == F.col("_dim_key"), "left")
    return joined.withColumn("_matched", F.coalesce("_matched", F.lit(False))).drop("_dim_key")
