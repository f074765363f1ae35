"""Where accidents happen: grid counts, points far from their state, nearest centres, hotspots."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_km, haversine_sql
from roadlens.functions.time import extract_year
from roadlens.operators.aggregates import count_by_keys
from roadlens.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast
from roadlens.sources import tables

# Above this many centre points the nearest-centre search is refused: the centres
# travel as a literal array and every occupied grid cell is compared with each.
MAX_CENTROIDS = 1_000


def grid_cell_counts(accidents: DataFrame, cell: float = 1.0) -> DataFrame:
    df = accidents.where(
        F.col("start_time").isNotNull() & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
    )
    cells = df.select(
        extract_year("start_time").alias("year"),
        F.floor(F.col("start_lat") / F.lit(cell)).cast("long").alias("cell_lat"),
        F.floor(F.col("start_lng") / F.lit(cell)).cast("long").alias("cell_lng"),
    )
    return count_by_keys(cells, "year", "cell_lat", "cell_lng")


def accidents_far_from_state(accidents: DataFrame, centroids: DataFrame, limit_km: float = 500.0) -> DataFrame:
    """Distinct accidents whose start point is more than ``limit_km`` from their state's centre."""
    dim = bounded_broadcast(centroids.select(F.col("state").alias("_c"), "lat", "lon"))
    located = accidents.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()).join(
        dim, F.col("state") == F.col("_c"), "inner"
    )
    dist = haversine_km(F.col("start_lat"), F.col("start_lng"), F.col("lat"), F.col("lon"))
    far = located.select("id", "state", dist.alias("distance_km")).where(F.col("distance_km") > F.lit(float(limit_km)))
    return far.dropDuplicates(["id"])


def centre_array(centroids: DataFrame) -> Column:
    """The centre table as one literal array of (code, lat, lon), sorted by code.

    The table is read once (at most ``MAX_CENTROIDS`` rows, checked) and travels
    inside the plan like a broadcast value, so attaching it needs no join.
    """
    rows = centroids.select("state", "lat", "lon").limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centre points")
    rows = sorted(rows, key=lambda r: (r.state is None, r.state or ""))
    return F.array(
        *[
            F.struct(
                F.lit(r.state).cast("string").alias("code"),
                F.lit(r.lat).cast("double").alias("lat"),
                F.lit(r.lon).cast("double").alias("lon"),
            )
            for r in rows
        ]
    )


def _nearest(lat, lng, centres):
    """The (code, distance) of the closest centre in an array sorted by code.

    Only a strictly closer centre replaces the current best, so ties go to the
    smaller code.
    """
    start = F.struct(F.lit(None).cast("string").alias("code"), F.lit(None).cast("double").alias("d"))

    def step(best, c):
        d = haversine_km(lat, lng, c["lat"], c["lon"])
        closer = best["d"].isNull() | (d < best["d"])
        return F.when(closer, F.struct(c["code"].alias("code"), d.alias("d"))).otherwise(best)

    return F.aggregate(centres, start, step)


def candidate_centres(points: DataFrame, centroids: DataFrame, cell: float = 1.0) -> DataFrame:
    """Per grid cell that holds points, the centres that can be nearest to any of them.

    For a point p in a cell with centre m and radius R (the distance from m to the
    cell's farthest corner, plus a margin), every centre c satisfies
    d(m, c) - R <= d(p, c) <= d(m, c) + R. A centre whose lower bound exceeds the
    smallest upper bound can never be nearest, so it is dropped; the kept list is
    exact and usually holds a few centres instead of all of them. The work depends
    on the number of occupied cells (at most 64,800 for 1-degree cells), not on
    the number of accidents.
    """
    centres = centre_array(centroids)
    cells = points.select(
        F.floor(F.col("start_lat") / F.lit(cell)).alias("cy"), F.floor(F.col("start_lng") / F.lit(cell)).alias("cx")
    ).distinct()
    lo_lat, lo_lng = F.col("cy") * F.lit(cell), F.col("cx") * F.lit(cell)
    mid_lat, mid_lng = lo_lat + F.lit(cell / 2), lo_lng + F.lit(cell / 2)
    corners = [(lo_lat, lo_lng), (lo_lat + F.lit(cell), lo_lng), (lo_lat, lo_lng + F.lit(cell)),
               (lo_lat + F.lit(cell), lo_lng + F.lit(cell))]
    radius = F.greatest(*[haversine_km(mid_lat, mid_lng, a, b) for a, b in corners]) * F.lit(1.01) + F.lit(1e-6)
    cells = cells.withColumn("centres", centres)
    # Distances from the cell's middle are computed once per centre and cell, then
    # the bounds are read off them.
    measured = cells.select(
        "cy",
        "cx",
        radius.alias("r"),
        F.transform("centres", lambda c: F.struct(c.alias("c"), haversine_km(mid_lat, mid_lng, c["lat"], c["lon"]).alias("d"))).alias("m"),
    )
    bounded = measured.select("cy", "cx", "r", "m", (F.array_min(F.transform("m", lambda x: x["d"])) + F.col("r")).alias("u"))
    kept = F.transform(F.filter("m", lambda x: x["d"] - F.col("r") <= F.col("u")), lambda x: x["c"])
    return bounded.select("cy", "cx", kept.alias("candidates"))


def grid_cells_bound(cell: float) -> int:
    """The number of grid cells on the globe: an upper bound on occupied cells."""
    return int(math.ceil(180.0 / cell) + 1) * int(math.ceil(360.0 / cell) + 1)


def nearest_centroid_mismatch(accidents: DataFrame, centroids: DataFrame, cell: float = 1.0) -> DataFrame:
    """Distinct accidents whose nearest state centre is not their recorded state.

    Each accident is compared only with the candidate centres of its grid cell
    (:func:`candidate_centres`), a short list broadcast to every task; the result
    equals comparing it with every centre, ties going to the smaller state code.
    """
    pts = (
        accidents.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
        .select("id", "state", "start_lat", "start_lng")
        .dropDuplicates(["id"])
        .withColumn("cy", F.floor(F.col("start_lat") / F.lit(cell)))
        .withColumn("cx", F.floor(F.col("start_lng") / F.lit(cell)))
    )
    cand = candidate_centres(pts, centroids, cell)
    # One row per occupied grid cell: the globe bounds that count, so the table is
    # broadcast outright when the bound is small, and only after a count otherwise.
    cand = F.broadcast(cand) if grid_cells_bound(cell) <= MAX_BROADCAST_ROWS else bounded_broadcast(cand)
    located = pts.join(cand, ["cy", "cx"])
    out = located.select("id", "state", _nearest(F.col("start_lat"), F.col("start_lng"), F.col("candidates")).alias("n"))
    return out.where(~F.col("state").eqNullSafe(F.col("n.code"))).select(
        "id", "state", F.col("n.code").alias("nearest_state"), F.col("n.d").alias("distance_km")
    )




def accident_hotspot_kmeans(accidents: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster start points into ``k`` hotspots with Spark ML's k-means.

    Returns one row per hotspot: ``hotspot``, centre ``center_lat``/``center_lng``
    and ``accidents``, the number of points assigned to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = accidents.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()).select(
        "start_lat", "start_lng"
    )
    features = VectorAssembler(inputCols=["start_lat", "start_lng"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="hotspot").fit(features)
    sizes = count_by_keys(model.transform(features), "hotspot", name="accidents")
    spark = accidents.sparkSession
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "hotspot int, center_lat double, center_lng double",
    )
    return centres.join(sizes, "hotspot", "left").select(
        "hotspot", "center_lat", "center_lng", F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents")
    )


# --- jobs over a folder of tables -------------------------------------------------


def grid_cell_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_cell_counts(tables.accidents(spark, root))


def accidents_far_from_state_job(spark: SparkSession, root: str) -> DataFrame:
    return accidents_far_from_state(tables.accidents(spark, root), tables.centroids(spark, root))


def nearest_centroid_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_centroid_mismatch(tables.accidents(spark, root), tables.centroids(spark, root))


def accident_hotspot_kmeans_job(spark: SparkSession, root: str) -> DataFrame:
    return accident_hotspot_kmeans(tables.accidents(spark, root))


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

GRID_CELL_COUNTS_SQL = """
SELECT CAST(year(start_time) AS BIGINT) AS year, CAST(floor(start_lat) AS BIGINT) AS cell_lat,
       CAST(floor(start_lng) AS BIGINT) AS cell_lng, CAST(count(*) AS BIGINT) AS count
FROM accidents WHERE start_time IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1, 2, 3
"""

ACCIDENTS_FAR_FROM_STATE_SQL = f"""
SELECT DISTINCT a.id, a.state, {haversine_sql('a.start_lat', 'a.start_lng', 'c.lat', 'c.lon')} AS distance_km
FROM accidents a JOIN state_centroids c ON a.state = c.state
WHERE a.start_lat IS NOT NULL AND a.start_lng IS NOT NULL
  AND {haversine_sql('a.start_lat', 'a.start_lng', 'c.lat', 'c.lon')} > 500
"""

NEAREST_CENTROID_MISMATCH_SQL = f"""
WITH p AS (SELECT DISTINCT id, state, start_lat, start_lng FROM accidents
           WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL),
d AS (SELECT p.id, p.state, c.state AS code, {haversine_sql('p.start_lat', 'p.start_lng', 'c.lat', 'c.lon')} AS dist
      FROM p, state_centroids c),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dist, code) AS rn FROM d)
SELECT id, state, code AS nearest_state, dist AS distance_km FROM r
WHERE rn = 1 AND state IS DISTINCT FROM code
"""
