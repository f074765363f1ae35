"""Report views over the yearly summaries: the inputs of line charts and a map.

* ``report_totals``, ``report_locations``, ``report_weather`` -- line-chart inputs
  without the incomplete last year (2023 by default); the weather view also drops
  common fair-weather conditions. Shares are kept as stored, not renormalised.
* ``report_heatmap`` -- one year of per-state centre points and counts for the map.
* ``report_years`` -- the years the map's year selector offers.
* ``yearly_series_by_category`` -- one year-ordered series per chart line.
* ``state_density_grid`` -- the density surface behind the map.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.aggregates import distinct_values, series_by_category
from roadlens.operators.density import density_grid
from roadlens.operators.filters import exclude_conditions, exclude_years, slice_year, sort_by_year
from roadlens.plans import summaries
from roadlens.sources import tables

# The last year of the data is incomplete, so the line charts leave it out.
INCOMPLETE_YEARS: tuple[int, ...] = (2023,)
# Fair-weather conditions the weather chart leaves out.
FAIR_WEATHER: tuple[str, ...] = (
    "Clear",
    "Cloudy",
    "Fair",
    "N",
    "Overcast",
    "Mostly Cloudy",
    "Partly Cloudy",
    "Scattered Clouds",
)
# The map opens on this year.
DEFAULT_MAP_YEAR = 2023


def report_totals(totals: DataFrame, excluded_years: Iterable[int] = INCOMPLETE_YEARS) -> DataFrame:
    return sort_by_year(exclude_years(totals, excluded_years))


def report_locations(locations: DataFrame, excluded_years: Iterable[int] = INCOMPLETE_YEARS) -> DataFrame:
    return sort_by_year(exclude_years(locations, excluded_years), "location")


def report_weather(
    weather: DataFrame,
    excluded_years: Iterable[int] = INCOMPLETE_YEARS,
    excluded_conditions: Iterable[str] = FAIR_WEATHER,
) -> DataFrame:
    kept = exclude_conditions(exclude_years(weather, excluded_years), excluded_conditions)
    return sort_by_year(kept, "condition")


def report_heatmap(states: DataFrame, year: int | None = DEFAULT_MAP_YEAR) -> DataFrame:
    return slice_year(states, year)


def report_years(states: DataFrame) -> DataFrame:
    return distinct_values(states, "year")


def yearly_series_by_category(totals: DataFrame, locations: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per chart line: ``(source_table, category, series)``."""
    null_perc = F.lit(None).cast("double")
    t = series_by_category(totals, None, {"count": F.col("count"), "perc": null_perc}).select(
        F.lit("totals").alias("source_table"), F.lit(None).cast("string").alias("category"), "series"
    )
    loc = series_by_category(locations, "location", {"count": F.col("count"), "perc": F.col("perc")}).select(
        F.lit("location").alias("source_table"), F.col("location").alias("category"), "series"
    )
    w = series_by_category(weather, "condition", {"count": F.col("count"), "perc": F.col("perc")}).select(
        F.lit("weather").alias("source_table"), F.col("condition").alias("category"), "series"
    )
    return t.unionByName(loc).unionByName(w)


def state_density_grid(states: DataFrame, cell: float = 1.0, radius: float = 2.0) -> DataFrame:
    points = states.where(F.col("year").isNotNull())
    return density_grid(points, ["year"], cell=cell, radius=radius).select("year", "iy", "ix", "weight")


# --- jobs over a folder of tables -------------------------------------------------


def report_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return report_totals(summaries.yearly_totals_job(spark, root))


def report_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return report_locations(summaries.location_shares_job(spark, root))


def report_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return report_weather(summaries.weather_shares_job(spark, root))


def report_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return report_heatmap(summaries.state_counts_job(spark, root))


def report_years_job(spark: SparkSession, root: str) -> DataFrame:
    return report_years(summaries.state_counts_job(spark, root))


def yearly_series_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    found = summaries.profile_summaries(summaries.accident_profile(tables.accidents(spark, root)), tables.centroids(spark, root))
    return yearly_series_by_category(found["totals"], found["location"], found["weather"])


def state_density_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return state_density_grid(summaries.state_counts_job(spark, root))


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

REPORT_TOTALS_SQL = f"SELECT * FROM ({summaries.YEARLY_TOTALS_SQL}) WHERE year IS NULL OR year <> 2023"

REPORT_LOCATIONS_SQL = f"SELECT * FROM ({summaries.LOCATION_SHARES_SQL}) WHERE year IS NULL OR year <> 2023"

REPORT_WEATHER_SQL = f"""
SELECT * FROM ({summaries.WEATHER_SHARES_SQL})
WHERE (year IS NULL OR year <> 2023)
  AND condition NOT IN ('Clear', 'Cloudy', 'Fair', 'N', 'Overcast', 'Mostly Cloudy', 'Partly Cloudy',
                        'Scattered Clouds')
"""

REPORT_HEATMAP_SQL = f"SELECT * FROM ({summaries.STATE_COUNTS_SQL}) WHERE year = 2023"

REPORT_YEARS_SQL = f"SELECT DISTINCT year FROM ({summaries.STATE_COUNTS_SQL}) WHERE year IS NOT NULL"

YEARLY_SERIES_BY_CATEGORY_SQL = f"""
SELECT 'totals' AS source_table, CAST(NULL AS VARCHAR) AS category,
       list({{'year': year, 'count': count, 'perc': CAST(NULL AS DOUBLE)}} ORDER BY year) AS series
FROM ({summaries.YEARLY_TOTALS_SQL}) WHERE year IS NOT NULL
UNION ALL
SELECT 'location', location, list({{'year': year, 'count': count, 'perc': perc}} ORDER BY year)
FROM ({summaries.LOCATION_SHARES_SQL}) WHERE year IS NOT NULL GROUP BY location
UNION ALL
SELECT 'weather', condition, list({{'year': year, 'count': count, 'perc': perc}} ORDER BY year)
FROM ({summaries.WEATHER_SHARES_SQL}) WHERE year IS NOT NULL GROUP BY condition
"""

STATE_DENSITY_GRID_SQL = f"""
WITH pts AS (SELECT * FROM ({summaries.STATE_COUNTS_SQL}) WHERE year IS NOT NULL),
cells AS (
  SELECT year, lat, lon, count, CAST(floor(lat) + dy AS BIGINT) AS iy, CAST(floor(lon) + dx AS BIGINT) AS ix
  FROM pts, range(-3, 4) t1(dy), range(-3, 4) t2(dx)
),
terms AS (
  SELECT year, iy, ix,
         (lat - (iy + 0.5)) * (lat - (iy + 0.5)) + (lon - (ix + 0.5)) * (lon - (ix + 0.5)) AS d2, count
  FROM cells
)
SELECT year, iy, ix,
       CAST(sum(CAST(round(CAST(count AS DOUBLE) * (1.0 - d2 / 4.0) * 1000000.0) AS BIGINT)) AS BIGINT) AS weight
FROM terms WHERE d2 < 4.0 GROUP BY 1, 2, 3
"""
