"""The dashboard: yearly summaries stored by year, and its charts built from them.

Summaries are computed from the accidents once and stored; every chart reads only the
stored tables, whose size depends on years and categories, not on the accidents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.contracts import split_valid
from roadlens.operators.filters import exclude_conditions, exclude_years
from roadlens.plans import reports, summaries
from roadlens.plans.stores import compute_summaries
from roadlens.schemas import SUMMARY_CONTRACTS
from roadlens.session import checkpoint_root, job_folder
from roadlens.sources import sinks, tables

CHART_SCHEMA = "chart string, series string, year bigint, lat double, lon double, count bigint, perc double"


def store_summaries(spark: SparkSession, accidents: DataFrame, centroids: DataFrame, folder: str) -> None:
    """Replace the four stored summaries, one partition per year.

    Rows that break a table's contract, such as those without a year, go to
    ``{folder}/quarantine/{table}`` with the rules they break.
    """
    checkpoint_root(spark)
    for name, summary in compute_summaries(accidents, centroids).items():
        valid, rejected = split_valid(summary.checkpoint(), SUMMARY_CONTRACTS[name])
        order = ["year", *[c for c in ("lat", "lon") if c in summary.columns]]
        sinks.yearly_write(valid, f"{folder}/{name}", order)
        sinks.replace_table(rejected, f"{folder}/quarantine/{name}")


def stored_summary(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored summary with the types and column order of its contract."""
    schema = T.StructType([T.StructField(c, t) for c, t in SUMMARY_CONTRACTS[name].types.items()])
    return sinks.read_back(spark, f"{folder}/{name}", schema)


def dashboard_charts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per point of the dashboard's charts, from the stored summaries alone.

    The line charts leave out the incomplete last year, the weather chart also common
    fair-weather conditions; the map has every year. Shares stay as stored.
    """
    stored = {name: stored_summary(spark, folder, name) for name in SUMMARY_CONTRACTS}
    complete = {name: exclude_years(df, reports.INCOMPLETE_YEARS) for name, df in stored.items()}
    charts = {
        "totals": complete["totals"],
        "locations": complete["location"].withColumnRenamed("location", "series"),
        "weather": exclude_conditions(complete["weather"], reports.FAIR_WEATHER).withColumnRenamed("condition", "series"),
        "heatmap": stored["states"],
    }
    empty = spark.createDataFrame([], CHART_SCHEMA)
    parts = [df.withColumn("chart", F.lit(name)) for name, df in charts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty)


def dashboard_refresh(spark: SparkSession, accidents: DataFrame, centroids: DataFrame, folder: str) -> DataFrame:
    store_summaries(spark, accidents, centroids, folder)
    return dashboard_charts(spark, folder)


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_refresh(
        spark, tables.accidents(spark, root), tables.centroids(spark, root), job_folder(spark, "dashboard")
    )


# --- the same result stated in SQL (DuckDB dialect), used to test the job ---------

DASHBOARD_REFRESH_SQL = f"""
SELECT 'totals' AS chart, CAST(NULL AS VARCHAR) AS series, year, CAST(NULL AS DOUBLE) AS lat,
       CAST(NULL AS DOUBLE) AS lon, count, CAST(NULL AS DOUBLE) AS perc
FROM ({reports.REPORT_TOTALS_SQL}) WHERE year IS NOT NULL
UNION ALL SELECT 'locations', location, year, NULL, NULL, count, perc
FROM ({reports.REPORT_LOCATIONS_SQL}) WHERE year IS NOT NULL
UNION ALL SELECT 'weather', condition, year, NULL, NULL, count, perc
FROM ({reports.REPORT_WEATHER_SQL}) WHERE year IS NOT NULL
UNION ALL SELECT 'heatmap', NULL, year, lat, lon, count, NULL
FROM ({summaries.STATE_COUNTS_SQL}) WHERE year IS NOT NULL
"""
