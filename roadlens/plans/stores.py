"""Storing the yearly summaries: validated rebuilds, contract reports and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.contracts import checked_write, contract_violations
from roadlens.plans import summaries
from roadlens.schemas import SUMMARY_CONTRACTS, TOTALS_CONTRACT
from roadlens.session import job_folder
from roadlens.sources import sinks, tables

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)


def compute_summaries(accidents: DataFrame, centroids: DataFrame) -> dict[str, DataFrame]:
    """The four summaries under their stored table names, from one scan of the accidents."""
    return summaries.profile_summaries(summaries.accident_profile(accidents), centroids)


def result_contract_check(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """Violations of the four summaries per (table, column, rule)."""
    parts = [
        contract_violations(df, SUMMARY_CONTRACTS[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in compute_summaries(accidents, centroids).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_all(spark: SparkSession, accidents: DataFrame, centroids: DataFrame, folder: str) -> DataFrame:
    """Rebuild the four summaries and replace the stored tables that pass their contracts.

    Each summary is computed once and checked while it is written. A table with any
    failing row stays as it was.
    """
    results = []
    for name, df in compute_summaries(accidents, centroids).items():
        report = checked_write(df, SUMMARY_CONTRACTS[name], f"{folder}/{name}")
        results.append((name, report.row_count, report.rejected_rows, report.written))
    return spark.createDataFrame(results, SUMMARY_SCHEMA)


def yearly_totals_append(spark: SparkSession, accidents: DataFrame, path: str, runs: int = 2) -> DataFrame:
    """Append the yearly totals to the table at ``path`` once per run; return the table."""
    schema = T.StructType([T.StructField(c, t) for c, t in TOTALS_CONTRACT.types.items()])
    for _ in range(runs):
        sinks.append_sink(summaries.yearly_totals(accidents), path)
    return sinks.read_back(spark, path, schema)


# --- jobs over a folder of tables -------------------------------------------------


def refresh_all_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_all(spark, tables.accidents(spark, root), tables.centroids(spark, root), job_folder(spark, "summaries"))


def result_contract_check_job(spark: SparkSession, root: str) -> DataFrame:
    return result_contract_check(tables.accidents(spark, root), tables.centroids(spark, root))


def yearly_totals_append_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_totals_append(spark, tables.accidents(spark, root), f"{job_folder(spark, 'totals')}/totals")


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

YEARLY_TOTALS_APPEND_SQL = f"SELECT * FROM ({summaries.YEARLY_TOTALS_SQL}) UNION ALL SELECT * FROM ({summaries.YEARLY_TOTALS_SQL})"

RESULT_CONTRACT_CHECK_SQL = f"""
SELECT * FROM (
  SELECT 'totals' AS table_name, 'year' AS column_name, 'required' AS rule,
         CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS failing_rows FROM ({summaries.YEARLY_TOTALS_SQL})
  UNION ALL SELECT 'location', 'year', 'required', count(*) FILTER (WHERE year IS NULL)
  FROM ({summaries.LOCATION_SHARES_SQL})
  UNION ALL SELECT 'states', 'year', 'required', count(*) FILTER (WHERE year IS NULL)
  FROM ({summaries.STATE_COUNTS_SQL})
  UNION ALL SELECT 'weather', 'year', 'required', count(*) FILTER (WHERE year IS NULL)
  FROM ({summaries.WEATHER_SHARES_SQL})
) WHERE failing_rows > 0
"""

REFRESH_ALL_SQL = f"""
SELECT 'totals' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS rejected_rows,
       count(*) FILTER (WHERE year IS NULL) = 0 AS written FROM ({summaries.YEARLY_TOTALS_SQL})
UNION ALL SELECT 'location', count(*), count(*) FILTER (WHERE year IS NULL),
       count(*) FILTER (WHERE year IS NULL) = 0 FROM ({summaries.LOCATION_SHARES_SQL})
UNION ALL SELECT 'states', count(*), count(*) FILTER (WHERE year IS NULL),
       count(*) FILTER (WHERE year IS NULL) = 0 FROM ({summaries.STATE_COUNTS_SQL})
UNION ALL SELECT 'weather', count(*), count(*) FILTER (WHERE year IS NULL),
       count(*) FILTER (WHERE year IS NULL) = 0 FROM ({summaries.WEATHER_SHARES_SQL})
"""
