"""Data-quality jobs: validity rules, repeated rows, missing values, unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.labels import is_present_label
from roadlens.operators.lookup import bounded_broadcast, matches_dimension
from roadlens.schemas import ACCIDENT_COLUMNS, ACCIDENTS_SCHEMA, FLAG_COLUMNS
from roadlens.session import job_folder
from roadlens.sources import sinks, tables

# Validity rules, in the order they are checked.
RULES = ["null_start_time", "end_before_start", "unknown_state", "blank_weather", "bad_coordinates", "null_flag"]


def accident_record_validation(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per (id, broken rule); repeated rows report once."""
    df = matches_dimension(accidents, centroids, "state")
    lat, lng = F.col("start_lat"), F.col("start_lng")
    checks = {
        "null_start_time": F.col("start_time").isNull(),
        "end_before_start": F.col("end_time") < F.col("start_time"),
        "unknown_state": ~F.col("_matched"),
        "blank_weather": ~is_present_label("weather_condition"),
        "bad_coordinates": lat.isNull() | (lat < -90) | (lat > 90) | lng.isNull() | (lng < -180) | (lng > 180),
        "null_flag": F.greatest(*[F.col(c).isNull() for c in FLAG_COLUMNS]),
    }
    broken = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return df.select("id", F.explode(broken).alias("rule")).distinct()


def dedupe_accidents(accidents: DataFrame) -> DataFrame:
    """One row per id; rows sharing an id are copies, so any copy will do.

    ``dropDuplicates`` aggregates partially before its shuffle, so an id with many
    copies collapses on the map side instead of in one task.
    """
    return accidents.dropDuplicates(["id"]).select(*ACCIDENT_COLUMNS)


def duplicate_accident_rows(accidents: DataFrame) -> DataFrame:
    """Ids on two or more rows, with the number of copies and whether they agree.

    Rows are counted per id first, so that only rows of repeated ids are compared in
    full: grouped by every column (nulls group together), then by id. ``copies`` sums the
    group sizes and the copies are identical when there is one group.
    """
    repeated = accidents.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
    variants = accidents.join(bounded_broadcast(repeated), "id", "left_semi").groupBy(*ACCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("id").agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("v"))
    return per_id.where(F.col("copies") >= 2).select("id", "copies", (F.col("v") == 1).alias("identical"))


def column_null_profile(accidents: DataFrame) -> DataFrame:
    """Null and non-null counts of every column, from one single-row aggregate."""
    cols = accidents.columns
    counts = accidents.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("nulls"))
                for i, c in enumerate(cols)
            ]
        )
    )
    out = counts.select("_rows", stacked.alias("s"))
    return out.select(
        F.col("s.position").cast("int").alias("position"),
        F.col("s.column_name").alias("column_name"),
        F.col("s.nulls").cast("long").alias("null_rows"),
        (F.col("_rows") - F.col("s.nulls")).cast("long").alias("non_null_rows"),
    )


def unknown_state_values(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """State values with no exact centroid match (null included) and their row counts."""
    per_value = accidents.groupBy(F.col("state").alias("state_value")).agg(F.count(F.lit(1)).alias("accident_rows"))
    codes = bounded_broadcast(centroids.select(F.col("state").alias("code")).distinct())
    return per_value.join(codes, F.col("state_value") == F.col("code"), "left_anti")


def source_coverage_gaps(accidents: DataFrame, min_days: int = 30) -> DataFrame:
    """Runs of at least ``min_days`` days on which a source reported nothing for a state.

    Days are looked for between the first and the last date of all accidents. Rows are
    reduced to one per source, state and day before they are ordered, so a group holds
    at most as many rows as there are days.
    """
    known = F.col("source").isNotNull() & F.col("state").isNotNull() & F.col("start_time").isNotNull()
    reports = accidents.where(known).select("source", "state", F.to_date("start_time").alias("day"))
    span = reports.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = F.lit(span.first).cast("date"), F.lit(span.last).cast("date")

    days = Window.partitionBy("source", "state").orderBy("day")
    before = F.when(F.lag("day").over(days).isNull(), F.struct(first.alias("gap_start"), F.date_sub("day", 1).alias("gap_end")))
    after = F.struct(
        F.date_add("day", 1).alias("gap_start"), F.coalesce(F.date_sub(F.lead("day").over(days), 1), last).alias("gap_end")
    )
    gaps = reports.distinct().select("source", "state", F.array_compact(F.array(before, after)).alias("gaps"))
    listed = gaps.select("source", "state", F.inline("gaps"))
    length = (F.date_diff("gap_end", "gap_start") + 1).cast("long")
    return listed.withColumn("days", length).where(F.col("days") >= max(1, min_days))


# --- jobs over a folder of tables -------------------------------------------------


def accident_record_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return accident_record_validation(tables.accidents(spark, root), tables.centroids(spark, root))


def dedupe_accidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the deduplicated accidents as a table and return it as read back."""
    path = f"{job_folder(spark, 'deduplicated')}/accidents"
    sinks.replace_table(dedupe_accidents(tables.accidents(spark, root)), path)
    return sinks.read_back(spark, path, ACCIDENTS_SCHEMA)


def duplicate_accident_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_accident_rows(tables.accidents(spark, root))


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_null_profile(tables.accidents(spark, root))


def unknown_state_values_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_state_values(tables.accidents(spark, root), tables.centroids(spark, root))


def source_coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return source_coverage_gaps(tables.accidents(spark, root))


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

_FLAG_NULL = " OR ".join(f"{c} IS NULL" for c in FLAG_COLUMNS)

ACCIDENT_RECORD_VALIDATION_SQL = f"""
WITH a AS (
  SELECT a.*, c.state IS NOT NULL AS matched
  FROM accidents a LEFT JOIN (SELECT DISTINCT state FROM state_centroids) c ON a.state = c.state)
SELECT DISTINCT id, 'null_start_time' AS rule FROM a WHERE start_time IS NULL
UNION SELECT id, 'end_before_start' FROM a WHERE end_time < start_time
UNION SELECT id, 'unknown_state' FROM a WHERE NOT matched
UNION SELECT id, 'blank_weather' FROM a WHERE weather_condition IS NULL OR weather_condition = ''
UNION SELECT id, 'bad_coordinates' FROM a
  WHERE start_lat IS NULL OR start_lat < -90 OR start_lat > 90
     OR start_lng IS NULL OR start_lng < -180 OR start_lng > 180
UNION SELECT id, 'null_flag' FROM a WHERE {_FLAG_NULL}
"""

DEDUPE_ACCIDENTS_SQL = "SELECT DISTINCT * FROM accidents"

DUPLICATE_ACCIDENT_ROWS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM accidents GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical FROM v GROUP BY id HAVING sum(n) >= 2
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, CAST(count({c}) AS BIGINT) AS non_null_rows "
    f"FROM accidents"
    for i, c in enumerate(ACCIDENT_COLUMNS)
)

UNKNOWN_STATE_VALUES_SQL = """
SELECT state AS state_value, CAST(count(*) AS BIGINT) AS accident_rows FROM accidents
WHERE state IS NULL OR state NOT IN (SELECT state FROM state_centroids) GROUP BY 1
"""

SOURCE_COVERAGE_GAPS_SQL = """
WITH r AS (SELECT DISTINCT source, state, CAST(start_time AS DATE) AS day FROM accidents
           WHERE source IS NOT NULL AND state IS NOT NULL AND start_time IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM r), (SELECT max(day) FROM r), INTERVAL 1 DAY)) AS DATE) AS day),
empty AS (SELECT p.source, p.state, c.day FROM (SELECT DISTINCT source, state FROM r) p, calendar c
          ANTI JOIN r ON r.source = p.source AND r.state = p.state AND r.day = c.day),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY source, state ORDER BY day) AS INTEGER) AS run FROM empty)
SELECT source, state, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS BIGINT) AS days
FROM runs GROUP BY source, state, run HAVING count(*) >= 30
"""
