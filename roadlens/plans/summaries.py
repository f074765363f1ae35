"""The four yearly summaries of the accidents table.

* ``yearly_totals``   -- accidents per calendar year.
* ``location_shares`` -- true road-feature flags per year and feature, with each
  feature's share of the year's flags.
* ``state_counts``    -- accidents per year and state centre point; unknown or
  null states go to the point (0, 0).
* ``weather_shares``  -- cleaned weather-condition tokens per year, with each
  token's share of the year's tokens.

The year is the calendar year of ``start_time`` as written (no zone shift); a null
time forms its own null-year group. Every summary aggregates before it joins,
explodes or applies a window, so the expensive steps see at most one row per
(year, key) instead of one per accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.labels import condition_tokens, is_present_label, tokens_sql
from roadlens.functions.time import extract_year
from roadlens.operators.aggregates import count_by_keys, share_of_partition, sum_by_keys
from roadlens.operators.filters import filter_non_blank
from roadlens.operators.flags import flag_counts, named_counts
from roadlens.operators.lookup import lookup_centroid
from roadlens.schemas import COUNTED_FLAGS
from roadlens.session import checkpoint_root
from roadlens.sources import tables


def with_year(df: DataFrame, source: str = "start_time") -> DataFrame:
    return df.withColumn("year", extract_year(source))


def yearly_totals(accidents: DataFrame) -> DataFrame:
    """Rows per calendar year of ``start_time``; repeated rows count."""
    return count_by_keys(accidents.select(extract_year("start_time").alias("year")), "year")


def location_shares(accidents: DataFrame) -> DataFrame:
    """True flags per (year, location) and their share of the year's flags."""
    counted = flag_counts(with_year(accidents.select("start_time", *COUNTED_FLAGS)), ["year"])
    return share_of_partition(counted, ["year"]).select("year", "location", "count", "perc")


def state_counts(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """Accidents per (year, lat, lon) of the state's centre point.

    Counts per (year, state) first, so the lookup joins a table of at most
    years x states rows; all unmatched states of a year then merge into one
    (0.0, 0.0) row.
    """
    per_state = count_by_keys(with_year(accidents.select("start_time", "state")), "year", "state")
    located = lookup_centroid(per_state, centroids)
    return sum_by_keys(located, ["year", "lat", "lon"]).select("year", "lat", "lon", "count")


def label_counts(accidents: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys, raw label) for present labels; the label column is ``label``."""
    kept = accidents.where(is_present_label("weather_condition"))
    return kept.groupBy(*keys, F.col("weather_condition").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def explode_conditions(df: DataFrame, label: str = "label") -> DataFrame:
    """One row per cleaned token of each row's label, in order, repeats kept."""
    return df.select("*", F.explode(condition_tokens(label)).alias("condition"))


def token_counts(labels: DataFrame, keys: list[str]) -> DataFrame:
    """Explode counted labels into tokens and sum per (keys, condition).

    Tokenising after counting makes the string work scale with the number of
    distinct labels, not with the number of accidents.
    """
    exploded = explode_conditions(labels.select(*keys, "label", "rows"))
    return sum_by_keys(exploded, [*keys, "condition"], value="rows")


def weather_shares(accidents: DataFrame) -> DataFrame:
    """Token occurrences per (year, condition) and their share of the year's tokens."""
    labels = label_counts(with_year(accidents.select("start_time", "weather_condition")), ["year"])
    counted = token_counts(labels, ["year"])
    return share_of_partition(counted, ["year"]).select("year", "condition", "count", "perc")


def accident_profile(accidents: DataFrame) -> DataFrame:
    """Accidents, and true flags, per year, state and weather label; kept, as several read it.

    All four summaries follow from it, so computing them together scans the accidents once.
    Its size depends on the years, states and labels, not on the accidents.
    """
    used = with_year(accidents.select("start_time", "state", "weather_condition", *COUNTED_FLAGS))
    flags = [F.count_if(F.col(c)).alias(c) for c in COUNTED_FLAGS]
    checkpoint_root(accidents.sparkSession)
    return used.groupBy("year", "state", "weather_condition").agg(F.count(F.lit(1)).alias("rows"), *flags).checkpoint()


def profile_summaries(profile: DataFrame, centroids: DataFrame | None) -> dict[str, DataFrame]:
    """The summaries, equal to those of the accidents, under their stored table names.

    Counts by state need ``centroids``, and are left out without them.
    """
    flags = profile.groupBy("year").agg(*[F.sum(c).alias(c) for c in COUNTED_FLAGS])
    labels = profile.where(is_present_label("weather_condition")).withColumnRenamed("weather_condition", "label")
    states = {}
    if centroids is not None:
        located = lookup_centroid(sum_by_keys(profile, ["year", "state"], value="rows"), centroids)
        states["states"] = sum_by_keys(located, ["year", "lat", "lon"]).select("year", "lat", "lon", "count")
    return {
        "totals": sum_by_keys(profile, ["year"], value="rows"),
        "location": share_of_partition(named_counts(flags, ["year"]), ["year"]).select("year", "location", "count", "perc"),
        **states,
        "weather": share_of_partition(token_counts(labels, ["year"]), ["year"]).select("year", "condition", "count", "perc"),
    }


def weather_label_tokens(accidents: DataFrame) -> DataFrame:
    """Each distinct present label with its row count and its tokens."""
    labels = label_counts(accidents.select("weather_condition"), [])
    return labels.select("label", F.col("rows").cast("long").alias("rows"), condition_tokens("label").alias("tokens"))


def filter_non_blank_weather(accidents: DataFrame) -> DataFrame:
    """Accidents whose weather label is present and not empty, as the weather job keeps."""
    return filter_non_blank(accidents, "weather_condition").select("id", "start_time", "weather_condition")


# --- jobs over a folder of tables -------------------------------------------------


def yearly_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_totals(tables.accidents(spark, root))


def location_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return location_shares(tables.accidents(spark, root))


def state_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return state_counts(tables.accidents(spark, root), tables.centroids(spark, root))


def weather_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_shares(tables.accidents(spark, root))


def weather_label_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_label_tokens(tables.accidents(spark, root))


def filter_non_blank_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_non_blank_weather(tables.accidents(spark, root))


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

YEARLY_TOTALS_SQL = """
SELECT CAST(year(start_time) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS count
FROM accidents GROUP BY 1
"""

_FLAG_EMITS = " UNION ALL ".join(
    f"SELECT CAST(year(start_time) AS BIGINT) AS year, '{name}' AS location FROM accidents WHERE {col}"
    for col, name in COUNTED_FLAGS.items()
)

LOCATION_SHARES_SQL = f"""
WITH emits AS ({_FLAG_EMITS}),
counted AS (SELECT year, location, CAST(count(*) AS BIGINT) AS count FROM emits GROUP BY 1, 2)
SELECT year, location, count,
       CAST(count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY year) AS DOUBLE) AS perc
FROM counted
"""

STATE_COUNTS_SQL = """
SELECT CAST(year(a.start_time) AS BIGINT) AS year,
       coalesce(c.lat, 0.0) AS lat, coalesce(c.lon, 0.0) AS lon,
       CAST(count(*) AS BIGINT) AS count
FROM accidents a LEFT JOIN state_centroids c ON a.state = c.state
GROUP BY 1, 2, 3
"""

WEATHER_TOKENS_SQL = f"""
SELECT CAST(year(start_time) AS BIGINT) AS year,
       unnest({tokens_sql('weather_condition')}) AS condition
FROM accidents
WHERE weather_condition IS NOT NULL AND weather_condition <> ''
"""

WEATHER_SHARES_SQL = f"""
WITH tokens AS ({WEATHER_TOKENS_SQL}),
counted AS (SELECT year, condition, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY 1, 2)
SELECT year, condition, count,
       CAST(count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY year) AS DOUBLE) AS perc
FROM counted
"""

WEATHER_LABEL_TOKENS_SQL = f"""
SELECT weather_condition AS label, CAST(count(*) AS BIGINT) AS rows,
       {tokens_sql('weather_condition')} AS tokens
FROM accidents
WHERE weather_condition IS NOT NULL AND weather_condition <> ''
GROUP BY weather_condition
"""

FILTER_NON_BLANK_WEATHER_SQL = """
SELECT id, start_time, weather_condition FROM accidents
WHERE weather_condition IS NOT NULL AND weather_condition <> ''
"""
