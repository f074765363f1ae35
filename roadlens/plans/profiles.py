"""Descriptive profiles of the accidents table: when, where, how severe, which features.

Each job reads only the columns it needs and aggregates with partial (map-side)
aggregation before any shuffle; windows, rollups and unpivots are applied to the
aggregated rows, never to the accident rows themselves.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.labels import condition_tokens, is_present_label, tokens_sql
from roadlens.functions.time import minutes_between, month_start
from roadlens.operators.aggregates import count_by_keys, share_of_partition
from roadlens.operators.flags import any_flag, flag_counts
from roadlens.operators.ranking import top_k_per_group
from roadlens.plans.summaries import label_counts, token_counts, with_year, yearly_totals
from roadlens.schemas import COUNTED_FLAGS
from roadlens.sources import tables


def _timed(accidents: DataFrame, *cols: str) -> DataFrame:
    """Rows with a start time, with their year added."""
    return with_year(accidents.select("start_time", *cols).where(F.col("start_time").isNotNull()))


def monthly_totals(accidents: DataFrame) -> DataFrame:
    df = _timed(accidents).withColumn("month", F.month("start_time"))
    return count_by_keys(df, "year", "month")


def hourly_profile(accidents: DataFrame) -> DataFrame:
    """Accidents per ISO weekday (1 = Monday) and hour of day."""
    df = accidents.where(F.col("start_time").isNotNull()).select(
        (F.weekday("start_time") + 1).alias("weekday"), F.hour("start_time").alias("hour")
    )
    return count_by_keys(df, "weekday", "hour")


def severity_by_year(accidents: DataFrame) -> DataFrame:
    df = _timed(accidents, "severity").where(F.col("severity").isNotNull())
    counted = count_by_keys(df, "year", "severity")
    return share_of_partition(counted, ["year"], name="share")


def day_night_shares(accidents: DataFrame) -> DataFrame:
    counted = count_by_keys(_timed(accidents, "sunrise_sunset"), "year", "sunrise_sunset")
    return share_of_partition(counted, ["year"], name="share")


def source_year_mix(accidents: DataFrame) -> DataFrame:
    return count_by_keys(_timed(accidents, "source"), "year", "source")


def accident_duration_stats(accidents: DataFrame) -> DataFrame:
    """Disruption time per severity, over rows whose end is not before their start."""
    both = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    valid = both & (F.col("end_time") >= F.col("start_time"))
    minutes = F.when(valid, minutes_between("start_time", "end_time"))
    return accidents.groupBy("severity").agg(
        F.count_if(valid).alias("accidents"),
        F.avg(minutes).alias("avg_minutes"),
        F.min(minutes).alias("min_minutes"),
        F.max(minutes).alias("max_minutes"),
        F.count_if(both & (F.col("end_time") < F.col("start_time"))).alias("bad_rows"),
    )


READINGS = ["temperature_f", "humidity_pct", "visibility_mi", "wind_speed_mph"]


def weather_reading_stats(accidents: DataFrame) -> DataFrame:
    """Mean weather readings per cleaned condition token, weighted per occurrence.

    Sums and counts are taken per raw label first; tokens then add them up, so a
    label whose token repeats contributes its rows twice.
    """
    kept = accidents.where(is_present_label("weather_condition"))
    per_label = kept.groupBy(F.col("weather_condition").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(f"s_{c}") for c in READINGS],
        *[F.count(c).alias(f"n_{c}") for c in READINGS],
    )
    exploded = per_label.select(F.explode(condition_tokens("label")).alias("condition"), "*")
    sums = exploded.groupBy("condition").agg(
        F.sum("rows").cast("long").alias("token_rows"),
        *[(F.sum(f"s_{c}") / F.sum(f"n_{c}")).alias(f"avg_{c}") for c in READINGS],
    )
    return sums


def top_cities_per_state(accidents: DataFrame, k: int = 3) -> DataFrame:
    df = accidents.where(F.col("state").isNotNull() & F.col("city").isNotNull())
    counted = count_by_keys(df, "state", "city", name="accidents")
    ranked = top_k_per_group(
        counted, ["state"], [F.desc("accidents"), F.asc("city")], k, spread_by="city"
    )
    return ranked.select("state", F.col("rank").cast("int"), "city", "accidents")


def top_streets_by_year(accidents: DataFrame, k: int = 10) -> DataFrame:
    df = _timed(accidents, "street").where(F.col("street").isNotNull())
    counted = count_by_keys(df, "year", "street", name="accidents")
    ranked = top_k_per_group(
        counted, ["year"], [F.desc("accidents"), F.asc("street")], k, spread_by="street"
    )
    return ranked.select("year", F.col("rank").cast("int"), "street", "accidents")


def county_year_counts(accidents: DataFrame) -> DataFrame:
    df = _timed(accidents, "state", "county").where(F.col("state").isNotNull() & F.col("county").isNotNull())
    return count_by_keys(df, "state", "county", "year").select("state", "county", "year", "count")


def flag_pairs(flags: dict[str, str] = COUNTED_FLAGS) -> list[tuple[str, str, str, str]]:
    """Unordered pairs ``(col_a, col_b, name_a, name_b)`` with ``name_a < name_b``."""
    named = sorted(flags.items(), key=lambda kv: kv[1])
    return [(a, b, na, nb) for (a, na), (b, nb) in itertools.combinations(named, 2)]


def flag_cooccurrence(accidents: DataFrame, flags: dict[str, str] = COUNTED_FLAGS) -> DataFrame:
    """Rows on which two features are both flagged, for every pair seen together.

    All 55 pair counts come from one pass with a single-row aggregate; only that
    row is unpivoted, so the accident rows are never expanded into pairs.
    """
    pairs = flag_pairs(flags)
    counts = accidents.agg(
        *[F.count_if(F.col(a) & F.col(b)).alias(f"{na}|{nb}") for a, b, na, nb in pairs]
    )
    names = [f"{na}|{nb}" for _, _, na, nb in pairs]
    long = counts.unpivot([], names, "pair", "count").where(F.col("count") > 0)
    return long.select(
        F.split_part("pair", F.lit("|"), F.lit(1)).alias("flag_a"),
        F.split_part("pair", F.lit("|"), F.lit(2)).alias("flag_b"),
        F.col("count").cast("long").alias("count"),
    )


def flagged_accident_share(accidents: DataFrame, flags: dict[str, str] = COUNTED_FLAGS) -> DataFrame:
    df = _timed(accidents, *flags)
    out = df.groupBy("year").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(any_flag(flags)).alias("flagged")
    )
    return out.withColumn("share", F.col("flagged").cast("double") / F.col("accidents").cast("double"))


def year_over_year_change(accidents: DataFrame) -> DataFrame:
    totals = yearly_totals(accidents).where(F.col("year").isNotNull())
    prev = totals.select((F.col("year") + 1).alias("year"), F.col("count").alias("prev_count"))
    joined = totals.join(prev, "year", "left")
    return joined.select(
        "year",
        "count",
        "prev_count",
        (F.col("count").cast("double") / F.col("prev_count").cast("double") - F.lit(1.0)).alias("change"),
    )


def rolling_monthly_counts(accidents: DataFrame, window_months: int = 12) -> DataFrame:
    """Monthly counts on a gap-free calendar, with a trailing-window total.

    The calendar has one row per month between the first and last month, so the
    un-partitioned window below sorts at most a few hundred rows.
    """
    counted = count_by_keys(
        accidents.where(F.col("start_time").isNotNull()).select(month_start("start_time").alias("month")), "month"
    )
    bounds = counted.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(counted, "month", "left").select("month", F.coalesce("count", F.lit(0)).alias("count"))
    w = Window.orderBy("month").rowsBetween(-(window_months - 1), 0)
    return filled.withColumn("trailing_12", F.sum("count").over(w).cast("long"))


def severity_state_rollup(accidents: DataFrame) -> DataFrame:
    """Counts per (state, severity), per state, and overall.

    The rollup runs on the detail counts (one row per state and severity), not on
    the accident rows, so its row expansion is negligible.
    """
    detail = count_by_keys(accidents.select("state", "severity"), "state", "severity")
    rolled = detail.rollup("state", "severity").agg(
        F.sum("count").cast("long").alias("count"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "severity", "count")


def weather_shares_by_state(accidents: DataFrame) -> DataFrame:
    df = with_year(accidents.select("start_time", "state", "weather_condition").where(F.col("state").isNotNull()))
    counted = token_counts(label_counts(df, ["state", "year"]), ["state", "year"])
    return share_of_partition(counted, ["state", "year"]).select("state", "year", "condition", "count", "perc")


def weather_token_severity(accidents: DataFrame) -> DataFrame:
    labels = label_counts(accidents.select("severity", "weather_condition"), ["severity"])
    return token_counts(labels, ["severity"]).select("condition", "severity", "count")


def location_shares_by_state(accidents: DataFrame) -> DataFrame:
    df = accidents.select("state", *COUNTED_FLAGS).where(F.col("state").isNotNull())
    counted = flag_counts(df, ["state"])
    return share_of_partition(counted, ["state"]).select("state", "location", "count", "perc")


def airport_station_load(accidents: DataFrame) -> DataFrame:
    """Per weather-station code: rows, first and last start, distinct states.

    Aggregates per (code, state) first, so the distinct count needs no separate
    expansion of the accident rows.
    """
    df = accidents.where(F.col("airport_code").isNotNull())
    per_state = df.groupBy("airport_code", "state").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_time").alias("lo"), F.max("start_time").alias("hi")
    )
    return per_state.groupBy("airport_code").agg(
        F.sum("n").cast("long").alias("accidents"),
        F.min("lo").alias("first_start"),
        F.max("hi").alias("last_start"),
        F.count("state").alias("states"),
    )


def weather_reading_gaps(accidents: DataFrame, limit_minutes: float = 60.0) -> DataFrame:
    df = accidents.where(F.col("start_time").isNotNull() & F.col("weather_timestamp").isNotNull())
    gaps = df.select("id", minutes_between("start_time", "weather_timestamp").alias("gap_minutes"))
    return gaps.where(F.abs("gap_minutes") > F.lit(float(limit_minutes))).dropDuplicates(["id"])


def weather_token_monthly(accidents: DataFrame) -> DataFrame:
    """Cleaned weather-condition tokens per calendar month of start time, for seasonal charts."""
    df = _timed(accidents, "weather_condition").withColumn("month", F.month("start_time"))
    counted = token_counts(label_counts(df, ["year", "month"]), ["year", "month"])
    return counted.select("year", "month", "condition", "count")


# --- jobs over a folder of tables -------------------------------------------------


def _job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(tables.accidents(spark, root))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


monthly_totals_job = _job(monthly_totals)
hourly_profile_job = _job(hourly_profile)
severity_by_year_job = _job(severity_by_year)
day_night_shares_job = _job(day_night_shares)
source_year_mix_job = _job(source_year_mix)
accident_duration_stats_job = _job(accident_duration_stats)
weather_reading_stats_job = _job(weather_reading_stats)
top_cities_per_state_job = _job(top_cities_per_state)
top_streets_by_year_job = _job(top_streets_by_year)
county_year_counts_job = _job(county_year_counts)
flag_cooccurrence_job = _job(flag_cooccurrence)
flagged_accident_share_job = _job(flagged_accident_share)
year_over_year_change_job = _job(year_over_year_change)
rolling_monthly_counts_job = _job(rolling_monthly_counts)
severity_state_rollup_job = _job(severity_state_rollup)
weather_shares_by_state_job = _job(weather_shares_by_state)
weather_token_severity_job = _job(weather_token_severity)
location_shares_by_state_job = _job(location_shares_by_state)
airport_station_load_job = _job(airport_station_load)
weather_reading_gaps_job = _job(weather_reading_gaps)
weather_token_monthly_job = _job(weather_token_monthly)


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

_YEAR = "CAST(year(start_time) AS BIGINT)"
_MINUTES = "(epoch_us({end}) - epoch_us({start})) / 60000000.0"

MONTHLY_TOTALS_SQL = f"""
SELECT {_YEAR} AS year, CAST(month(start_time) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS count
FROM accidents WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS count
FROM accidents WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

SEVERITY_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT {_YEAR} AS year, severity, CAST(count(*) AS BIGINT) AS count FROM accidents
  WHERE start_time IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2)
SELECT year, severity, count, CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY year) AS share FROM c
"""

DAY_NIGHT_SHARES_SQL = f"""
WITH c AS (
  SELECT {_YEAR} AS year, sunrise_sunset, CAST(count(*) AS BIGINT) AS count FROM accidents
  WHERE start_time IS NOT NULL GROUP BY 1, 2)
SELECT year, sunrise_sunset, count, CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY year) AS share FROM c
"""

SOURCE_YEAR_MIX_SQL = f"""
SELECT {_YEAR} AS year, source, CAST(count(*) AS BIGINT) AS count
FROM accidents WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

ACCIDENT_DURATION_STATS_SQL = f"""
WITH d AS (
  SELECT severity,
         start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time AS valid,
         start_time IS NOT NULL AND end_time IS NOT NULL AND end_time < start_time AS bad,
         {_MINUTES.format(start='start_time', end='end_time')} AS minutes
  FROM accidents)
SELECT severity, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS accidents,
       avg(minutes) FILTER (WHERE valid) AS avg_minutes,
       min(minutes) FILTER (WHERE valid) AS min_minutes,
       max(minutes) FILTER (WHERE valid) AS max_minutes,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_rows
FROM d GROUP BY severity
"""

WEATHER_READING_STATS_SQL = f"""
WITH t AS (
  SELECT unnest({tokens_sql('weather_condition')}) AS condition,
         temperature_f, humidity_pct, visibility_mi, wind_speed_mph
  FROM accidents WHERE weather_condition IS NOT NULL AND weather_condition <> '')
SELECT condition, CAST(count(*) AS BIGINT) AS token_rows, avg(temperature_f) AS avg_temperature_f,
       avg(humidity_pct) AS avg_humidity_pct, avg(visibility_mi) AS avg_visibility_mi,
       avg(wind_speed_mph) AS avg_wind_speed_mph
FROM t GROUP BY condition
"""

TOP_CITIES_PER_STATE_SQL = """
WITH c AS (
  SELECT state, city, CAST(count(*) AS BIGINT) AS accidents FROM accidents
  WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY accidents DESC, city) AS INTEGER) AS rank
      FROM c)
SELECT state, rank, city, accidents FROM r WHERE rank <= 3
"""

TOP_STREETS_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT {_YEAR} AS year, street, CAST(count(*) AS BIGINT) AS accidents FROM accidents
  WHERE start_time IS NOT NULL AND street IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY accidents DESC, street) AS INTEGER) AS rank
      FROM c)
SELECT year, rank, street, accidents FROM r WHERE rank <= 10
"""

COUNTY_YEAR_COUNTS_SQL = f"""
SELECT state, county, {_YEAR} AS year, CAST(count(*) AS BIGINT) AS count FROM accidents
WHERE state IS NOT NULL AND county IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2, 3
"""

FLAG_COOCCURRENCE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{na}' AS flag_a, '{nb}' AS flag_b, CAST(count(*) AS BIGINT) AS count "
    f"FROM accidents WHERE {a} AND {b}) WHERE count > 0"
    for a, b, na, nb in flag_pairs()
)

_ANY_FLAG = " OR ".join(f"coalesce({c}, false)" for c in COUNTED_FLAGS)

FLAGGED_ACCIDENT_SHARE_SQL = f"""
SELECT {_YEAR} AS year, CAST(count(*) AS BIGINT) AS accidents,
       CAST(count(*) FILTER (WHERE {_ANY_FLAG}) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE {_ANY_FLAG}) AS DOUBLE) / count(*) AS share
FROM accidents WHERE start_time IS NOT NULL GROUP BY 1
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH t AS (SELECT {_YEAR} AS year, CAST(count(*) AS BIGINT) AS count FROM accidents
           WHERE start_time IS NOT NULL GROUP BY 1)
SELECT a.year, a.count, b.count AS prev_count, CAST(a.count AS DOUBLE) / b.count - 1.0 AS change
FROM t a LEFT JOIN t b ON b.year = a.year - 1
"""

ROLLING_MONTHLY_COUNTS_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS count
           FROM accidents WHERE start_time IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
f AS (SELECT cal.month, coalesce(c.count, 0) AS count FROM cal LEFT JOIN c USING (month))
SELECT month, count,
       CAST(sum(count) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12
FROM f
"""

SEVERITY_STATE_ROLLUP_SQL = """
SELECT CASE grouping(state, severity) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, severity, CAST(count(*) AS BIGINT) AS count
FROM accidents GROUP BY ROLLUP (state, severity)
"""

WEATHER_SHARES_BY_STATE_SQL = f"""
WITH t AS (SELECT state, {_YEAR} AS year, unnest({tokens_sql('weather_condition')}) AS condition
           FROM accidents WHERE state IS NOT NULL AND weather_condition IS NOT NULL AND weather_condition <> ''),
c AS (SELECT state, year, condition, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY 1, 2, 3)
SELECT state, year, condition, count,
       CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY state, year) AS perc FROM c
"""

WEATHER_TOKEN_SEVERITY_SQL = f"""
WITH t AS (SELECT severity, unnest({tokens_sql('weather_condition')}) AS condition
           FROM accidents WHERE weather_condition IS NOT NULL AND weather_condition <> '')
SELECT condition, severity, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY 1, 2
"""

_STATE_FLAG_EMITS = " UNION ALL ".join(
    f"SELECT state, '{name}' AS location FROM accidents WHERE state IS NOT NULL AND {col}"
    for col, name in COUNTED_FLAGS.items()
)

LOCATION_SHARES_BY_STATE_SQL = f"""
WITH e AS ({_STATE_FLAG_EMITS}),
c AS (SELECT state, location, CAST(count(*) AS BIGINT) AS count FROM e GROUP BY 1, 2)
SELECT state, location, count, CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY state) AS perc FROM c
"""

AIRPORT_STATION_LOAD_SQL = """
SELECT airport_code, CAST(count(*) AS BIGINT) AS accidents, min(start_time) AS first_start,
       max(start_time) AS last_start, CAST(count(DISTINCT state) AS BIGINT) AS states
FROM accidents WHERE airport_code IS NOT NULL GROUP BY 1
"""

WEATHER_READING_GAPS_SQL = f"""
SELECT DISTINCT id, {_MINUTES.format(start='start_time', end='weather_timestamp')} AS gap_minutes
FROM accidents
WHERE start_time IS NOT NULL AND weather_timestamp IS NOT NULL
  AND abs({_MINUTES.format(start='start_time', end='weather_timestamp')}) > 60
"""

WEATHER_TOKEN_MONTHLY_SQL = f"""
WITH t AS (SELECT {_YEAR} AS year, CAST(month(start_time) AS INTEGER) AS month,
                  unnest({tokens_sql('weather_condition')}) AS condition
           FROM accidents
           WHERE start_time IS NOT NULL AND weather_condition IS NOT NULL AND weather_condition <> '')
SELECT year, month, condition, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY 1, 2, 3
"""
