"""How severe accidents are: per state and year, and with or without a risk factor.

Both jobs read a handful of columns and reduce the accidents to counts per state and
year before any window, join or unpivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.labels import condition_tokens, is_present_label, tokens_sql
from roadlens.functions.time import extract_year
from roadlens.schemas import COUNTED_FLAGS
from roadlens.session import checkpoint_root
from roadlens.sources import tables

# Severity levels that count as severe.
SEVERE = (3, 4)
STRATUM = ["state", "year"]


def _placed(accidents: DataFrame, *columns: str) -> DataFrame:
    """Accidents whose state, start time and severity are known, with year and ``is_severe``."""
    known = F.col("state").isNotNull() & F.col("start_time").isNotNull() & F.col("severity").isNotNull()
    return accidents.where(known).select(
        "state", extract_year("start_time").alias("year"), F.col("severity").isin(*SEVERE).alias("is_severe"), *columns
    )


def severe_share_by_state(accidents: DataFrame) -> DataFrame:
    """Share of severe accidents per state and year, and its change from the year before.

    The change is null where the state has no accident in the calendar year before.
    """
    counted = _placed(accidents).groupBy(*STRATUM).agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if("is_severe").alias("severe")
    )
    shares = counted.withColumn("severe_share", F.col("severe") / F.col("accidents"))
    year_before = Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    return shares.withColumn("change", F.col("severe_share") - F.max("severe_share").over(year_before))


def _factor_rows(counts: DataFrame, factor_type: str) -> DataFrame:
    """Risk ratio per factor from its counts per stratum.

    ``n1``/``s1`` are the stratum's accidents with the factor and the severe ones among
    them, ``n``/``s`` those of the whole stratum. The ratio is pooled over the strata
    (Mantel-Haenszel), so states and years with more severe accidents do not distort it.
    """
    without, severe_without = F.col("n") - F.col("n1"), F.col("s") - F.col("s1")

    def pooled(severe: Column, others: Column) -> Column:
        return F.sum(severe.cast("double") * others / F.col("n"))

    return (
        counts.where(F.col("n1") > 0)
        .groupBy("factor")
        .agg(
            F.sum("n1").alias("accidents"),
            F.sum("s1").alias("severe"),
            pooled(F.col("s1"), without).alias("exposed"),
            pooled(severe_without, F.col("n1")).alias("unexposed"),
        )
        .select(
            F.lit(factor_type).alias("factor_type"),
            "factor",
            "accidents",
            "severe",
            F.try_divide("exposed", "unexposed").alias("risk_ratio"),
        )
    )


def severity_risk_factors(accidents: DataFrame) -> DataFrame:
    """How much likelier an accident is severe with a road feature or weather condition.

    Accidents count once per id. They are reduced to counts per state, year and raw
    weather label, which both kinds of factor are computed from. Accidents without a
    weather label are left out of the weather factors altogether.
    """
    checkpoint_root(accidents.sparkSession)
    once = _placed(accidents, "id", "weather_condition", *COUNTED_FLAGS).distinct()
    per_label = once.groupBy(*STRATUM, "weather_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_severe").alias("s"),
        *[
            F.struct(
                F.count_if(flag).alias("n"), F.count_if(F.col(flag) & F.col("is_severe")).alias("s")
            ).alias(flag)
            for flag in COUNTED_FLAGS
        ],
    ).checkpoint()

    per_stratum = per_label.groupBy(*STRATUM).agg(
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.array(
            *[
                F.struct(F.lit(name).alias("factor"), F.sum(f"{flag}.n").alias("n1"), F.sum(f"{flag}.s").alias("s1"))
                for flag, name in COUNTED_FLAGS.items()
            ]
        ).alias("flags"),
    )
    locations = per_stratum.select("n", "s", F.inline("flags"))

    labelled = per_label.where(is_present_label("weather_condition"))
    per_token = (
        labelled.select(*STRATUM, "n", "s", F.explode(F.array_distinct(condition_tokens("weather_condition"))).alias("factor"))
        .groupBy(*STRATUM, "factor")
        .agg(F.sum("n").alias("n1"), F.sum("s").alias("s1"))
    )
    whole = labelled.groupBy(*STRATUM).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    weather = per_token.join(whole, STRATUM)
    return _factor_rows(locations, "location").unionByName(_factor_rows(weather, "weather"))


# --- jobs over a folder of tables -------------------------------------------------


def severe_share_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return severe_share_by_state(tables.accidents(spark, root))


def severity_risk_factors_job(spark: SparkSession, root: str) -> DataFrame:
    return severity_risk_factors(tables.accidents(spark, root))


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

SEVERE_SHARE_BY_STATE_SQL = """
WITH c AS (SELECT state, CAST(year(start_time) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS accidents,
                  CAST(count(*) FILTER (WHERE severity IN (3, 4)) AS BIGINT) AS severe
           FROM accidents WHERE state IS NOT NULL AND start_time IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2)
SELECT c.*, c.severe / c.accidents AS severe_share, c.severe / c.accidents - p.severe / p.accidents AS change
FROM c LEFT JOIN c p ON p.state = c.state AND p.year = c.year - 1
"""

_FLAG_FACTORS = " UNION ALL ".join(
    f"SELECT 'location' AS factor_type, '{name}' AS factor, state, year, coalesce({flag}, false) AS has, severe FROM a"
    for flag, name in COUNTED_FLAGS.items()
)

SEVERITY_RISK_FACTORS_SQL = f"""
WITH a AS (SELECT DISTINCT id, state, year(start_time) AS year, severity IN (3, 4) AS severe, weather_condition,
                  {", ".join(COUNTED_FLAGS)}
           FROM accidents WHERE state IS NOT NULL AND start_time IS NOT NULL AND severity IS NOT NULL),
w AS (SELECT *, {tokens_sql('weather_condition')} AS tokens FROM a WHERE weather_condition <> ''),
names AS (SELECT DISTINCT unnest(tokens) AS factor FROM w),
f AS ({_FLAG_FACTORS}
      UNION ALL SELECT 'weather', factor, state, year, list_contains(tokens, factor), severe FROM w, names),
t AS (SELECT factor_type, factor, count(*) AS n,
             count(*) FILTER (WHERE has) AS n1, count(*) FILTER (WHERE has AND severe) AS s1,
             count(*) FILTER (WHERE NOT has) AS n0, count(*) FILTER (WHERE NOT has AND severe) AS s0
      FROM f GROUP BY factor_type, factor, state, year)
SELECT factor_type, factor, CAST(sum(n1) AS BIGINT) AS accidents, CAST(sum(s1) AS BIGINT) AS severe,
       sum(s1 * n0 / n) / nullif(sum(s0 * n1 / n), 0) AS risk_ratio
FROM t GROUP BY factor_type, factor HAVING sum(n1) > 0
"""
