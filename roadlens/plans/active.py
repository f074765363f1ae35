"""How many accidents disrupt traffic at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.sources import tables


def peak_active_accidents(accidents: DataFrame) -> DataFrame:
    """Per state and month, the most accidents active at one moment: ``peak`` and ``peak_time``.

    An accident is active from its start up to, not including, its end. Those that began in
    earlier months count too, and of several such moments the earliest is reported. Only
    months in which an accident starts get a row. Accidents without a state, a start or a
    later end are left out; repeated rows count once.

    Every start adds one to the state's running total and every end takes one off. The total
    is carried over from day to day, so only the changes of one day are ever sorted together.
    """
    spans = accidents.where("state IS NOT NULL AND end_time > start_time")
    spans = spans.select("id", "state", "start_time", "end_time").dropDuplicates(["id"])
    month_start = F.trunc(F.col("start_time").cast("date"), "month").cast("timestamp_ntz")
    changes = [
        F.struct(time.alias("time"), F.lit(change).alias("change"), F.lit(opens).alias("opens"))
        for time, change, opens in ((F.col("start_time"), 1, False), (F.col("end_time"), -1, False), (month_start, 0, True))
    ]
    steps = spans.select("state", F.inline(F.array(*changes)))
    steps = steps.groupBy("state", "time").agg(F.sum("change").alias("change"), F.bool_or("opens").alias("opens"))
    steps = steps.withColumn("day", F.col("time").cast("date"))

    earlier_days = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("state", "day").agg(F.sum("change").alias("change"))
    days = days.select("state", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried"))
    same_day = Window.partitionBy("state", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.withColumn("today", F.sum("change").over(same_day)).join(days, ["state", "day"])

    best = F.min(F.struct((-F.col("carried") - F.col("today")).alias("fewest"), "time")).alias("best")
    months = totals.groupBy("state", F.trunc("day", "month").alias("month")).agg(best, F.bool_or("opens").alias("opens"))
    return months.where("opens").select("state", "month", (-F.col("best.fewest")).alias("peak"), F.col("best.time").alias("peak_time"))


def peak_active_accidents_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_active_accidents(tables.accidents(spark, root))


# Counts the active accidents anew at every start and at the first instant of every month.
PEAK_ACTIVE_ACCIDENTS_SQL = """
WITH a AS (SELECT DISTINCT id, state, start_time, end_time FROM accidents WHERE state IS NOT NULL AND end_time > start_time),
moments AS (SELECT state, start_time AS time FROM a
            UNION SELECT state, CAST(date_trunc('month', start_time) AS TIMESTAMP) FROM a),
counted AS (SELECT m.state, m.time, count(*) AS n FROM moments m
            JOIN a ON a.state = m.state AND a.start_time <= m.time AND a.end_time > m.time GROUP BY 1, 2)
SELECT state, CAST(date_trunc('month', time) AS DATE) AS month, n AS peak, time AS peak_time FROM counted
QUALIFY row_number() OVER (PARTITION BY state, date_trunc('month', time) ORDER BY n DESC, time) = 1
"""
