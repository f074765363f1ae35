"""Estimates and samples: distinct streets, duration quantiles, frequent tokens, per-state samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.time import minutes_between
from roadlens.functions.labels import condition_tokens, is_present_label
from roadlens.operators.lookup import bounded_broadcast
from roadlens.session import checkpoint_root
from roadlens.sources import tables

# States whose estimate is below this are counted exactly.
EXACT_BELOW = 1_000


def approx_distinct_streets(accidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct streets per state: HyperLogLog++ estimates, exact for small states.

    With a relative standard deviation of 1% the sketch stays within 5% with a
    wide margin. States whose estimate is under ``EXACT_BELOW`` are recounted
    exactly (a distinct over their few values), so small states carry no error.
    """
    df = accidents.where(F.col("state").isNotNull() & F.col("street").isNotNull()).select("state", "street")
    est = df.groupBy("state").agg(F.approx_count_distinct("street", rsd).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select("state")
    exact = (
        df.join(bounded_broadcast(small), "state", "left_semi").distinct().groupBy("state").agg(F.count(F.lit(1)).alias("exact"))
    )
    out = est.join(exact, "state", "left")
    return out.select("state", F.coalesce("exact", "est").cast("double").alias("streets_estimate"))


def approx_duration_quantiles(
    accidents: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """p50, p90 and p99 disruption minutes per severity (rank error about 1/accuracy)."""
    valid = (
        F.col("severity").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    )
    df = accidents.where(valid).select("severity", minutes_between("start_time", "end_time").alias("m"))
    q = df.groupBy("severity").agg(F.percentile_approx("m", list(quantiles), accuracy).alias("q"))
    return q.select("severity", *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)])


def approx_top_weather_tokens(accidents: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Frequent condition tokens and their estimated counts, in fixed memory.

    One aggregate keeps a mergeable sketch of at most ``tracked`` tokens, whose estimates
    are off by at most ``3.5 / tracked`` of all N token occurrences. A token is reported
    when its estimate reaches ``support`` less that error: every token with at least
    ``support`` of N is then reported, and none with less than ``support`` minus twice
    the error.
    """
    error = 3.5 / tracked
    most = int(1 / (support - 2 * error)) + 1
    present = accidents.where(is_present_label("weather_condition"))
    tokens = present.select(F.explode(condition_tokens("weather_condition")).alias("condition"))
    top = tokens.agg(F.expr(f"approx_top_k(condition, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = top.select("n", F.inline("top").alias("condition", "est"))
    return found.where(F.col("est") >= F.lit(support - error) * F.col("n")).select("condition", F.col("est").cast("double").alias("est_count"))


# Buckets of the random key used to find each state's cut-off without sorting a
# whole state.
SAMPLE_BUCKETS = 1 << 16


def uniform_key(id_col: str, seed: int):
    """A pseudo-random number in [0, 1) derived from the id and the seed."""
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_sample_by_state(accidents: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` ids per state, uniformly without replacement.

    Every id gets a pseudo-random key from a hash of (id, seed); a state's sample is
    its ids with the smallest keys. The cut-off is found from a histogram of the
    keys per state (one row per state and bucket), so only the ids in each state's
    boundary bucket are ranked. No state, however large, is sorted whole.
    """
    checkpoint_root(accidents.sparkSession)
    # The distinct ids feed both the histogram and the selection: checkpoint them
    # once rather than repeating the dedup shuffle for each.
    ids = (
        accidents.where(F.col("state").isNotNull()).select("id", "state").dropDuplicates(["id"])
        .withColumn("u", uniform_key("id", seed))
        .withColumn("b", F.floor(F.col("u") * F.lit(SAMPLE_BUCKETS)).cast("int"))
    ).checkpoint(eager=True)
    frac = F.lit(Decimal(str(fraction)))
    hist = ids.groupBy("state", "b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("state").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy("state")
    hist = (
        hist.withColumn("cum", F.sum("c").over(w))
        .withColumn("n", F.sum("c").over(totals))
        .withColumn("k", F.ceil(F.col("n").cast("decimal(20,0)") * frac).cast("long"))
    )
    cut = hist.where((F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("c") < F.col("k"))).select(
        "state", F.col("b").alias("cut_b"), (F.col("k") - (F.col("cum") - F.col("c"))).alias("need")
    )
    tagged = ids.join(bounded_broadcast(cut), "state", "inner")
    below = tagged.where(F.col("b") < F.col("cut_b"))
    edge = tagged.where(F.col("b") == F.col("cut_b"))
    ranked = edge.withColumn("r", F.row_number().over(Window.partitionBy("state").orderBy("u", "id")))
    chosen = ranked.where(F.col("r") <= F.col("need"))
    return below.select("id", "state").unionByName(chosen.select("id", "state"))


# --- jobs over a folder of tables -------------------------------------------------


def approx_distinct_streets_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_streets(tables.accidents(spark, root))


def approx_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_duration_quantiles(tables.accidents(spark, root))


def approx_top_weather_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_weather_tokens(tables.accidents(spark, root))


def stratified_sample_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample_by_state(tables.accidents(spark, root))
