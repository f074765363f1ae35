"""Models: predicting accident severity, and forecasting monthly counts per state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.labels import condition_tokens
from roadlens.functions.time import month_start
from roadlens.operators.aggregates import share_of_partition
from roadlens.plans.approx import uniform_key
from roadlens.schemas import FLAG_COLUMNS
from roadlens.session import checkpoint_root
from roadlens.sources import tables

NUMERIC_FEATURES = [
    "start_lat",
    "start_lng",
    "distance_mi",
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
]
CATEGORY_FEATURES = ["state", "sunrise_sunset", "source"]
# Features that category values and weather tokens are hashed to, however many there are.
CATEGORY_SLOTS = 128
# Training keeps about 1 KB of features for each accident, however few bytes its row has.
TASK_ROWS = 100_000


def severity_features(accidents: DataFrame) -> DataFrame:
    """One row per distinct id with a severity: time, place, weather and road features.

    Large tables are dealt out by their number of rows, so that no task has many more than
    ``TASK_ROWS`` of them.
    """
    rows = accidents.where(F.col("severity").isNotNull() & F.col("start_time").isNotNull())
    tasks = -(-rows.count() // TASK_ROWS)
    if tasks > 1:
        rows = rows.repartition(max(tasks, accidents.sparkSession.sparkContext.defaultParallelism), "id")
    rows = rows.dropDuplicates(["id"])
    values = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(""))) for c in CATEGORY_FEATURES]
    weather = condition_tokens(F.coalesce("weather_condition", F.lit("")))
    return rows.select(
        "id",
        F.col("severity").cast("double").alias("label"),
        F.hour("start_time").cast("double").alias("hour"),
        F.weekday("start_time").cast("double").alias("weekday"),
        F.month("start_time").cast("double").alias("month"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAG_COLUMNS],
        F.concat(F.array(*values), F.transform(weather, lambda t: F.concat(F.lit("weather="), t))).alias("categories"),
    )


def severity_classifier(
    accidents: DataFrame, holdout: float = 0.2, seed: int = 11, trees: int = 40, depth: int = 8
) -> DataFrame:
    """Train a random forest on most accidents and score the held-out ones.

    The hold-out is chosen by a hash of the id, so it is the same on every run and
    every recomputation. Returns one row per held-out accident: ``id``,
    ``severity``, ``predicted`` and ``confidence`` (the winning class probability).
    Training is distributed by Spark ML; missing readings are imputed with medians.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import HashingTF, Imputer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = severity_features(accidents).withColumn("_test", uniform_key("id", seed) < F.lit(holdout))
    train, test = data.where(~F.col("_test")), data.where(F.col("_test"))
    imputed = [f"{c}_i" for c in NUMERIC_FEATURES]
    stages = [
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        HashingTF(inputCol="categories", outputCol="slots", numFeatures=CATEGORY_SLOTS, binary=True),
        VectorAssembler(inputCols=["hour", "weekday", "month", *imputed, *FLAG_COLUMNS, "slots"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed, labelCol="label"),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "id",
        F.col("label").cast("int").alias("severity"),
        F.col("prediction").cast("int").alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def monthly_state_counts(accidents: DataFrame) -> DataFrame:
    rows = accidents.where(F.col("state").isNotNull() & F.col("start_time").isNotNull())
    return rows.groupBy("state", month_start("start_time").alias("month")).agg(F.count(F.lit(1)).alias("count"))


def _months_between(later, earlier):
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def monthly_count_forecast(accidents: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast each state's monthly accident count for the ``horizon`` months after the data ends."""
    checkpoint_root(accidents.sparkSession)
    # One row per state and month, read by several steps: computed once.
    return forecast_counts(monthly_state_counts(accidents).checkpoint(), horizon)


def forecast_counts(
    counts: DataFrame, horizon: int = 6, shrink: float = 12.0, pooled: float = 240.0, damping: float = 0.8
) -> DataFrame:
    """Forecast ``counts`` (``state``, ``month``, ``count``) for the ``horizon`` months after the last.

    forecast = level x growth^(damped months ahead) x seasonal index, where
    * level is the state's mean monthly count over the last 12 months,
    * growth is the monthly growth from the 12 months before to the last 12. The state's
      own is drawn towards that of all states, as if it had ``pooled`` more accidents
      that grew like theirs, and each month ahead counts ``damping`` times the one before,
    * the seasonal index of a calendar month is the state's count in that month
      relative to its mean month, over the full years before the last 12 months,
      shrunk towards 1 by ``shrink`` pseudo-years.
    Months without accidents count as zero without being materialised. All steps
    are aggregates per state or per (state, calendar month).
    """
    last = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")
    tagged = counts.withColumn("age", _months_between(last, F.col("month")))
    recent = F.sum(F.when(F.col("age") < 12, F.col("count")).otherwise(0))
    before = F.sum(F.when((F.col("age") >= 12) & (F.col("age") < 24), F.col("count")).otherwise(0))
    overall = tagged.agg(recent.alias("recent"), before.alias("before")).first()
    common = F.lit(overall.recent / overall.before if overall.before else 1.0)
    per_state = tagged.groupBy("state").agg(recent.alias("recent"), before.alias("before"), F.max("age").alias("span"))
    per_state = per_state.withColumn("years", F.greatest(F.floor((F.col("span") - 11) / 12.0), F.lit(0)))
    full = per_state.select("state", (F.col("years") * 12 + 12).alias("full_until"))
    history = tagged.where(F.col("age") >= 12).join(full, "state").where(F.col("age") < F.col("full_until"))
    seasonal_sums = history.groupBy("state", F.month("month").alias("moy")).agg(F.sum("count").alias("moy_sum"))
    hist_total = history.groupBy("state").agg(F.sum("count").alias("hist_sum"))
    yearly = (F.col("recent") + pooled * common) / (F.col("before") + pooled)
    base = per_state.withColumn("growth", F.when(F.col("before") > 0, F.pow(yearly, 1.0 / 12.0)).otherwise(1.0))
    ahead = base.select("state", "recent", "growth", "years", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("month", F.add_months(last, F.col("h"))).withColumn("moy", F.month("month"))
    joined = ahead.join(hist_total, "state", "left").join(seasonal_sums, ["state", "moy"], "left")
    mean_month = F.col("hist_sum") / (F.col("years") * 12.0)
    ratio = F.when(
        (F.col("years") > 0) & (F.col("hist_sum") > 0),
        (F.coalesce("moy_sum", F.lit(0)) / F.col("years")) / mean_month,
    )
    seasonal = (F.coalesce(ratio, F.lit(1.0)) * F.col("years") + F.lit(shrink)) / (F.col("years") + F.lit(shrink))
    # The level stands for the middle of the last 12 months, 5.5 months before their end.
    damped = damping * (1 - F.pow(F.lit(damping), F.col("h") + 5.5)) / (1 - damping)
    forecast = F.col("recent") / 12.0 * F.pow(F.col("growth"), damped) * seasonal
    return joined.select("state", F.col("month").cast("date").alias("month"), forecast.alias("forecast"))


def severity_confusion_matrix(accidents: DataFrame) -> DataFrame:
    """Held-out accidents per (true severity, predicted severity), with each cell's
    share of its true severity (the recall on the diagonal)."""
    scored = severity_classifier(accidents)
    cells = scored.groupBy("severity", "predicted").agg(F.count(F.lit(1)).alias("accidents"))
    return share_of_partition(cells, ["severity"], value="accidents", name="share")


def forecast_backtest(accidents: DataFrame, horizon: int = 6, cutoffs: int = 4) -> DataFrame:
    """Per state and cut-off month, the forecast's mean absolute error over ``horizon`` months.

    The last ``cutoffs`` stretches of ``horizon`` months are each forecast from the accidents
    before them and compared with what happened, next to a baseline that repeats the mean of
    the 12 months before the cut-off. Months without accidents count as zero.
    """
    checkpoint_root(accidents.sparkSession)
    counts = monthly_state_counts(accidents).checkpoint()
    last = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")
    return reduce(DataFrame.unionByName, [_backtest_from(counts, F.add_months(last, 1 - horizon * n), horizon) for n in range(1, cutoffs + 1)])


def _backtest_from(counts: DataFrame, cutoff: Column, horizon: int) -> DataFrame:
    past = counts.where(F.col("month") < cutoff)
    year = past.where(F.col("month") >= F.add_months(cutoff, -12))
    baseline = year.groupBy("state").agg((F.sum("count") / 12.0).alias("baseline"))
    compared = forecast_counts(past, horizon).join(counts, ["state", "month"], "left").join(baseline, "state", "left")
    actual = F.coalesce("count", F.lit(0))
    return compared.groupBy("state", cutoff.alias("cutoff")).agg(
        F.count("*").cast("int").alias("months"),
        F.avg(F.abs(F.col("forecast") - actual)).alias("forecast_mae"),
        F.avg(F.abs(F.coalesce("baseline", F.lit(0.0)) - actual)).alias("baseline_mae"),
    )


# --- jobs over a folder of tables -------------------------------------------------


def severity_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return severity_classifier(tables.accidents(spark, root))


def monthly_count_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_count_forecast(tables.accidents(spark, root))


def severity_confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return severity_confusion_matrix(tables.accidents(spark, root))


def forecast_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_backtest(tables.accidents(spark, root))
