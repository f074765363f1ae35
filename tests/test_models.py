import datetime as dt

from pyspark.sql import functions as F

from roadlens.plans import models
from roadlens.sources import tables
from tests.conftest import tables_dir


def test_classifier_beats_majority_on_held_out(spark):
    acc = tables.accidents(spark, tables_dir("sf0.01"))
    scored = models.severity_classifier(acc).cache()
    n = scored.count()
    assert n > 0 and scored.select("id").distinct().count() == n
    accuracy = scored.where(F.col("severity") == F.col("predicted")).count() / n
    majority = scored.groupBy("severity").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority - 0.01
    assert set(r.predicted for r in scored.select("predicted").distinct().collect()) <= {1, 2, 3, 4}


def test_classifier_finds_a_planted_signal(spark):
    # Accidents made up for the test: snow in the dark is severe, everything else is not.
    acc = spark.range(4000).selectExpr(
        "concat('A-', id) AS id", "timestamp_ntz '2022-01-01 00:00:00' + make_dt_interval(0, id) AS start_time",
        "CASE WHEN id % 4 < 3 THEN 'Light Snow' ELSE 'Fair' END AS weather_condition",
        "CASE WHEN id % 3 < 2 THEN 'Night' ELSE 'Day' END AS sunrise_sunset",
        "concat('S', id % 50) AS state", "'Source1' AS source",
        *[f"CAST(xxhash64(id, '{c}') % 100 AS double) AS {c}" for c in models.NUMERIC_FEATURES],
        *[f"false AS {c}" for c in models.FLAG_COLUMNS],
    )
    acc = acc.withColumn("severity", F.expr("CASE WHEN weather_condition = 'Light Snow' AND sunrise_sunset = 'Night' THEN 4 ELSE 2 END"))
    scored = models.severity_classifier(acc)
    assert scored.agg(F.avg((F.col("severity") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_large_tables_are_dealt_out_by_rows(spark, monkeypatch):
    acc = tables.accidents(spark, tables_dir("sf0.01"))
    features = models.severity_features(acc)
    monkeypatch.setattr(models, "TASK_ROWS", 200)
    dealt = models.severity_features(acc)
    held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == features.count() and max(held) < 2 * 200


def _backtest(acc, cut):
    past = acc.where(F.col("start_time") < F.lit(cut))
    end = dt.datetime(cut.year + (cut.month + 5) // 12, (cut.month + 5) % 12 + 1, 1)
    rows = models.monthly_count_forecast(past, horizon=6).collect()
    actual = models.monthly_state_counts(acc.where((F.col("start_time") >= F.lit(cut)) & (F.col("start_time") < F.lit(end))))
    truth = {(r.state, r.month): r["count"] for r in actual.collect()}
    since = dt.date(cut.year - 1, cut.month, 1)
    level = {
        r.state: r.level
        for r in models.monthly_state_counts(past)
        .where(F.col("month") >= F.lit(since))
        .groupBy("state")
        .agg((F.sum("count") / 12.0).alias("level"))
        .collect()
    }
    states = {r.state for r in past.where(F.col("state").isNotNull()).select("state").distinct().collect()}
    assert {r.state for r in rows} == states
    assert all(r.forecast >= 0 for r in rows)
    first = dt.date(cut.year, cut.month, 1)
    assert min(r.month for r in rows) == first and len({r.month for r in rows}) == 6
    err_model = sum(abs(r.forecast - truth.get((r.state, r.month), 0)) for r in rows)
    err_naive = sum(abs(level.get(r.state, 0.0) - truth.get((r.state, r.month), 0)) for r in rows)
    return err_model, err_naive


def test_forecast_backtest(spark):
    acc = tables.accidents(spark, tables_dir("sf0.1"))
    errors = [_backtest(acc, dt.datetime(y, 7, 1)) for y in (2020, 2021, 2022)]
    assert sum(e[0] for e in errors) < sum(e[1] for e in errors)


def test_confusion_matrix_rows_sum_to_one(spark):
    acc = tables.accidents(spark, tables_dir("sf0.01"))
    cm = models.severity_confusion_matrix(acc)
    sums = {r.severity: r.s for r in cm.groupBy("severity").agg(F.sum("share").alias("s")).collect()}
    assert sums and all(abs(v - 1.0) < 1e-9 for v in sums.values())
    held_out = models.severity_classifier(acc).count()
    assert cm.agg(F.sum("accidents")).first()[0] == held_out


def test_forecast_backtest_per_state(spark):
    acc = tables.accidents(spark, tables_dir("sf0.1"))
    rows = models.forecast_backtest(acc).collect()
    states = {r.state for r in acc.where(F.col("state").isNotNull()).select("state").distinct().collect()}
    assert {r.state for r in rows} <= states and len(rows) >= 200
    assert len({r.cutoff for r in rows}) == 4
    assert sum(r.forecast_mae for r in rows) < sum(r.baseline_mae for r in rows)
    assert all(r.months == 6 and r.forecast_mae >= 0 and r.baseline_mae >= 0 for r in rows)


def test_flat_history_forecasts_flat(spark):
    # Accidents made up for the test: ten a month over three and a half years.
    rows = [(f"A-{m}-{i}", "TX", dt.datetime(2019 + m // 12, m % 12 + 1, 5)) for m in range(42) for i in range(10)]
    acc = spark.createDataFrame(rows, "id string, state string, start_time timestamp_ntz")
    forecast = [r.forecast for r in models.monthly_count_forecast(acc).collect()]
    assert forecast and all(abs(f - 10) < 1e-6 for f in forecast)
