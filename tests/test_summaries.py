import pytest
from pyspark.sql import functions as F

from roadlens.plans import summaries
from tests.conftest import assert_same_rows, duck, tables_dir

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize(
    "job, sql, columns",
    [
        (summaries.yearly_totals_job, summaries.YEARLY_TOTALS_SQL, ["year", "count"]),
        (summaries.location_shares_job, summaries.LOCATION_SHARES_SQL, ["year", "location", "count", "perc"]),
        (summaries.state_counts_job, summaries.STATE_COUNTS_SQL, ["year", "lat", "lon", "count"]),
        (summaries.weather_shares_job, summaries.WEATHER_SHARES_SQL, ["year", "condition", "count", "perc"]),
        (summaries.weather_label_tokens_job, summaries.WEATHER_LABEL_TOKENS_SQL, ["label", "rows", "tokens"]),
        (
            summaries.filter_non_blank_weather_job,
            summaries.FILTER_NON_BLANK_WEATHER_SQL,
            ["id", "start_time", "weather_condition"],
        ),
    ],
)
def test_matches_sql(spark, tables, job, sql, columns):
    folder = tables_dir(tables)
    assert_same_rows(job(spark, folder), duck(folder), sql, columns)


def test_summary_types(spark):
    df = summaries.weather_shares_job(spark, tables_dir("sf0.001"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "bigint", "double"]
    df = summaries.state_counts_job(spark, tables_dir("sf0.001"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "double", "bigint"]


def test_shares_sum_to_one(spark):
    df = summaries.location_shares_job(spark, tables_dir("odd"))
    for row in df.groupBy("year").agg(F.sum("perc").alias("s")).collect():
        assert row.s == pytest.approx(1.0, abs=1e-9)


def test_state_counts_sum_to_totals(spark):
    folder = tables_dir("odd")
    per_year = summaries.state_counts_job(spark, folder).groupBy("year").agg(F.sum("count").alias("n"))
    totals = summaries.yearly_totals_job(spark, folder)
    diff = per_year.join(totals, "year", "full_outer").where(F.col("n") != F.col("count"))
    assert diff.count() == 0
