import pytest
from pyspark.sql import functions as F

from roadlens.__main__ import tables_of
from roadlens.operators.contracts import contract_violations, split_valid
from roadlens.plans import stores, summaries
from roadlens.schemas import LOCATION_CONTRACT, TOTALS_CONTRACT, WEATHER_CONTRACT
from roadlens.sources import tables
from tests.conftest import assert_same_rows, duck, spark_rows, tables_dir


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_contract_check_matches_sql(spark, tables_name):
    folder = tables_dir(tables_name)
    assert_same_rows(stores.result_contract_check_job(spark, folder), duck(folder), stores.RESULT_CONTRACT_CHECK_SQL)


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_refresh_all_matches_sql(spark, tables_name):
    folder = tables_dir(tables_name)
    assert_same_rows(stores.refresh_all_job(spark, folder), duck(folder), stores.REFRESH_ALL_SQL)


def test_refresh_writes_only_valid_tables(spark, tmp_path):
    folder = tables_dir("odd")
    acc = tables.accidents(spark, folder).where(F.col("start_time").isNotNull())
    out = {r.table_name: r for r in stores.refresh_all(spark, acc, tables.centroids(spark, folder), str(tmp_path)).collect()}
    assert all(r.written and r.rejected_rows == 0 for r in out.values())
    stored = spark.read.parquet(str(tmp_path / "weather"))
    assert stored.count() == out["weather"].row_count
    # A second run replaces rather than appends.
    stores.refresh_all(spark, acc, tables.centroids(spark, folder), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "weather")).count() == out["weather"].row_count


def test_failed_contract_writes_nothing(spark, tmp_path):
    folder = tables_dir("odd")
    out = {r.table_name: r for r in stores.refresh_all_job(spark, folder).collect()}
    assert not out["totals"].written and out["totals"].rejected_rows == 1


def test_append_twice(spark, tmp_path):
    folder = tables_dir("sf0.001")
    got = stores.yearly_totals_append(spark, tables.accidents(spark, folder), str(tmp_path / "t"))
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "bigint"]
    assert_same_rows(got, duck(folder), stores.YEARLY_TOTALS_APPEND_SQL)


def test_contract_rules(spark):
    # Summary rows made up for the test.
    bad = spark.createDataFrame([(2020, "Bump", 1), (None, "Stop", 2)], "year int, location string, count long")
    got = {(r.column_name, r.rule): r.failing_rows for r in contract_violations(bad, LOCATION_CONTRACT).collect()}
    assert got == {("year", "required"): 1, ("year", "type"): 2, ("location", "enum"): 1}
    extra = spark.createDataFrame([(2020, "Stop", 2, "x")], "year long, location string, count long, note string")
    assert contract_violations(extra, LOCATION_CONTRACT).count() == 0
    no_perc = spark.createDataFrame([(2020, "Rain", 2)], "year long, condition string, count long")
    assert {(r.column_name, r.rule) for r in contract_violations(no_perc, WEATHER_CONTRACT).collect()} == {
        ("perc", "required")
    }
    valid, rejected = split_valid(bad.withColumn("year", F.col("year").cast("long")), TOTALS_CONTRACT)
    assert valid.count() == 1 and rejected.count() == 1


def test_summaries_share_one_scan(spark):
    folder = tables_dir("odd")
    acc, centroids = tables.accidents(spark, folder), tables.centroids(spark, folder)
    found = stores.compute_summaries(acc, centroids)
    alone = {
        "totals": summaries.yearly_totals(acc), "location": summaries.location_shares(acc),
        "states": summaries.state_counts(acc, centroids), "weather": summaries.weather_shares(acc),
    }
    for name, df in found.items():
        assert df.schema.simpleString() == alone[name].schema.simpleString()
        assert spark_rows(df) == spark_rows(alone[name])
        assert "accidents.parquet" not in df._jdf.queryExecution().toString()


@pytest.mark.parametrize("fmt", ["json", "orc"])
def test_jobs_read_other_formats(spark, tmp_path, fmt):
    folder = tables_dir("odd")
    for name in ("accidents", "state_centroids"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.format(fmt).save(f"{tmp_path}/{name}.{fmt}")
    source = tables_of(str(tmp_path), fmt, ["mergeSchema=false", "accidents.pathGlobFilter=part-*"])
    assert source.each == {"accidents": {"pathGlobFilter": "part-*"}}
    for job, sql in ((summaries.weather_shares_job, summaries.WEATHER_SHARES_SQL), (stores.refresh_all_job, stores.REFRESH_ALL_SQL)):
        assert_same_rows(job(spark, source), duck(folder), sql)
