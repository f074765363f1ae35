import pytest
from pyspark.sql import functions as F

from roadlens.plans import feed, summaries
from roadlens.plans.stores import compute_summaries
from roadlens.sources import merged_table, tables
from tests.conftest import assert_same_rows, duck, spark_rows, tables_dir

SETS = ["sf0.001", "odd"]
NAMES = [
    "feed_upsert_merge",
    "feed_invalid_rows",
    "feed_late_arrivals",
    "feed_revision_conflicts",
    "feed_daily_volume",
    "yearly_totals_after_feed",
    "weather_shares_after_feed",
    "state_counts_after_feed",
    "feed_merge_resume",
    "feed_year_impact",
    "incremental_summary_refresh",
]


@pytest.mark.parametrize("tables_name", SETS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, tables_name, name):
    folder = tables_dir(tables_name)
    job = getattr(feed, f"{name}_job")
    sql = getattr(feed, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("per_run", [9, None])
def test_runs_equal_one_merge(spark, tmp_path, per_run):
    folder = tables_dir("odd")
    acc, fd = tables.accidents(spark, folder), tables.feed(spark, folder)
    fd = fd.where(F.col("feed_seq") <= 40)
    got = feed.merge_in_runs(spark, str(tmp_path), acc, fd, per_run)
    assert spark_rows(got) == spark_rows(feed.feed_upsert_merge(acc, fd))


def test_first_deliveries_are_found_by_block(spark):
    # Delivery numbers made up for the test, with gaps.
    numbers = [n for n in range(60) if n % 7]
    seqs = spark.createDataFrame([(n,) for n in numbers], "feed_seq long")
    for n in (1, 8, 9, 30, len(numbers), 1000):
        assert max(r.feed_seq for r in feed.first_deliveries(seqs, n, 10).collect()) == numbers[:n][-1]


def test_stopped_run_is_done_again(spark, tmp_path, monkeypatch):
    acc, fd = tables.accidents(spark, tables_dir("odd")), tables.feed(spark, tables_dir("odd"))
    merged_table.start_table(acc, f"{tmp_path}/accidents")
    last = feed.apply_feed_run(spark, str(tmp_path), fd, 30)

    def stop(*args):
        raise RuntimeError("stopped for the test")

    # Stop a run once before it merges, and once before it records its progress.
    for owner, name in ((merged_table, "merge_versions"), (feed, "_record")):
        with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped for the test"):
            broken.setattr(owner, name, stop)
            feed.apply_feed_run(spark, str(tmp_path), fd, 50)
        assert feed._last(spark, f"{tmp_path}/progress") == last
    got = feed.merge_in_runs(spark, str(tmp_path), acc, fd, 400)
    assert spark_rows(got) == spark_rows(feed.feed_upsert_merge(acc, fd))


def test_refresh_equals_rebuild(spark, tmp_path):
    folder = tables_dir("odd")
    acc, fd, cen = tables.accidents(spark, folder), tables.feed(spark, folder), tables.centroids(spark, folder)
    feed.incremental_summary_refresh(spark, str(tmp_path / "acc"), str(tmp_path / "sum"), acc, fd, cen)
    merged = feed.feed_upsert_merge(acc, fd)
    rebuilt = {
        "totals": summaries.yearly_totals(merged),
        "location": summaries.location_shares(merged),
        "states": summaries.state_counts(merged, cen),
        "weather": summaries.weather_shares(merged),
    }
    for name, want in rebuilt.items():
        got = feed.read_summary(spark, str(tmp_path / "sum"), name)
        assert got.columns == want.columns
        assert spark_rows(got) == spark_rows(want), name


def test_refresh_catches_up_after_a_stop_and_empties_years(spark, tmp_path):
    folder = tables_dir("odd")
    acc, fd, cen = tables.accidents(spark, folder), tables.feed(spark, folder), tables.centroids(spark, folder)
    # Made up for the test: the only accident of 1999, which the feed deletes.
    lone = acc.where("weather_condition = 'Fair'").limit(1).withColumn("id", F.lit("lone")).withColumn(
        "start_time", F.lit("1999-05-01 00:00:00").cast("timestamp_ntz")
    )
    acc = acc.unionByName(lone)
    delete = spark.createDataFrame([(10**9, "delete", 5, "lone")], "feed_seq long, op string, revision int, id string")
    changes = fd.unionByName(delete, allowMissingColumns=True)
    args = spark, str(tmp_path / "acc"), str(tmp_path / "sum"), acc
    feed.incremental_summary_refresh(*args, fd.limit(0), cen)
    assert feed.read_summary(spark, args[2], "totals").where("year = 1999").count() == 1
    # A process that stopped after committing the feed, before it wrote the summaries.
    feed.apply_feed_run(spark, args[1], changes)
    assert 1999 in {r.year for r in feed.incremental_summary_refresh(*args, changes, cen).collect()}
    merged = feed.feed_upsert_merge(acc, changes)
    for name, want in compute_summaries(merged, cen).items():
        assert spark_rows(feed.read_summary(spark, args[2], name)) == spark_rows(want), name
    assert feed.incremental_summary_refresh(*args, changes, cen).count() == 0


def test_full_rows_keep_other_columns(spark, tmp_path):
    folder = tables_dir("sf0.001")
    acc, fd = tables.accidents(spark, folder), tables.feed(spark, folder)
    feed.merge_in_runs(spark, str(tmp_path), acc, fd)
    full = feed.stored_accidents(spark, str(tmp_path))
    assert full.count() == feed.feed_upsert_merge(acc, fd).count()
    corrected = full.join(acc.select("id", F.col("description").alias("d0")).distinct(), "id").where(
        F.col("revision") > 1
    )
    assert corrected.where(~F.col("description").eqNullSafe(F.col("d0"))).count() == 0
    new_ids = full.join(acc.select("id"), "id", "left_anti")
    assert new_ids.where(F.col("description").isNotNull()).count() == 0


def test_runs_leave_fixed_columns_alone(spark, tmp_path, monkeypatch):
    acc, fd = tables.accidents(spark, tables_dir("odd")), tables.feed(spark, tables_dir("odd"))
    monkeypatch.setattr(merged_table, "PART_ROWS", acc.count() // 20)
    merged = feed.merge_in_runs(spark, str(tmp_path), acc, fd)
    assert spark_rows(merged) == spark_rows(feed.feed_upsert_merge(acc, fd))
    # Each run writes only what deliveries carry, and a larger table has more partitions.
    stored = spark.read.parquet(f"{tmp_path}/accidents")
    assert not {"other", "description", "street"} & set(stored.columns)
    assert {len(r.part) for r in stored.select("part").distinct().collect()} == {3}
    whole = feed.store_merged_feed(acc, fd, str(tmp_path / "whole")).sparkSession.read.parquet(f"{tmp_path}/whole/accidents")
    assert spark_rows(feed.stored_accidents(spark, str(tmp_path))) == spark_rows(whole)


def test_merged_feed_is_stored_in_full(spark, tmp_path):
    acc, changes = tables.accidents(spark, tables_dir("odd")), tables.feed(spark, tables_dir("odd"))
    merged = feed.store_merged_feed(acc, changes, str(tmp_path))
    assert spark_rows(merged) == spark_rows(feed.feed_upsert_merge(acc, changes))
    stored = spark.read.parquet(f"{tmp_path}/accidents")
    assert stored.columns == [*acc.columns, "revision"]
    kept = stored.join(acc.select("id", acc.street.alias("before")).distinct(), "id")
    assert kept.where("NOT street <=> before").count() == 0
    assert spark_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == spark_rows(feed.feed_invalid_rows(changes))
