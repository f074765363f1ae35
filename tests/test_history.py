import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.plans import dashboard, feed, history
from roadlens.schemas import ACCIDENTS_SCHEMA, FEED_SCHEMA, MERGED_COLUMNS
from roadlens.sources import tables
from tests.conftest import assert_same_rows, duck, spark_rows, tables_dir


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_history_matches_sql_and_ends_in_the_merged_table(spark, tables_name):
    folder = tables_dir(tables_name)
    versions = history.accident_version_history_job(spark, folder)
    assert_same_rows(versions, duck(folder), history.ACCIDENT_VERSION_HISTORY_SQL)
    merged = feed.feed_upsert_merge(tables.accidents(spark, folder), tables.feed(spark, folder))
    assert spark_rows(versions.where("valid_to IS NULL").select(*MERGED_COLUMNS)) == spark_rows(merged)


@pytest.mark.parametrize("block_size", [2, 4096])
def test_versions_of_one_accident(spark, block_size):
    # Deliveries made up for the test: number, operation, revision. The fourth comes too late.
    made_up = [(1, "upsert", 2), (2, "upsert", 4), (3, None, 9), (4, "upsert", 3), (5, "delete", 5), (6, "Upsert ", 5)]
    rows = [dict(id="A", feed_seq=n, op=op, revision=r, received_at=dt.datetime(2023, 1, n)) for n, op, r in made_up]
    changes = spark.createDataFrame([tuple(r.get(f.name) for f in FEED_SCHEMA) for r in rows + rows[:2]], FEED_SCHEMA)
    stored = spark.createDataFrame([("A", *[None] * 45)] * 2, ACCIDENTS_SCHEMA)
    got = history.accident_versions(stored, changes, block_size)
    spans = {r.feed_seq: (r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in got.collect()}
    assert spans == {None: (None, 1), 1: (1, 2), 2: (2, 5), 6: (6, None)} and got.count() == 4

    def as_of(day):
        return [r.feed_seq for r in history.accidents_as_of(got, F.lit(dt.datetime(2023, 1, day)).cast("timestamp_ntz")).collect()]

    assert as_of(1) == [1] and as_of(4) == [2] and as_of(5) == [] and as_of(7) == [6]


def test_dashboard_reads_only_stored_summaries(spark, tmp_path):
    for tables_name in ("sf0.001", "odd"):
        folder = tables_dir(tables_name)
        acc, centres = tables.accidents(spark, folder), tables.centroids(spark, folder)
        for _ in range(2):
            charts = dashboard.dashboard_refresh(spark, acc, centres, str(tmp_path))
            assert_same_rows(charts, duck(folder), dashboard.DASHBOARD_REFRESH_SQL)
        assert all(path.startswith(f"file://{tmp_path}/") for path in charts.inputFiles())
    assert {r.broken_rules[0] for r in spark.read.parquet(f"{tmp_path}/quarantine/totals").collect()} == {"year:required"}
