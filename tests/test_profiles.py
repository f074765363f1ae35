import pytest

from roadlens.plans import profiles
from tests.conftest import assert_same_rows, duck, tables_dir

SETS = ["sf0.001", "odd"]
NAMES = [
    "monthly_totals",
    "hourly_profile",
    "severity_by_year",
    "day_night_shares",
    "source_year_mix",
    "accident_duration_stats",
    "weather_reading_stats",
    "top_cities_per_state",
    "top_streets_by_year",
    "county_year_counts",
    "flag_cooccurrence",
    "flagged_accident_share",
    "year_over_year_change",
    "rolling_monthly_counts",
    "severity_state_rollup",
    "weather_shares_by_state",
    "weather_token_severity",
    "location_shares_by_state",
    "airport_station_load",
    "weather_reading_gaps",
    "weather_token_monthly",
]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, tables, name):
    folder = tables_dir(tables)
    job = getattr(profiles, f"{name}_job")
    sql = getattr(profiles, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_top_k_spread_equals_plain(spark):
    from pyspark.sql import functions as F

    from roadlens.operators.ranking import top_k_per_group

    # Counts made up for the test: one hot group with many ties.
    rows = [("g1", f"s{i:03d}", i % 7) for i in range(300)] + [("g2", "a", 1), ("g2", "b", 1)]
    df = spark.createDataFrame(rows, "g string, s string, n long")
    order = [F.desc("n"), F.asc("s")]
    a = top_k_per_group(df, ["g"], order, 5, spread_by="s", buckets=8).orderBy("g", "rank").collect()
    b = top_k_per_group(df, ["g"], order, 5).orderBy("g", "rank").collect()
    assert a == b
