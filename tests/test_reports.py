import pytest

from roadlens.plans import reports
from tests.conftest import assert_same_rows, duck, tables_dir

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.report_totals_job, reports.REPORT_TOTALS_SQL),
        (reports.report_locations_job, reports.REPORT_LOCATIONS_SQL),
        (reports.report_weather_job, reports.REPORT_WEATHER_SQL),
        (reports.report_heatmap_job, reports.REPORT_HEATMAP_SQL),
        (reports.report_years_job, reports.REPORT_YEARS_SQL),
        (reports.yearly_series_by_category_job, reports.YEARLY_SERIES_BY_CATEGORY_SQL),
        (reports.state_density_grid_job, reports.STATE_DENSITY_GRID_SQL),
    ],
)
def test_matches_sql(spark, tables, job, sql):
    folder = tables_dir(tables)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_report_order_and_null_year(spark):
    rows = reports.report_weather_job(spark, tables_dir("odd")).collect()
    keys = [(r.year is None, r.year or 0, r.condition) for r in rows]
    assert keys == sorted(keys)
    assert any(r.year is None for r in rows)
    assert all(r.year != 2023 for r in rows)


def test_heatmap_null_year_selects_nothing(spark):
    from roadlens.plans import summaries

    states = summaries.state_counts_job(spark, tables_dir("sf0.001"))
    assert reports.report_heatmap(states, None).count() == 0


def test_years_ascending(spark):
    years = [r.year for r in reports.report_years_job(spark, tables_dir("sf0.001")).collect()]
    assert years == sorted(years) and 2023 in years


def test_density_brute_force(spark):
    # A point at a cell centre and one on a cell corner, weights made up for the test.
    pts = spark.createDataFrame([(2020, 0.5, 0.5, 3), (2020, 10.0, -20.0, 1)], "year long, lat double, lon double, count long")
    got = {(r.iy, r.ix): r.weight for r in reports.state_density_grid(pts).collect()}
    want = {}
    for lat, lon, w in [(0.5, 0.5, 3), (10.0, -20.0, 1)]:
        for iy in range(-30, 30):
            for ix in range(-40, 40):
                d2 = (lat - (iy + 0.5)) ** 2 + (lon - (ix + 0.5)) ** 2
                if d2 < 4.0:
                    want[(iy, ix)] = want.get((iy, ix), 0) + int(w * (1 - d2 / 4.0) * 1e6 + 0.5)
    assert got == want
