import datetime as dt

import pytest

from roadlens.plans import quality, risk
from roadlens.schemas import ACCIDENTS_SCHEMA
from tests.conftest import assert_same_rows, duck, tables_dir


def accidents(spark, rows):
    """Accidents from dicts; columns that a row does not name are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in ACCIDENTS_SCHEMA) for r in rows], ACCIDENTS_SCHEMA)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "module, name",
    [(risk, "severe_share_by_state"), (risk, "severity_risk_factors"), (quality, "source_coverage_gaps")],
)
def test_matches_sql(spark, tables, module, name):
    folder = tables_dir(tables)
    assert_same_rows(getattr(module, f"{name}_job")(spark, folder), duck(folder), getattr(module, f"{name.upper()}_SQL"))


def test_share_changes_only_between_neighbouring_years(spark):
    # Accidents made up for the test: none in 2018.
    rows = [(2016, 1), (2016, 3), (2017, 4), (2019, 2)]
    df = accidents(spark, [dict(state="CA", severity=s, start_time=dt.datetime(y, 5, 1)) for y, s in rows])
    got = {r.year: (r.severe_share, r.change) for r in risk.severe_share_by_state(df).collect()}
    assert got == {2016: (0.5, None), 2017: (1.0, 0.5), 2019: (0.0, None)}


def test_risk_ratio_is_pooled_over_states(spark):
    # Made up for the test: crossings double the risk in both states, whose levels differ.
    # Each entry: state, has a crossing, accidents, severe ones among them.
    groups = [("CA", True, 10, 8), ("CA", False, 10, 4), ("TX", True, 40, 4), ("TX", False, 20, 1)]
    rows = [
        dict(id=f"{state}{crossing}{i}", state=state, severity=4 if i < severe else 2, crossing=crossing,
             start_time=dt.datetime(2020, 1, 1), weather_condition="Rain / Windy" if crossing else None)
        for state, crossing, n, severe in groups
        for i in range(n)
    ]
    got = {(r.factor_type, r.factor): r for r in risk.severity_risk_factors(accidents(spark, rows + rows[:7])).collect()}
    assert set(got) == {("location", "Crossing"), ("weather", "Rain")}
    crossing = got["location", "Crossing"]
    assert (crossing.accidents, crossing.severe) == (50, 12) and crossing.risk_ratio == pytest.approx(2.0)
    # Every accident with a weather label has rain, so there is nothing to compare with.
    assert got["weather", "Rain"].risk_ratio is None


def test_gaps_at_both_ends_and_between(spark):
    # Accidents made up for the test; source B sets the span.
    days = {"A": ["2020-01-05", "2020-01-06", "2020-01-09"], "B": ["2020-01-01", "2020-01-12"]}
    df = accidents(spark, [dict(source=s, state="CA", start_time=dt.datetime.fromisoformat(d)) for s in days for d in days[s]])
    got = sorted((r.source, r.gap_start.day, r.gap_end.day, r.days) for r in quality.source_coverage_gaps(df, 2).collect())
    assert got == [("A", 1, 4, 4), ("A", 7, 8, 2), ("A", 10, 12, 3), ("B", 2, 11, 10)]
    assert quality.source_coverage_gaps(df.limit(0)).count() == 0
