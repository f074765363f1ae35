"""Weather-label tokens on hand-worked cases, and the yearly summaries on eight hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.functions.labels import WHITESPACE, condition_tokens, is_present_label
from roadlens.plans import reports, summaries
from roadlens.schemas import ACCIDENTS_SCHEMA

CASES = [
    ("Clear", ["Clear"]),
    ("Fair", ["Fair"]),
    ("Fair / Windy", ["Fair"]),
    ("Cloudy", ["Cloudy"]),
    ("Mostly Cloudy", ["Mostly Cloudy"]),
    ("Partly Cloudy", ["Partly Cloudy"]),
    ("Scattered Clouds", ["Scattered Clouds"]),
    ("Overcast", ["Overcast"]),
    ("N/A Precipitation", ["N"]),
    ("Rain", ["Rain"]),
    ("Light Rain", ["Rain"]),
    ("Heavy Snow / Windy", ["Snow"]),
    ("Light Freezing Rain", ["Freezing Rain"]),
    ("T-Storm", ["Thunderstorm"]),
    ("Heavy T-Storm / Windy", ["Thunderstorm"]),
    ("Light Thunderstorms and Rain", ["Thunderstorm", "Rain"]),
    ("Light Rain with Thunder", ["Rain", "Thunderstorm"]),
    ("Thunder in the Vicinity", ["Thunder in the Vicinity"]),
    ("Snow and Sleet / Windy", ["Snow", "Sleet"]),
    ("Rain / Windy and Fog", ["Rain", "Fog"]),
    ("Rain and Snow with Thunder", ["Rain", "Snow with Thunder"]),
    ("Rain and Snow and Hail", ["Rain", "Snow", "Hail"]),
    ("Thunder and T-Storm", ["Thunderstorm", "Thunderstorm"]),
    ("Sand / Dust Whirlwinds", ["Sand"]),
    ("Lightning", ["ning"]),
    ("light rain", ["light rain"]),
    ("Blowing Light Snow", ["Blowing  Snow"]),
    ("Light", [""]),
    (" ", [""]),
    ("", None),
    (None, None),
    ("\tFog\u00a0", ["Fog"]),
    ("HeLightavy Rain", ["Rain"]),
    ("LiHeavyght Rain", ["Light Rain"]),
    ("Rain and ", ["Rain", ""]),
]


def test_whitespace_set():
    assert len(WHITESPACE) == 29 and "\u3000" in WHITESPACE and "\u00a0" in WHITESPACE and "\u200b" not in WHITESPACE


def test_label_cases(spark):
    df = spark.createDataFrame([(i, label) for i, (label, _) in enumerate(CASES)], "i int, label string")
    out = df.select("i", F.when(is_present_label("label"), condition_tokens("label")).alias("t")).collect()
    got = {r.i: r.t for r in out}
    for i, (label, want) in enumerate(CASES):
        assert got[i] == want, (label, got[i], want)


def _row(ts, state, label, flags):
    values = {f.name: None for f in ACCIDENTS_SCHEMA.fields}
    values["id"] = f"A-{ts}"
    values["start_time"] = dt.datetime.fromisoformat(ts)
    values["state"] = state
    values["weather_condition"] = label
    for c in ["amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway", "roundabout", "station",
              "stop", "traffic_calming", "traffic_signal", "turning_loop"]:
        values[c] = None if flags is None else c in flags
    return tuple(values[f.name] for f in ACCIDENTS_SCHEMA.fields)


@pytest.fixture(scope="module")
def eight(spark):
    # Eight accident rows made up for the test, covering qualifiers, splits, unknown
    # and lower-case states, a null label, an empty label and a row of null flags.
    rows = [
        _row("2016-02-08 05:46:00", "OH", "Light Rain", {"crossing", "traffic_signal"}),
        _row("2016-12-31 23:59:59", "OH", "Light Thunderstorms and Rain", {"crossing"}),
        _row("2016-06-01 12:00:00", "CA", "Clear", {"amenity", "bump"}),
        _row("2016-07-04 08:00:00", "PR", None, {"junction"}),
        _row("2017-01-01 00:00:00", "CA", "Heavy T-Storm / Windy", {"stop"}),
        _row("2017-03-15 10:30:00", None, "", None),
        _row("2017-09-09 18:45:00", "ca", "N/A Precipitation", set()),
        _row("2023-03-31 23:00:00", "TX", "Light Rain with Thunder", {"junction", "railway"}),
    ]
    acc = spark.createDataFrame(rows, ACCIDENTS_SCHEMA)
    cen = spark.createDataFrame(
        [("CA", 37.1841, -119.4696), ("DC", 38.9101, -77.0147), ("FL", 28.6305, -82.4497),
         ("NY", 42.9538, -75.5268), ("OH", 40.2862, -82.7937), ("TX", 31.4757, -99.3312)],
        "state string, lat double, lon double",
    )
    return acc, cen


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_eight_rows(eight):
    acc, cen = eight
    assert _set(summaries.yearly_totals(acc)) == {(2016, 4), (2017, 3), (2023, 1)}
    assert _set(summaries.location_shares(acc)) == {
        (2016, "Crossing", 2, 0.5), (2016, "Junction", 1, 0.25), (2016, "Traffic_Signal", 1, 0.25),
        (2017, "Stop", 1, 1.0), (2023, "Junction", 1, 0.5), (2023, "Railway", 1, 0.5),
    }
    assert _set(summaries.state_counts(acc, cen)) == {
        (2016, 0.0, 0.0, 1), (2016, 37.1841, -119.4696, 1), (2016, 40.2862, -82.7937, 2),
        (2017, 0.0, 0.0, 2), (2017, 37.1841, -119.4696, 1), (2023, 31.4757, -99.3312, 1),
    }
    weather = summaries.weather_shares(acc)
    assert _set(weather) == {
        (2016, "Clear", 1, 0.25), (2016, "Rain", 2, 0.5), (2016, "Thunderstorm", 1, 0.25),
        (2017, "N", 1, 0.5), (2017, "Thunderstorm", 1, 0.5), (2023, "Rain", 1, 0.5), (2023, "Thunderstorm", 1, 0.5),
    }
    assert [tuple(r) for r in reports.report_weather(weather).collect()] == [
        (2016, "Rain", 2, 0.5), (2016, "Thunderstorm", 1, 0.25), (2017, "Thunderstorm", 1, 0.5)
    ]
    states = summaries.state_counts(acc, cen)
    assert _set(reports.report_heatmap(states)) == {(2023, 31.4757, -99.3312, 1)}
    assert [r.year for r in reports.report_years(states).collect()] == [2016, 2017, 2023]


def test_unpivot_agrees_with_flag_counts(spark):
    from roadlens.operators.aggregates import count_by_keys
    from roadlens.operators.flags import flag_counts, unpivot_flags
    from roadlens.sources import tables
    from tests.conftest import tables_dir

    acc = summaries.with_year(tables.accidents(spark, tables_dir("odd")))
    a = _set(count_by_keys(unpivot_flags(acc, ["year"]), "year", "location"))
    b = _set(flag_counts(acc, ["year"]))
    assert a == b


def test_empty_input_gives_typed_empty_results(spark):
    empty = spark.createDataFrame([], ACCIDENTS_SCHEMA)
    cen = spark.createDataFrame([], "state string, lat double, lon double")
    for df, types in [
        (summaries.yearly_totals(empty), ["bigint", "bigint"]),
        (summaries.location_shares(empty), ["bigint", "string", "bigint", "double"]),
        (summaries.state_counts(empty, cen), ["bigint", "double", "double", "bigint"]),
        (summaries.weather_shares(empty), ["bigint", "string", "bigint", "double"]),
    ]:
        assert df.count() == 0
        assert [f.dataType.simpleString() for f in df.schema.fields] == types
