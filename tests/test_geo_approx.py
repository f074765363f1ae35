import math

import pytest
from pyspark.sql import functions as F

from roadlens.plans import approx, chains, geo
from roadlens.sources import tables
from tests.conftest import assert_same_rows, duck, tables_dir

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables_name", SETS)
@pytest.mark.parametrize(
    "job, sql",
    [
        (geo.grid_cell_counts_job, geo.GRID_CELL_COUNTS_SQL),
        (geo.accidents_far_from_state_job, geo.ACCIDENTS_FAR_FROM_STATE_SQL),
        (geo.nearest_centroid_mismatch_job, geo.NEAREST_CENTROID_MISMATCH_SQL),
        (chains.incident_chains_job, chains.INCIDENT_CHAINS_SQL),
        (chains.city_chain_hotspots_job, chains.CITY_CHAIN_HOTSPOTS_SQL),
    ],
)
def test_matches_sql(spark, tables_name, job, sql):
    folder = tables_dir(tables_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_chains_transitive(spark):
    # Intervals made up for the test: a-b overlap, b-c overlap, d stands alone, e touches c's end.
    rows = [
        ("a", "S", "C", "2020-01-01 00:00:00", "2020-01-01 01:00:00"),
        ("b", "S", "C", "2020-01-01 00:30:00", "2020-01-01 03:00:00"),
        ("c", "S", "C", "2020-01-01 02:00:00", "2020-01-01 02:10:00"),
        ("e", "S", "C", "2020-01-01 03:00:00", "2020-01-01 04:00:00"),
        ("d", "S", "C", "2020-01-02 00:00:00", "2020-01-02 01:00:00"),
        ("x", "S", "D", "2020-01-01 00:00:00", "2020-01-01 05:00:00"),
    ]
    df = spark.createDataFrame(rows, "id string, state string, city string, s string, e string").select(
        "id", "state", "city", F.col("s").cast("timestamp_ntz").alias("start_time"),
        F.col("e").cast("timestamp_ntz").alias("end_time"),
    )
    got = {r.id: (r.chain_id, r.chain_size) for r in chains.incident_chains(df).collect()}
    assert got == {k: ("a", 4) for k in "abce"}


def test_distinct_streets_within_bounds(spark):
    folder = tables_dir("sf0.01")
    got = {r.state: r.streets_estimate for r in approx.approx_distinct_streets_job(spark, folder).collect()}
    con = duck(folder)
    exact = dict(con.execute(
        "SELECT state, count(DISTINCT street) FROM accidents WHERE state IS NOT NULL AND street IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for s, n in exact.items():
        if n <= 100:
            assert got[s] == n
        assert abs(got[s] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark):
    folder = tables_dir("sf0.01")
    got = {r.severity: r for r in approx.approx_duration_quantiles_job(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute(
        "SELECT severity, (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 FROM accidents "
        "WHERE severity IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time"
    ).fetchall()
    by = {}
    for s, m in rows:
        by.setdefault(s, []).append(m)
    assert set(got) == set(by)
    for s, vals in by.items():
        vals.sort()
        n = len(vals)
        for q, v in [(0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_tokens_bounds(spark):
    folder = tables_dir("odd")
    got = {r.condition: r.est_count for r in approx.approx_top_weather_tokens_job(spark, folder).collect()}
    from roadlens.plans import summaries

    con = duck(folder)
    exact = dict(con.execute(
        f"SELECT condition, count(*) FROM ({summaries.WEATHER_TOKENS_SQL}) GROUP BY 1"
    ).fetchall())
    n = sum(exact.values())
    for tok, c in exact.items():
        if c >= 0.01 * n:
            assert tok in got
        if c < 0.005 * n:
            assert tok not in got
    for tok, est in got.items():
        assert abs(est - exact[tok]) <= 0.001 * n


def test_stratified_sample_counts(spark):
    folder = tables_dir("odd")
    got = approx.stratified_sample_by_state(tables.accidents(spark, folder), 0.07, seed=3)
    rows = got.collect()
    assert len({r.id for r in rows}) == len(rows)
    con = duck(folder)
    ids = dict(con.execute("SELECT DISTINCT id, state FROM accidents WHERE state IS NOT NULL").fetchall())
    per = {}
    for i, s in ids.items():
        per[s] = per.get(s, 0) + 1
    got_per = {}
    for r in rows:
        assert ids[r.id] == r.state
        got_per[r.state] = got_per.get(r.state, 0) + 1
    from decimal import Decimal

    for s, n in per.items():
        assert got_per.get(s, 0) == math.ceil(Decimal("0.07") * n)
    other = {r.id for r in approx.stratified_sample_by_state(tables.accidents(spark, folder), 0.07, seed=4).collect()}
    assert other != {r.id for r in rows}


def test_kmeans_assignments_are_nearest(spark):
    folder = tables_dir("sf0.001")
    out = geo.accident_hotspot_kmeans(tables.accidents(spark, folder), k=4).collect()
    centres = [(r.center_lat, r.center_lng) for r in sorted(out, key=lambda r: r.hotspot)]
    con = duck(folder)
    pts = con.execute("SELECT start_lat, start_lng FROM accidents WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL").fetchall()
    sizes = [0] * len(centres)
    for lat, lng in pts:
        d = [(lat - a) ** 2 + (lng - b) ** 2 for a, b in centres]
        sizes[d.index(min(d))] += 1
    assert sizes == [r.accidents for r in sorted(out, key=lambda r: r.hotspot)]
    assert sum(sizes) == len(pts)


def test_top_tokens_sketch_evicts_within_bound(spark):
    from roadlens.schemas import ACCIDENTS_SCHEMA

    # Labels made up for the test: three frequent tokens and many rare ones.
    labels = ["Rain"] * 800 + ["Fog"] * 400 + ["Snow and Hail"] * 100 + [f"Rare{i}" for i in range(600)]
    idx = ACCIDENTS_SCHEMA.fieldNames().index("weather_condition")
    rows = []
    for i, label in enumerate(labels):
        r = [None] * len(ACCIDENTS_SCHEMA.fields)
        r[0], r[idx] = f"A-{i}", label
        rows.append(tuple(r))
    acc = spark.createDataFrame(rows, ACCIDENTS_SCHEMA).repartition(4)
    n = 800 + 400 + 200 + 600
    tracked = 100
    got = {r.condition: r.est_count for r in approx.approx_top_weather_tokens(acc, support=0.15, tracked=tracked).collect()}
    exact = {"Rain": 800, "Fog": 400, "Snow": 100, "Hail": 100}
    assert {"Rain", "Fog"} <= set(got)
    for tok, est in got.items():
        true = exact.get(tok, 1)
        assert abs(est - true) <= 3.5 / tracked * n
        assert true >= (0.15 - 7 / tracked) * n
