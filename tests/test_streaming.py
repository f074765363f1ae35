"""Streaming jobs on small landing folders built by the tests, with stops and restarts."""

import datetime as dt

import pytest

from roadlens.operators.merge import feed_versions, merge_feed
from roadlens.plans import summaries
from roadlens.plans.feed import touched_years
from roadlens.schemas import ACCIDENTS_SCHEMA, FEED_SCHEMA
from roadlens.sources import merged_table
from roadlens.streaming import csv_files
from roadlens.streaming import feed as streams
from tests.conftest import spark_rows

T0 = dt.datetime(2022, 10, 1, 8, 0)


def _acc(spark):
    # Two stored accidents made up for the test; A-1 appears twice (a repeated row).
    rows = []
    for i, (aid, label) in enumerate([("A-1", "Rain"), ("A-1", "Rain"), ("A-2", "Fair")]):
        v = {f.name: None for f in ACCIDENTS_SCHEMA.fields}
        v.update(id=aid, severity=2, start_time=T0 - dt.timedelta(days=400), weather_condition=label, state="CA")
        rows.append(tuple(v[f.name] for f in ACCIDENTS_SCHEMA.fields))
    return spark.createDataFrame(rows, ACCIDENTS_SCHEMA)


def _delivery(seq, op, rev, aid, minutes, severity=3, label="Snow", start=None):
    v = {f.name: None for f in FEED_SCHEMA.fields}
    v.update(feed_seq=seq, received_at=T0 + dt.timedelta(minutes=minutes), op=op, revision=rev, id=aid)
    if op and op.strip().lower() == "upsert":
        v.update(severity=severity, start_time=start or T0, state="TX", weather_condition=label)
    return tuple(v[f.name] for f in FEED_SCHEMA.fields)


def _feed_parts():
    # Deliveries made up for the test: a new id, a correction, a delete, an
    # out-of-order older revision, a re-delivery in a later file and a bad op.
    first = [
        _delivery(1, "upsert", 1, "A-3", 5, label="Light Rain and Fog"),
        _delivery(2, "UPSERT", 2, "A-1", 20, severity=4, start=T0 - dt.timedelta(days=30)),
        _delivery(3, "delete", 2, "A-2", 70),
    ]
    second = [
        _delivery(4, "upsert", 1, "A-1", 90, severity=1),
        _delivery(2, "UPSERT", 2, "A-1", 20, severity=4, start=T0 - dt.timedelta(days=30)),
        _delivery(5, "bogus", 9, "A-3", 95),
        _delivery(6, " upsert ", 2, "A-3", 130, label="Heavy Snow"),
    ]
    return first, second


def _land(spark, landing, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _landed(spark, landing, rows):
    _land(spark, landing, rows)
    return landing


def test_feed_stream_restarts_equal_batch_merge(spark, tmp_path):
    acc = _acc(spark)
    first, second = _feed_parts()
    landing, table, ckpt, sums = (str(tmp_path / x) for x in ("landing", "table", "ckpt", "sums"))
    _land(spark, landing, first)
    streams.run_feed_upsert(spark, landing, table, ckpt, acc, summaries_out=sums)
    _land(spark, landing, second)
    streams.run_feed_upsert(spark, landing, table, ckpt, acc, summaries_out=sums)
    all_rows = spark.createDataFrame(first + second, FEED_SCHEMA)
    merged = merge_feed(acc, all_rows)
    assert spark_rows(streams.read_merged(spark, table)) == spark_rows(merged)
    assert spark_rows(streams.read_running_totals(spark, sums)) == spark_rows(summaries.yearly_totals(merged))
    assert spark_rows(streams.read_running_weather(spark, sums)) == spark_rows(summaries.weather_shares(merged))
    # Running again with nothing new changes nothing.
    streams.run_feed_upsert(spark, landing, table, ckpt, acc, summaries_out=sums)
    assert spark_rows(streams.read_merged(spark, table)) == spark_rows(merged)


def test_merging_again_changes_nothing(spark, tmp_path):
    path, (first, _) = str(tmp_path / "t"), _feed_parts()
    merged_table.start_table(_acc(spark), path, digits=2)
    batch = feed_versions(spark.createDataFrame(first, FEED_SCHEMA), keep_other=True)
    stored = []
    for _ in range(2):
        years = {r.year for r in touched_years(batch, path).collect()}
        merged_table.merge_versions(batch, path)
        stored.append((years, spark_rows(merged_table.read_versions(spark, path))))
    # The deleted A-2 had the year of A-1 before its correction.
    assert stored[0] == ({2021, 2022}, stored[1][1]) and stored[1][0] == set()
    assert spark_rows(streams.read_merged(spark, path)) == spark_rows(merge_feed(_acc(spark), spark.createDataFrame(first, FEED_SCHEMA)))


def test_dedup_and_alerts_across_files(spark, tmp_path):
    first, second = _feed_parts()
    landing = str(tmp_path / "landing")
    out, ckpt, alerts, ackpt = (str(tmp_path / x) for x in ("out", "ckpt", "alerts", "ackpt"))
    for part in (first, second):
        _land(spark, landing, part)
        streams.run_dedup_deliveries(spark, landing, out, ckpt)
        streams.run_severe_accident_alerts(spark, landing, alerts, ackpt)
    got = streams.read_dedup_deliveries(spark, out)
    assert sorted(r.feed_seq for r in got.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.feed_seq for r in streams.read_alerts(spark, alerts).collect()) == [1, 2, 6]


def test_sessions_merge_across_restarts(spark, tmp_path):
    # Upserts made up for the test: 10:00 and 10:40 are separate until 10:20 arrives.
    t = dt.datetime(2022, 10, 2, 10, 0)
    a = [_delivery(1, "upsert", 1, "A-7", 0, start=t), _delivery(2, "upsert", 1, "A-8", 1, start=t + dt.timedelta(minutes=40))]
    b = [_delivery(3, "upsert", 1, "A-9", 2, start=t + dt.timedelta(minutes=20))]
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, a)
    streams.run_state_sessions(spark, landing, out, ckpt)
    assert len(streams.read_state_sessions(spark, out).collect()) == 2
    _land(spark, landing, b)
    streams.run_state_sessions(spark, landing, out, ckpt)
    rows = streams.read_state_sessions(spark, out).collect()
    assert [(r.session_start, r.session_end, r.deliveries) for r in rows] == [
        (t, t + dt.timedelta(minutes=70), 3)
    ]


def test_csv_folder_stream(spark, tmp_path):
    good = ",".join(["A-1", "S", "2", "2020-01-01 00:00:00"] + [""] * 25 + ["true"] * 13 + ["Day"] * 4)
    bad = good.replace("2020-01-01 00:00:00", "01/01/2020")
    landing = tmp_path / "landing"
    landing.mkdir()
    # Export files made up for the test: one clean, one with a bad date.
    (landing / "a.csv").write_text("h1,h2\n" + good + "\n" + good + "\n")
    (landing / "b.csv").write_text("x\n" + good + "\n" + bad + "\n")
    out, rej, ckpt = (str(tmp_path / x) for x in ("out", "rej", "ckpt"))
    csv_files.run_csv_file_ingest(spark, str(landing), out, rej, ckpt)
    csv_files.run_csv_file_ingest(spark, str(landing), out, rej, ckpt)
    rows = csv_files.read_ingested(spark, out).collect()
    assert len(rows) == 2 and all(r.start_time == dt.datetime(2020, 1, 1) for r in rows)
    rejected = spark.read.parquet(rej).collect()
    assert [r.file_name.rsplit("/", 1)[-1] for r in rejected] == ["b.csv"]


def test_file_landing_days_late_loses_nothing(spark, tmp_path):
    # Deliveries made up for the test: the second file holds older ones and a re-delivery.
    day = 24 * 60
    landing = str(tmp_path / "landing")
    for part in ([(2, 3 * day), (3, 4 * day)], [(1, 0), (2, 3 * day)]):
        _land(spark, landing, [_delivery(n, "upsert", 1, f"A-{n}", minutes) for n, minutes in part])
        streams.run_dedup_deliveries(spark, landing, str(tmp_path / "out"), str(tmp_path / "c1"))
        streams.run_hourly_arrivals(spark, landing, str(tmp_path / "hours"), str(tmp_path / "c2"))
        streams.run_state_sessions(spark, landing, str(tmp_path / "sessions"), str(tmp_path / "c3"))
    assert sorted(r.feed_seq for r in streams.read_dedup_deliveries(spark, str(tmp_path / "out")).collect()) == [1, 2, 3]
    assert [r.deliveries for r in streams.read_hourly_arrivals(spark, str(tmp_path / "hours")).collect()] == [1, 1, 1]
    assert [r.deliveries for r in streams.read_state_sessions(spark, str(tmp_path / "sessions")).collect()] == [3]


def test_stop_between_merge_and_summaries(spark, tmp_path, monkeypatch):
    acc, (first, second) = _acc(spark), _feed_parts()
    landing, table, ckpt, sums = (str(tmp_path / x) for x in ("landing", "table", "ckpt", "sums"))
    streams.run_feed_upsert(spark, _landed(spark, landing, []), table, ckpt, acc, summaries_out=sums)
    _land(spark, landing, first + second)

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped for the test"):
        broken.setattr(streams, "write_summaries", stop)
        streams.run_feed_upsert(spark, landing, table, ckpt, acc, summaries_out=sums)
    streams.run_feed_upsert(spark, landing, table, ckpt, acc, summaries_out=sums)
    merged = merge_feed(acc, spark.createDataFrame(first + second, FEED_SCHEMA))
    assert spark_rows(streams.read_running_totals(spark, sums)) == spark_rows(summaries.yearly_totals(merged))
    assert spark_rows(streams.read_running_weather(spark, sums)) == spark_rows(summaries.weather_shares(merged))


def test_sessions_exactly_one_gap_apart_stay_separate(spark, tmp_path):
    # Upserts made up for the test.
    t = dt.datetime(2022, 10, 2, 10, 0)
    rows = [_delivery(i, "upsert", 1, f"A-{i}", i, start=t + dt.timedelta(minutes=30 * i)) for i in range(2)]
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, rows)
    streams.run_state_sessions(spark, landing, out, ckpt)
    got = streams.read_state_sessions(spark, out).orderBy("session_start").collect()
    half = dt.timedelta(minutes=30)
    assert [(r.session_start, r.session_end, r.deliveries) for r in got] == [(t, t + half, 1), (t + half, t + 2 * half, 1)]
