"""Streaming jobs: stopped and restarted over files delivered in parts, they end equal to the
batch reports over the whole table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from helpers import data_root, diff, rows_of, same_multiset
from tarmac.plans import dashboard, flight_quality, flight_reports
from tarmac.sources import tables
from tarmac.streaming import flights as fs


def deliver(folder: str, table, parts: int, start: int, stop: int) -> None:
    """Write slices start..stop-1 of ``table`` (split into ``parts``) as files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def source():
    folder = os.path.join(data_root(), "odd")
    return folder, pq.read_table(f"{folder}/flights.parquet").sort_by("LOADED_AT")


def drain_in_two_runs(spark, scratch, source, job):
    folder, table = source
    landing = f"{scratch}/landing"
    deliver(landing, table, 4, 0, 2)
    job(fs.flight_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/cp1")
    deliver(landing, table, 4, 2, 4)
    return job(fs.flight_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/cp1")


def test_top_aircraft(spark, scratch, source):
    got = drain_in_two_runs(spark, scratch, source,
                            lambda s, cp: fs.stream_top_aircraft(s, f"{scratch}/out", cp))
    expected = flight_reports.top_aircraft(tables.flights(spark, source[0])).collect()
    assert rows_of(got.collect()) == rows_of(expected)


def test_delay_stats(spark, scratch, source):
    got = drain_in_two_runs(spark, scratch, source,
                            lambda s, cp: fs.stream_airport_delay_stats(s, f"{scratch}/out", cp))
    expected = flight_reports.airport_delay_stats(tables.flights(spark, source[0])).collect()
    assert same_multiset(got.collect(), expected), diff(got.collect(), expected)


def test_traffic(spark, scratch, source):
    got = drain_in_two_runs(spark, scratch, source,
                            lambda s, cp: fs.stream_traffic_air_time(s, f"{scratch}/out", cp))
    expected = flight_reports.traffic_air_time(tables.flights(spark, source[0])).collect()
    assert same_multiset(got.collect(), expected)


def test_unknown_codes(spark, scratch, source):
    folder = source[0]
    al, ap = tables.airlines(spark, folder), tables.airports(spark, folder)
    got = drain_in_two_runs(spark, scratch, source, lambda s, cp: fs.stream_unknown_code_counts(
        s, al, ap, f"{scratch}/out", cp))
    expected = dashboard.unknown_code_counts(tables.flights(spark, folder), al, ap).collect()
    assert same_multiset(got.collect(), expected)


def test_dashboard_appends_each_row_once(spark, scratch, source):
    folder = source[0]
    al, ap = tables.airlines(spark, folder), tables.airports(spark, folder)
    got = drain_in_two_runs(spark, scratch, source, lambda s, cp: fs.stream_flight_dashboard(
        s, al, ap, f"{scratch}/out", cp))
    expected = dashboard.flight_dashboard(tables.flights(spark, folder), al, ap).collect()
    assert same_multiset(got.collect(), expected)


def test_quarantine(spark, scratch, source):
    outs = {}

    def job(s, cp):
        outs["pair"] = fs.stream_flights_quarantine(s, f"{scratch}/out", cp)
        return outs["pair"][1]

    drain_in_two_runs(spark, scratch, source, job)
    clean, quarantine = outs["pair"]
    expected = flight_quality.flights_domain_violations(tables.flights(spark, source[0])).collect()
    assert same_multiset(quarantine.collect(), expected)
    assert clean.count() + quarantine.count() == source[1].num_rows


def test_incremental_load_exactly_once(spark, scratch, source):
    got = drain_in_two_runs(spark, scratch, source,
                            lambda s, cp: fs.stream_incremental_load(s, f"{scratch}/out", cp))
    expected = tables.flights(spark, source[0]).collect()
    assert got.count() == source[1].num_rows
    assert same_multiset(got.collect(), expected)


def test_daily_departures(spark, scratch, source):
    got = drain_in_two_runs(spark, scratch, source,
                            lambda s, cp: fs.stream_daily_departures(s, f"{scratch}/out", cp))
    rows = source[1].to_pylist()
    import datetime as dt

    expected = {}
    for r in rows:
        try:
            day = dt.date(r["YEAR"], r["MONTH"], r["DAY"])
        except (TypeError, ValueError):
            continue
        cutoff = dt.datetime.combine(day + dt.timedelta(days=3), dt.time(), dt.timezone.utc)
        key = (day, r["ORIGIN_AIRPORT"])
        on_time, late = expected.get(key, (0, 0))
        expected[key] = (on_time, late + 1) if r["LOADED_AT"] >= cutoff else (on_time + 1, late)
    assert same_multiset(got.collect(), [(*k, *v) for k, v in expected.items()])
    last = max(r["LOADED_AT"] for r in rows)
    published = spark.read.parquet(f"{scratch}/out_closed_days").collect()
    assert {(r["closed_by"].astimezone(dt.timezone.utc), r["allowance_hours"]) for r in published} == {
        (last, 24)}
    closed = {r["flight_date"] for r in published}
    days = {k[0] for k in expected}
    assert closed == {d for d in days
                      if dt.datetime.combine(d + dt.timedelta(days=4), dt.time(), dt.timezone.utc) <= last}
    assert closed


def test_long_running_query_keeps_the_result_current(spark, scratch, source):
    folder, table = source
    landing = f"{scratch}/landing"
    deliver(landing, table, 3, 0, 1)
    query = fs.stream_top_aircraft(fs.flight_stream(spark, landing), f"{scratch}/out",
                                   f"{scratch}/cp", processing_time="1 second")
    try:
        query.processAllAvailable()
        deliver(landing, table, 3, 1, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{scratch}/out").orderBy("count", ascending=False).collect()
    expected = flight_reports.top_aircraft(tables.flights(spark, folder)).collect()
    assert same_multiset(got, expected)
