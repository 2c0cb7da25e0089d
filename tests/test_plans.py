"""Physical plans: filters and columns reach the scan, code lists are broadcast, top-k does not
sort the table and per-group top-k limits before its shuffle."""

from __future__ import annotations

import contextlib
import io

from tarmac.plans import dashboard, flight_reports
from tarmac.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_top_aircraft_prunes_and_takes_ordered(spark, sf001):
    text = plan(flight_reports.top_aircraft(tables.flights(spark, sf001)))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<TAIL_NUMBER:string>" in text
    assert "IsNotNull(TAIL_NUMBER)" in text


def test_delay_stats_aggregate_partially(spark, sf001):
    text = plan(flight_reports.airport_delay_stats(tables.flights(spark, sf001)))
    assert "partial_" in text
    assert "ReadSchema: struct<DAY_OF_WEEK:int,ORIGIN_AIRPORT:string,DEPARTURE_DELAY:int>" in text


def test_dashboard_broadcasts_code_lists(spark, sf001):
    df = dashboard.flight_dashboard(tables.flights(spark, sf001), tables.airlines(spark, sf001),
                                    tables.airports(spark, sf001))
    text = plan(df)
    assert text.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text
    fact_side = [line for line in text.splitlines() if "flights.parquet" in line]
    assert fact_side and "ReadSchema: struct<AIRLINE:string,TAIL_NUMBER:string,ORIGIN_AIRPORT:string,DESTINATION_AIRPORT:string>" in fact_side[0]


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    text = plan(flight_reports.top_aircraft_per_airline(tables.flights(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_unknown_codes_join_after_aggregation(spark, sf001):
    df = dashboard.unknown_code_counts(tables.flights(spark, sf001), tables.airlines(spark, sf001),
                                       tables.airports(spark, sf001))
    text = plan(df)
    join_at = text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[join_at:]
