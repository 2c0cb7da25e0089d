"""The monthly airport table: any split, order, repeat or stop of deliveries gives the same table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_root, diff, duck, same_multiset
from tarmac.plans import monthly_airports, reference_sql
from tarmac.sources import tables


@pytest.mark.parametrize("folder, deliveries", [("sf0.01", 1), ("odd", 2)])
def test_table_matches_sql(spark, folder, deliveries):
    path = os.path.join(data_root(), folder)
    got = monthly_airports.run_monthly_airport_restatement(spark, path, deliveries).collect()
    expected = duck(path).execute(reference_sql("monthly_airport_restatement")).fetchall()
    assert same_multiset(got, expected), diff(got, expected)


def test_overlaps_repeats_and_stops_change_nothing(spark, scratch, monkeypatch):
    path = os.path.join(data_root(), "sf0.001")
    flights = tables.flights(spark, path)
    loaded = lambda a, b: flights.where(F.month("LOADED_AT").between(a, b))
    load = lambda delivery: monthly_airports.load_delivery(delivery, scratch)
    load(loaded(6, 9))
    load(loaded(1, 7))
    with monkeypatch.context() as stopped:
        stopped.setattr(monthly_airports, "replace_partitions", None)
        with pytest.raises(TypeError):
            load(loaded(8, 12))
    load(loaded(8, 12))
    got = load(flights.where("year(LOADED_AT) > 2019 OR month(LOADED_AT) = 3")).collect()
    expected = duck(path).execute(reference_sql("monthly_airport_restatement")).fetchall()
    assert same_multiset(got, expected), diff(got, expected)


def test_only_touched_months_are_rewritten(spark, scratch):
    flights = tables.flights(spark, os.path.join(data_root(), "sf0.001"))
    monthly_airports.load_delivery(flights.where("month(LOADED_AT) < 6"), scratch)
    files = lambda: {r[0]: r[1] for r in spark.read.parquet(f"{scratch}/months").select(
        "flight_month", "_metadata.file_name").distinct().collect()}
    before = files()
    monthly_airports.load_delivery(flights.where("MONTH = 4 AND month(LOADED_AT) = 6"), scratch)
    after = files()
    assert len(before) > 4 and {str(m) for m in after if after[m] != before.get(m)} == {"2019-04-01"}
    assert monthly_airports.load_delivery(flights.limit(0), scratch).count() > 0


def test_a_delivery_is_read_once(spark, scratch):
    flights = tables.flights(spark, os.path.join(data_root(), "sf0.001"))
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda day: read.add(1) or True, "boolean").asNondeterministic()
    monthly_airports.load_delivery(flights.where(count("DAY")), scratch)
    assert read.value == flights.count()


def test_rows_without_load_time_airport_or_date(spark, scratch):
    # Made-up changes to one flight for the test.
    flight = tables.flights(spark, os.path.join(data_root(), "sf0.001")).limit(1).drop("MONTH", "DAY", "LOADED_AT")
    odd = spark.createDataFrame(
        [(2, 1, None), (2, 1, None), (2, 2, None), (2, 30, None), (3, 1, dt.datetime(2020, 1, 1))],
        "MONTH int, DAY int, LOADED_AT timestamp")
    delivery = flight.crossJoin(odd).withColumn("ORIGIN_AIRPORT", F.lit(None).cast("string"))
    for _ in range(2):
        table = monthly_airports.load_delivery(delivery, scratch)
        got = table.select(F.month("flight_month"), "ORIGIN_AIRPORT", "flights", F.year("last_loaded")).collect()
        assert same_multiset(got, [(2, None, 2, None), (3, None, 1, 2020)])
