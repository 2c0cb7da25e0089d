"""Quality checks, loads and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tarmac.plans import flight_quality
from tarmac.sources import tables


def expected_violations(row) -> list[str]:
    """The domain rules, written out plainly for one row."""
    out = []
    try:
        date = dt.date(row["YEAR"], row["MONTH"], row["DAY"])
    except (TypeError, ValueError):
        date = None
    if date is None:
        out.append("bad_date")
    dow = row["DAY_OF_WEEK"]
    if dow is not None and (date is None or not 1 <= dow <= 7 or dow != date.isoweekday()):
        out.append("bad_day_of_week")
    if any(row[c] is not None and row[c] not in (0, 1) for c in ("DIVERTED", "CANCELLED")):
        out.append("bad_flag")
    if row["CANCELLATION_REASON"] is not None and row["CANCELLATION_REASON"] not in ("A", "B", "C", "D"):
        out.append("bad_cancellation_reason")
    return out


def test_conform_check_reports_each_column(spark, sf001):
    rows = {r["column_name"]: r for r in flight_quality.run_flights_conform_check(spark, sf001).collect()}
    assert len(rows) == 32 and all(r["status"] == "ok" for r in rows.values())
    renamed = tables.flights(spark, sf001).withColumnRenamed("AIR_TIME", "AIRTIME") \
        .withColumn("DISTANCE", F.col("DISTANCE").cast("bigint"))
    report = {r["column_name"]: r["status"] for r in flight_quality.flights_conform_check(spark, renamed).collect()}
    assert report["AIR_TIME"] == "missing" and report["AIRTIME"] == "extra"
    assert report["DISTANCE"] == "different" and report["YEAR"] == "ok"


def test_failed_load_keeps_previous_table(spark, sf001, scratch):
    name = "flights_" + os.path.basename(scratch).replace("-", "_")
    flight_quality.run_flights_load(spark, sf001, name, f"{scratch}/flights")
    before = spark.table(name).count()
    bad = tables.flights(spark, sf001).withColumn(
        "DAY_OF_WEEK", F.when(F.col("DAY") == 3, F.lit(1.5)).otherwise(F.col("DAY_OF_WEEK").cast("double")))
    with pytest.raises(flight_quality.SchemaMismatch):
        flight_quality.conform_flights(bad)
    missing = tables.flights(spark, sf001).drop("TAXI_IN")
    with pytest.raises(flight_quality.SchemaMismatch):
        flight_quality.conform_flights(missing)
    with pytest.raises(Exception):
        flight_quality.publish_table(tables.flights(spark, sf001).withColumn(
            "DAY", F.col("DAY") / F.when(F.col("DAY") == 5, 0).otherwise(1)), name, f"{scratch}/flights")
    assert spark.table(name).count() == before
    again = flight_quality.run_flights_load(spark, sf001, name, f"{scratch}/flights")
    assert again.count() == before
    widened = tables.flights(spark, sf001).withColumn("DISTANCE", F.col("DISTANCE").cast("bigint"))
    assert flight_quality.conform_flights(widened).schema == tables.flights(spark, sf001).schema


def test_dedup_and_duplicates_agree(spark, sf001):
    flights = tables.flights(spark, sf001)
    dups = flight_quality.flight_duplicate_rows(flights)
    extra = dups.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert flight_quality.flights_dedup(flights).count() == flights.count() - extra


def test_a_file_lacking_a_column_fails_the_load(spark, sf001, scratch):
    import pyarrow.parquet as pq

    from tarmac.sources.conformance import file_schema_problems

    table = pq.read_table(f"{sf001}/flights.parquet")
    deliveries = f"{scratch}/deliveries/flights.parquet"
    os.makedirs(deliveries)
    pq.write_table(table.slice(0, 100), f"{deliveries}/part-0.parquet")
    pq.write_table(table.slice(100, 100).drop(["TAXI_IN"]), f"{deliveries}/part-1.parquet")
    flights = tables.flights(spark, f"{scratch}/deliveries")
    problems = file_schema_problems(spark, flights.inputFiles(), flight_quality.FLIGHT_COLUMNS).collect()
    assert [(r["column_name"], r["problem"]) for r in problems] == [("TAXI_IN", "missing")]
    assert problems[0]["file"].endswith("part-1.parquet")
    name = "flights_files_" + os.path.basename(scratch).replace("-", "_")
    with pytest.raises(flight_quality.SchemaMismatch):
        flight_quality.run_flights_load(spark, f"{scratch}/deliveries", name, f"{scratch}/t")
    assert not spark.catalog.tableExists(name)
