"""The arrival delay forecast: how good it is, what it may know and what it does without data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_root, same_multiset
from tarmac.plans import forecasts
from tarmac.sources import tables

KNOWN_LATER = ["AIR_TIME", "ELAPSED_TIME", "WHEELS_ON", "TAXI_IN", "ARRIVAL_TIME", "ARRIVAL_DELAY", "DIVERTED",
               "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY"]
KEPT = [c for c in forecasts.FORECAST_COLUMNS if c != "ARRIVAL_DELAY"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_departure_delay(spark, folder):
    found = forecasts.run_arrival_delay_forecast(spark, os.path.join(data_root(), folder))
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("ARRIVAL_DELAY")))
    ours, plain, missing = found.where("ARRIVAL_DELAY IS NOT NULL").agg(
        error("predicted_delay"), error("DEPARTURE_DELAY"),
        F.count_if(F.col("predicted_delay").isNull() | F.isnan("predicted_delay"))).first()
    assert ours <= 0.55 * plain and missing == 0


def test_forecast_uses_nothing_known_later(spark, sf001):
    flights = tables.flights(spark, sf001)
    later = F.col("MONTH") == 12
    changed = flights.withColumns({c: F.when(later, F.lit(7)).otherwise(F.col(c)).cast(
        flights.schema[c].dataType) for c in KNOWN_LATER})
    one, two = (forecasts.arrival_delay_forecast(f).select(*KEPT, "predicted_delay").collect()
                for f in (flights, changed))
    assert len(one) > 1000 and same_multiset(one, two)


def test_forecast_without_earlier_flights(spark, sf001):
    flights = tables.flights(spark, sf001)
    found = forecasts.arrival_delay_forecast(flights, dt.date(2019, 1, 1))
    assert found.where("predicted_delay != DEPARTURE_DELAY OR predicted_delay IS NULL").isEmpty()
    assert found.count() == flights.where(F.expr(
        "DEPARTURE_DELAY IS NOT NULL AND try_make_timestamp(YEAR, MONTH, DAY, 0, 0, 0) IS NOT NULL")).count()


def test_forecast_learns_from_a_single_flight(spark, sf001):
    flights = tables.flights(spark, sf001)
    one = flights.where("MONTH = 1 AND ARRIVAL_DELAY = 20 AND LOADED_AT < '2019-03-01'").limit(1)
    found = forecasts.arrival_delay_forecast(one.union(flights.where("MONTH = 12")))
    assert found.where("predicted_delay IS NULL OR abs(predicted_delay - DEPARTURE_DELAY) > 500").isEmpty()
