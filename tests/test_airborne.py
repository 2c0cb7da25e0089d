"""Aircraft in the air, from hand-made flights."""

from __future__ import annotations

import datetime as dt

from helpers import same_multiset
from tarmac.plans.airborne import aircraft_in_the_air
from tarmac.sources import tables

COLUMNS = ("YEAR int, MONTH int, DAY int, TAIL_NUMBER string, SCHEDULED_DEPARTURE int, "
           "DEPARTURE_DELAY int, TAXI_OUT int, AIR_TIME double, SECURITY_DELAY int, WEATHER_DELAY int")

# Made-up flight rows for the test.
FLIGHTS = [
    (2019, 1, 1, "N1", 2330, 10, 10, 30.0, None, None),    # 23:50 to 00:20
    (2019, 1, 1, "N1", 2330, 10, 10, 30.0, None, None),    # delivered twice
    (2019, 1, 1, "N1", 2330, 10, 10, 30.0, 5, None),       # other flights at the same time
    (2019, 1, 1, "N1", 2330, 10, 10, 30.0, None, 5),
    (2019, 1, 3, None, 600, 0, 0, 1.5, None, None),        # 6:00 and 6:01
    (2019, 1, 4, "N2", 2300, 0, 0, 1530.0, None, None),    # a whole day and parts of two others
    (2019, 1, 8, "N2", 600, 0, 0, 0.0, None, None),        # no minute in the air
    (2019, 1, 8, "N2", 600, 0, 0, None, None, None),       # a time or the date is missing
    (2019, 1, 8, "N2", None, 0, 0, 60.0, None, None),
    (2019, 2, 30, "N2", 600, 0, 0, 60.0, None, None),
]


def test_days_with_flights_in_the_air(spark):
    got = aircraft_in_the_air(spark.createDataFrame(FLIGHTS, COLUMNS)).collect()
    day = lambda number: dt.date(2019, 1, number)
    assert same_multiset(got, [
        (day(1), 30 / 1440, 3, 1430), (day(2), 60 / 1440, 3, 0), (day(3), 2 / 1440, 1, 360),
        (day(4), 60 / 1440, 1, 1380), (day(5), 1.0, 1, 0), (day(6), 30 / 1440, 1, 0)])


def test_no_flights_give_no_rows(spark):
    assert aircraft_in_the_air(spark.createDataFrame([], COLUMNS)).collect() == []


def test_whole_rows_are_not_shuffled(spark, sf001):
    plan = aircraft_in_the_air(tables.flights(spark, sf001))._jdf.queryExecution().executedPlan()
    shuffles = [line for line in plan.toString().splitlines() if "Exchange " in line]
    # Flights by their times and hashes, then changes by minute, then by day.
    assert len(shuffles) == 3 and "_hash_1" in shuffles[-1]
