"""Turnarounds of hand-made flights."""

from __future__ import annotations

from helpers import same_multiset
from tarmac.plans.turnarounds import turnaround_delays

COLUMNS = ("YEAR int, MONTH int, DAY int, TAIL_NUMBER string, ORIGIN_AIRPORT string, "
           "DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, DEPARTURE_DELAY int, "
           "ARRIVAL_DELAY int")

# Made-up flight rows for the test.
FLIGHTS = [
    (2019, 1, 1, "N1", "AAA", "BBB", 600, 0, 15),       # late at BBB
    (2019, 1, 1, "N1", "AAA", "BBB", 600, 0, 15),       # delivered twice
    (2019, 1, 1, " n1 ", "BBB", "CCC", 900, 20, 14),    # the same aircraft leaves BBB late
    (2019, 1, 1, "N1", "CCC", "BBB", 1200, 14, 30),     # leaves CCC, late at BBB
    (2019, 1, 1, "N1", "BBB", "AAA", 1500, 10, None),   # makes up time at BBB, arrival unknown
    (2019, 1, 1, "N1", "AAA", "BBB", 1800, 50, 50),     # no turnaround: arrival unknown
    (2019, 1, 2, "N1", "BBB", "AAA", 600, 50, 50),      # another day
    (2019, 1, 2, "N1", "DDD", "AAA", 700, 0, 0),        # leaves from elsewhere
    (2019, 1, 1, "  ", "AAA", "BBB", 600, 0, 99),       # blank tail number
    (2019, 1, 1, "  ", "BBB", "AAA", 700, 99, 99),
    (2019, 1, 1, None, "AAA", "BBB", 600, 0, 99),
    (2019, 1, 3, "N2", "AAA", None, 600, 0, 20),        # unknown airports never match
    (2019, 1, 3, "N2", None, "AAA", 700, 20, 20),
]


def test_counts_late_arrivals_that_leave_late(spark):
    got = turnaround_delays(spark.createDataFrame(FLIGHTS, COLUMNS)).collect()
    assert same_multiset(got, [("BBB", 2, 2, 1, -7.5), ("CCC", 1, 0, 0, 0.0)])


def test_no_flights_give_no_rows(spark):
    assert turnaround_delays(spark.createDataFrame([], COLUMNS)).collect() == []


def test_flights_are_shuffled_once(spark, sf001):
    from tarmac.sources import tables

    plan = turnaround_delays(tables.flights(spark, sf001))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 2  # flights, then airports


def test_equal_times_of_different_flights_count(spark):
    # Made-up round trips: the same times and airports, but other numbers, of which some are missing.
    trip = (2019, 1, 1, "N1", "AAA", "AAA", 600, 0, 0)
    rows = [(*trip, 1, None), (*trip, None, 1), (*trip, None, None), (*trip, 1, None)]
    flights = spark.createDataFrame(rows, COLUMNS + ", DISTANCE int, TAXI_IN int")
    assert same_multiset(turnaround_delays(flights).collect(), [("AAA", 2, 0, 0, 0.0)])


def test_unused_columns_are_not_shuffled(spark, sf001):
    from tarmac.sources import tables

    plan = turnaround_delays(tables.flights(spark, sf001))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    assert plan.output().size() == 11  # nine columns in use and two hashes
