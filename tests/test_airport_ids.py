"""Finding the airports of numeric ids, with made-up airports whose ids are known to the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from helpers import data_root, same_multiset
from tarmac.plans import airport_ids
from tarmac.sources import tables


def test_a_route_votes_once_for_each_code(spark):
    """Made-up distances: 30 airports lie 100 miles from A, one from B, and every route is so long."""
    routes = spark.createDataFrame([("1", f"x{i}", 100) for i in range(20)], "id string, other_end string, distance int")
    distances = spark.createDataFrame([("A", f"o{i}", 98.5 + i / 10) for i in range(30)] + [("B", "o1", 103.0)],
                                      "code string, other string, miles double")
    distances = distances.withColumn("band", airport_ids._band(F.col("miles")))
    pairs = airport_ids.codes_at_distance(routes, distances)
    assert [tuple(r) for r in pairs.collect()] == [(100, "A")]
    assert [tuple(r) for r in airport_ids.first_airports(routes, distances).collect()] == [("1", "A", 20)]


def test_most_ids_of_the_flights_are_found(spark, sf001):
    flights, airports = tables.flights(spark, sf001), tables.airports(spark, sf001)
    id_map = airport_ids.run_airport_id_map(spark, sf001)
    assert id_map.where("flights >= 10 AND IATA_CODE IS NULL").count() <= 0.1 * id_map.where("flights >= 10").count()
    assert id_map.where("IATA_CODE IS NOT NULL").groupBy("IATA_CODE").count().where("count > 1").isEmpty()
    codes = {r.airport_id: r.IATA_CODE for r in id_map.collect()}
    place = {r.IATA_CODE: r for r in airports.collect()}
    routes = flights.where("DISTANCE >= 50").select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE").collect()
    known = [(codes[r[0]], codes[r[1]], r[2]) for r in routes if codes.get(r[0]) and codes.get(r[1])]
    pairs = spark.createDataFrame([(d, place[a][5:7], place[b][5:7]) for a, b, d in known],
                                  "d int, a struct<LATITUDE:double,LONGITUDE:double>,"
                                  " b struct<LATITUDE:double,LONGITUDE:double>")
    far = pairs.where(F.abs(airport_ids.great_circle("a", "b") - F.col("d")) > 2).count()
    assert len(known) > 1000 and far <= 0.01 * len(known)


def test_codes_replace_ids_alone(spark):
    flights = tables.flights(spark, os.path.join(data_root(), "sf0.001"))
    one = flights.where("ORIGIN_AIRPORT RLIKE '^[0-9]+$'").first().ORIGIN_AIRPORT
    id_map = spark.createDataFrame([(one, "XYZ", 1), ("0", None, 1)], "airport_id string, IATA_CODE string, flights long")
    got = airport_ids.replace_airport_ids(flights, id_map)
    expected = [[("XYZ" if c in airport_ids.ROLES and v == one else v) for c, v in zip(flights.columns, r, strict=True)]
                for r in flights.collect()]
    assert got.schema.fieldNames() == flights.columns and same_multiset(got.collect(), expected)
