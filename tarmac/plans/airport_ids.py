"""Which airport a numeric id stands for, found from the distances of its flights.

Some months name airports by ids that no code list explains. An id always means the same airport, and
each flight tells its distance. An id with many routes is told by them alone: only one airport has others
at all these distances. From there on, each id with a known airport narrows the candidates of the ids
that it has flights with, round by round, until nothing changes.

The flights are read once and reduced to routes; all rounds work on this small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import checked_broadcast, lookup
from tarmac.session import reliable, run_dir, run_table_name
from tarmac.sinks.tables import publish_table
from tarmac.sources import tables

EARTH_RADIUS = 3959  # miles
TOLERANCE = 2  # miles by which a stated distance may differ from the great circle
SHORTEST = 50  # shorter distances are too inexact to tell airports apart
FIRST_ROUTES = 12  # an id needs so many routes to be told by their distances alone
AGREEING = 0.8  # share of an id's distances that its airport must match
ROUNDS = 30
ROLES = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def great_circle(a: str, b: str) -> Column:
    """Miles between two places, structs with LATITUDE and LONGITUDE in degrees."""
    lat_a, lat_b = F.radians(f"{a}.LATITUDE"), F.radians(f"{b}.LATITUDE")
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    across = F.radians(F.col(f"{a}.LONGITUDE") - F.col(f"{b}.LONGITUDE"))
    chord = half(lat_a - lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(across)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _band(miles: Column) -> Column:
    return F.floor(miles / (2 * TOLERANCE))


def airport_distances(airports: DataFrame) -> DataFrame:
    """code, other, miles and band for each two airports of the code list, in both orders."""
    place = F.struct("LATITUDE", "LONGITUDE")
    known = airports.where("IATA_CODE IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL")
    one = known.select(F.col("IATA_CODE").alias("code"), place.alias("a"), F.lit(0).alias("all"))
    two = known.select(F.col("IATA_CODE").alias("other"), place.alias("b"), F.lit(0).alias("all"))
    return (one.join(checked_broadcast(two, 20_000), "all").where("code != other")
            .select("code", "other", great_circle("a", "b").alias("miles"))
            .withColumn("band", _band(F.col("miles"))))


def id_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """a, b, distance and n of the flights that name an airport by an id, with a_id and b_id: whether
    that end is an id."""
    routes = flights.groupBy(*ROLES, "DISTANCE").agg(F.count("*").alias("n"))
    codes = airports.select(F.col("IATA_CODE").alias("_code")).where("_code IS NOT NULL").distinct()
    codes = checked_broadcast(codes)
    for role, end in zip(ROLES, "ab", strict=True):
        routes = (routes.join(codes, F.col(role) == F.col("_code"), "left")
                  .withColumn(f"{end}_id", F.coalesce(F.col(role).rlike("^[0-9]+$"), F.lit(False))
                              & F.col("_code").isNull()).drop("_code"))
    return routes.where("a_id OR b_id").select(
        F.col(ROLES[0]).alias("a"), F.col(ROLES[1]).alias("b"), F.col("DISTANCE").alias("distance"),
        "n", "a_id", "b_id")


def route_distances(named: DataFrame) -> DataFrame:
    """id, other_end (an id or a code) and their most frequent distance, of ``id_flights``."""
    ends = named.where((F.col("distance") >= SHORTEST) & F.col("a").isNotNull() & F.col("b").isNotNull()
                       & (F.col("a") != F.col("b")))
    both = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other_end"), F.col("a_id").alias("is_id")),
                   F.struct(F.col("b").alias("id"), F.col("a").alias("other_end"), F.col("b_id").alias("is_id")))
    return (ends.select("distance", "n", F.inline(both)).where("is_id")
            .groupBy("id", "other_end", "distance").agg(F.sum("n").alias("n"))
            .groupBy("id", "other_end").agg(F.max_by("distance", F.struct("n", "distance")).alias("distance")))


def _near(routes: DataFrame) -> DataFrame:
    """``routes`` once for each band of distances that may hold a match."""
    bands = F.array(_band(F.col("distance") - TOLERANCE), _band(F.col("distance") + TOLERANCE))
    return routes.withColumn("band", F.explode(F.array_distinct(bands)))


def _choose(votes: DataFrame, least: int) -> DataFrame:
    """id, code and votes where one code of an id has more votes (id, code, votes, of) than all
    others, from ``least`` routes or more that agree. Of ids with one code, the one with the most
    votes gets it."""
    rank = Window.partitionBy("id").orderBy(F.desc("votes"))
    first = (votes.withColumn("rank", F.row_number().over(rank))
             .withColumn("next", F.lead("votes", 1, 0).over(rank)).where("rank = 1"))
    sure = first.where((F.col("votes") > F.col("next")) & (F.col("votes") >= least)
                       & (F.col("votes") >= AGREEING * F.col("of")))
    claims = Window.partitionBy("code").orderBy(F.desc("votes"), "id")
    return (sure.withColumn("claim", F.row_number().over(claims)).where("claim = 1")
            .select("id", "code", "votes"))


def codes_at_distance(routes: DataFrame, distances: DataFrame) -> DataFrame:
    """distance and code for each distance of ``routes`` and each airport that has another one there.
    As a pair stands here once, a route votes once for a code without a list of all its matches."""
    return (_near(routes.select("distance").distinct()).join(distances, "band")
            .where(F.abs(F.col("miles") - F.col("distance")) <= TOLERANCE)
            .select("distance", "code").distinct())


def first_airports(routes: DataFrame, distances: DataFrame) -> DataFrame:
    """Airports of the ids that their distances tell without knowing any other id."""
    found = routes.join(codes_at_distance(routes, distances), "distance").groupBy("id", "code").agg(
        F.count("*").alias("votes"))
    return _choose(found.join(routes.groupBy("id").agg(F.count("*").alias("of")), "id"), FIRST_ROUTES)


def next_airports(routes: DataFrame, distances: DataFrame, known: DataFrame) -> DataFrame:
    """Airports of all ids that fit the ``known`` ones (id, code) at the other ends of their routes."""
    anchored = routes.join(known.toDF("other_end", "other"), "other_end")
    matches = _near(anchored).join(distances, ["other", "band"]).where(
        F.abs(F.col("miles") - F.col("distance")) <= TOLERANCE)
    votes = matches.groupBy("id", "code").agg(F.count("*").alias("votes"))
    return _choose(votes.join(anchored.groupBy("id").agg(F.count("*").alias("of")), "id"), 1)


def airport_id_map(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """airport_id, IATA_CODE and flights (rows that name the id) of each numeric id in the flights that
    is no airport code. IATA_CODE is null where the distances leave no airport or several; no code is
    given to two ids. Airports without coordinates can't be found."""
    named = reliable(id_flights(flights, airports), "id_flights")
    routes = reliable(route_distances(named), "id_routes")
    distances = reliable(airport_distances(airports), "airport_distances")
    codes = distances.select("code").distinct().select(F.col("code").alias("id"), "code")
    found, seen = reliable(first_airports(routes, distances), "airport_ids"), []
    for _ in range(ROUNDS):
        state = found.agg(F.count("*"), F.sum(F.xxhash64("id", "code").cast("decimal(38,0)"))).first()
        if state in seen:
            if state != seen[-1]:  # what changes to and fro isn't certain
                found = found.join(before.select("id", "code"), ["id", "code"], "left_semi")
            break
        seen.append(state)
        before, known = found, found.select("id", "code").union(codes)
        found = reliable(next_airports(routes, distances, known), "airport_ids")
    ends = F.array_distinct(F.array_compact(F.array(F.when(F.col("a_id"), F.col("a")),
                                                    F.when(F.col("b_id"), F.col("b")))))
    ids = named.select(F.explode(ends).alias("id"), "n").groupBy("id").agg(F.sum("n").alias("flights"))
    return ids.join(found, "id", "left").select(
        F.col("id").alias("airport_id"), F.col("code").alias("IATA_CODE"), "flights")


def replace_airport_ids(flights: DataFrame, id_map: DataFrame) -> DataFrame:
    """``flights`` with the codes of ``id_map`` in place of the ids; all else stays as it is."""
    found = id_map.where("IATA_CODE IS NOT NULL")
    out = flights
    for role in ROLES:
        out = lookup(out, found.select(F.col("airport_id").alias("_id"), F.col("IATA_CODE").alias(
            "_code")), role, "_id", "left").withColumn(role, F.coalesce("_code", role)).drop("_code")
    return out.select(*flights.columns)


def run_airport_id_map(spark: SparkSession, data_dir: str, table: str | None = None,
                       base: str | None = None) -> DataFrame:
    """Publish the flights with codes in place of ids as catalog table ``table``; return the map."""
    base = base or run_dir(spark, "flights_with_codes")
    table = table or run_table_name("tarmac_flights_with_codes", base)
    flights = tables.flights(spark, data_dir)
    id_map = reliable(airport_id_map(flights, tables.airports(spark, data_dir)), "airport_id_map")
    publish_table(replace_airport_ids(flights, id_map), table, base)
    return id_map
