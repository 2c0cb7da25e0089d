"""The denormalised flight dashboard and the checks that explain its dropped rows.

The dashboard joins each flight to the airline list and, in two roles, to the airport list.
Both lists are code lists (tens to thousands of rows), so after a bounded size check they are
broadcast and the flight table streams through three hash joins without being shuffled. Both
airport roles project the same source columns, so Spark scans the airport list once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import checked_broadcast, dimension_role, lookup
from tarmac.operators.quality import key_violations, unmatched_codes
from tarmac.session import run_dir
from tarmac.sinks import write_result
from tarmac.sources import tables

DASHBOARD_COLUMNS = [
    "AIRLINE_NAME", "TAIL_NUMBER",
    "ORIGIN_COUNTRY", "ORIGIN_AIRPORT_NAME", "ORIGIN_LATITUDE", "ORIGIN_LONGITUDE",
    "DESTINATION_COUNTRY", "DESTINATION_AIRPORT_NAME", "DESTINATION_LATITUDE",
    "DESTINATION_LONGITUDE",
]


def _airport_role(airports: DataFrame, role: str) -> DataFrame:
    return dimension_role(airports, "IATA_CODE", f"_{role}_code", {
        "COUNTRY": f"{role}_COUNTRY",
        "AIRPORT": f"{role}_AIRPORT_NAME",
        "LATITUDE": f"{role}_LATITUDE",
        "LONGITUDE": f"{role}_LONGITUDE",
    })


def flight_dashboard(flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                     how: str = "inner") -> DataFrame:
    """Each flight with its airline name and the country, name and coordinates of both
    airports. ``how='inner'`` drops flights whose codes are NULL or unmatched; ``how='left'``
    keeps every flight with NULLs for the unmatched role. A code listed twice in a list yields
    one row per listing."""
    fact = flights.select("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    airline_role = dimension_role(airlines, "IATA_CODE", "_airline_code",
                                  {"AIRLINE": "AIRLINE_NAME"})
    joined = lookup(fact, airline_role, "AIRLINE", "_airline_code", how)
    joined = lookup(joined, _airport_role(airports, "ORIGIN"), "ORIGIN_AIRPORT",
                    "_ORIGIN_code", how)
    joined = lookup(joined, _airport_role(airports, "DESTINATION"), "DESTINATION_AIRPORT",
                    "_DESTINATION_code", how)
    return joined.select(*DASHBOARD_COLUMNS)


def flight_dashboard_all(flights: DataFrame, airlines: DataFrame,
                         airports: DataFrame) -> DataFrame:
    """The dashboard keeping every flight (left joins)."""
    return flight_dashboard(flights, airlines, airports, how="left")


def flight_codes(flights: DataFrame) -> DataFrame:
    """(role, code, flights): flight rows per code in each of the three code roles.

    One scan of the flight table emits three (role, code) pairs per row, which are counted with
    partial aggregation, so only one row per distinct code and task is shuffled.
    """
    pairs = flights.select(F.inline(F.array(
        F.struct(F.lit("airline").alias("role"), F.col("AIRLINE").alias("code")),
        F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("destination").alias("role"), F.col("DESTINATION_AIRPORT").alias("code")),
    )))
    return pairs.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))


def dimension_codes(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """(role, code) for every code the lists hold, per flight code role."""
    airline_codes = airlines.select(F.lit("airline").alias("role"), F.col("IATA_CODE").alias("code"))
    airport_codes = airports.select(F.col("IATA_CODE").alias("code"))
    roles = [airline_codes] + [
        airport_codes.select(F.lit(role).alias("role"), "code") for role in ("origin", "destination")
    ]
    out = roles[0]
    for frame in roles[1:]:
        out = out.unionByName(frame)
    return out


def unknown_code_counts(flights: DataFrame, airlines: DataFrame,
                        airports: DataFrame) -> DataFrame:
    """Codes, per role, that match no list row (NULL included), with their flight rows.
    These are exactly the rows the inner-join dashboard drops."""
    counts = flight_codes(flights)
    dims = checked_broadcast(dimension_codes(airlines, airports).distinct())
    return unmatched_codes(counts, dims).select("role", "code", "flights")


def dimension_key_violations(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes of the airline and airport lists that are NULL or listed more than once."""
    codes = (airlines.select(F.lit("airlines").alias("list_name"), F.col("IATA_CODE").alias("code"))
             .unionByName(airports.select(F.lit("airports").alias("list_name"),
                                          F.col("IATA_CODE").alias("code"))))
    return key_violations(codes, ["list_name", "code"], "rows")


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.flights(spark, data_dir), tables.airlines(spark, data_dir),
            tables.airports(spark, data_dir))


def run_flight_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inner-join dashboard as Parquet and return the published rows."""
    path = run_dir(spark, "flight_dashboard")
    write_result(flight_dashboard(*_inputs(spark, data_dir)), path)
    return spark.read.parquet(path)


def run_flight_dashboard_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard that keeps every flight and return the published rows."""
    path = run_dir(spark, "flight_dashboard_all")
    write_result(flight_dashboard_all(*_inputs(spark, data_dir)), path)
    return spark.read.parquet(path)


def run_unknown_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_code_counts(*_inputs(spark, data_dir))


def run_dimension_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_key_violations(tables.airlines(spark, data_dir),
                                    tables.airports(spark, data_dir))
