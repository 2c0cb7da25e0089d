"""Flight reports: aircraft rankings, airport and airline delay statistics, traffic counts.

Each report is a DataFrame function of the flights table. The ``run_*`` jobs read the tables
from a data folder (``<data_dir>/<name>.parquet``) and, where the report is published, write it
as Parquet under the shared working folder and return what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregate import count_by, delay_stats, traffic
from tarmac.operators.joins import checked_broadcast
from tarmac.operators.topk import top_k, top_k_per_group
from tarmac.session import run_dir
from tarmac.sinks import write_result
from tarmac.sources import tables

DELAY_THRESHOLD = 1000
TOP_K = 10


def top_aircraft(flights: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k tail numbers with the most flight rows, ties by tail number (binary order).

    Only NULL tail numbers are skipped: cancelled flights, repeats and '' all count, and
    tails compare exactly as stored.
    """
    counts = count_by(flights.select("TAIL_NUMBER"), "TAIL_NUMBER")
    return top_k(counts, [F.desc("count"), F.asc("TAIL_NUMBER")], k)


def top_origin_airports(flights: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k origin airports with the most flight rows, ties by code."""
    counts = count_by(flights.select("ORIGIN_AIRPORT"), "ORIGIN_AIRPORT")
    return top_k(counts, [F.desc("count"), F.asc("ORIGIN_AIRPORT")], k)


def top_aircraft_per_airline(flights: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each airline code, its k most-flown tail numbers ranked 1..k (ties by tail)."""
    counts = (flights.where(F.col("AIRLINE").isNotNull() & F.col("TAIL_NUMBER").isNotNull())
              .groupBy("AIRLINE", "TAIL_NUMBER").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k_per_group(counts, ["AIRLINE"], [F.desc("count"), F.asc("TAIL_NUMBER")], k)
    return ranked.select("AIRLINE", "rank", "TAIL_NUMBER", "count")


def airport_delay_stats(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Delay statistics per origin airport (NULL origin a group), for origins whose worst
    departure delay reaches ``threshold``."""
    return delay_stats(flights, ["ORIGIN_AIRPORT"], threshold)


def airline_delay_stats(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Delay statistics per airline code, for airlines whose worst delay reaches threshold."""
    return delay_stats(flights, ["AIRLINE"], threshold)


def airport_delay_preview(flights: DataFrame, threshold: int = DELAY_THRESHOLD,
                          k: int = TOP_K) -> DataFrame:
    """The k greatest airport codes among airports whose worst delay reaches ``threshold``,
    computed over rows with both a delay and an origin, sorted by code descending."""
    rows = flights.where(F.col("DEPARTURE_DELAY").isNotNull()
                         & F.col("ORIGIN_AIRPORT").isNotNull())
    stats = delay_stats(rows, ["ORIGIN_AIRPORT"], threshold)
    return top_k(stats, [F.desc("ORIGIN_AIRPORT")], k)


def airport_delay_stats_named(flights: DataFrame, airports: DataFrame,
                              threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """airport_delay_stats with the origin airport's name, city and state; unmatched and NULL
    origins keep their row with NULL names. The join runs after aggregation, on one row per
    airport, so it never touches the flight rows."""
    stats = airport_delay_stats(flights, threshold)
    names = checked_broadcast(airports.select(
        F.col("IATA_CODE").alias("_code"), "AIRPORT", "CITY", "STATE"))
    return (stats.join(names, stats["ORIGIN_AIRPORT"] == names["_code"], "left")
            .drop("_code"))


def traffic_air_time(flights: DataFrame, keys: Sequence[str] = ("ORIGIN_AIRPORT",)) -> DataFrame:
    """Flight count and mean air time per key (default: origin airport)."""
    return traffic(flights, keys)


def airline_traffic(flights: DataFrame) -> DataFrame:
    return traffic(flights, ["AIRLINE"])


def route_traffic(flights: DataFrame) -> DataFrame:
    """Per ordered (origin, destination) pair; a route and its reverse differ."""
    return traffic(flights, ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _publish(spark: SparkSession, name: str, df: DataFrame, partitions: int | None = 1) -> DataFrame:
    path = run_dir(spark, name)
    write_result(df, path, partitions)
    return spark.read.parquet(path)


def run_top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most-flown tail numbers as Parquet and return them in rank order."""
    out = _publish(spark, "top_aircraft", top_aircraft(tables.flights(spark, data_dir)))
    return out.orderBy(F.desc("count"), F.asc("TAIL_NUMBER"))


def run_top_origin_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_origin_airports(tables.flights(spark, data_dir))


def run_top_aircraft_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_aircraft_per_airline(tables.flights(spark, data_dir))


def run_airport_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-airport delay statistics as Parquet and return them."""
    stats = airport_delay_stats(tables.flights(spark, data_dir))
    return _publish(spark, "airport_delay_stats", stats, partitions=None)


def run_airline_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_delay_stats(tables.flights(spark, data_dir))


def run_airport_delay_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_delay_preview(tables.flights(spark, data_dir))


def run_airport_delay_stats_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_delay_stats_named(tables.flights(spark, data_dir),
                                     tables.airports(spark, data_dir))


def run_traffic_air_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_air_time(tables.flights(spark, data_dir))


def run_airline_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_traffic(tables.flights(spark, data_dir))


def run_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_traffic(tables.flights(spark, data_dir))


def approx_top_aircraft(flights: DataFrame, k: int = TOP_K, eps: float = 0.0005) -> DataFrame:
    """The k most-flown tail numbers with counts that are exact to within eps * N, computed
    with memory and shuffle bounded by 1 / eps counters per task."""
    from tarmac.operators.heavy_hitters import approx_top_k

    return approx_top_k(flights, "TAIL_NUMBER", k, eps)


def run_approx_top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_aircraft(tables.flights(spark, data_dir))


def late_delivery_share(flights: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Per origin airport and flight month: rows, rows delivered at or after UTC midnight of
    flight date + ``lateness_days``, and their share. Rows without a valid date are ignored.
    Sizes the late-data problem that the streaming daily departures count separately."""
    from tarmac.functions.dates import flight_date, utc_midnight

    day = flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    rows = flights.select(day.alias("flight_date"), "ORIGIN_AIRPORT", "LOADED_AT").where(
        F.col("flight_date").isNotNull())
    late = F.col("LOADED_AT") >= utc_midnight(F.date_add(F.col("flight_date"), lateness_days))
    counts = rows.groupBy("ORIGIN_AIRPORT", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    return counts.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def run_late_delivery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_share(tables.flights(spark, data_dir))


# The delay-cause columns of the flight dictionary and the names of their totals.
DELAY_CAUSES = {
    "AIR_SYSTEM_DELAY": "air_system_minutes",
    "SECURITY_DELAY": "security_minutes",
    "AIRLINE_DELAY": "airline_minutes",
    "LATE_AIRCRAFT_DELAY": "late_aircraft_minutes",
    "WEATHER_DELAY": "weather_minutes",
}


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Per airline code and flight month: flights arriving 15 or more minutes late and the total
    minutes attributed to each delay cause (causes are filled only for such flights). Rows
    without a valid flight date are ignored; NULL airline is a group."""
    from tarmac.functions.dates import flight_date

    day = flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    rows = flights.select(F.trunc(day, "month").alias("month"), "AIRLINE", "ARRIVAL_DELAY",
                          *DELAY_CAUSES).where(F.col("month").isNotNull())
    totals = [F.sum(F.col(src).cast("bigint")).alias(dst) for src, dst in DELAY_CAUSES.items()]
    return rows.groupBy("AIRLINE", "month").agg(
        F.count_if(F.col("ARRIVAL_DELAY") >= 15).alias("delayed_flights"), *totals)


def run_delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_cause_breakdown(tables.flights(spark, data_dir))
