"""A monthly table of flights, cancellations and delays per origin airport, kept current from
deliveries.

Records arrive up to months after their flight. A delivery adds its rows to a store that is only
appended to, adds up the rows loaded in the same months as its own, and rewrites the flight months for
which it brought rows. The work of a delivery therefore doesn't grow with the history, and since every later
step replaces what it computes, a delivery that was stopped or is loaded again gives the same table.

Under the folder of the table lie ``rows`` (by month of loading), ``sums`` (likewise, a row for each
flight month and airport) and ``months`` (the table itself, by flight month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import flight_date
from tarmac.schemas import FLIGHT_COLUMN_NAMES
from tarmac.session import reliable, run_dir
from tarmac.sinks import replace_partitions
from tarmac.sources import tables

LATE_MINUTES = 15
GROUP = ["flight_month", "ORIGIN_AIRPORT"]
ROWS = ("digest binary, flight_month date, ORIGIN_AIRPORT string, cancelled int, diverted int,"
        " delayed int, delay int, LOADED_AT timestamp, load_month date")
COUNTS = ["flights", "cancelled", "diverted", "delayed", "delays", "delay_minutes"]
SUMS = ("ORIGIN_AIRPORT string, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", last_loaded timestamp, flight_month date, load_month date")
MONTHS = ("ORIGIN_AIRPORT string, flights long, cancelled long, diverted long, delayed long,"
          " avg_delay double, last_loaded timestamp, flight_month date")


def _digest() -> Column:
    """Equal for rows that are equal in all columns, with null equal to null only."""
    values = [F.unix_micros(c).alias(c) if c == "LOADED_AT" else c for c in FLIGHT_COLUMN_NAMES]
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"})))


def _load_month() -> Column:
    return F.trunc("LOADED_AT", "month")


def _rows(delivery: DataFrame) -> DataFrame:
    """What the table needs of each row with a calendar date (see ROWS)."""
    day = flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    return delivery.where(day.isNotNull()).select(
        _digest().alias("digest"), F.trunc(day, "month").alias("flight_month"), "ORIGIN_AIRPORT",
        flag(F.col("CANCELLED") == 1).alias("cancelled"), flag(F.col("DIVERTED") == 1).alias("diverted"),
        flag(F.col("ARRIVAL_DELAY") >= LATE_MINUTES).alias("delayed"),
        F.col("DEPARTURE_DELAY").alias("delay"), "LOADED_AT", _load_month().alias("load_month"))


def load_delivery(delivery: DataFrame, folder: str) -> DataFrame:
    """Bring the monthly table under ``folder`` up to date with the flight rows of ``delivery``, and
    return it: flight_month (its first day), ORIGIN_AIRPORT, flights, cancelled, diverted, delayed
    (arrived 15 or more minutes late), avg_delay (at departure) and last_loaded.

    Rows that are equal in all columns count once, also if they come in two deliveries. Rows without a
    calendar date are left out; a null airport is an airport of its own. One delivery is loaded at a
    time."""
    spark = delivery.sparkSession
    read = lambda schema, part: spark.read.schema(schema).parquet(f"{folder}/{part}")
    # The months are noted while the rows are written, so that the delivery is read once.
    written = Observation()
    rows = _rows(delivery).observe(
        written, F.collect_set(F.struct("load_month", "flight_month")).alias("months"))
    rows.write.mode("append").partitionBy("load_month").parquet(f"{folder}/rows")
    loaded, flown = ({r[i] for r in written.get["months"]} for i in range(2))
    touched = F.col("load_month").isin([d for d in loaded if d])
    if None in loaded:
        touched = touched | F.col("load_month").isNull()
    # Equal rows have one load time, so a month of loading can be added up on its own.
    once = read(ROWS, "rows").where(touched).dropDuplicates(["load_month", "digest"])
    sums = reliable(once.groupBy("load_month", *GROUP).agg(
        F.count("*").alias("flights"), *(F.sum(c).alias(c) for c in ("cancelled", "diverted", "delayed")),
        F.count("delay").alias("delays"), F.sum("delay").alias("delay_minutes"),
        F.max("LOADED_AT").alias("last_loaded")), "delivery_sums")
    replace_partitions(sums.coalesce(1), f"{folder}/sums", ["load_month"])
    totals = read(SUMS, "sums").where(F.col("flight_month").isin(list(flown))).groupBy(*GROUP).agg(
        *(F.sum(c).alias(c) for c in COUNTS), F.max("last_loaded").alias("last_loaded"))
    replace_partitions(totals.select(
        "flight_month", "ORIGIN_AIRPORT", "flights", "cancelled", "diverted", "delayed",
        (F.col("delay_minutes") / F.col("delays")).alias("avg_delay"), "last_loaded").coalesce(1),
        f"{folder}/months", ["flight_month"])
    table = read(MONTHS, "months")
    return table.select("flight_month", *table.columns[:-1])


def run_monthly_airport_restatement(spark: SparkSession, data_dir: str, deliveries: int = 3,
                                    folder: str | None = None) -> DataFrame:
    """Load the flights into a new monthly table in ``deliveries`` parts of equal load times."""
    folder, flights = folder or run_dir(spark, "monthly_airports"), tables.flights(spark, data_dir)
    first, last = flights.agg(*(f(F.unix_micros("LOADED_AT")) for f in (F.min, F.max))).first()
    width = ((last or 0) - (first or 0)) // deliveries + 1
    part = F.coalesce(F.floor((F.unix_micros("LOADED_AT") - (first or 0)) / width), F.lit(0))
    for number in range(deliveries):
        table = load_delivery(flights.where(part == number), folder)
    return table
