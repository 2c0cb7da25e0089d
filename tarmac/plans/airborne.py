"""How many aircraft are in the air at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import flight_date
from tarmac.operators.quality import row_hashes
from tarmac.sources import tables

DAY_MINUTES = 1440


def aircraft_in_the_air(flights: DataFrame) -> DataFrame:
    """Per calendar day with a flight in the air: avg_in_air over its 1,440 minutes, peak_in_air and
    peak_minute, the first minute after midnight with that number.

    A flight is in the air from its take-off (planned departure, delay and taxi time) for AIR_TIME
    minutes, past midnight too. Repeated rows count once; flights that lack one of these times take no
    part.

    Repeated rows are found by the flights' times and hashes, which are shuffled in place of whole rows.
    A flight past midnight is cut there, so that each day is summed on its own, from the take-offs and
    landings of its minutes."""
    planned = F.col("SCHEDULED_DEPARTURE")
    day = F.unix_date(flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))).cast("long")
    start = (day * DAY_MINUTES + F.floor(planned / 100) * 60 + planned % 100
             + F.col("DEPARTURE_DELAY") + F.col("TAXI_OUT"))
    flown = flights.select(start.alias("start"), (start + F.ceil("AIR_TIME")).alias("end"),
                           *row_hashes(flights)).where("end > start").distinct()
    days = F.sequence(F.floor(F.col("start") / DAY_MINUTES), F.floor((F.col("end") - 1) / DAY_MINUTES))
    midnight = F.col("day") * DAY_MINUTES
    event = lambda minute, change: F.struct(minute.alias("minute"), F.lit(change).alias("change"))
    events = F.array(event(F.greatest(F.col("start") - midnight, F.lit(0)), 1),
                     event(F.least(F.col("end") - midnight, F.lit(DAY_MINUTES)), -1))
    changes = (flown.select("start", "end", F.explode(days).alias("day")).select("day", F.inline(events))
               .groupBy("day", "minute").agg(F.sum("change").alias("change")))
    in_day = Window.partitionBy("day").orderBy("minute")
    levels = changes.select(
        "day", F.col("minute").cast("int").alias("minute"),
        F.sum("change").over(in_day).alias("level"),
        (F.lead("minute", 1, DAY_MINUTES).over(in_day) - F.col("minute")).alias("lasts"))
    return levels.groupBy("day").agg(
        (F.sum(F.col("level") * F.col("lasts")) / DAY_MINUTES).alias("avg_in_air"),
        F.max("level").alias("peak_in_air"),
        F.max_by("minute", F.struct("level", -F.col("minute"))).alias("peak_minute")).withColumn(
        "day", F.date_from_unix_date(F.col("day").cast("int")))


def run_aircraft_in_the_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_in_the_air(tables.flights(spark, data_dir))
