"""Aircraft turnarounds: whether a late arrival makes the aircraft's next departure late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.quality import row_hashes
from tarmac.sources import tables

LATE_MINUTES = 15
AIRCRAFT_DAY = ["YEAR", "MONTH", "DAY", "_aircraft"]
IN_ORDER = ["SCHEDULED_DEPARTURE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_DELAY",
            "ARRIVAL_DELAY"]


def turnaround_delays(flights: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Per airport, the turnarounds of aircraft that landed there and flew on the same day.

    Flights of one aircraft and day follow each other by scheduled departure. Two neighbours are
    a turnaround when the second leaves from where the first landed and the first's arrival delay
    is known. Repeated deliveries of a flight count once; flights without a departure delay, a
    scheduled departure or a tail number take no part. Letter case and outer spaces of tail
    numbers don't matter.

    Flights are shuffled once, by aircraft and day: repeats are equal in these too, so that they
    are removed where the flights are then put in order. Hashes of the rows tell repeats from other
    flights, so that only the columns in use are shuffled with them.
    """
    flown = (flights.select("YEAR", "MONTH", "DAY", F.upper(F.trim("TAIL_NUMBER")).alias("_aircraft"),
                            *IN_ORDER, *row_hashes(flights))
             .where(F.col("DEPARTURE_DELAY").isNotNull()
                    & F.col("SCHEDULED_DEPARTURE").isNotNull() & (F.col("_aircraft") != ""))
             .repartition(*AIRCRAFT_DAY).dropDuplicates())
    in_order = Window.partitionBy(*AIRCRAFT_DAY).orderBy(*IN_ORDER)
    turns = flown.select(
        F.col("DESTINATION_AIRPORT").alias("airport"), F.col("ARRIVAL_DELAY").alias("arrival"),
        F.lead("ORIGIN_AIRPORT").over(in_order).alias("next_origin"),
        F.lead("DEPARTURE_DELAY").over(in_order).alias("departure"),
    ).where((F.col("airport") == F.col("next_origin")) & F.col("arrival").isNotNull())
    late = F.col("arrival") >= late_minutes
    return turns.groupBy("airport").agg(
        F.count("*").alias("turnarounds"),
        F.count_if(late).alias("late_arrivals"),
        F.count_if(late & (F.col("departure") >= late_minutes)).alias("late_both"),
        F.avg(F.col("departure").cast("long") - F.col("arrival")).alias("avg_change"))


def run_turnaround_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnaround_delays(tables.flights(spark, data_dir))
