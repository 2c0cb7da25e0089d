"""Forecasts of arrival delays, made when a flight takes off."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import flight_date, utc_midnight
from tarmac.sources import tables

SPLIT = dt.date(2019, 12, 1)
# What the change of a delay in the air depends on. Planned time and distance only tell together how
# much time the timetable leaves, so a flight that lacks one of them counts as average in both.
TOGETHER = [["TAXI_OUT"], ["SCHEDULED_TIME", "DISTANCE"]]
INPUTS = [name for group in TOGETHER for name in group]
FORECAST_COLUMNS = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER",
                    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE",
                    "DEPARTURE_DELAY", "ARRIVAL_DELAY"]


def _known(group: list[str]) -> Column:
    known = F.lit(True)
    for name in group:
        known = known & F.col(name).isNotNull()
    return known


def delay_change(learn: DataFrame) -> Column | None:
    """The expected change of a flight's delay between departure and arrival, as a column of the
    inputs, or None without rows to learn from. Two passes over ``learn``: one for the inputs' means,
    which stand in for missing values, and one for the regression."""
    means = learn.agg(F.count("*").alias("rows"), *(
        F.coalesce(F.avg(F.when(_known(group), F.col(name))), F.lit(0.0)).alias(name)
        for group in TOGETHER for name in group)).first()
    if not means["rows"]:
        return None
    inputs = {name: F.when(_known(group), F.col(name).cast("double")).otherwise(means[name])
              for group in TOGETHER for name in group}
    change = F.col("ARRIVAL_DELAY").cast("double") - F.col("DEPARTURE_DELAY")
    rows = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(
        learn.select(change.alias("change"), *(c.alias(name) for name, c in inputs.items())))
    # The slight penalty keeps a few rows from giving wild slopes.
    model = LinearRegression(featuresCol="inputs", labelCol="change", regParam=0.01,
                             solver="normal").fit(rows)
    terms = (inputs[name] * float(slope) for name, slope in zip(INPUTS, model.coefficients, strict=True))
    return sum(terms, F.lit(float(model.intercept)))


def arrival_delay_forecast(flights: DataFrame, split: dt.date = SPLIT) -> DataFrame:
    """For every flight from ``split`` on that has left: predicted_delay, the minutes by which it
    is expected to arrive late.

    The forecast uses what is known at take-off: the departure delay, the time taken to reach the
    runway, the planned time and the distance. It learns from flights before ``split`` that were also
    delivered before then. Without such flights the departure delay is the forecast. Repeated rows
    stay, and rows without a calendar date are left out."""
    dated = flights.withColumn("_date", flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY")))
    left = dated.where(F.col("DEPARTURE_DELAY").isNotNull())
    learn = left.where((F.col("_date") < F.lit(split)) & F.col("ARRIVAL_DELAY").isNotNull()
                       & (F.col("LOADED_AT") < utc_midnight(F.lit(split))))
    change = delay_change(learn)
    predicted = F.col("DEPARTURE_DELAY").cast("double")
    return left.where(F.col("_date") >= F.lit(split)).select(
        *FORECAST_COLUMNS, (predicted if change is None else predicted + change).alias("predicted_delay"))


def run_arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delay_forecast(tables.flights(spark, data_dir))
