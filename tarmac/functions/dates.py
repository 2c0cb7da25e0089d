"""Date helpers: ISO weekdays, run calendars and flight dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def iso_weekday(date_col: Column) -> Column:
    """Day number with Monday = 1 ... Sunday = 7 (``dayofweek`` counts from Sunday)."""
    return (F.weekday(date_col) + 1).cast("int")


def flight_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of YEAR, MONTH, DAY, or NULL when they do not form a date.
    Years run from 1 to 9999."""
    date = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(year.between(1, 9999), date)


def utc_midnight(date_col: Column) -> Column:
    """The instant at which a date starts in UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * 86400)


def run_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per date ``ds`` from start to end inclusive, generated on the executors."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    if start_d > end_d:
        raise ValueError(f"calendar start {start_d} is after its end {end_d}")
    days = (end_d - start_d).days + 1
    return (spark.range(days)
            .select(F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("ds")))
