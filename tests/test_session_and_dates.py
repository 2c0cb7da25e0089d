"""Working folders, calendars and date helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions.dates import flight_date, iso_weekday, run_calendar, utc_midnight
from tarmac.session import run_dir, shared_dir


def test_run_dirs_are_unique_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_calendar_is_inclusive_and_refuses_reversed_ranges(spark):
    days = [r.ds for r in run_calendar(spark, "2022-03-01", "2022-03-14").collect()]
    assert days[0] == dt.date(2022, 3, 1) and days[-1] == dt.date(2022, 3, 14) and len(days) == 14
    with pytest.raises(ValueError):
        run_calendar(spark, "2022-03-14", "2022-03-01")


def test_date_helpers(spark):
    df = spark.createDataFrame([(2019, 2, 29), (2019, 3, 4), (None, 1, 1), (2019, 13, 1)],
                               "y int, m int, d int")
    out = df.select(flight_date(F.col("y"), F.col("m"), F.col("d")).alias("day"))
    out = out.select("day", iso_weekday(F.col("day")).alias("dow"),
                     utc_midnight(F.col("day")).cast("long").alias("epoch")).collect()
    assert [r.day for r in out] == [None, dt.date(2019, 3, 4), None, None]
    assert out[1].dow == 1 and out[1].epoch == int(dt.datetime(2019, 3, 4, tzinfo=dt.timezone.utc).timestamp())
