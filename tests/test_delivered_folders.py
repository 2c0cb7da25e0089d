"""Tables delivered as folders of part files, and loads that must not harm what they read."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from helpers import diff
from tarmac.sources import tables
from tarmac.sources.conformance import arrow_uri

SCHEMA = "feed string, run_date date, page int, status int, fetched_at timestamp, body string"


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory) -> str:
    """The test tables with each table split into several files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("flights", "airlines", "airports", "location_responses"):
        tables.read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_hadoop_names_of_s3_are_translated():
    assert arrow_uri("s3a://bucket/key") == "s3://bucket/key"
    assert arrow_uri("file:/data/x") == "file:/data/x"


def run_of(spark, day: int, residents: list[int], pages: int = 1):
    """One made-up API run of one page."""
    results = [{"id": i, "name": "n", "type": "t", "dimension": "d", "residents": ["r"] * n}
               for i, n in enumerate(residents)]
    date = dt.date(2022, 3, day)
    return spark.createDataFrame([("f", date, 1, 200, dt.datetime(2022, 3, day), json.dumps(
        {"info": {"pages": pages}, "results": results}))], SCHEMA)
