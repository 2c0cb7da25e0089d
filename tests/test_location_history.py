"""Location versions against a plain-Python history, whatever the order in which runs are loaded."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

import location_model as model
from helpers import data_root, diff, same_multiset
from tarmac.plans import location_history
from tarmac.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_equal_the_model(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = [r.asDict() for r in tables.location_responses(spark, path).collect()]
    got, expected = location_history.run_location_versions(spark, path).collect(), model.location_versions(rows)
    assert len(expected) > 100 and same_multiset(got, expected), diff(got, expected)


def made_up_run(feed: str, day: int, listed: dict, pages: int = 1) -> tuple:
    results = [{"id": i, "name": name, "type": "t", "dimension": None, "residents": ["x"]}
               for i, name in listed.items()]
    return (feed, dt.date(2022, 3, day), 1, 200, dt.datetime(2022, 3, day, 1),
            json.dumps({"info": {"pages": pages}, "results": results}))
