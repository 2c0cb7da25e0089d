"""The paged REST source over file:// pages written by the test."""

from __future__ import annotations

import json
import os

import pytest
from tarmac.sources import rest
from tarmac.sources.rest import rest_page_scan


def write_api(folder: str, pages: int, skip: int | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    for page in range(1, pages + 1):
        if page == skip:
            continue
        # Made-up API pages for the test.
        body = {"info": {"count": pages * 2, "pages": pages},
                "results": [{"id": page * 10 + i, "name": f"L{page}-{i}", "type": "Planet",
                             "dimension": None, "residents": ["r"] * (page + i)} for i in range(2)]}
        with open(f"{folder}/page-{page}.json", "w", encoding="utf-8") as out:
            json.dump(body, out)
    return f"file://{folder}/page-{{page}}.json"


def test_reads_every_page_in_parallel(spark, scratch):
    url = write_api(f"{scratch}/api", 7)
    df = rest_page_scan(spark, url, pages_per_partition=2)
    assert df.rdd.getNumPartitions() == 4
    rows = df.orderBy("page").collect()
    assert [r["page"] for r in rows] == list(range(1, 8))
    assert all(r["status"] == 200 and r["source"] == url for r in rows)


def test_several_apis_in_one_read(spark, scratch):
    a = write_api(f"{scratch}/a", 3)
    b = write_api(f"{scratch}/b", 2)
    got = sorted((r["source"], r["page"]) for r in rest_page_scan(spark, [a, b]).collect())
    assert got == sorted([(a, p) for p in (1, 2, 3)] + [(b, p) for p in (1, 2)])


def test_many_pages_are_read_in_a_bounded_number_of_tasks(spark, scratch):
    counts = [("a", 5), ("b", 6000), ("c", 1), ("d", 1), ("e", 3993)]
    parts = rest.split_pages(counts, 4, rest.MAX_PARTITIONS)
    assert len(parts) == rest.MAX_PARTITIONS
    pages = [(s, p) for part in parts for s, first, last in part.ranges for p in range(first, last + 1)]
    assert pages == [(s, p) for s, n in counts for p in range(1, n + 1)]

    apis = [write_api(f"{scratch}/{name}", n) for name, n in (("a", 3), ("b", 1), ("c", 600))]
    df = rest_page_scan(spark, apis)
    assert df.rdd.getNumPartitions() <= rest.MAX_PARTITIONS
    got = sorted((r["source"], r["page"]) for r in df.collect())
    assert got == sorted((a, p) for a, n in zip(apis, (3, 1, 600), strict=True) for p in range(1, n + 1))


def test_a_failing_page_fails_the_whole_read(spark, scratch):
    url = write_api(f"{scratch}/api", 5, skip=4)
    with pytest.raises(Exception, match="HTTP 404"):
        rest_page_scan(spark, url, pages_per_partition=2).collect()


def test_missing_first_page_fails_planning(spark, scratch):
    url = write_api(f"{scratch}/api", 3, skip=1)
    with pytest.raises(Exception):
        rest_page_scan(spark, url).collect()
