"""Paged JSON REST APIs as a Spark data source.

``spark.read.format("rest_pages").option("urls", json.dumps([template, ...]))`` reads every page
of one or more paged APIs in parallel (``{page}`` in a template marks the page number):

* planning (on the driver) fetches page 1 of each API once, several at a time, and reads its page
  count from ``info.pages`` (``page_count_path``);
* the pages of all APIs are listed one after the other and split into ranges of
  ``pages_per_partition``, one input partition each, so the fetches run on the executors, many at a
  time. A range ends with its API unless there would be more than ``max_partitions``: then ranges
  are longer and may go on with the next API, as starting a task takes longer than fetching a page;
* each partition fetches its pages in order; a status other than 200 raises, which fails the
  task and therefore the whole read, so a partial API never reaches a table.

Rows are ``(source, page, status, body)`` with ``source`` the template; parsing is left to Spark
expressions (``tarmac.functions.locations``).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

MAX_PARTITIONS = 400
SCHEMA = "source string, page int, status int, body string"


class PageFetchError(RuntimeError):
    """A page answered with a status other than 200, or could not be fetched."""


def fetch(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, text). file:// URLs answer 200, or 404 when missing."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except urllib.error.URLError as err:
        if url.startswith("file:"):
            return 404, str(err.reason)
        raise PageFetchError(f"{url}: {err.reason}") from err


class PageRanges(InputPartition):
    """Pages that one task fetches: (source, first page, last page) of one or more APIs."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


def split_pages(counts: Sequence[tuple[str, int]], size: int, most: int) -> list[PageRanges]:
    """The pages 1..N of each (source, N) in parts of ``size`` pages, or in ``most`` longer parts."""
    ranges = sum(-(-count // size) for _, count in counts)
    if ranges <= most:
        return [PageRanges([(source, p, min(p + size - 1, count))])
                for source, count in counts for p in range(1, count + 1, size)]
    size, parts, room = -(-sum(count for _, count in counts) // most), [], 0
    for source, count in counts:
        page = 1
        while page <= count:
            if not room:
                parts.append(PageRanges([]))
                room = size
            last = min(page + room - 1, count)
            parts[-1].ranges.append((source, page, last))
            room -= last - page + 1
            page = last + 1
    return parts


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.templates = json.loads(options["urls"]) if "urls" in options else [options["url"]]
        self.timeout = float(options.get("timeout", "30"))
        self.per_partition = max(1, int(options.get("pages_per_partition", "1")))
        self.most = max(1, int(options.get("max_partitions", str(MAX_PARTITIONS))))
        self.count_path = options.get("page_count_path", "info.pages")

    def _checked(self, template: str, page: int) -> str:
        status, body = fetch(template.replace("{page}", str(page)), self.timeout)
        if status != 200:
            raise PageFetchError(f"{template} page {page} answered HTTP {status}")
        return body

    def _page_count(self, template: str) -> int:
        doc = json.loads(self._checked(template, 1))
        for key in self.count_path.split("."):
            doc = doc[key]
        if not isinstance(doc, int) or isinstance(doc, bool) or doc < 1:
            raise PageFetchError(f"{template}: page 1 gives no page count: {doc!r}")
        return doc

    def partitions(self) -> list[PageRanges]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(16) as pool:
            counts = list(pool.map(self._page_count, self.templates))
        return split_pages(list(zip(self.templates, counts, strict=True)), self.per_partition, self.most)

    def read(self, partition: PageRanges):
        for source, first, last in partition.ranges:
            for page in range(first, last + 1):
                yield (source, page, 200, self._checked(source, page))


class RestPagesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RestPagesReader:
        return RestPagesReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Register the source with the session. This module is pickled by value, so executors
    can run the reader without having this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RestPagesDataSource)


def rest_page_scan(spark: SparkSession, urls: str | Sequence[str], pages_per_partition: int = 1,
                   timeout: float = 30.0) -> DataFrame:
    """All pages of the APIs at ``urls`` as (source, page, status, body) rows, fetched in
    parallel; any page other than 200 fails the read."""
    register(spark)
    templates = [urls] if isinstance(urls, str) else list(urls)
    return (spark.read.format("rest_pages").option("urls", json.dumps(templates))
            .option("pages_per_partition", str(pages_per_partition))
            .option("timeout", str(timeout)).load())
