"""Connected components of a large graph of links, as distributed joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import reliable


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one partition, replaced by one link from each node to its smallest node."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = [n for n in parent if root(n) != n]
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``links`` (two columns of node ids) -> node, component: the smallest node reachable from
    each node that is not the smallest itself.

    Each partition first reduces its own links to a forest. Then every node's neighbours are
    linked to the smallest of them, in turn for larger and for smaller neighbours, until nothing
    changes; the number of steps grows with the logarithm of a component's size."""
    edges = reliable(links.toDF("a", "b").mapInArrow(_forest, "a long, b long"), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .where("a != b").union(low).distinct())
        edges = reliable(smaller, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
