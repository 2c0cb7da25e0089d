"""Approximate top-k by a mergeable Misra-Gries summary.

Each task reduces its rows to at most ``capacity = ceil(1 / eps)`` (value, count) counters: it
counts its values exactly, then subtracts the (capacity + 1)-th largest count from the rest and
keeps the positive ones. Summaries of different tasks add up. A value's summed counter is a
lower bound of its true count and misses by at most eps * N in total (N = non-NULL rows), so the
shuffle carries at most ``capacity`` rows per task however many distinct values exist.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.topk import top_k


def _summarizer(column: str, capacity: int):
    """The per-task summary function. It is self-contained (imports inside) so that executors
    can run it without having this package installed."""

    def reduce_counts(counts, capacity):
        if len(counts) <= capacity:
            return counts
        ordered = counts.sort_values(ascending=False, kind="stable")
        cut = ordered.iloc[capacity]
        kept = ordered.iloc[:capacity] - cut
        return kept[kept > 0]

    def summarize(batches):
        import pandas as pd

        total = None
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            total = counts if total is None else total.add(counts, fill_value=0)
            if len(total) > 4 * capacity:
                total = reduce_counts(total, capacity)
        if total is not None and len(total):
            kept = reduce_counts(total, capacity)
            yield pd.DataFrame({column: kept.index.astype(object),
                                "count": kept.to_numpy().astype("int64")})

    return summarize


def misra_gries(df: DataFrame, column: str, eps: float) -> DataFrame:
    """(value, count) lower-bound counters of the non-NULL values of ``column``; each count is
    within eps * N of the true count and values missing from the result have count <= eps * N."""
    capacity = math.ceil(1.0 / eps)
    local = df.select(column).mapInPandas(_summarizer(column, capacity),
                                          f"{column} string, count bigint")
    return local.groupBy(column).agg(F.sum("count").alias("count"))


def approx_top_k(df: DataFrame, column: str, k: int, eps: float) -> DataFrame:
    """Up to k values with the highest approximate counts, ties by value."""
    summary = misra_gries(df, column, eps)
    return top_k(summary, [F.desc("count"), F.asc(column)], k)
