"""The approximate top-k honours its stated error bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators.heavy_hitters import approx_top_k
from tarmac.sources import tables


@pytest.mark.parametrize("eps", [0.0005, 0.01, 0.05])
def test_error_bound(spark, sf001, eps):
    flights = tables.flights(spark, sf001).repartition(5)
    k = 10
    exact = {r[0]: r[1] for r in flights.where(F.col("TAIL_NUMBER").isNotNull())
             .groupBy("TAIL_NUMBER").count().collect()}
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = approx_top_k(flights, "TAIL_NUMBER", k, eps).collect()
    assert len(got) == k
    reported = {r[0]: r[1] for r in got}
    for tail, count in reported.items():
        assert abs(exact[tail] - count) <= eps * n
        assert exact[tail] >= kth - eps * n
    for tail, count in exact.items():
        if count > kth + eps * n:
            assert tail in reported
    counts = [r[1] for r in got]
    assert counts == sorted(counts, reverse=True)
