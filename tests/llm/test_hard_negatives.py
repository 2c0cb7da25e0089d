"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives

COLUMNS = "vec_id long, label int, vector array<double>, score long, rank string"


def plain(rows: dict, anchors: list, positives: int, negatives: int, low: int, high: int) -> set:
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in rows.items()}
    found = set()
    for a in anchors:
        label, vector = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other)
                        for i, (other, v) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(i, -s) for s, i, other in scored
                      if other != label and low * -p <= 100 * -s <= high * -p]
            found |= {(a, positive, n + 1, i, -p, s) for n, (i, s) in enumerate(window[:negatives])}
    return found


@pytest.mark.parametrize("anchor_bytes, scale", [(40_000_000, 1.0), (500, 1.0), (40_000_000, 5e5)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, anchor_bytes, scale):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 6))
    rows = {i: (i % 5, (scale * (centres[i % 4] + draw.normal(scale=0.5, size=6))).tolist())
            for i in range(-20, 300)}
    rows |= {i + 400: rows[i] for i in range(40)}  # ties
    rows |= {500: (1, [0.0] * 6), 510: (2, [0.0] * 6), 520: (7, [1.0, 2.0]), 521: (7, [1.0])}
    odd = [(600, 1, None), (610, None, [1.0] * 6), (620, 1, [None] * 6), (630, 1, [math.nan] * 6),
           (640, 1, [math.inf] * 6), (None, 1, [1.0] * 6)]
    table = [(i, label, v) for i, (label, v) in rows.items()] + odd
    docs = spark.createDataFrame([(*r, 1, "x") for r in table + table[:50]], COLUMNS).repartition(6)
    for options in [(5, 10, 30, 90), (2, 3, 0, 100)]:
        got = [tuple(r) for r in hard_negatives.hard_negatives(
            docs, F.col("vec_id") % 10 == 0, *options).collect()]
        expected = plain(rows, [i for i in rows if i % 10 == 0], *options)
        assert len(got) == len(set(got)) > 50 and set(got) == expected


def test_no_anchors_no_negatives(spark):
    docs = spark.createDataFrame([(1, 1, [1.0], 1, "x")], COLUMNS)
    assert hard_negatives.hard_negatives(docs, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(docs.limit(0), F.lit(True)).count() == 0
