"""Links between vectors against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tarmac.llm import vector_links


def all_pairs(vectors: dict, cosine: float) -> dict:
    """vec_id: (number of links, smallest id reachable)."""
    ids = [i for i, v in vectors.items() if v]
    width = max(len(vectors[i]) for i in ids)
    m = np.array([vectors[i] + [0.0] * (width - len(vectors[i])) for i in ids])
    m /= np.linalg.norm(m, axis=1)[:, None]
    linked = m @ m.T >= cosine
    np.fill_diagonal(linked, False)
    group = np.array(ids)
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], group.max()).min(1))
        if (least == group).all():
            break
        group = least
    found = {i: (int(n), int(g)) for i, n, g in zip(ids, linked.sum(1), group, strict=True)}
    return {i: found.get(i, (0, i)) for i in vectors}


def made_up_vectors(width: int) -> dict:
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, width))
    vectors = {i: draw.normal(size=width).tolist() for i in range(300)}
    vectors |= {300 + i: (centres[i % 12] + draw.normal(scale=0.3, size=width)).tolist()
                for i in range(400)}
    vectors |= {700 + i: [2.0 * x for x in vectors[310]] for i in range(50)}  # copies, but for length
    return vectors


@pytest.mark.parametrize("width, interval, block", [(16, 4_000_000, 512), (16, 6000, 16), (3, 2000, 8)])
def test_links_equal_all_pairs(spark, monkeypatch, width, interval, block):
    monkeypatch.setattr(vector_links, "INTERVAL_BYTES", interval)
    monkeypatch.setattr(vector_links, "BLOCK", block)
    vectors = made_up_vectors(width)
    vectors |= {2000: [1.0], 2001: [5.0], 2002: vectors[0] + [0.0, 0.0]}
    odd = {900: None, 901: [], 902: [0.0] * width, 903: [math.nan] * width, 904: [math.inf] * width,
           905: [None] * width}
    rows = [(i, v, 1) for i, v in {**vectors, **odd}.items()]
    table = spark.createDataFrame(rows + rows[:40] + [(None, [1.0], 1)],
                                  "vec_id long, vector array<double>, node long").repartition(7)
    got = {r.vec_id: r for r in vector_links.linked_vectors(table, 0.9).collect()}
    assert got.pop(None)[1:] == (0, None, True)
    expected = all_pairs(vectors, 0.9) | {i: (0, i) for i in odd}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert max(n for n, _ in expected.values()) > 40


def test_distant_blocks_are_skipped(monkeypatch):
    draw, computed = np.random.default_rng(5), []
    places = np.sort(draw.uniform(-1, 1, (4096, 9)), axis=0)
    vectors = np.eye(9)[np.zeros(4096, int)]
    work = vector_links.IntervalJoin(vectors, places, np.ones(4096, np.int64), 0, 0.9, 0.45)
    monkeypatch.setattr(work, "join_blocks", lambda a, b: computed.append((a, b)))
    work.run()
    assert {(a, a) for a in range(8)} <= set(computed) and len(computed) < 36


def test_vectors_are_not_copied_for_each_pair_of_intervals(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "INTERVAL_BYTES", 2000)
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    nodes = spark.createDataFrame([(i, 1, np.array(v).tobytes()) for i, v in made_up_vectors(16).items()],
                                  "node long, copies long, vector binary")
    directions = vector_links.main_directions(nodes, 16, np.float64)
    intervals = vector_links.grid_intervals(nodes, 16, np.float64, directions, 0.45)
    assert intervals.count() > 40
    found = vector_links.join_intervals(vector_links.near_intervals(intervals, 4, 0.45), 16, np.float64,
                                        directions, 0.9, 0.45)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("CartesianProduct") < plan.index("Exchange")  # pairs are joined where they are made


def test_single_precision_equals_all_pairs(spark):
    vectors = {i: np.float32(v).tolist() for i, v in made_up_vectors(16).items()}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.linked_vectors(table, 0.9).collect()}
    assert got == all_pairs(vectors, 0.9)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert vector_links.linked_vectors(table).count() == 0
