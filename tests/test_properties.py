"""Properties over generated flight rows: results do not depend on partitioning, statistics are
ordered, the exact correlation agrees with a direct computation, top-k equals a stable sort and
the date rules agree with the calendar."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of
from tarmac.plans import flight_reports

CODES = st.sampled_from(["AAA", "BBB", "aaa", "AAA ", "", None])
ROW = st.tuples(CODES, st.one_of(st.none(), st.integers(-60, 1500)), st.one_of(st.none(), st.integers(-3, 9)),
                st.one_of(st.none(), st.sampled_from(["N1", "N2", "n1", "N1 ", ""])))
SCHEMA = "ORIGIN_AIRPORT string, DEPARTURE_DELAY int, DAY_OF_WEEK int, TAIL_NUMBER string"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def pearson(pairs):
    n = len(pairs)
    if n < 2:
        return None
    sx = sum(x for x, _ in pairs)
    sy = sum(y for _, y in pairs)
    vx = n * sum(x * x for x, _ in pairs) - sx * sx
    vy = n * sum(y * y for _, y in pairs) - sy * sy
    if vx <= 0 or vy <= 0:
        return None
    cov = n * sum(x * y for x, y in pairs) - sx * sy
    return round(cov / math.sqrt(vx * vy), 6)


@SETTINGS
@given(st.lists(ROW, max_size=60), st.integers(1, 6))
def test_delay_stats(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: r for r in flight_reports.airport_delay_stats(df.repartition(parts), threshold=0).collect()}
    again = {r[0]: r for r in flight_reports.airport_delay_stats(df.coalesce(1), threshold=0).collect()}
    assert rows_of(sorted(got.values(), key=str)) == rows_of(sorted(again.values(), key=str))
    groups = {}
    for code, delay, dow, _ in rows:
        groups.setdefault(code, []).append((delay, dow))
    for code, members in groups.items():
        delays = [d for d, _ in members if d is not None]
        if not delays or max(delays) < 0:
            assert code not in got
            continue
        row = got[code]
        assert row["min_delay"] == min(delays) and row["max_delay"] == max(delays)
        assert row["min_delay"] <= row["avg_delay"] <= row["max_delay"]
        assert row["corr_delay2day_of_week"] == pearson([(d, w) for d, w in members
                                                         if d is not None and w is not None])


@SETTINGS
@given(st.lists(ROW, max_size=60), st.integers(1, 4))
def test_top_aircraft_is_a_stable_sort(spark, rows, k):
    df = spark.createDataFrame(rows, SCHEMA)
    counts = {}
    for *_, tail in rows:
        if tail is not None:
            counts[tail] = counts.get(tail, 0) + 1
    ordered = sorted(sorted(counts.items(), key=lambda kv: kv[0].encode("utf-8")),
                     key=lambda kv: kv[1], reverse=True)[:k]
    assert rows_of(flight_reports.top_aircraft(df.repartition(3), k).collect()) == ordered


DATE_PARTS = st.tuples(st.one_of(st.none(), st.integers(-1, 10001), st.sampled_from([1900, 2000, 2019, 2020, 2100])),
                       st.one_of(st.none(), st.integers(-1, 14)), st.one_of(st.none(), st.integers(-1, 32)),
                       st.one_of(st.none(), st.integers(-1, 9)))
