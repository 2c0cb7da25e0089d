"""A plain-Python model of the location API reports, used to check the Spark jobs.

It follows the report definitions literally, one response at a time, with the standard json
module; it is only meant for small test tables.
"""

from __future__ import annotations

import json
from collections import defaultdict

KEYS = ("id", "name", "type", "dimension", "residents")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def parse(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None, False
    return doc, True


def distinct_rows(rows):
    seen, out = set(), []
    for r in rows:
        key = (r["feed"], r["run_date"], r["page"], r["fetched_at"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def page_info(r):
    doc, ok = parse(r["body"])
    results = doc.get("results") if ok and isinstance(doc, dict) else None
    results = results if isinstance(results, list) else None
    pages = None
    if ok and isinstance(doc, dict) and isinstance(doc.get("info"), dict):
        p = doc["info"].get("pages")
        pages = p if _is_int(p) and -2 ** 31 <= p < 2 ** 31 else None
    good = r["status"] == 200 and results is not None
    return doc, results, pages, good


def record_ok(e):
    return (isinstance(e, dict) and all(k in e for k in KEYS) and _is_int(e["id"])
            and isinstance(e["residents"], list))


def record(e):
    if not isinstance(e, dict):
        return (None, None, None, None, None)
    res = e.get("residents")
    return (e.get("id") if _is_int(e.get("id")) else None, _text(e.get("name")),
            _text(e.get("type")), _text(e.get("dimension")),
            len(res) if isinstance(res, list) else None)


def location_records(rows):
    out = []
    for r in distinct_rows(rows):
        _, results, _, good = page_info(r)
        if good:
            for pos, e in enumerate(results):
                out.append((r["feed"], r["run_date"], r["page"], pos, *record(e)))
    return out


def run_checks(rows):
    runs = defaultdict(list)
    for r in distinct_rows(rows):
        runs[(r["feed"], r["run_date"])].append(r)
    out = {}
    for run, rs in runs.items():
        infos = [(r, *page_info(r)) for r in rs]
        n = [p for r, _, _, p, _ in infos if r["page"] == 1 and r["status"] == 200 and p is not None]
        expected = max(n) if n else None
        pages = {r["page"] for r in rs}
        bad_status = {r["page"] for r in rs if r["status"] != 200}
        bad_body = {r["page"] for r, _, res, _, good in infos
                    if r["status"] == 200 and not (good and all(record_ok(e) for e in res))}
        locations = sum(len(res) for _, _, res, _, good in infos if good)
        valid = (expected is not None and pages == set(range(1, expected + 1))
                 and len(rs) == len(pages) and not bad_status and not bad_body)
        out[run] = (expected, len(pages), len(bad_status), len(bad_body), locations, valid)
    return out


def top_locations(rows, k=3):
    checks = run_checks(rows)
    by_run = defaultdict(list)
    for rec in location_records(rows):
        by_run[(rec[0], rec[1])].append(rec)
    out = []
    for run, recs in by_run.items():
        if not checks[run][5]:
            continue
        recs.sort(key=lambda x: (x[2], x[3]))
        ranked = sorted(recs, key=lambda x: x[8], reverse=True)[:k]
        for i, x in enumerate(ranked, 1):
            out.append((run[0], run[1], i, x[4], x[5], x[6], x[7], x[8]))
    return out


def page_plan(rows):
    out = []
    by_run = defaultdict(list)
    for r in distinct_rows(rows):
        by_run[(r["feed"], r["run_date"])].append(r)
    for run, rs in by_run.items():
        n = [page_info(r)[2] for r in rs if r["page"] == 1 and r["status"] == 200]
        n = [x for x in n if x is not None]
        if not n or max(n) < 1:
            continue
        got = {r["page"] for r in rs if r["status"] == 200}
        out.extend((run[0], run[1], p, p in got) for p in range(1, max(n) + 1))
    return out


def accepted_runs(rows, k=3):
    winners = {run: [] for run, check in run_checks(rows).items() if check[5]}
    for row in top_locations(rows, k):
        winners[(row[0], row[1])].append(row)
    return {run: ws for run, ws in winners.items()
            if all(w[3] is not None for w in ws) and len({w[3] for w in ws}) == len(ws)}


def refreshed_table(rows, k=3):
    latest = {}
    for (feed, day), ws in accepted_runs(rows, k).items():
        if feed not in latest or day > latest[feed][0]:
            latest[feed] = (day, ws)
    return [(w[0], w[3], w[4], w[5], w[6], w[7]) for _, ws in latest.values() for w in ws]


def location_versions(rows):
    """(feed, id, name, type, dimension, resident_cnt, first_run, last_run, runs, is_current)"""
    feeds, records = defaultdict(dict), sorted(location_records(rows), key=lambda r: r[:4])
    for (feed, day), check in run_checks(rows).items():
        if check[5]:
            feeds[feed][day] = {}
    for feed, day, _, _, location, *values in records:
        if day in feeds[feed]:
            feeds[feed][day].setdefault(location, values)
    out = []
    for feed, runs in feeds.items():
        days = sorted(runs)
        for location in {i for listed in runs.values() for i in listed}:
            before = None
            for day in days:
                values = runs[day].get(location)
                if values is not None and values == before:
                    out[-1][7:9] = day, out[-1][8] + 1
                elif values is not None:
                    out.append([feed, location, *values, day, day, 1, False])
                before = values
            out[-1][9] = out[-1][7] == days[-1]
    return [tuple(v) for v in out]
