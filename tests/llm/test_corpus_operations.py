"""Operations that compare rows, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import chunk_dedup, jaccard_join, phrase_index, revisits, vector_search


def made_up_words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("aeinrst", k=draw.randint(2, 7))) for _ in range(n)]


def near_copies() -> dict:
    """Families of copies with a few words changed, unrelated texts and odd rows."""
    draw, texts = random.Random(9), {}
    for family in range(6):
        words = made_up_words(120, family)
        for copy in range(12):
            changed = list(words)
            for _ in range(draw.randint(0, 5)):
                changed[draw.randrange(len(words))] = f"new{family}x{copy}"
            texts[family * 100 + copy] = " ".join(changed)
    return texts | {i: " ".join(made_up_words(40, i)) for i in range(1000, 1020)} | {
        2000: None, 2001: "", 2002: "One word", 2003: "one WORD", 2004: "same " * 5000}


def brute_groups(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words \
            else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_similar_documents_equal_all_pairs(docs_of):
    texts = near_copies()
    found = {r.doc_id: r.component_id for r in
             jaccard_join.similar_documents(docs_of(texts), 4, 85).collect()}
    assert found == brute_groups(texts, 4, 85)
    assert len(set(found.values())) > 30


def test_split_keys_lose_no_link(docs_of, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    texts = near_copies()
    found = {r.doc_id: r.component_id for r in
             jaccard_join.similar_documents(docs_of(texts), 4, 85).collect()}
    assert found == brute_groups(texts, 4, 85)


def test_no_task_holds_a_whole_group_of_near_copies(docs_of, monkeypatch):
    words, largest, search = made_up_words(60, 5), [], jaccard_join.search_trees

    def measured(entries, *options):
        largest.append(entries.groupBy("key").count().agg({"count": "max"}).first()[0] or 0)
        return search(entries, *options)

    monkeypatch.setattr(jaccard_join, "search_trees", measured)
    texts = {i: " ".join([*words, f"copy{i}"]) for i in range(6000)}
    texts[6000] = " ".join(words[:30] + made_up_words(30, 6))
    found = jaccard_join.similar_documents(docs_of(texts), 4, 85)
    assert found.where("component_id = 0").count() == 6000
    assert max(largest) < 3000


def test_near_copies_are_compared_under_few_keys(docs_of, monkeypatch):
    draw, words, compared = random.Random(3), made_up_words(200, 5), []
    search = jaccard_join.search_trees

    def measured(entries, *options):
        compared.append(entries.count())
        return search(entries, *options)

    monkeypatch.setattr(jaccard_join, "search_trees", measured)
    texts = {}
    for copy in range(200):
        changed = list(words)
        for _ in range(draw.randint(0, 5)):
            changed[draw.randrange(len(words))] = f"new{copy}"
        texts[copy] = " ".join(changed)
    found = jaccard_join.similar_documents(docs_of(texts), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts, 4, 85)
    assert max(compared) <= 5 * len(texts)


def test_pairs_of_blocks_hold_every_pair_of_labels(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    labels = [0] * 30 + [1] * 12 + list(range(2, 20))
    rows = [(7, i, 9, label, len(labels), 20, 0, 30) for i, label in enumerate(labels)]
    entries = spark.createDataFrame(rows, "key long, node long, n long, label long, entries long,"
                                          " labels long, main long, most long")
    cells = {}
    for r in jaccard_join.pair_blocks(entries).collect():
        cells.setdefault(r.key, []).append((r.node, r.label))
    met = {(a, b) for cell in cells.values() for a, x in cell for b, y in cell if a < b and x != y}
    assert met == {(a, b) for a in range(60) for b in range(a + 1, 60) if labels[a] != labels[b]}
    assert max(map(len, cells.values())) < 30


@pytest.mark.parametrize("to_a_key", [90, 45, 7, 2, 1])
def test_tree_keeps_every_possible_pair(to_a_key):
    draw = np.random.default_rng(1)
    points = draw.integers(0, 4, (90, jaccard_join.GROUPS)).astype(np.uint8)
    points[1::2] = np.maximum(points[::2], draw.integers(0, 2, points[::2].shape))
    sizes, labels = points.sum(1).astype(np.int64), (np.arange(90) + 1) // 2
    keys = np.arange(90) // to_a_key - 3
    tree = jaccard_join.PointTree(keys, points, sizes, labels, 70)
    got = {(a, b) for x, y in tree.pairs() for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    bound = lambda a, b: np.minimum(points[a], points[b]).sum() * 170 >= 70 * (sizes[a] + sizes[b])
    assert got == {(a, b) for a in range(90) for b in range(a + 1, 90)
                   if keys[a] == keys[b] and labels[a] != labels[b]
                   and 100 * min(sizes[a], sizes[b]) >= 70 * max(sizes[a], sizes[b]) and bound(a, b)}


def test_nearest_is_the_best_possible_pair_of_each_entry():
    draw = np.random.default_rng(2)
    points = np.minimum(draw.integers(0, 4, (60, jaccard_join.GROUPS)), 2).astype(np.uint8)
    sizes, labels, keys = points.sum(1).astype(np.int64), np.arange(60) // 4, np.arange(60) // 20
    tree = jaccard_join.PointTree(keys, points, sizes, labels, 50)
    bounds = {}
    for x, y in tree.pairs():
        for a, b in zip(x.tolist(), y.tolist(), strict=True):
            bound = np.minimum(points[a], points[b]).sum() / (sizes[a] + sizes[b])
            bounds[a, b] = bounds[b, a] = bound
    best = {a: max(v for (x, _), v in bounds.items() if x == a) for a, _ in bounds}
    partner, entry = tree.nearest()
    assert sorted(entry.tolist()) == sorted(best)
    assert all(bounds[a, b] == best[a] for a, b in zip(
        entry.tolist(), partner.tolist(), strict=True))


def test_batches_are_cut_between_keys():
    for keys, size in [([1, 1, 2, 3, 3, 3, 3, 3, 4], 2), ([5] * 7, 3), ([1, 2, 3], 1), ([], 1)]:
        rows = pa.table({"key": pa.array(keys, pa.int64())})
        found = [t["key"].to_pylist() for t in jaccard_join._whole_keys(
            iter(rows.to_batches(max_chunksize=size)))]
        assert sum(found, []) == keys
        assert sum(len(set(part)) for part in found) == len(set(keys))


def test_one_similar_document_stays(docs_of):
    text = " ".join(made_up_words(50, 1))
    docs = docs_of({1: text, 2: text + " more", 3: "other words here", 4: None}, repeat=True)
    kept = jaccard_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert jaccard_join.drop_similar(docs_of({})).count() == 0


def test_contamination_and_phrases(spark, docs_of):
    item = made_up_words(20, 1)
    docs = docs_of({1: "x " + " ".join(item).upper(), 2: " ".join(item[:12]), 3: None, 4: "",
                    5: "tiny, item", 6: "w " * 300 + " ".join(item[3:16])})
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Tiny item!"), (3, None), (4, "")],
                                      "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
             for r in phrase_index.find_contamination(docs, benchmark).collect()}
    assert found == {1: (21, 20, ["1"], True), 2: (12, 0, [], False), 3: (0, 0, [], False),
                     4: (0, 0, [], False), 5: (2, 2, ["2"], True), 6: (313, 13, ["1"], False)}
    assert sorted(r.doc_id for r in phrase_index.drop_contaminated(docs, benchmark).collect()) == [
        2, 3, 4, 6]
    assert phrase_index.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").isEmpty()
    index = phrase_index.build_index(docs_of({1: "a b c a", 2: "c x x x b", 3: "b"}))
    near = phrase_index.search(index, {("b", "c"): ["bc"]}, within=3).where("size(matches) > 0")
    assert [(r.doc_id, [m.start for m in r.matches]) for r in near.collect()] == [(1, [1])]


def test_repeated_passages_survive_shifts(docs_of):
    passage = " ".join(made_up_words(60, 3))
    own = {i: " ".join(made_up_words(80, 50 + i)) for i in range(6)}
    texts = own | {1: own[1] + " " + passage, 2: passage + " " + own[2], 7: None, 8: "", 9: "é" * 3000}
    found = {r.doc_id: r for r in chunk_dedup.repeated_passages(docs_of(texts)).collect()}
    assert set(found) == {1, 2} and not found[1].later
    (start, end), = found[2].later
    assert end - start > len(passage) / 2 and texts[2][start:end] in passage
    rest = {r.doc_id: r.text for r in chunk_dedup.drop_repeated_passages(docs_of(texts)).collect()}
    assert rest[2] == texts[2][:start] + texts[2][end:] and rest[9] == texts[9]
    clashing = docs_of(texts).withColumnsRenamed({"n": "later", "keys": "shared"})
    assert chunk_dedup.drop_repeated_passages(clashing).columns == clashing.columns
    assert chunk_dedup.repeated_passages(docs_of({})).count() == 0


def test_passages_of_51_words_are_found_wherever_they_stand(docs_of):
    draw, texts = random.Random(12), {}
    for i in range(300):
        passage = made_up_words(51, 1000 + i)
        for copy in (0, 1):
            around = made_up_words(draw.randint(2, 90), 5000 + 2 * i + copy)
            place = draw.randint(0, len(around))
            texts[2 * i + copy] = " ".join(around[:place] + passage + around[place:])
    found = {r.doc_id for r in chunk_dedup.repeated_passages(docs_of(texts)).collect()}
    assert len(found) >= 0.99 * len(texts)
    alone = {i: t for i, t in texts.items() if i % 2}
    assert chunk_dedup.repeated_passages(docs_of(alone)).count() == 0


def test_best_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.2, 16).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)]  # ties
    odd = [(900, None), (901, [None] * 16), (902, [math.nan] * 16), (903, [math.inf] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(3)
    asked = table.where("vec_id % 50 = 0 OR vec_id = 902")
    got = vector_search.search_best(table, asked.union(asked.where("vec_id = 50"))).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    expected = [(q, n + 1, v, s) for q in range(0, 320, 50) for n, (s, v) in enumerate(sorted(
        ((int(whole[q] @ x), v) for v, x in whole.items() if v != q), key=lambda p: (-p[0], p[1]))[:5])]
    assert sorted(map(tuple, got)) == expected


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 5, d, h)
    page, tag = "http://WWW.Example.com:80/a?b=1&a=2&utm_source=x#top", "HTTP/1.1 200 OK\r\nETag: "
    rows = [
        (1, page, day(1), 200, tag + '"1"\r\nContent-Length: 5\r\nX-Age: 1', "first"),
        (2, "https://example.com/a?a=2&b=1", day(1, 1), 304, 'ETag: W/"1"\nContent-Length: 0\nX-Age: 2', None),
        (3, page, day(3), 200, tag + '"3"', "third"),
        (4, page, day(9), 304, 'ETag: "3"', None), (5, page, day(9), 304, 'ETag: "1"', None),
        (6, page, day(1), 304, None, None), (7, None, day(9), 304, "", None),
        (8, "http://other.example.com", None, 304, None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp,"
                                          " status int, headers string, body string")
    found = {r.record_id: (r.response_id, r.validator, r.body)
             for r in revisits.restore_revisits(records).collect()}
    assert found == {2: (1, "etag", "first"), 4: (3, "etag", "third"), 5: (None, "changed", None),
                     6: (None, None, None), 7: (None, None, None), 8: (None, None, None)}
    headers = revisits.match_revisits(records).where("record_id = 2").first().headers
    assert headers == {"etag": 'W/"1"', "content-length": "5", "x-age": "2"}
