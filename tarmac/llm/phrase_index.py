"""Positional inverted index over documents, with exact phrase and proximity search, and the
removal of documents that repeat benchmark text.

The index is a table of segments. A segment covers the documents of one stretch of a partition and
holds, for each term, the sorted positions of its occurrences; the words of all its documents are
numbered in one row with a gap after each document, so no match crosses a border. A phrase is found
by starting from its rarest term in the segment and intersecting the lists of the other terms,
each shifted by the term's offset in the phrase. Segments are searched independently, without a
shuffle, and the stored index serves any number of query blocks.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import lower_ascii
from tarmac.session import reliable
from tarmac.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13  # words of a benchmark item that count as copied when they occur in a row
SEGMENT_WORDS = 2_000_000
BLOCK_CHARS = 8_000_000  # characters of benchmark text that are sent to the tasks at once
SEGMENT = ("segment string, doc_ids array<long>, firsts array<int>, lengths array<int>,"
           " terms array<string>, ends array<int>, positions binary")


def words(text: str | None) -> list[str]:
    """Runs of digits, lower-case letters and characters beyond ASCII; null has none."""
    return WORD.findall(lower_ascii(text).decode())


@dataclass
class Segment:
    """Postings of one stretch of documents."""

    doc_ids: list[int | None]
    firsts: np.ndarray
    lengths: np.ndarray
    terms: dict[str, np.ndarray]

    @classmethod
    def read(cls, row: dict) -> Segment:
        positions = np.frombuffer(row["positions"], np.int32)
        lists = np.split(positions, row["ends"][:-1]) if row["terms"] else []
        return cls(row["doc_ids"], np.array(row["firsts"], np.int64), np.array(row["lengths"]),
                   dict(zip(row["terms"], lists, strict=True)))

    def phrase(self, phrase: tuple[str, ...]) -> np.ndarray:
        """First position of every occurrence of the words in a row."""
        lists = [self.terms.get(term) for term in phrase]
        if any(x is None for x in lists):
            return np.zeros(0, np.int64)
        order = sorted(range(len(phrase)), key=lambda i: len(lists[i]))
        starts = lists[order[0]] - order[0]
        for i in order[1:]:
            if not len(starts):
                break
            starts = starts[_contains(lists[i], starts + i)]
        return starts

    def near(self, terms: Iterable[str], within: int) -> np.ndarray:
        """Every position at which a stretch of at most ``within`` words starts that opens with
        one of the terms and holds them all."""
        lists = [self.terms.get(term) for term in set(terms)]
        if not lists or any(x is None for x in lists):
            return np.zeros(0, np.int64)
        rarest = min(lists, key=len)
        starts = np.unique(np.concatenate(lists))
        for other in [rarest, *(x for x in lists if x is not rarest)]:
            place = np.minimum(np.searchsorted(other, starts), len(other) - 1)
            ahead = other[place] - starts
            starts = starts[(ahead >= 0) & (ahead < within)]
        document = np.searchsorted(self.firsts, starts, "right") - 1
        inside = [np.all([_contains_range(x, s, min(s + within, end)) for x in lists])
                  for s, end in zip(starts.tolist(), (self.firsts + self.lengths)[document]
                                    .tolist(), strict=True)]
        return starts[np.array(inside, bool)]


def _contains(sorted_list: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(sorted_list, wanted), len(sorted_list) - 1)
    return sorted_list[place] == wanted


def _contains_range(sorted_list: np.ndarray, start: int, end: int) -> bool:
    place = np.searchsorted(sorted_list, start)
    return place < len(sorted_list) and sorted_list[place] < end


def _segment_row(ids: list, texts: list[np.ndarray], numbers: dict[str, int]) -> dict:
    """One row of the index. ``texts``: of each document, the words' numbers in ``numbers``; words
    that aren't indexed have -1."""
    lengths, gap = np.array([len(t) for t in texts], np.int32), np.array([-1], np.int32)
    code = np.concatenate([part for text in texts for part in (text, gap)])
    there = np.flatnonzero(code >= 0).astype(np.int32)
    order = np.argsort(code[there], kind="stable")
    used, counts = np.unique(code[there], return_counts=True)
    names = list(numbers)
    return {"segment": uuid.uuid4().hex, "doc_ids": ids,
            "firsts": np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int32),
            "lengths": lengths, "terms": [names[u] for u in used.tolist()],
            "ends": np.cumsum(counts).astype(np.int32), "positions": there[order].tobytes()}


def segment_rows(batches: Iterable[pa.RecordBatch], known: dict[str, int] | None) -> Iterator[dict]:
    """The index of ``batches`` (doc_id, text). ``known``: numbers of the terms to index (None:
    all). Only one text at a time is held as words, the others as numbers."""
    numbers = {} if known is None else known
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            found = words(text.as_py())
            codes = [numbers.setdefault(w, len(numbers)) for w in found] if known is None else \
                [numbers.get(w, -1) for w in found]
            ids.append(doc_id.as_py())
            texts.append(np.array(codes, np.int32))
            size += len(codes)
            if size >= SEGMENT_WORDS:
                yield _segment_row(ids, texts, numbers)
                numbers = {} if known is None else known
                ids, texts, size = [], [], 0
    if ids:
        yield _segment_row(ids, texts, numbers)


def build_index(docs: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """Index ``docs`` (doc_id, text). ``terms`` limits the postings to terms that will be asked
    for; document lengths and positions still count every word. The result is a stored table
    under the shared working folder."""
    shared = docs.sparkSession.sparkContext.broadcast(
        None if terms is None else {term: i for i, term in enumerate(terms)})
    fields = pa.schema([
        ("segment", pa.string()), ("doc_ids", pa.list_(pa.int64())),
        ("firsts", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32())),
        ("terms", pa.list_(pa.string())), ("ends", pa.list_(pa.int32())),
        ("positions", pa.binary())])
    return reliable(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: (pa.RecordBatch.from_pylist([row], schema=fields)
                         for row in segment_rows(batches, shared.value)),
        SEGMENT), "phrase_index")


def search(index: DataFrame, phrases: dict[tuple[str, ...], list],
           within: int | None = None) -> DataFrame:
    """Occurrences of ``phrases`` (words mapped to the keys that ask for them) in each document.

    Returns segment, place (the document's number in its segment), doc_id, n_words and matches:
    an array of (start, end, key) in words, end exclusive. Every document has a row. With
    ``within`` the words may stand in any order inside that many words, and ``end`` is the end of
    that stretch."""
    shared = index.sparkSession.sparkContext.broadcast(
        [(phrase, list(map(str, keys))) for phrase, keys in phrases.items()])
    match = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("key", pa.string())])

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):  # a segment is large, so only one is held as a row
                row = batch.slice(at, 1).to_pylist()[0]
                segment, found = Segment.read(row), defaultdict(list)
                for phrase, keys in shared.value:
                    starts = segment.near(phrase, within) if within else segment.phrase(phrase)
                    if not len(starts):
                        continue
                    place = np.searchsorted(segment.firsts, starts, "right") - 1
                    for d, s in zip(place.tolist(), (starts - segment.firsts[place]).tolist(),
                                    strict=True):
                        end = min(s + (within or len(phrase)), int(segment.lengths[d]))
                        found[d] += [{"start": s, "end": end, "key": key} for key in keys]
                n = len(segment.doc_ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["segment"]] * n, pa.string()), pa.array(range(n), pa.int32()),
                    pa.array(segment.doc_ids, pa.int64()),
                    pa.array(segment.lengths, pa.int64()),
                    pa.array([found.get(d, []) for d in range(n)], pa.list_(match))],
                    ["segment", "place", "doc_id", "n_words", "matches"])

    return index.mapInArrow(matches, "segment string, place int, doc_id long, n_words long,"
                            " matches array<struct<start:int,end:int,key:string>>")


def windows(items: Iterable[tuple[int, str]],
            size: int = WINDOW) -> dict[tuple[str, ...], list[int]]:
    """All runs of ``size`` words of each item, with the items that have them. An item of fewer
    words is one run; an item without words has none."""
    found: dict[tuple[str, ...], set] = defaultdict(set)
    for item_id, text in items:
        item = words(text)
        for i in range(max(1, len(item) - size + 1) if item else 0):
            found[tuple(item[i:i + size])].add(item_id)
    return {window: sorted(ids, key=str) for window, ids in found.items()}


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of each document repeats ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any copied run), n_items and items (the copied
    items, sorted as strings) and contaminated (5 % of the words or more are hit). Texts that are
    null or have no words are clean, repeated rows each get a row, and an empty benchmark hits
    nothing. A benchmark of any size is searched in blocks."""
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    block = lambda i: windows(
        (r.item_id, r.text) for r in
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toLocalIterator())
    first = block(0)
    index = build_index(docs, sorted({t for w in first for t in w}) if blocks == 1 else None)
    found = search(index, first)
    for i in range(1, blocks):
        found = found.union(search(index, block(i)))
    if blocks > 1:
        found = found.groupBy("segment", "place", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("matches")).alias("matches"))
    covered = F.aggregate(
        F.array_sort("matches"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, m: F.struct(
            (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], seen["end"])))
            .alias("n"), F.greatest(seen["end"], m["end"]).alias("end")))
    hit = F.col("n_hit")
    return found.select(
        "doc_id", "n_words", covered["n"].cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("matches.key")).alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents (by doc_id) that repeat the benchmark."""
    found = find_contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def run_find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")
