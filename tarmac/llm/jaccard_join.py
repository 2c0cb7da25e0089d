"""Exact similarity join of documents on their sets of word shingles, and near-duplicate removal.

Two documents link when their sets overlap by a given share of their union. Equal sets are merged
first. Each remaining set is a point: its shingles are hashed into groups and the point holds the
groups' counts. Two sets can't share more shingles than the summed minima of their counts, and a
tree of packed points, whose nodes keep the greatest count of each group, passes over whole
branches by that bound. The surviving pairs are verified on the texts.

Trees are split by shared shingles. In any fixed order of all shingles, two linked sets share one
of their first ones (a prefix of the set whose length follows from the threshold), so each of these
keys has a tree of its own. The order puts long shingles first, which unrelated documents hardly
share, and the most common ones last, so that a passage in a third of all documents makes no tree
unless the documents consist of such passages. Near copies share most of their keys, so keys that
occur in nearly the same sets are bundled: those whose sets have the same two extremes in a random
order make one key with one tree, which holds each set once.

A group of near copies would give every pair of its members. A first search therefore gives each
set only its best partner among the entries before it, and a second one its best partner in another
of the components that the links found so far make. The last search, which is complete, leaves out
pairs inside one component.

A key that many sets share is split into blocks, so that no task holds all its sets: the first search
splits it in two ways, which connects the blocks, and the others give each pair of blocks that may
hold sets of different components a tree of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.texts import lower_ascii
from tarmac.session import reliable
from tarmac.sources.tables import read_table

GROUPS = 512
FULL = 255  # a count of so many shingles or more, which bounds nothing
FAN_OUT = 16
COMMON_SHARE = 2000  # shingles in over one in so many documents come last in the order
SEEN = 3  # a task reports shingles that at least so many of its documents share
FIRST_KEYS = 3  # keys of a set that take part in the first search, those of most shingles
BLOCK = 1024  # a key with more entries is split into blocks of about so many
LARGEST_BLOCK = 32_768  # blocks grow up to this size before there are more than 64 of them
TOGETHER = 500  # documents whose texts and sets a task holds at once
FACTORS = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted numbers: 8 bits for the length, longest
    first, then a hash of the words. Fewer words make one shingle, no words none.

    Spark gives all Python workers the same PYTHONHASHSEED, on which the numbers rest."""
    words = lower_ascii(text).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        words = [b" ".join(words)]
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lengths = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    width = len(words) - n + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS + hashes[i:i + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTORS
    size_left = 255 - np.minimum(lengths[width:] - lengths[:n], 255)
    found = np.sort(size_left.astype(np.uint64) << np.uint64(56) | mixed >> np.uint64(8))
    return found[np.append(True, found[1:] != found[:-1])]


def prefix_length(n: int, percent: int) -> int:
    """Two sets of which one has ``n`` members and that link share one of its first so many."""
    return n - (percent * n + 99) // 100 + 1


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted shingles that many documents share. As at most one in COMMON_SHARE documents may
    have an unlisted one, the list has at most COMMON_SHARE times the mean size of a set. It only
    orders the shingles: one that is missed costs time, not links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(t.as_py(), size) for t in batch["text"])
            first = [s[:len(s) // 3 + 1].copy() for s in sets]  # only these can become keys
            found = np.sort(np.concatenate(first))
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
            values, counts = found[starts], np.diff(np.append(starts, len(found)))
            often = counts >= SEEN
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often], pa.int64()),
                 pa.array(np.zeros(often.sum(), np.int64))], ["shingle", "n", "texts"])
            yield pa.RecordBatch.from_pydict({"shingle": [0], "n": [0], "texts": [len(batch)]})

    seen = reliable(docs.select("text").mapInArrow(count, "shingle long, n long, texts long")
                    .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")),
                    "shared_shingles")
    texts = seen.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    rows = seen.where(F.col("n") > max(20, texts / COMMON_SHARE)).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n (size of the set), digest (of the set), keys (its prefix) and point."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        for whole in batches:
            for at in range(0, len(whole), TOGETHER):
                batch, rows = whole.slice(at, TOGETHER), []
                for text in batch["text"].to_pylist():
                    found = shingles(text, size)
                    n = len(found)
                    length = prefix_length(n, percent) if n else 0
                    late = np.zeros(n, bool)
                    if len(last):
                        late = last[np.minimum(np.searchsorted(last, found), len(last) - 1)] == found
                    keys = found[np.argsort(late, kind="stable")[:length]]
                    point = np.minimum(FULL, np.bincount(
                        (found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                                       ).astype(np.uint8)
                    rows.append((n, hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                                 keys.view(np.int64), point.tobytes()))
                n, digest, keys, point = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(point, pa.binary())],
                    ["doc_id", "n", "digest", "keys", "point"])

    return reliable(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n long, digest binary, keys array<long>, point binary"), "signatures")


class PointTree:
    """A packed tree over points with set sizes and components. Entries come sorted by key, and
    only those of one key are compared: as most keys have few entries, they share a tree."""

    def __init__(self, keys: np.ndarray, points: np.ndarray, sizes: np.ndarray,
                 labels: np.ndarray, percent: int):
        self.percent = percent
        self.keys = [(keys, keys)]  # the first and the last key of each node
        self.levels = [(points, sizes, sizes, labels, labels)]
        while len(self.levels[-1][0]) > 1:
            top, least, most, low, high = self.levels[-1]
            cuts = np.arange(0, len(top), FAN_OUT)
            first, last = self.keys[-1]
            self.keys.append((first[cuts], last[np.minimum(cuts + FAN_OUT, len(top)) - 1]))
            self.levels.append((
                np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts),
                np.maximum.reduceat(most, cuts), np.minimum.reduceat(low, cuts),
                np.maximum.reduceat(high, cuts)))

    def _shared(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most shingles that sets of the nodes can share."""
        top = self.levels[level][0]
        return np.minimum(top[a], top[b]).sum(1, dtype=np.int64)

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold linked sets of different components."""
        _, least, most, low, high = self.levels[level]
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        sized = (100 * most[a] >= self.percent * least[b]) & (
            100 * most[b] >= self.percent * least[a])
        keep = np.flatnonzero(apart & sized)
        shared = self._shared(level, a[keep], b[keep])
        enough = shared * (100 + self.percent) >= self.percent * (least[a[keep]] + least[b[keep]])
        return keep[enough]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of entries of one key and different components that the bound can't rule
        out."""
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        step = np.arange(FAN_OUT)
        while waiting:
            level, a, b = waiting.pop()
            for at in range(0, len(a), 4096):
                x, y = a[at:at + 4096], b[at:at + 4096]
                keep = self._possible(level, x, y)
                x, y = x[keep], y[keep]
                if level == 0:
                    yield x[x < y], y[x < y]
                elif len(x):
                    first, last = self.keys[level - 1]
                    below = len(first)
                    x = np.repeat(x * FAN_OUT, FAN_OUT ** 2) + np.tile(
                        np.repeat(step, FAN_OUT), len(x))
                    y = np.repeat(y * FAN_OUT, FAN_OUT ** 2) + np.tile(
                        np.tile(step, FAN_OUT), len(y))
                    inside = (x <= y) & (x < below) & (y < below)
                    x, y = x[inside], y[inside]
                    near = first[y] <= last[x]
                    waiting.append((level - 1, x[near], y[near]))

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """For each entry the one of the FAN_OUT entries before it with the greatest bound."""
        keys, sizes = self.keys[0][0], self.levels[0][1]
        n = len(keys)
        best, partner = np.zeros(n), np.full(n, -1)
        for back in range(1, min(FAN_OUT, n - 1) + 1):
            b = back + np.flatnonzero(keys[back:] == keys[:-back])
            keep = self._possible(0, b - back, b)
            b = b[keep]
            bound = self._shared(0, b, b - back) / (sizes[b] + sizes[b - back])
            better = bound > best[b]
            best[b[better]], partner[b[better]] = bound[better], b[better] - back
        there = np.flatnonzero(partner >= 0)
        return partner[there], there

    def nearest(self) -> tuple[np.ndarray, np.ndarray]:
        """For each entry the one of the same key and another component with the greatest bound,
        if the bound allows any."""
        sizes = self.levels[0][1]
        best, partner = np.zeros(len(sizes)), np.full(len(sizes), -1)
        for a, b in self.pairs():
            bound = self._shared(0, a, b) / (sizes[a] + sizes[b])
            for x, y in ((a, b), (b, a)):
                order = np.lexsort((bound, x))
                last = order[np.append(x[order][1:] != x[order][:-1], True)[:len(x)]]
                last = last[bound[last] > best[x[last]]]
                best[x[last]], partner[x[last]] = bound[last], y[last]
        there = np.flatnonzero(partner >= 0)
        return partner[there], there


def bundled_keys(entries: DataFrame, percent: int) -> DataFrame:
    """``entries`` (key, node, n) of the keys that several sets share, with one key for all that
    occur in nearly the same sets: key, node, n and the number of ``shingles`` that it stands for
    in the set. Sets that share a key still do."""
    order = F.xxhash64("node")
    shared = reliable(
        entries.groupBy("key").agg(
            F.count("*").alias("entries"), F.min("n").alias("least"), F.max("n").alias("greatest"),
            F.xxhash64(F.min(order), F.max(order)).alias("bundle"))
        .where((F.col("entries") > 2) | (F.col("entries") == 2)
               & (100 * F.col("least") >= percent * F.col("greatest")))
        .select("key", "bundle"), "key_bundles")
    return (entries.join(shared, "key").groupBy(F.col("bundle").alias("key"), "node", "n")
            .agg(F.count("*").alias("shingles")))


def _blocks(count: Column) -> Column:
    """Into how many blocks ``count`` of a key's ``entries`` are split."""
    size = F.greatest(F.lit(BLOCK), F.least(F.lit(LARGEST_BLOCK), F.col("entries") / 64))
    return F.ceil(count / size)


def split_twice(entries: DataFrame) -> DataFrame:
    """``entries`` (key, node, n, label, entries) with each large key replaced by the keys of its
    blocks, in two independent splits. Any block of one split shares sets with those of the other,
    so links inside blocks can connect the whole key."""
    # Alike for keys of like size.
    n = F.pow(F.lit(2), F.ceil(F.log2(_blocks(F.col("entries"))))).cast("long")
    split = lambda i: F.xxhash64("key", F.lit(i), F.pmod(F.xxhash64("node", F.lit(i)), n))
    keys = F.when(F.col("entries") <= BLOCK, F.array("key")).otherwise(F.array(split(0), split(1)))
    return entries.select(F.explode(keys).alias("key"), "node", "n", "label")


def pair_blocks(entries: DataFrame) -> DataFrame:
    """``entries`` (key, node, n, label, and of the key: entries, labels, main, most) with each
    large key replaced by keys for pairs of its blocks. Any two entries of a key with different
    labels meet under one of them.

    The ``most`` entries of the ``main`` label need no comparison among themselves. Their blocks
    are paired with those of the other entries, which are also paired with one another."""
    main = F.col("label") == F.col("main")
    rows, columns = _blocks(F.col("most")), _blocks(F.col("entries") - F.col("most"))
    block = lambda n: F.pmod(F.xxhash64("node"), n)
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    cell = lambda i, j, label: F.struct(
        F.xxhash64("key", i, j).alias("key"), label.cast("long").alias("label"))
    across = F.when(main, F.transform(up_to(columns), lambda j: cell(block(rows), j, F.lit(1)))
                    ).otherwise(F.transform(
                        up_to(rows), lambda i: cell(i, block(columns), F.lit(0))))
    partners = F.filter(up_to(columns), lambda j: (columns == 1) | (j != block(columns)))
    others = F.when(~main & (F.col("labels") > 2), F.transform(partners, lambda j: cell(
        -1 - F.least(j, block(columns)), F.greatest(j, block(columns)), F.col("label")))
                    ).otherwise(F.array().cast("array<struct<key:long,label:long>>"))
    cells = F.when(F.col("entries") <= BLOCK, F.array(F.struct("key", "label"))).otherwise(
        F.concat(across, others))
    return entries.select("node", "n", F.inline(cells))


def search_trees(entries: DataFrame, percent: int, method: str) -> DataFrame:
    """Distinct candidate pairs (a, b) from the trees of ``entries`` (key, node, n, label, point),
    as the ``method`` of PointTree gives them: partners, nearest or pairs."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_keys(batches):
            keys, nodes, sizes, labels = (
                rows[c].to_numpy() for c in ("key", "node", "n", "label"))
            points = np.frombuffer(b"".join(rows["point"].to_pylist()), np.uint8)
            if (points == FULL).any():
                points = np.where(points == FULL, 2 ** 40, points.astype(np.int64))
            tree = PointTree(keys, points.reshape(len(nodes), GROUPS), sizes, labels, percent)
            found = getattr(tree, method)()
            for a, b in found if method == "pairs" else [found]:
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(nodes[a], nodes[b])),
                         pa.array(np.maximum(nodes[a], nodes[b]))], ["a", "b"])

    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (entries.select("key", "node", "n", "label", "point").repartition(parts, "key")
            .sortWithinPartitions("key", "label", "n", "node")
            .mapInArrow(search, "a long, b long").distinct())


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, which come sorted by key, in tables that hold all rows of each of their keys."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # where the last key begins, which may go on
        if cut or waiting and waiting[0]["key"][0].as_py() != keys[0]:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def verify(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose texts link."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        members = lru_cache(maxsize=64)(lambda text: shingles(text, size))
        found = []
        for a, b in zip(left, right, strict=True):
            x, y = members(a.as_py()), members(b.as_py())
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = reliable(docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id")
                     .groupBy("doc_id").agg(F.first("text").alias("text")), "candidate_texts")
    return (pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .where(linked("left", "right")).select("a", "b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between their sets of ``size``-word shingles: two
    documents link when they share at least ``percent`` % of the union of their sets.

    Returns for every row doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links. Rows without words, or without a doc_id, link with nothing. Of repeated doc_ids the
    texts must be equal."""
    signed = signatures(docs, size, percent)
    sets = signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min_by(F.struct("n", "keys", "point"), "doc_id").alias("set"),
        F.min("doc_id").alias("node")).select("digest", "node", "set.*")
    sets = reliable(sets, "distinct_sets")
    keyed = reliable(bundled_keys(sets.select(F.explode("keys").alias("key"), "node", "n"),
                                  percent), "shared_keys")
    points = sets.select("node", "point")

    def checked(entries: DataFrame, method: str) -> DataFrame:
        found = reliable(search_trees(entries.join(points, "node"), percent, method), "pairs")
        return reliable(verify(found, docs, size, percent), "found_links")

    sized = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("entries")), "key")
    first_keys = sized.groupBy("node").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("shingles")).alias("rank"), "key", "n", "entries"))), 1, FIRST_KEYS).alias("first"))
    first = first_keys.select("node", F.inline("first")).withColumn("label", F.col("node"))
    links = checked(split_twice(first), "partners")
    for method in ("nearest", "pairs"):
        labelled = keyed.join(components(links), "node", "left").select(
            "key", "node", "n", F.coalesce("component", "node").alias("label"))
        mixed = reliable(
            labelled.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key").agg(
                F.sum("n").alias("entries"), F.count("*").alias("labels"),
                F.max_by("label", "n").alias("main"), F.max("n").alias("most"))
            .where("labels > 1"), "mixed_keys")
        links = links.union(checked(pair_blocks(labelled.join(mixed, "key")), method))
    final = components(links)
    grouped = sets.join(final, "node" , "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return signed.join(grouped, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest doc_id, with all
    columns of ``docs``. Of repeated doc_ids one row stays; rows without a doc_id all stay."""
    found = similar_documents(docs, size, percent)
    extra = found.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.first("component_id").alias("component_id"))
    extra = reliable(extra.where("rows > 1 OR component_id != doc_id"), "similar_documents")
    kept = docs.join(extra.where("component_id != doc_id"), "doc_id", "left_anti")
    if extra.where("doc_id IS NOT NULL AND rows > 1").isEmpty():
        return kept.select(docs.columns)
    named = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id IS NULL")).select(docs.columns)


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)
