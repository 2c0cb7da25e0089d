"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one whose cosine reaches a threshold lie within a distance epsilon of each other.
They are put in the order of their cells in a grid of that width, laid over the directions in which
the vectors vary most. The sequence is joined with itself by halves: two intervals whose boxes are
further apart than epsilon hold no link and are skipped with all they contain; others are split
again, down to small blocks whose cosines are computed.

Each interval is stored as one row. The table of intervals is joined with itself on the distance of
their boxes, as a product of its partitions: a task reads two of them, and no vector is copied for
the intervals that it is compared with. A task adds up the links of each vector and gives one link to
the smallest vector that it reaches there, never all pairs of a group of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.components import components
from tarmac.session import reliable
from tarmac.sources.tables import read_table

FITTED = 5000  # vectors from which the directions are taken; they decide the order only
DIRECTIONS = 8
INTERVAL_BYTES = 4_000_000  # of vectors in an interval, as doubles
PART_BYTES = 64_000_000  # of vectors in a partition of intervals, as doubles; a task reads two
LEAST_PARTS = 4
BLOCK = 512  # vectors whose cosines are computed together
PLACES = range(DIRECTIONS + 1)  # coordinates in these directions, and the length of the rest


def number_type(table: DataFrame) -> type:
    """The type in which the vectors of ``table`` are stored: floats stay floats."""
    numbers = table.schema["vector"].dataType.elementType
    return np.float32 if isinstance(numbers, T.FloatType) else np.float64


def distinct_ids(table: DataFrame) -> DataFrame:
    """vec_id, digest (of the direction) and vector (bytes of ``number_type``) of each row of ``table``
    that can link. Of repeated ids one vector stays."""
    kind = number_type(table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows = [], []
            for vector in batch["vector"].to_pylist():
                x = np.array(vector or [], float)  # a null component becomes NaN
                links = 0 < np.abs(x).max(initial=0) < np.inf
                digests.append(hashlib.blake2b(unit(x[None]).tobytes(), digest_size=16).digest()
                               if links else None)
                rows.append(x.astype(kind).tobytes() if links else None)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(digests, pa.binary()), pa.array(rows, pa.binary())],
                ["vec_id", "digest", "vector"])

    rows = table.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        read, "vec_id long, digest binary, vector binary")
    return (rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")
            .groupBy("vec_id").agg(F.min(F.struct("digest", "vector")).alias("kept"))
            .select("vec_id", "kept.*"))


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows, none of them zero, scaled to length one."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors as rows in ``kind``, shorter ones filled up with zeros."""
    size = width * np.dtype(kind).itemsize
    return np.frombuffer(b"".join(v.ljust(size, b"\0") for v in vectors.to_pylist()),
                         kind).reshape(-1, width)


def main_directions(vectors: DataFrame, width: int, kind: type) -> np.ndarray:
    """The directions in which vectors vary most, from those FITTED with the smallest hashes."""
    fitted = vectors.select("node", "vector").orderBy(F.xxhash64("node")).limit(FITTED).toArrow()
    rows = unit(_matrix(fitted["vector"], width, kind).astype(float))
    rows = rows - rows.sum(0) / max(1, len(rows))
    directions = np.zeros((width, DIRECTIONS))
    found = np.linalg.eigh(rows.T @ rows)[1][:, ::-1][:, :DIRECTIONS]
    directions[:, :found.shape[1]] = found
    return directions


def places(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Coordinates of vectors of length one in the ``directions``, and the length of the rest."""
    p = vectors @ directions
    return np.column_stack([p, np.sqrt(np.maximum(0, 1 - (p * p).sum(1)))])


def grid_intervals(vectors: DataFrame, width: int, kind: type, directions: np.ndarray,
                   epsilon: float) -> DataFrame:
    """``vectors`` (node, copies, vector) in grid order, one row for each interval of the sequence:
    interval, nodes, copies and vectors (as bytes), and the box low0, high0, low1, ..."""
    size = max(BLOCK, INTERVAL_BYTES // (8 * width))
    edges = [f"{edge}{i}" for edge in ("low", "high") for i in PLACES]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = places(unit(_matrix(batch["vector"], width, kind).astype(float)), directions)
            cells = np.clip(np.floor(p[:, :DIRECTIONS] / epsilon), -128, 127).astype(np.int64)
            order = cells[:, 0]
            for cell in cells[:, 1:].T:
                order = order * 256 + cell + 128
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order)],
                                             [*batch.schema.names, "cells"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tables(batches, size):
            stored = _matrix(rows["vector"], width, kind)
            p = places(unit(stored.astype(float)), directions)
            columns = [rows["node"].to_numpy(), rows["copies"].to_numpy(), stored]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([c.tobytes()], pa.binary()) for c in columns),
                 *(pa.array([x]) for x in [*p.min(0), *p.max(0)])],
                ["nodes", "copies", "vectors", *edges])

    # Equal cells are ordered by id, so that a full cell is split like any other part.
    return (vectors.select("node", "copies", "vector")
            .mapInArrow(place, "node long, copies long, vector binary, cells long")
            .repartitionByRange("cells", "node").sortWithinPartitions("cells", "node")
            .mapInArrow(pack, "nodes binary, copies binary, vectors binary, "
                        + ", ".join(f"{e} double" for e in edges))
            .withColumn("interval", F.monotonically_increasing_id()))


def _tables(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in tables of ``size`` rows, the last one with what is left."""
    waiting, n = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, size - n)
            waiting.append(part)
            n, batch = n + len(part), batch.slice(len(part))
            if n == size:
                yield pa.Table.from_batches(waiting)
                waiting, n = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def near_intervals(intervals: DataFrame, parts: int, epsilon: float) -> DataFrame:
    """Pairs of intervals whose boxes are not further apart than ``epsilon``, each pair once and each
    interval with itself. Columns are those of ``intervals`` with a_ and b_ before their names."""
    dealt = intervals.repartition(parts)
    a, b = (dealt.toDF(*(f"{side}_{c}" for c in dealt.columns)) for side in "ab")
    gaps = [F.greatest(F.lit(0), F.col(f"a_low{i}") - F.col(f"b_high{i}"),
                       F.col(f"b_low{i}") - F.col(f"a_high{i}")) for i in PLACES]
    # Of the two orders of a pair its hash chooses one, which gives all tasks alike much work.
    one, two = F.col("a_interval"), F.col("b_interval")
    first = F.xxhash64(F.least(one, two), F.greatest(one, two)) % 2 == 0
    once = (one == two) | ((one != two) & ((one < two) == first))
    return a.join(b.hint("shuffle_replicate_nl"), once & (sum(g * g for g in gaps) <= epsilon ** 2))


class IntervalJoin:
    """Links between the vectors of two intervals, or within one, in grid order."""

    def __init__(self, vectors: np.ndarray, places: np.ndarray, copies: np.ndarray, split: int,
                 cosine: float, epsilon: float):
        self.vectors, self.single = vectors, vectors.astype(np.float32)
        self.copies, self.cosine, self.epsilon = copies, cosine, epsilon
        self.rounding = (vectors.shape[1] + 8) * 1.2e-7
        self.links = np.zeros(len(vectors), np.int64)
        self.root = np.arange(len(vectors))
        starts = [*range(0, split or len(vectors), BLOCK)]
        self.border = len(starts) if split else 0
        starts += range(split, len(vectors), BLOCK) if split else []
        self.cuts = np.append(starts, len(vectors))
        self.low = np.minimum.reduceat(places, starts)
        self.high = np.maximum.reduceat(places, starts)

    def run(self) -> None:
        n = len(self.cuts) - 1
        waiting = [(0, self.border, self.border, n) if self.border else (0, n, 0, n)]
        while waiting:
            a, a_end, b, b_end = waiting.pop()
            gap = np.maximum(self.low[a:a_end].min(0) - self.high[b:b_end].max(0),
                             self.low[b:b_end].min(0) - self.high[a:a_end].max(0))
            if (np.maximum(gap, 0) ** 2).sum() > self.epsilon ** 2 or a >= b_end:
                continue
            if a_end - a == 1 == b_end - b:
                self.join_blocks(a, b)
            elif (a, a_end) == (b, b_end):
                half = (a + a_end) // 2
                waiting += [(a, half, a, half), (a, half, half, a_end), (half, a_end, half, a_end)]
            elif a_end - a > b_end - b:
                half = (a + a_end) // 2
                waiting += [(a, half, b, b_end), (half, a_end, b, b_end)]
            else:
                half = (b + b_end) // 2
                waiting += [(a, a_end, b, half), (a, a_end, half, b_end)]

    def join_blocks(self, a: int, b: int) -> None:
        left, right = slice(*self.cuts[a:a + 2]), slice(*self.cuts[b:b + 2])
        cosines = self.single[left] @ self.single[right].T
        if cosines.max() < self.cosine - self.rounding:
            return
        linked = cosines >= self.cosine - self.rounding
        if a == b:
            linked = np.triu(linked, 1)
        rows, columns = np.nonzero(linked & (cosines < self.cosine + self.rounding))
        for at in range(0, len(rows), BLOCK):
            x, y = rows[at:at + BLOCK], columns[at:at + BLOCK]
            linked[x, y] = (self.vectors[left][x] * self.vectors[right][y]).sum(1) >= self.cosine
        found = np.flatnonzero(linked.any(1))
        if not len(found):
            return
        self.links[left] += linked @ self.copies[right]
        self.links[right] += self.copies[left] @ linked
        for row in found:
            roots = np.append(self.root[right][linked[row]], self.root[left.start + row])
            if roots.min() != roots.max():
                self.root[np.isin(self.root, roots)] = roots.min()


def join_intervals(pairs: DataFrame, width: int, kind: type, directions: np.ndarray, cosine: float,
                   epsilon: float) -> DataFrame:
    """Per pair of intervals and vector with a link there: node, links and root, a vector that is
    reachable by links."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                same = batch["a_interval"][row].as_py() == batch["b_interval"][row].as_py()
                read = lambda column, kind: [np.frombuffer(batch[f"{side}_{column}"][row].as_buffer(), kind)
                                             for side in ("a" if same else "ab")]
                nodes = read("nodes", np.int64)
                vectors = unit(np.concatenate(read("vectors", kind)).reshape(-1, width).astype(float))
                split = 0 if same else len(nodes[0])
                nodes = np.concatenate(nodes)
                work = IntervalJoin(vectors, places(vectors, directions),
                                    np.concatenate(read("copies", np.int64)), split, cosine, epsilon)
                work.run()
                at = np.flatnonzero(work.links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[at]), pa.array(work.links[at]), pa.array(nodes[work.root[at]])],
                    ["node", "links", "root"])

    return pairs.select(*(f"{side}_{c}" for side in "ab" for c in (
        "interval", "nodes", "copies", "vectors"))).mapInArrow(join, "node long, links long, root long")


def linked_vectors(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link the rows of ``table`` (vec_id, vector) whose cosine is ``cosine`` or more (above 0).

    Returns for each vec_id n_links (how many other vectors it links with), component_id (the
    smallest vec_id reachable by links, itself included) and kept, true for that smallest one. Vectors
    that are null, empty, zero or hold a null or non-finite component link with nothing. A shorter
    vector counts as filled up with zeros. Repeated ids count as one vector, and rows without an id
    give one row without links. Other columns are ignored.

    Equal vectors are joined as one that counts for all its copies."""
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6)
    kind = number_type(table)
    vectors = reliable(distinct_ids(table), "linkable_vectors")
    longest = vectors.agg(F.max(F.length("vector"))).first()[0]
    width = (longest or 8) // np.dtype(kind).itemsize
    nodes = reliable(vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"),
        F.first("vector").alias("vector")), "distinct_vectors")
    directions = main_directions(nodes, width, kind)
    intervals = reliable(grid_intervals(nodes, width, kind, directions, epsilon), "vector_intervals")
    parts = max(LEAST_PARTS, -(-nodes.count() * 8 * width // PART_BYTES))
    found = reliable(join_intervals(near_intervals(intervals, parts, epsilon), width, kind, directions,
                                    cosine, epsilon), "vector_links")
    joined = components(found.where("node != root").select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.select("digest", "node", "copies").join(links, "node", "left").join(
        joined, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    rows = vectors.select("vec_id", "digest").join(groups, "digest").drop("digest")
    n_links = F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    component = F.coalesce("component_id", "vec_id")
    return (table.select(F.col("vec_id").cast("long")).distinct().join(rows, "vec_id", "left")
            .select("vec_id", n_links, component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))


def run_linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: all pairs with a cosine of 0.9 or more."""
    vectors = read_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return linked_vectors(vectors, 0.9)
