"""Hard negatives for contrastive training, mined by a secondary sort.

For an anchor vector, the most similar rows of its own label are positives. Hard negatives of a
positive are the rows of other labels that resemble the anchor somewhat less than the positive does.
Pairs are shuffled by anchor and sorted by descending score, so that one pass over the stream of an
anchor's pairs opens a window at each positive and hands out the negatives that follow; no task ever
holds the pairs of an anchor.

Only pairs that can matter are shuffled: each task first keeps its own best positives, and then, with
the positives known, its own best negatives in each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.vector_search import whole_numbers
from tarmac.session import reliable

ANCHOR_BYTES = 40_000_000  # of anchors that are sent to the tasks at once
STEP = 128  # anchors whose scores are held at once
PAIR = "anchor_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width`` columns; shorter ones are filled up with zeros."""
    lengths, values = pc.list_value_length(vectors).to_numpy(), vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    found, ends = np.zeros((len(vectors), width), np.int64), np.cumsum(lengths)
    for row, end, n in zip(found, ends.tolist(), lengths.tolist(), strict=True):
        row[:n] = values[end - n:end][:width]
    return found


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    if largest * left.shape[1] < 2 ** 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _best(scores: np.ndarray, possible: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` greatest of the ``possible`` scores are; of equal ones the first."""
    at = np.flatnonzero(possible)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def window_of(positive_score, low: int, high: int):
    """The least and the greatest score from ``low`` to ``high`` % of a positive's score."""
    return -(-low * positive_score // 100), high * positive_score // 100


def _score(rows: DataFrame, anchors: tuple, choose: Callable) -> DataFrame:
    """The pairs (anchor_id, vec_id, score) that ``choose`` finds in each batch of ``rows``:
    choose(number of the anchor, scores, ids, which rows have the anchor's label)."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, asked = shared.value
        for batch in batches:
            batch = batch.sort_by("vec_id")
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            vectors = _matrix(batch["vector"], asked.shape[1])
            for start in range(0, len(asked), STEP):
                pairs = []
                for i, scores in enumerate(_products(asked[start:start + STEP], vectors), start):
                    at = choose(i, scores, ids, labels == anchor_labels[i])
                    pairs.append((np.full(len(at), anchor_ids[i]), ids[at], scores[at]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), pa.int64()) for c in zip(*pairs, strict=True)],
                    ["anchor_id", "vec_id", "score"])

    return rows.mapInArrow(score, PAIR)


def _mine_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int,
                high: int) -> DataFrame:
    spark = rows.sparkSession
    width = pc.max(pc.list_value_length(anchors["vector"])).as_py()
    ids = anchors["vec_id"].to_numpy()
    asked = (ids, anchors["label"].to_numpy(), _matrix(anchors["vector"].combine_chunks(), width))

    def own_label(i: int, scores: np.ndarray, found: np.ndarray, same: np.ndarray) -> np.ndarray:
        return _best(scores, same & (found != ids[i]), positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = reliable(_score(rows, asked, own_label).withColumn("rank", F.row_number().over(order))
                    .where(F.col("rank") <= positives).drop("rank"), "positives")
    windows: dict[int, set] = {}
    for anchor, score in zip(*(c.to_pylist() for c in best.select(
            "anchor_id", "score").toArrow().columns), strict=True):
        windows.setdefault(anchor, set()).add(window_of(score, low, high))

    def in_windows(i: int, scores: np.ndarray, found: np.ndarray, same: np.ndarray) -> np.ndarray:
        other = ~same
        at = [_best(scores, other & (scores >= least) & (scores <= most), negatives)
              for least, most in windows.get(int(ids[i]), ())]
        return np.unique(np.concatenate(at)) if at else np.zeros(0, np.int64)

    # Of equal scores a positive comes first, since its window may begin there.
    pairs = best.withColumn("other", F.lit(0)).union(
        _score(rows, asked, in_windows).withColumn("other", F.lit(1)))
    keyed = pairs.rdd.map(lambda r: ((r.anchor_id, -r.score, r.other, r.vec_id), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stream = keyed.repartitionAndSortWithinPartitions(parts, lambda key: portable_hash(key[:1]))

    def negatives_of(pairs: Iterator[tuple]) -> Iterator[tuple]:
        anchor, opened = None, []
        for (anchor_id, below, other, vec_id), _ in pairs:
            if anchor_id != anchor:
                anchor, opened = anchor_id, []
            if not other:
                opened.append([vec_id, -below, *window_of(-below, low, high), 0])
                continue
            for window in opened:
                positive_id, positive_score, least, most, rank = window
                if rank < negatives and least <= -below <= most:
                    window[4] += 1
                    yield anchor, positive_id, rank + 1, vec_id, positive_score, -below

    return spark.createDataFrame(
        stream.mapPartitions(negatives_of), "anchor_id long, positive_id long, rank int, negative_id long,"
        " positive_score long, negative_score long", verifySchema=False)


def hard_negatives(table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives for the rows of ``table`` (vec_id, label, vector) for which ``anchors`` holds.

    Scores are inner products of whole numbers, floor(256 x) of each component; of equal scores the
    smaller vec_id comes first. An anchor's positives are its ``positives`` best other rows of the same
    label. For each of them, the ``negatives`` best rows of other labels are returned whose scores are
    ``low`` to ``high`` % of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Positives with a negative score have none.

    Rows without an id or a label, and vectors that are null or hold a null or non-finite component,
    take no part. A shorter vector counts as filled up with zeros. Of repeated ids the row with the
    smallest label and vector counts. Products must fit 64 bits.

    Every anchor is compared with every row, a block of anchors at a time."""
    usable = table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers(
        F.col("vector")).alias("vector")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = reliable(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                    .select("vec_id", "row.*"), "labelled_vectors")
    asked = rows.where(anchors)
    n, width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = 1 + n * 8 * width // ANCHOR_BYTES
    found = rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long,"
            " negative_score long")
    for block in range(blocks if n else 0):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(part):
            found = found.union(_mine_block(rows, part, positives, negatives, low, high))
    return found
