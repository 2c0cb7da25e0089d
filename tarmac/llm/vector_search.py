"""Exact search for the vectors with the greatest inner product, by approximations.

Vectors are integers. Each component is also kept as the number of a narrow cell. The cells alone
give an upper and a lower bound of every product, by one matrix product. Vectors are then read in
the order of their upper bounds until the k-th best exact product beats all bounds that are left.
Every task does so for its own vectors and all queries of a block; the tasks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import reliable
from tarmac.sources.tables import read_table

CELL = 4  # width of a cell
QUERY_BLOCK = 20_000  # queries that are sent to the tasks at once
STEP = 128  # queries whose bounds are held at once
CHUNK = 20_000  # vectors that are searched together
READ = 32  # exact vectors read at a time


def whole_numbers(vector: Column) -> Column:
    """floor(256 x) of each component; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    found = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        found[i, :min(len(row), width)] = row[:width]
    return found


class ApproximationFile:
    """Cells and exact components of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.middles = (self.vectors // CELL * CELL + (CELL - 1) / 2).astype(np.float64).T

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int
             ) -> Iterator[tuple[int, int, int]]:
        """(query_id, vec_id, score) of the k best vectors other than the query's own; of equal
        scores the smaller ids."""
        middle = queries.astype(np.float64) @ self.middles
        slack = np.abs(queries).sum(1) * ((CELL - 1) / 2) * (1 + 1e-9) + 1e-3
        for query_id, query, bound, error in zip(query_ids.tolist(), queries, middle, slack,
                                                 strict=True):
            own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
            bound[own] = -np.inf
            n = len(bound) - (own.stop - own.start)
            if not n:
                continue
            kth = np.partition(bound, -min(k, n))[-min(k, n)]
            possible = np.flatnonzero(bound >= kth - 2 * error)
            possible = possible[np.isfinite(bound[possible])]
            possible = possible[np.argsort(-bound[possible], kind="stable")]
            ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at in range(0, len(possible), READ):
                if len(scores) == k and scores[-1] > bound[possible[at]] + error:
                    break
                read = possible[at:at + READ]
                ids = np.concatenate([ids, self.ids[read]])
                scores = np.concatenate([scores, self.vectors[read] @ query])
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
            yield from ((query_id, v, s) for v, s in
                        zip(ids.tolist(), scores.tolist(), strict=True))


def search_best(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest integer inner product for each query.

    Both tables have vec_id and vector. Returns query_id, rank (from 1), vec_id and score. Vectors
    that are null or hold a null or non-finite component take no part; a shorter vector counts as
    filled up with zeros. Equal scores are ranked by vec_id. A row doesn't match its own vec_id, and a
    repeated query counts once.
    Products must fit 64 bits."""
    spark = vectors.sparkSession
    usable = lambda t: t.select(F.col("vec_id").cast("long"), whole_numbers(
        F.col("vector")).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    stored, asked = reliable(usable(vectors), "vectors"), reliable(
        usable(queries).dropDuplicates(["vec_id"]), "queries")
    blocks = 1 + asked.count() // QUERY_BLOCK
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        part = _search_block(stored, rows, k, spark)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_block(vectors: DataFrame, queries: pa.Table, k: int, spark: SparkSession) -> DataFrame:
    rows = queries["vector"].to_pylist()
    width = max(map(len, rows), default=0)
    shared = spark.sparkContext.broadcast((queries["vec_id"].to_numpy(), _matrix(rows, width)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, asked = shared.value
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                file = ApproximationFile(part["vec_id"].to_numpy(),
                                         _matrix(part["vector"].to_pylist(), width))
                for q in range(0, len(query_ids), STEP):
                    best = list(file.best(query_ids[q:q + STEP], asked[q:q + STEP], k))
                    columns = list(zip(*best, strict=True)) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def run_search_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return search_best(vectors, vectors.where("vec_id % 50 = 0"))
