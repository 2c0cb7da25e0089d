"""Find and remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the text's bytes and cuts wherever it is smaller than at all places near by,
so a cut depends on the few bytes around it and not on its place or on earlier cuts: two texts that
share a passage have the same chunks in it but for some 30 bytes at either end and a part of a chunk.
Chunks are compared by digest. Short chunks can agree by chance, hence only unbroken runs of repeated
chunks of at least ``MIN_PASSAGE`` characters count as a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import reliable
from tarmac.sources.tables import read_table

GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
REACH = 16  # a cut has the smallest hash of so many bytes on either side
MIN_CHUNK, MAX_CHUNK = 16, 512  # bytes
MIN_PASSAGE = 140  # characters: what is left, at least, of nearly every repeated passage of 50 words


def cuts(data: np.ndarray) -> list[int]:
    """Ends of the chunks of UTF-8 bytes. The hash at a byte depends on the 16 bytes up to it."""
    rolled = GEAR[data]
    for reach in (1, 2, 4, 8):
        shifted = rolled[:-reach] << np.uint16(reach)
        rolled[reach:] = rolled[reach:] + shifted
    least = np.pad(rolled, REACH, constant_values=np.iinfo(np.uint16).max)
    for step in (*(1 << i for i in range(REACH.bit_length())), 1):  # of 2, 4, ... 2 * REACH + 1 bytes
        least = np.minimum(least[:-step], least[step:])
    first = np.append(data[1:] & 0xC0 != 0x80, True)  # the next byte starts a character
    ends, last = [], 0
    for cut in (np.flatnonzero((rolled == least) & first) + 1).tolist():
        while cut - last > MAX_CHUNK:
            last = _forced_cut(data, last)
            ends.append(last)
        if cut - last >= MIN_CHUNK:
            ends.append(cut)
            last = cut
    while len(data) - last > MAX_CHUNK:
        last = _forced_cut(data, last)
        ends.append(last)
    return ends if last == len(data) else [*ends, len(data)]


def _forced_cut(data: np.ndarray, start: int) -> int:
    end = start + MAX_CHUNK
    while data[end] & 0xC0 == 0x80:
        end -= 1
    return end


def chunks(docs: DataFrame) -> DataFrame:
    """digest, doc_id, start and end (in characters) of every chunk of ``docs``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield _chunk_rows(batch.slice(at, 256))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split, "digest long, doc_id long, start int, end int")


def _chunk_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    digests, ids, starts, ends = [], [], [], []
    for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        raw = (text or "").encode("utf-8", "replace")
        if not raw:
            continue
        data = np.frombuffer(raw, np.uint8)
        borders = [0, *cuts(data)]
        digests += [xxhash.xxh3_64_intdigest(raw[a:b])
                    for a, b in zip(borders, borders[1:], strict=False)]
        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[borders]
        ids += [doc_id] * (len(borders) - 1)
        starts.append(characters[:-1])
        ends.append(characters[1:])
    join = lambda parts: np.concatenate(parts).astype(np.int32) if parts else []
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(ids, pa.int64()),
         pa.array(join(starts), pa.int32()), pa.array(join(ends), pa.int32())],
        ["digest", "doc_id", "start", "end"])


def _passages(pieces: Column) -> Column:
    """Runs of touching (start, end) pieces with at least MIN_PASSAGE characters."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    long_enough = lambda s: s["end"] - s["start"] >= MIN_PASSAGE
    empty = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    keep = lambda done, run: F.when(long_enough(run), F.array_append(done, run)).otherwise(done)
    return F.aggregate(
        F.array_sort(pieces), F.struct(none.alias("done"), empty.alias("run")),
        lambda seen, p: F.when(p["start"] <= seen["run"]["end"], F.struct(
            seen["done"].alias("done"), F.struct(
                seen["run"]["start"].alias("start"),
                F.greatest(p["end"], seen["run"]["end"]).alias("end")).alias("run"))
        ).otherwise(F.struct(keep(seen["done"], seen["run"]).alias("done"), p.alias("run"))),
        lambda seen: keep(seen["done"], seen["run"]))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that share a passage with another document.

    Returns doc_id, ``shared`` (all passages that other documents have too, as arrays of (start,
    end) in characters) and ``later`` (those that a document with a smaller doc_id has). Documents
    without such passages have no row; what one document repeats by itself doesn't count. Null and
    empty texts have no chunks; rows that share a doc_id count as one document."""
    stored = reliable(chunks(docs), "chunks")
    repeated = stored.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    found = stored.join(repeated.select("digest", "first"), "digest")
    piece = F.struct("start", "end")
    return (found.groupBy("doc_id").agg(
        F.collect_list(piece).alias("shared"),
        F.collect_list(F.when(F.col("doc_id") != F.col("first"), piece)).alias("later"))
        .select("doc_id", _passages(F.col("shared")).alias("shared"),
                _passages(F.col("later")).alias("later")).where(F.size("shared") > 0))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every later occurrence of a repeated passage cut from ``text``."""
    later = "_later_passages"
    while later in map(str.lower, docs.columns):
        later = f"_{later}"
    found = repeated_passages(docs).select("doc_id", F.col("later").alias(later))
    starts = F.concat(F.array(F.lit(0)), F.col(f"{later}.end"))
    ends = F.concat(F.col(f"{later}.start"), F.array(F.length("text")))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(
        F.col("text"), a + 1, b - a)), "")
    joined = docs.join(found, "doc_id", "left")
    return joined.withColumn("text", F.when(F.size(later) > 0, rest).otherwise(
        F.col("text"))).select(docs.columns)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of every document: their number, characters and places."""
    docs = read_table(spark, data_dir, "documents")
    size = lambda spans: F.aggregate(spans, F.lit(0), lambda n, s: n + s["end"] - s["start"])
    none = F.array().cast("array<struct<start:int,end:int>>")
    shared, later = (F.coalesce(c, none) for c in ("shared", "later"))
    return docs.select("doc_id").distinct().join(repeated_passages(docs), "doc_id", "left").select(
        "doc_id", F.size(shared).alias("n_passages"), size(shared).alias("shared_chars"),
        size(later).alias("later_chars"), F.array_join(F.transform(
            shared, lambda s: F.concat_ws(":", s["start"], s["end"])), ",").alias("passages"))
