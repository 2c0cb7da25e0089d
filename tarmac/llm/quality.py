"""Score text quality by the labels of the nearest labelled documents.

A document's terms are the pairs of neighbouring bytes in its text, and how much of it repeats
the word before. A truncated singular value decomposition of labelled documents' term counts
gives a latent-semantic space of few dimensions. The labelled vectors are sent to every task;
each task computes exact cosine products of its documents with all of them, block by block, and
the nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

BYTE_PAIRS = 1024
REPEATS = 8  # terms for the share of words that repeat the word before
TERMS = BYTE_PAIRS + REPEATS
LATENT = 40
NEIGHBOURS = 15
MAX_LABELLED = 6000  # labelled documents that are kept, chosen by a hash of doc_id
BLOCK = 512
KEEP_FROM = 0.7


def term_weights(text: str) -> np.ndarray:
    """Logarithmic term counts of a whole text, scaled to length 1; zeros for an empty text."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint16)
    weights = np.zeros(TERMS, np.float32)
    if len(data) < 2:
        return weights
    pairs = (data[:-1] * np.uint16(193) + data[1:]) & np.uint16(BYTE_PAIRS - 1)
    weights[:BYTE_PAIRS] = np.log1p(np.bincount(pairs, minlength=BYTE_PAIRS) * (1000 / len(data)))
    words = text.split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words))
    weights /= np.linalg.norm(weights)
    weights[BYTE_PAIRS:] = repeated > np.arange(1, REPEATS + 1) / (REPEATS + 2)
    return weights / np.linalg.norm(weights)


@dataclass
class NeighbourVote:
    """The latent space and the labelled vectors in it."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """``terms``: the term weights of each labelled text. Without any, every score will be
        0.5."""
        mean = terms.mean(0) if len(terms) else np.zeros(TERMS, np.float32)
        centred = terms - mean
        values, axes = np.linalg.eigh(centred.T @ centred)
        axes = np.ascontiguousarray(axes[:, np.argsort(values)[::-1][:LATENT]], np.float32)
        return cls(mean, axes, _unit(centred @ axes), np.array(labels, np.float32))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among the neighbours' votes. A text without terms gets the share of
        label 1 among all labelled documents."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(texts), prior)
        if not len(self.labels):
            return scores
        for at in range(0, len(texts), BLOCK):
            terms = np.array([term_weights(t) for t in texts[at:at + BLOCK]])
            products = _unit((terms - self.mean) @ self.axes) @ self.vectors.T
            k = min(NEIGHBOURS, products.shape[1])
            nearest = np.argpartition(products, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(products, nearest, 1), 0) ** 2
            total = votes.sum(1)
            voted = (votes * self.labels[nearest]).sum(1) / np.maximum(total, 1e-9)
            known = (total > 1e-9) & terms.any(1)
            scores[at:at + BLOCK][known] = voted[known]
        return np.clip(scores, 0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def held_out(doc_id: Column) -> Column:
    """One in four documents, by a checksum of its id, never takes part in learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame,
                max_labelled: int = MAX_LABELLED) -> NeighbourVote:
    """Learn from at most ``max_labelled`` labelled documents outside the held-out part. Rows
    without a label or text don't count. Tasks reduce the texts to their term weights, so that
    only these short vectors reach the driver, however long a text is."""

    @F.arrow_udf("array<float>")
    def terms(texts: pa.Array) -> pa.Array:
        weights = np.array([term_weights(t.as_py()) for t in texts], np.float32)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * TERMS, weights.reshape(-1))

    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.where(F.length("text") > 0).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", terms("text").alias("terms"))
            .orderBy("doc_id", "terms").limit(max_labelled).toArrow())
    weights = rows["terms"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return NeighbourVote.fit(weights.reshape(-1, TERMS), rows["quality"].to_numpy())


def score_texts(model: NeighbourVote, texts: pa.Array) -> np.ndarray:
    """Scores of ``texts``, of which only one block at a time is held as Python strings."""
    return np.concatenate([np.zeros(0), *(
        model.scores([t or "" for t in texts[at:at + BLOCK].to_pylist()])
        for at in range(0, len(texts), BLOCK))])


def quality_score(text: Column, model: NeighbourVote, spark: SparkSession) -> Column:
    """Score from 0 to 1 of each text (null: like an empty text)."""
    shared = spark.sparkContext.broadcast(model)  # at most max_labelled short vectors

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(shared.value, texts), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame,
                  max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7) of every row
    of ``docs``. Repeated rows stay."""
    model = fit_quality(docs, labels, max_labelled)
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), model, docs.sparkSession).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None,
              max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.7 or more, with all their columns. ``examples``:
    documents with the texts that ``labels`` describe, if these aren't ``docs``."""
    model = fit_quality(docs if examples is None else examples, labels, max_labelled)
    return docs.where(quality_score(F.col("text"), model, docs.sparkSession) >= KEEP_FROM)


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels."""
    return score_quality(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "labels"))
