"""Prepare a text corpus for language-model training.

Documents of low quality, near copies and documents that repeat benchmark text are dropped,
personal data is masked, and what remains is encoded as token ids. Each stage takes the session,
the documents that the stage before it kept, and the folder of tables::

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.bpe import encode_documents
from tarmac.llm.jaccard_join import drop_similar
from tarmac.llm.personal_data import mask_personal_data
from tarmac.llm.phrase_index import drop_contaminated
from tarmac.llm.quality import keep_good
from tarmac.session import reliable
from tarmac.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    return keep_good(docs, read_table(spark, data_dir, "labels"),
                     examples=read_table(spark, data_dir, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_similar(docs, size=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which 5 % of the words or more are copied from benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", mask_personal_items),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is stored once and read by the
    next, under the shared working folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = reliable(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
