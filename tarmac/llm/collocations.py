"""Collocations: phrases whose words occur together far more often than their parts do alone.

Only the longest windows of words are counted: each word with the words that follow it, padded
where its piece of text ends. The counts of shorter phrases and of single words are sums over the
windows that begin with them, which one rollup gives, so that no text is cut into phrases of each
length in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import reliable
from tarmac.sources.tables import read_table

BREAKS = r"[.,;:!?\n-\r]"  # a phrase doesn't reach over these
PAD = "."  # stands where a window reaches over the end of its piece; no word can hold it
SLOTS = 16  # parts into which the windows of one first word are split, by their second words
TOGETHER = 6_000_000  # bytes of text whose windows a task counts together
COUNT = "decimal(18,0)"  # products of two counts and a million are exact in 38 digits


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about TOGETHER bytes of text at most, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // TOGETHER
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _padded_windows(batch: pa.RecordBatch, longest: int) -> pa.RecordBatch:
    """The distinct windows of some texts (lang, text). Those of one lang and first word w1 that occur
    n times share a row for each slot of their second words, and ``rests`` lists their other words."""
    ends = f" {PAD}" * (longest - 1) + " "
    text = pc.ascii_lower(pc.fill_null(batch["text"], ""))
    text = pc.binary_join_element_wise(
        pc.replace_substring_regex(text, BREAKS, ends), ends.rstrip(), "")
    text = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(text))
    lengths, words = pc.list_value_length(text).to_numpy(), pc.list_flatten(text).dictionary_encode()
    codes, spelt = words.indices.to_numpy(), words.dictionary
    starts = np.flatnonzero(codes != pc.index(spelt, PAD).as_py())
    langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy().astype(np.int64), lengths)[starts]
    key, top = lang, len(langs.dictionary)
    for i in range(longest):
        if top * len(spelt) >= 2 ** 63:
            seen, key = np.unique(key, return_inverse=True)
            top = len(seen)
        key, top = key * len(spelt) + codes[starts + i], top * len(spelt)
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    # With two words, all windows of a first word stay together.
    slot = np.array([crc32(w) % SLOTS if longest > 2 else 0
                     for w in spelt.cast(pa.binary()).to_pylist()], np.int64)[codes[starts[at] + 1]]
    group = (lang[at] * len(spelt) + codes[starts[at]]) * SLOTS + slot
    order = np.lexsort((n, group))
    at, n, group = at[order], n[order], group[order]
    heads = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(n, prepend=0))
    rests = pc.binary_join_element_wise(
        *(spelt.take(pa.array(codes[starts[at] + i])) for i in range(1, longest)), " ")
    cuts = pa.array(np.append(heads, len(n)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang[at[heads]])),
         spelt.take(pa.array(codes[starts[at[heads]]])), pa.array(slot[order][heads]),
         pa.array(n[heads]), pc.binary_join(pa.ListArray.from_arrays(cuts, rests), "\t")],
        ["lang", "w1", "slot", "n", "rests"])


def count_windows(docs: DataFrame, longest: int) -> DataFrame:
    """Windows of ``longest`` words per lang: lang, w1, slot, rest (the other words) and n. Each task
    adds up its own windows; those with the same two first words then lie in one partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield _padded_windows(batch, longest)

    found = docs.select(F.col("lang").cast("string"), "text").mapInArrow(
        count, "lang string, w1 string, slot long, n long, rests string")
    return (found.repartition("lang", "w1", "slot")
            .select("lang", "w1", "slot", F.explode(F.split("rests", "\t")).alias("rest"), "n")
            .groupBy("lang", "w1", "slot", "rest").agg(F.sum("n").alias("n")))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase and n of each phrase of up to ``longest`` words that occurs ``least`` times or
    more. The empty phrase has the number of all words of its lang."""
    windows, often = count_windows(docs, longest), F.col("n") >= least
    whole = windows.where(F.when(often, ~F.col("rest").endswith(PAD))).select(
        "lang", F.concat_ws(" ", "w1", "rest").alias("phrase"), "n")
    names = [f"w{i + 1}" for i in range(longest - 1)]
    first = windows.select("lang", "slot", "n", "w1", *(
        F.split_part("rest", F.lit(" "), F.lit(i + 1)).alias(w) for i, w in enumerate(names[1:])))
    # First words that are too rare together count only towards shorter phrases.
    first = (first.groupBy("lang", "slot", *names).agg(F.sum("n").alias("n"))
             .withColumn(names[-1], F.when(often, F.col(names[-1])).otherwise(PAD))
             .groupBy("lang", *names).agg(F.sum("n").alias("n")))
    # The words that the rollup leaves out are null.
    shorter = first.rollup("lang", *names).agg(F.sum("n").alias("n")).select(
        "lang", F.array_compact(F.array(*names)).alias("words"), "n").where(
        "lang IS NOT NULL").where((F.size("words") == 0) | often & ~F.array_contains("words", PAD))
    return whole.union(shorter.select("lang", F.array_join("words", " "), "n"))


def _part(at: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", at, length), " ")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more (lang, phrase, a) with l, r and score of its lowest-scoring
    cut in two; of equal scores the earliest cut counts."""
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("in_all"))
    size = F.size("words")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), _part(F.lit(1), k).alias("left"), _part(k + 1, size - k).alias("right")))
    cut = phrases.where(size > 1).select(
        "lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        cut = (cut.withColumnRenamed(side, "part").join(counts, ["lang", "part"])
               .drop("part").withColumnRenamed("in_all", name))
    a, l, r = (f"CAST({c} AS {COUNT})" for c in "alr")
    cut = cut.withColumn("score", F.expr(f"(1000000 * ({a} * {a})) DIV ({l} * {r})"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("lowest")
    return cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")


def longer_counts(phrases: DataFrame) -> DataFrame:
    """lang, phrase and longer: the greatest count of a phrase that holds this one and more."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda at: F.transform(
        F.sequence(F.lit(2), F.least(size - at + 1, size - 1)), lambda n: _part(at, n))))
    return (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each lang in ``docs`` (text, lang).

    The letters A-Z count as a-z. Words lie between spaces and tabs; a phrase stays within a piece
    between signs of punctuation or line ends, and occurs ``least`` times or more. Its score is a
    million times a * a / (l * r), rounded down, where a, l and r count the phrase and its two parts;
    of all cuts in two the lowest score counts. A phrase is left out if a longer one of this kind that
    holds it occurs in at least ``inside`` % of its places.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the lang) and score. Equal scores
    are ranked by a, then by phrase. Rows without a lang count as 'und', a null text is empty, and
    repeated rows count each time."""
    counts = reliable(phrase_counts(docs, longest, least), "phrase_counts")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    phrases = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    scored = score_cuts(phrases).join(longer_counts(phrases), ["lang", "phrase"], "left")
    kept = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
