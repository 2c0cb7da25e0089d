"""Score texts by a unigram model over subword pieces, summed over all segmentations.

Each word opens with a word mark and can be spelled by many sequences of vocabulary pieces. A
lattice holds them all; a forward recursion in log space adds their probabilities, so a word's
score is its marginal probability and no single segmentation is preferred. The pieces come from
an existing vocabulary, in whose order the first weights follow Zipf's law. One pass over the
corpus then replaces these by smoothed counts of the pieces in the best segmentation of every
training word.

A word's scores are computed once, not once per document. Words that make up at least one in
``FREQUENT_SHARE`` training tokens number at most that many, so they are sent to every task; all
others are joined by word.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import spaced_words
from tarmac.session import reliable
from tarmac.sources.tables import read_table

WORD_MARK = "▁"
END = ""  # the piece, and the word, that ends a text
BYTE = re.compile("<0x[0-9A-F]{2}>")
BLOCK_CHARS = 18  # longer words are walked one by one
FACTOR = np.uint64(0x9E3779B97F4A7C15)
POWERS = FACTOR ** np.arange(BLOCK_CHARS + 2, dtype=np.uint64)
MIXED = np.random.default_rng(1).integers(0, 2 ** 63, 1 << 16, dtype=np.uint64)
TOP_BITS = np.uint64(44)
FREQUENT_SHARE = 50_000
LONGEST_SENT = 64  # characters of a word that is sent to every task


def held_out(doc_id: Column) -> Column:
    """One in seven documents, by a checksum of its id, never takes part in learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def read_pieces(path: str | None = None) -> dict[str, float]:
    """First log10 weight of each piece of a SentencePiece vocabulary, by its place in it. Control
    pieces are left out; single bytes keep their names, such as <0x41>. ``path`` defaults to
    piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    stored = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(stored.get_piece_size())
           if not (stored.is_control(i) or stored.is_unknown(i))
           and WORD_MARK not in stored.id_to_piece(i)[1:]]
    # Single characters come last in the vocabulary though they are frequent: all pieces are
    # ranked by length first.
    ranked = sorted(ids, key=lambda i: (len(stored.id_to_piece(i)) > 1, -stored.get_score(i)))
    weights = {stored.id_to_piece(i): 1 / (rank + 50) for rank, i in enumerate(ranked)}
    weights[END] = 1 / 200
    total = math.log10(sum(weights.values()))
    return {piece: math.log10(w) - total for piece, w in weights.items()}


class Lattice:
    """Segmentations of words into pieces with log10 weights. An automaton lists the pieces that
    end at each character."""

    def __init__(self, weights: dict[str, float]):
        self.weights = {p: w * math.log(10) for p, w in weights.items()}
        self.pieces = ahocorasick.Automaton()
        for piece, weight in self.weights.items():
            if piece and not BYTE.fullmatch(piece):
                self.pieces.add_word(piece, (len(piece), weight))
        self.pieces.make_automaton()

    def _bytes(self, character: str) -> list[str]:
        return [f"<0x{b:02X}>" for b in character.encode("utf-8", "replace")]

    def _arcs(self, text: str) -> list[tuple[int, tuple[int, float]]]:
        """(last character, (length, weight)) of each arc, by last character. A character that is
        no piece itself is spelled by its bytes."""
        arcs = list(self.pieces.iter(text))
        spelled = [(i, (1, sum(self.weights.get(b, -20.0) for b in self._bytes(c))))
                   for i, c in enumerate(text) if c not in self.weights]
        return sorted(arcs + spelled) if spelled else arcs

    def marginal(self, word: str) -> float:
        """Log10 of the summed probability of all segmentations of a word."""
        text = WORD_MARK + word
        forward, at, paths = [0.0], 0, []
        for last, (length, weight) in self._arcs(text):
            if last != at:
                forward.append(_log_sum(paths))
                at, paths = last, []
            paths.append(forward[last + 1 - length] + weight)
        return _log_sum(paths) / math.log(10)

    def best(self, word: str) -> list[str]:
        """The pieces of the most probable segmentation."""
        text = WORD_MARK + word
        best, came = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        for last, (length, weight) in self._arcs(text):
            score = best[last + 1 - length] + weight
            if score > best[last + 1]:
                best[last + 1], came[last + 1] = score, last + 1 - length
        pieces, end = [], len(text)
        while end:
            piece = text[came[end]:end]
            pieces += [piece] if piece in self.weights else self._bytes(piece)
            end = came[end]
        return pieces


class LatticeBlock:
    """The lattices of many words of one length, walked together: a rolling hash finds the piece
    between any two characters for all words at once."""

    def __init__(self, weights: dict[str, float]):
        self.single = Lattice(weights)
        by_length: dict[int, list[str]] = {}
        for piece in weights:
            if piece and not BYTE.fullmatch(piece):
                by_length.setdefault(len(piece), []).append(piece)
        by_hash = {int(h): p for pieces in by_length.values()
                   for h, p in zip(_hashes(_codes(pieces))[:, -1], pieces, strict=True)}
        self.hashes = np.array(sorted(by_hash), np.uint64)
        self.names = [by_hash[int(h)] for h in self.hashes]
        self.weights = np.array([self.single.weights[n] for n in self.names])
        self.longest = max(map(len, self.names))
        self.maybe = np.zeros(1 << 20, bool)  # most stretches are no piece: a quick first test
        self.maybe[self.hashes >> TOP_BITS] = True

    def _groups(self, words: list[str]) -> Iterator[np.ndarray]:
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            if length <= BLOCK_CHARS:
                yield np.flatnonzero(lengths == length)

    def _arcs(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, ...]]:
        """(start, end, rows, pieces, weights): the rows in which a piece, or a character spelled
        by its bytes (piece -1), lies between two places."""
        hashes, size = _hashes(codes).T.copy(), codes.shape[1]
        characters, place = np.unique(codes, return_inverse=True)
        spelled = np.array([
            0.0 if (c := chr(code)) in self.single.weights
            else sum(self.single.weights.get(b, -20.0) for b in self.single._bytes(c))
            for code in characters.tolist()])[place.reshape(codes.shape)].T
        for end in range(1, size + 1):
            if (rows := np.flatnonzero(spelled[end - 1])).size:
                yield end - 1, end, rows, np.full(len(rows), -1), spelled[end - 1, rows]
            for start in range(max(0, end - self.longest), end):
                wanted = hashes[end] - hashes[start] * POWERS[end - start]
                rows = np.flatnonzero(self.maybe[wanted >> TOP_BITS])
                wanted = wanted[rows]
                piece = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                same = self.hashes[piece] == wanted
                if same.any():
                    yield start, end, rows[same], piece[same], self.weights[piece[same]]

    def marginals(self, words: list[str]) -> np.ndarray:
        """Log10 marginal probability of each word."""
        found = np.array([self.single.marginal(w) if len(w) > BLOCK_CHARS else 0.0
                          for w in words])
        for group in self._groups(words):
            codes = _codes([WORD_MARK + words[i] for i in group])
            forward = np.full((codes.shape[1] + 1, len(group)), -np.inf)
            forward[0] = 0
            for start, end, rows, _, weight in self._arcs(codes):
                forward[end, rows] = np.logaddexp(
                    forward[end, rows], forward[start, rows] + weight)
            found[group] = forward[-1] / math.log(10)
        return found

    def count_pieces(self, words: list[str], counts: np.ndarray, into: Counter) -> None:
        """Add the pieces of each word's most probable segmentation, ``counts`` times."""
        for word, n in zip(words, counts.tolist(), strict=True):
            if len(word) > BLOCK_CHARS:
                for piece in self.single.best(word):
                    into[piece] += n
        for group in self._groups(words):
            codes = _codes([WORD_MARK + words[i] for i in group])
            rows, size = np.arange(len(group)), codes.shape[1]
            best = np.full((size + 1, len(group)), -np.inf)
            best[0] = 0
            came, used = np.zeros((2, size + 1, len(group)), np.int32)
            for start, end, there, piece, weight in self._arcs(codes):
                score = best[start, there] + weight
                better = score > best[end, there]
                there = there[better]
                best[end, there] = score[better]
                came[end, there], used[end, there] = start, piece[better]
            at, times = np.full(len(group), size), counts[group]
            while at.any():
                live = at > 0
                piece = used[at, rows][live]
                total = np.bincount(piece[piece >= 0], times[live][piece >= 0])
                for k in np.flatnonzero(total):
                    into[self.names[k]] += int(total[k])
                for row in rows[live][piece < 0]:
                    for b in self.single._bytes(chr(codes[row, at[row] - 1])):
                        into[b] += int(times[row])
                at = came[at, rows]


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row each."""
    data = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(data, np.uint32).reshape(len(words), -1)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix, modulo 2 ** 64."""
    hashes = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * FACTOR + MIXED[codes[:, i] & 0xFFFF] + codes[:, i]
    return hashes


def _log_sum(paths: list[float]) -> float:
    if len(paths) == 1:
        return paths[0]
    top = max(paths)
    return top + math.log(sum([math.exp(p - top) for p in paths]))


def word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct word of ``docs`` with its count in the documents to learn from (0: only
    held-out documents have it)."""
    words = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+")
    learnt = F.when(held_out(F.col("doc_id")), 0).otherwise(1).cast("long")
    return (docs.select(learnt.alias("learnt"), F.explode(words).alias("word"))
            .where("word != ''").groupBy("word").agg(F.sum("learnt").alias("count")))


def learn_pieces(counts: DataFrame, texts: int, weights: dict[str, float]) -> dict[str, float]:
    """Log10 probabilities of the pieces, from their counts in the best segmentations of all
    counted words and the number of texts."""
    first = counts.sparkSession.sparkContext.broadcast(weights)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, found = LatticeBlock(first.value), Counter()
        for batch in batches:
            lattice.count_pieces(batch["word"].to_pylist(), batch["count"].to_numpy(), found)
        yield pa.RecordBatch.from_pydict(
            {"piece": pa.array(found.keys(), pa.string()),
             "n": pa.array(found.values(), pa.int64())})

    used = counts.where("count > 0").mapInArrow(count, "piece string, n long")
    found = {r.piece: r.n for r in used.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    found[END] = texts
    total = sum(found.values()) + len(weights)
    return {piece: math.log10((found.get(piece, 0) + 1) / total) for piece in weights}


def word_scores(counts: DataFrame, tokens: int, distinct: int,
                weights: dict[str, float]) -> DataFrame:
    """``counts`` with the smoothed log10 frequency (``base``) and the marginal log10 probability
    (``marginal``) of each word."""
    shared = counts.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = LatticeBlock(shared.value)
        for batch in batches:
            marginal = pa.array(lattice.marginals(batch["word"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, marginal],
                                             ["word", "count", "base", "marginal"])

    base = F.log10((F.col("count") + 1) / F.lit(float(tokens + distinct + 1)))
    return counts.select("word", "count", base.alias("base")).mapInArrow(
        score, "word string, count long, base double, marginal double")


def score_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text).

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that the learnt
    documents have), train_tokens, base_score (log10 probability by smoothed word counts) and
    score (log10 probability by the subword model). A null or empty text has only the end. Rows
    that share a doc_id count as parts of one document: their figures are added up. An empty
    table gives no rows."""
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = reliable(word_counts(docs).repartition(tasks), "word_counts")
    texts = docs.where(~held_out(F.col("doc_id"))).count()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"),
                       F.count_if(F.col("count") > 0).alias("distinct")).first()
    tokens, distinct = total.tokens + texts, total.distinct + (texts > 0)
    weights = learn_pieces(counts, texts, read_pieces(vocabulary))
    scores = reliable(word_scores(counts, tokens, distinct, weights), "word_scores")
    frequent = (F.col("count") >= max(2.0, tokens / FREQUENT_SHARE)) & (
        F.length("word") <= LONGEST_SENT)
    sent = spark.sparkContext.broadcast(
        {r.word: (r.base, r.marginal) for r in scores.where(frequent).collect()})

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base:double,marginal:double,"
                 "others:array<string>>")
    def part(texts: pa.Array) -> pa.Array:
        get, rows = sent.value.get, []
        for text in texts.to_pylist():
            words = spaced_words(text)
            found = [get(w) for w in words]
            others = [w for w, f in zip(words, found, strict=True) if f is None]
            known = [f for f in found if f is not None]
            rows.append((len(words), len(known), math.fsum([f[0] for f in known]),
                         math.fsum([f[1] for f in known]), others))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["n_tokens", "n_known", "base", "marginal", "others"])

    parts = reliable(docs.select("doc_id", part("text").alias("part")).select("doc_id", "part.*"),
                     "frequent_word_scores")
    others = (parts.select("doc_id", F.explode("others").alias("word"))
              .join(scores.where(~frequent), "word")
              .select("doc_id", F.lit(0).alias("n_tokens"),
                      (F.col("count") > 0).cast("long").alias("n_known"), "base", "marginal"))
    end_base = math.log10((texts + 1) / (tokens + distinct + 1))
    ends = parts.select("doc_id", F.col("n_tokens") + 1, F.col("n_known") + int(texts > 0),
                        F.col("base") + end_base, F.col("marginal") + weights[END])
    return ends.union(others).toDF("doc_id", "n_tokens", "n_known", "base", "marginal").groupBy(
        "doc_id").agg(
        F.first(held_out(F.col("doc_id"))).alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("marginal").alias("score"))


def run_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document."""
    return score_texts(read_table(spark, data_dir, "documents"))
