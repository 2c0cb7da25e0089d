"""Exact byte-pair encoding and decoding with a lower-casing vocabulary with word ends.

A word is encoded by dynamic programming over its prefixes. An automaton with suffix links lists
every vocabulary entry that ends at each position, and the last token of each prefix is the one
entry that is compatible with the last token of the prefix before it: no merge would have joined
characters across their border first. Following the stored tokens back from the end of the word
gives the ids that the merge list produces, in time linear in the length of the word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import code_point_bytes
from tarmac.sources.tables import read_table

WORD_END = "</w>"
END_MARK = "\n"  # stands for WORD_END in the automaton; no byte is written as a line feed
NEVER = float("inf")
# Words are the contractions, runs of letters, single digits and runs of other signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACE = regex.compile(r"\s+")
INFORMATION_SEPARATORS = regex.compile(r"[\x1c-\x1f]")  # white space for str.split() alone
CACHED = 250_000
TOGETHER = 200  # documents whose ids and texts a task holds at once


class WordEndBpe:
    """The vocabulary and merge list of one tokenizer file (the JSON text of the file)."""

    def __init__(self, source: str):
        stored = json.loads(source)
        vocabulary = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = {i: t for t, i in {**vocabulary, **self.special}.items()}
        self.joins, self.parts, self.made_at = {}, {}, {}  # joins: left part, right part, rank
        for rank, (left, right) in enumerate(stored["model"]["merges"]):
            pair = vocabulary[left], vocabulary[right]
            whole = vocabulary[left + right]
            self.joins.setdefault(pair[0], {})[pair[1]] = rank
            self.parts.setdefault(whole, pair)
            self.made_at.setdefault(whole, rank)
        self.vocabulary = vocabulary
        self.letters = code_point_bytes()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.edge = lru_cache(maxsize=CACHED)(self._edge)
        self.compatible = lru_cache(maxsize=CACHED)(self._compatible)
        self.words = lru_cache(maxsize=CACHED)(self._encode_bytes)
        self.chunks: dict[str, bytes] = {}

    def forget(self) -> None:
        """Empty the caches, which only save time."""
        for cache in (self.edge, self.compatible, self.words):
            cache.cache_clear()
        self.chunks.clear()

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds the vocabulary entries that end at each position. Only encoding needs it."""
        found = ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            if self._reachable(i):
                ended = token.endswith(WORD_END)
                text = token[:-len(WORD_END)] + END_MARK if ended else token
                found.add_word(text, (i, len(text)))
        found.make_automaton()
        return found

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one edge of ``token`` while it is being merged, each with
        the rank of the merge that takes it up."""
        edge, until = [(token, NEVER)], NEVER
        while token in self.parts:
            until = self.made_at[token]
            token = self.parts[token][side]
            edge.append((token, until))
        return edge

    def _crossed(self, left: int, right: int, before: float) -> bool:
        """Whether a merge of lower rank than ``before`` joins pieces across the border. Of equal
        pairs the leftmost is merged first, so a piece on the right is still free then."""
        rights = self.edge(right, 0)
        for x, x_until in self.edge(left, 1):
            joins = self.joins.get(x)
            if joins:
                until = min(x_until, before)
                for y, y_until in rights:
                    if y in joins and joins[y] < until and joins[y] <= y_until:
                        return True
        return False

    def _compatible(self, left: int, right: int) -> bool:
        return not self._crossed(left, right, NEVER)

    def _reachable(self, token: int) -> bool:
        """Whether encoding the token's own text gives the token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return (self._reachable(left) and self._reachable(right)
                and not self._crossed(left, right, self.made_at[token]))

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as one character per byte."""
        n, compatible = len(word), self.compatible
        last, starts = [None] * (n + 2), [0] * (n + 2)
        for end, (token, length) in self.endings.iter(word + END_MARK):
            stop = end + 1
            # The last character exists only together with the word's end.
            if stop == n or last[stop] is not None:
                continue
            start = stop - length
            if start == 0 or (last[start] is not None and compatible(last[start], token)):
                last[stop], starts[stop] = token, start
        ids, at = [], n + 1
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space, as 32-bit integers."""
        if chunk.isascii():
            text = chunk.lower()
            if text.isalpha():
                return self.words(text)
        else:
            text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return b"".join([self.words(word) for word in WORDS.findall(text)])

    def _encode_bytes(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        return array("i", self.encode_word(letters)).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        found = self.chunks
        chunks = SPACE.split(text) if INFORMATION_SEPARATORS.search(text) else text.split()
        try:
            return b"".join([found[c] for c in chunks])
        except KeyError:
            if len(found) > CACHED:
                found.clear()
            new = {c: self._encode_chunk(c) for c in set(chunks) if c not in found}
            found.update((c, ids) for c, ids in new.items() if len(c) < 100)
            return b"".join([found.get(c) or new.get(c, b"") for c in chunks])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers. The text of a special token is that token."""
        if "<|" not in text:
            return self._encode_plain(text)
        return b"".join(
            np.int32(self.special[part]).tobytes() if part in self.special
            else self._encode_plain(part) for part in self.split_special.split(text))

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by one space; ids outside the vocabulary are left out."""
        try:
            return " ".join([self.tokens[i] for i in ids])
        except KeyError:
            return " ".join([self.tokens[i] for i in ids if i in self.tokens])


@lru_cache(maxsize=2)
def _tokenizer(source: str) -> WordEndBpe:
    return WordEndBpe(source)


def tokenizer_file(spark: SparkSession, path: str | None = None):
    """The tokenizer file as a broadcast text (a few MB, whatever the corpus). ``path`` defaults
    to word_bpe_49k.json in the folder that the environment variable TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _lists(coded: list[bytes]) -> pa.ListArray:
    """Ids of several texts, each given as 32-bit integers."""
    offsets = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(coded), np.int32))


def encode_batches(batches: Iterable[pa.RecordBatch],
                   tokenizer: WordEndBpe) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``ids`` and ``decoded`` of each row of ``batches`` (doc_id, text). At the end the
    tokenizer's caches are emptied: the process goes on to other tasks, which need the memory."""
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            part = batch.slice(at, TOGETHER)
            coded = [tokenizer.encode(t or "") for t in part["text"].to_pylist()]
            decoded = [tokenizer.decode(np.frombuffer(c, np.int32).tolist()) for c in coded]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], _lists(coded), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"])
    tokenizer.forget()


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs`` (doc_id, text). Repeated rows
    stay, and other columns are ignored."""
    file = tokenizer_file(docs.sparkSession, path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encode_batches(batches, _tokenizer(file.value)),
        f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document its token count and the SHA-256 of its ids and of the decoded text."""
    return encode_documents(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, data_dir, "documents"))
