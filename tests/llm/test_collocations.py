"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from tarmac.llm import collocations

COLUMNS = "text string, lang string, phrase string, n long, words long"


def plain(rows: list[tuple], longest: int, least: int, inside: int, best: int) -> set[tuple]:
    counts, totals = {}, Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            found = counts.setdefault(lang or "und", Counter())
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1)
                         for i in range(len(words) - n + 1))
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            score, k = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k)
                           for k in range(1, len(p)))
            held = any(100 * b >= inside * a for q, b in candidates.items() if len(q) > len(p)
                       and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not held:
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:best])}
    return out


def made_up_rows() -> list[tuple]:
    draw = random.Random(4)
    words = ["the", "The", "of", "new", "york", "city", "é", "ÉA", "a b", "x-1", "hello", "😀", "ﬀ"]
    line = lambda n: "".join(draw.choice(words) + draw.choice(["", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"])
                             for _ in range(n))
    rows = [(line(draw.randint(1, 60)), draw.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [("new york city " * 30, "en"), (None, "en"), ("", "xx"), ("?!", None), ("\u001c", "de"),
                   ("one two three four five " * 4000, "long")] + rows[:20]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "p", 1, 2) for r in rows], COLUMNS).repartition(5)
    for longest, least, inside, best in [(3, 10, 50, 2000), (2, 3, 50, 7), (4, 5, 80, 30)]:
        got = {tuple(r) for r in
               collocations.collocations(docs, longest, least, inside, best).collect()}
        assert got == plain(rows, longest, least, inside, best)
        assert len(got) > 20


def test_texts_are_counted_in_slices(monkeypatch):
    batch = pa.record_batch({"text": ["abc", None, "de", "f" * 50, "ghijkl", ""]})
    monkeypatch.setattr(collocations, "TOGETHER", 6)
    parts = [b["text"].to_pylist() for b in collocations._slices(iter([batch, batch.slice(0, 0)]))]
    assert parts == [["abc", None, "de"], ["f" * 50], ["ghijkl", ""]]


def test_no_documents_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0
