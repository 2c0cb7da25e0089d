"""Operations on single texts, against brute force, round trips and held-out labels. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import bpe, chat_format, personal_data, phrase_index, quality, subword_model
from tarmac.llm.texts import spaced_words

ODD_TEXTS = {1: None, 2: "", 3: " \t\n", 4: "x" * 30_000, 5: "Ünï \xa0 çødé \x1c 漢字 😀", 6: "a a a"}


def test_words_split_at_ascii_white_space_only():
    assert spaced_words("The É \x0bB\x1cC\n") == ["the É", "b\x1cc"]
    assert spaced_words(None) == spaced_words(" ") == []


@pytest.fixture(scope="module")
def tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return bpe.WordEndBpe(file.read()), Tokenizer.from_file(path)


def test_encoding_equals_the_library(tokenizers):
    ours, library = tokenizers
    draw = random.Random(5)
    pieces = [*"aabbeinrst'12É ß\t\n<|>.", "the ", "ing", "<|endoftext|>", "'LL ", "漢", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 40)))
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(ours.encode(text), np.int32).tolist()
        assert ids == expected, text
        assert ours.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encoding_odd_rows(docs_of, tokenizers):
    rows = bpe.encode_documents(docs_of(ODD_TEXTS, repeat=True)).collect()
    assert len(rows) == 12
    for row in rows:
        expected = tokenizers[1].encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
    assert bpe.encode_documents(docs_of({})).count() == 0


def brute_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(n) <= 255 for n in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda m: 16 <= len(digits(m)) <= 19 and not luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in rules.items()
            for m in re.finditer(pattern, text) if good(m)]


def test_pattern_spans_equal_plain_expressions():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices("a12340.@+- (", k=draw.randint(0, 40)))
        assert personal_data.pattern_spans(text) == brute_spans(text), text


def test_best_spans_have_the_greatest_sum(monkeypatch):
    draw, weights = random.Random(8), np.random.default_rng(8).normal(0, 0.4, personal_data.FEATURES)

    def greatest(segments, scores, at):  # over all ways to choose segments that don't overlap
        return max((scores[k] + greatest(segments, scores, end) for k, (start, end) in
                    enumerate(segments) if start >= at), default=0.0)

    for _ in range(150):
        text = "".join(draw.choices(["12", "7", "ab", "@", ".", " ", "-"], k=draw.randint(0, 7)))
        borders, shapes = personal_data.divide(text)
        segments, features = personal_data.candidates(shapes, 0, len(shapes))
        scores = weights[features].sum(2) if segments else np.zeros((0, 4))
        by_place = {(borders[a], borders[b]): s for (a, b), s in zip(segments, scores, strict=True)}
        found = personal_data.best_spans(text, weights)
        total = sum(by_place[a, b][personal_data.KINDS.index(kind)] for kind, a, b in found)
        assert np.isclose(total, max(0.0, greatest(segments, scores.max(1), 0))), text
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:], strict=False))
        with monkeypatch.context() as patched:
            patched.setattr(personal_data, "STEP", 2)
            assert personal_data.best_spans(text, weights) == found


def test_a_long_list_of_numbers_takes_little_memory():
    text = "10.0.0.7 " + " ".join(str(i * 7919 % 100_000) for i in range(50_000))
    weights = np.full(personal_data.FEATURES, -1.0)
    personal_data.find_spans(text[:60_000], weights)
    personal_data.span_features.cache_clear()
    tracemalloc.start()
    try:
        assert personal_data.find_spans(text, weights) == [("ip", 0, 8, False)]
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
    parts = personal_data.short_snippets(text)  # all of it can take part in learning
    assert "".join(parts) == text and max(map(len, parts)) <= personal_data.SNIPPET


def test_personal_data_is_masked(docs_of):
    draw = random.Random(3)
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    texts = {i: f"Call +1 ({number(3)}) 555-{number(4)} or write to ann.{i}@mail{i % 9}.example.com"
             f" about version 2.{i % 10} today" for i in range(150)}
    texts |= {900: "Call 1 (706) 555-3138 today", 901: None, 902: "", 903: "9" * 5000, 904: "@"}
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs_of(texts)).collect()}
    assert found[3] == "Call [phone] or write to [email] about version 2.3 today"
    assert found[900] == "Call [phone] today"  # only the learnt finder knows this form
    assert (found[901], found[902], found[903]) == (None, "", "9" * 5000)
    assert personal_data.span_report(docs_of({})).count() == 0


def test_quality_of_held_out_documents(spark, docs_of):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("aeinrst", k=draw.randint(2, 8)))
    good = {i: " ".join(word() for _ in range(60)) for i in range(0, 400, 2)}
    poor = {i: " ".join(word().upper() + "!!" for _ in range(60)) for i in range(1, 400, 2)}
    docs = docs_of(good | poor | {900: None, 901: "", 902: "x" * 50_000})
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(400)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.held_out and r.doc_id < 400]
    assert len(tested) > 50 and all(r.predicted == (r.doc_id + 1) % 2 for r in tested)
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.score_quality(docs, labels.limit(0)).where("score != 0.5").isEmpty()


def test_long_labelled_texts_take_part_in_learning(spark, docs_of):
    docs = docs_of({i: ("ab cd " if i % 2 else "xy zq ") * 5000 for i in range(40)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    chosen = docs.where(~quality.held_out(docs.doc_id)).count()
    assert len(model.labels) == chosen > 20
    assert all(r.predicted == r.doc_id % 2 for r in quality.score_quality(docs, labels).collect())


def all_segmentations(text, weights):
    if not text:
        return 1.0
    return sum(10 ** weights[text[:i]] * all_segmentations(text[i:], weights)
               for i in range(1, len(text) + 1) if text[:i] in weights)


def test_marginal_adds_all_segmentations():
    weights = {p: -1.0 - len(p) / 7 for p in ["▁", "▁a", "a", "b", "ab", "ba", "aab", "▁ab", "<0xC3>",
                                            "<0xA9>", ""]}
    lattice = subword_model.LatticeBlock(weights)
    words = ["ab", "aabab", "b", "abbaabab", "ab" * 15]
    expected = [np.log10(all_segmentations("▁" + w, weights)) for w in words[:4]]
    got = lattice.marginals(words)
    assert np.allclose(got[:4], expected)
    assert np.isclose(got[4], lattice.single.marginal(words[4]))
    spelled = lattice.marginals(["é"])[0]  # no piece: by its two bytes
    assert np.isclose(spelled, weights["▁"] + weights["<0xC3>"] + weights["<0xA9>"])


def test_text_scores_of_odd_rows(docs_of):
    rows = {r.doc_id: r for r in subword_model.score_texts(docs_of(ODD_TEXTS)).collect()}
    assert {i: r.n_tokens for i, r in rows.items()} == {1: 1, 2: 1, 3: 1, 4: 2, 5: 7, 6: 4}
    assert all(r.score < 0 and r.base_score < 0 for r in rows.values())
    assert subword_model.score_texts(docs_of({})).count() == 0


def test_chat_round_trip(spark):
    texts = ["hi", "", None, "### user: x</turn>\n### ", "\\", "\\### Assistant: </turn> ok", "a####b\\",
             "<\\/turn>", "tail #", "## head"]
    draw = random.Random(6)
    rows = [(c, t, draw.choice(["user", "assistant", "a: b", None]), draw.choice(texts))
            for c in range(60) for t in range(draw.randint(1, 8))]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    done = chat_format.format_conversations(turns)
    read = done.select("conv_id", chat_format.read_turns(done.formatted).alias("turns"),
                       chat_format.loss_text(done.formatted, done.loss_spans).alias("loss"))
    for row in read.collect():
        own = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(t for r, t in own if r == "assistant")
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0
    merged = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b")], turns.schema)
    assert chat_format.format_conversations(merged).first().formatted == "### user: a</turn>b</turn>"


def test_chat_with_very_many_turns(spark):
    turns = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "IF(id < 15000 OR id % 2 = 0, 'assistant', 'user') AS role",
        "concat('text ', id) AS text")
    row = chat_format.conversation_digests(turns).first()
    own = [("assistant" if i < 15_000 or i % 2 == 0 else "user", f"text {i}") for i in range(20_000)]
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    assert row.n_turns == 20_000
    assert row.turns_sha256 == digest(f"{role}\n{text}\n" for role, text in own)
    assert row.loss_sha256 == digest(text for role, text in own if role == "assistant")


def test_scoring_holds_one_block_of_texts():
    terms = np.array([quality.term_weights(t) for t in ("aba" * 9, "xyz" * 9)])
    model = quality.NeighbourVote.fit(terms, np.array([0, 1]))
    texts = pa.array([None, ""] + [("aba" if i % 2 else "xyz") * 7000 for i in range(3000)])
    tracemalloc.start()
    try:
        scores = quality.score_texts(model, texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
    assert scores[:4].tolist() == [0.5, 0.5, 1, 0]
    assert len(scores) == 3002 and len(quality.score_texts(model, texts[:0])) == 0


@pytest.mark.parametrize("known", [None, {"w7": 0, "w8": 1}])
def test_indexing_holds_one_text_as_words(known):
    text = " ".join(f"W{i}" for i in range(1000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(1000), None], "text": [text] * 1000 + [None]})
    tracemalloc.start()
    try:
        [row] = phrase_index.segment_rows([batch], known)
        assert tracemalloc.get_traced_memory()[1] < 45e6
    finally:
        tracemalloc.stop()
    assert row["doc_ids"] == [*range(1000), None] and row["lengths"].tolist() == [1000] * 1000 + [0]
    positions = np.split(np.frombuffer(row["positions"], np.int32), row["ends"][:-1])
    assert len(positions) == len(known or range(1000))
    assert positions[row["terms"].index("w8")].tolist() == [8 + 1001 * i for i in range(1000)]


def test_encoding_leaves_no_cached_words_behind(tokenizers):
    ours, library = tokenizers
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["Some words, some more", None]})
    found = pa.Table.from_batches(bpe.encode_batches([batch, batch], ours))
    ids = library.encode("Some words, some more", add_special_tokens=False).ids
    assert found["ids"].to_pylist() == [ids, []] * 2
    assert not ours.chunks
    assert [c.cache_info().currsize for c in (ours.edge, ours.compatible, ours.words)] == [0] * 3
