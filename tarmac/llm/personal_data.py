"""Find personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Two finders work together. Fixed patterns find the well-formed items. A semi-Markov conditional
random field adds items that the patterns miss, such as phone numbers without a plus sign, card
numbers with a wrong check digit or addresses broken by spaces: features of a whole span score
each candidate segment, and dynamic programming over segments of bounded length chooses borders
and kinds together. The field learns from the patterns' own finds in a bounded sample of
snippets, and from the same finds rewritten in the looser forms. What a pattern finds always
stays; a learnt span is added only where it overlaps none of those.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<kind:string,start:int,end:int,learnt:boolean>>"

# Repeats end in ++ so that a match of millions of characters stores no places to go back to.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

CLUE = re.compile(r"[0-9@]+")
PIECE = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
MARGIN = 24  # characters of context on either side of a clue
MAX_PIECES = 16  # pieces in one segment
FEATURES = 1 << 14
SAMPLE = 600  # snippets that the field learns from
SNIPPET = 200  # longer stretches are divided into snippets of at most so many characters
STEP = 512  # pieces of a text whose segments are scored at once
EPOCHS = 5


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    for host in EMAIL_HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < host.start():
            found.append((start, host.end()))
            free = host.end()
    return found


def ip_addresses(text: str) -> list[tuple[int, int]]:
    """Every four numbers of a dotted row, from its start, are one candidate."""
    found = []
    for row in DOTTED_NUMBERS.finditer(text):
        numbers, at = row[0].split("."), row.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in four):
                found.append((at, end))
            at = end + 1
    return found


def card_numbers(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CARD.finditer(text)
            if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19
            and passes_luhn(digits)]


def phone_numbers(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]


FINDERS = dict(zip(KINDS, (emails, ip_addresses, card_numbers, phone_numbers), strict=True))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *span) for kind, find in FINDERS.items() for span in find(text)]


def snippets(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and at signs, in which personal data can lie."""
    found: list[list[int]] = []
    for clue in CLUE.finditer(text):
        start, end = max(0, clue.start() - MARGIN), min(len(text), clue.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(start, end) for start, end in found]


@lru_cache(maxsize=50_000)
def span_features(shape: str, before: str, after: str) -> np.ndarray:
    """Hashed features of a whole span, one row per kind. ``shape`` has a 9 for each digit and
    an a for each run of letters; ``before`` and ``after`` are the shapes beside it."""
    digits = shape.count("9")
    groups = tuple(len(g) for g in re.findall("9+", shape))
    signs = "".join(sorted(set(shape) - {"9", "a"}))
    values = (
        ("bias",), ("digits", min(digits, 24)), ("signs", signs), ("ends", shape[0], shape[-1]),
        ("letters", shape.count("a"), "@" in shape), ("groups", min(len(groups), 9), signs),
        ("longest", min(max(groups, default=0), 20), "a" in shape),
        ("beside", before, after), ("digits and letters", digits > 7, "a" in shape, signs))
    return np.array([[_bucket(f"{kind}{v}") for v in values] for kind in KINDS])


def _bucket(feature: str) -> int:
    """A hash that is equal in every process."""
    value = 2166136261
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value % FEATURES


@lru_cache(maxsize=10_000)
def _shape(piece: str) -> str:
    return "9" * min(len(piece), 24) if piece[0] in "0123456789" else \
        "a" if piece.isalpha() else " " if piece.isspace() else piece


def divide(text: str) -> tuple[array, list[str]]:
    """The borders of the pieces of a text, and each piece's shape."""
    borders, shapes = array("i", [0]), []
    for piece in PIECE.finditer(text):
        borders.append(piece.end())
        shapes.append(_shape(piece[0]))
    return borders, shapes


def candidates(shapes: list[str], start: int, stop: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The segments that begin in ``shapes[start:stop]``, as (first piece, end piece), and their
    features."""
    segments, rows = [], []
    for i in range(start, min(stop, len(shapes))):
        if shapes[i] == " " or shapes[i] in ",;:!?)\"'":
            continue
        shape, clued = "", False
        for j in range(i, min(i + MAX_PIECES, len(shapes))):
            shape += shapes[j]
            clued = clued or shapes[j][0] in "9@"
            if clued and shapes[j][0] in "9a":
                segments.append((i, j + 1))
                rows.append(span_features(shape, shapes[i - 1][0] if i else " ",
                                          shapes[j + 1][0] if j + 1 < len(shapes) else " "))
    return segments, np.array(rows) if rows else np.zeros((0, len(KINDS), 1), np.int64)


def best_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The best division of a text into segments: (kind, start, end) in characters.

    Only the segments of STEP pieces are held at a time; for all others one score, one start and
    one kind for each piece are enough, so that a list of millions of numbers takes little room."""
    borders, shapes = divide(text)
    size = len(shapes)
    best, chosen = array("d", bytes(8 * (size + 1))), array("i", [-1]) * (size + 1)
    chosen_kind = bytearray(size + 1)
    done = 0  # best[:done + 1] is final

    def settle(end: int) -> None:
        nonlocal done
        while done < end:
            done += 1
            if best[done - 1] >= best[done]:  # a piece outside every entity scores 0
                best[done], chosen[done] = best[done - 1], -1

    for at in range(0, size, STEP):
        segments, features = candidates(shapes, at, at + STEP)
        if not segments:
            continue
        scores = weights[features].sum(2)
        kinds, tops = scores.argmax(1), scores.max(1)
        for k in np.flatnonzero(tops > 0).tolist():
            start, end = segments[k]
            settle(start)
            if (score := best[start] + tops[k]) > best[end]:
                best[end], chosen[end], chosen_kind[end] = score, start, kinds[k]
    settle(size)
    found, at = [], size
    while at:
        if (start := chosen[at]) < 0:
            at -= 1
            continue
        found.append((KINDS[chosen_kind[at]], borders[start], borders[at]))
        at = start
    return found[::-1]


class Lattice:
    """All candidate segments of one short snippet, for learning."""

    def __init__(self, text: str):
        self.borders, shapes = divide(text)
        self.size = len(shapes)
        self.segments, self.features = candidates(shapes, 0, self.size)

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each segment and kind, by forward and backward sums."""
        scores = np.exp(np.clip(weights[self.features].sum(2), -30, 30))
        total = scores.sum(1).tolist()
        forward, backward = [1.0] + [0.0] * self.size, [0.0] * self.size + [1.0]
        ends: dict[int, list[int]] = {}
        starts: dict[int, list[int]] = {}
        for k, (start, end) in enumerate(self.segments):
            ends.setdefault(end, []).append(k)
            starts.setdefault(start, []).append(k)
        for i in range(1, self.size + 1):
            forward[i] = forward[i - 1] + sum(
                forward[self.segments[k][0]] * total[k] for k in ends.get(i, ()))
        for i in range(self.size - 1, -1, -1):
            backward[i] = backward[i + 1] + sum(
                backward[self.segments[k][1]] * total[k] for k in starts.get(i, ()))
        around = np.array([forward[a] * backward[b] for a, b in self.segments])
        return scores * around[:, None] / forward[-1]


def looser_form(kind: str, item: str) -> str:
    """The item as people also write it, which the patterns miss."""
    if kind == "phone":
        return item[1:]
    if kind == "email":
        return item.replace("@", " @ ")
    if kind == "card":
        digits = NOT_DIGIT.sub("", item)
        return digits[:-1] + str((int(digits[-1]) + 1) % 10)
    return item


def training_examples(texts: list[str]) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Snippets with their labelled spans. A snippet with a number that looks like a card but
    fails its check is left out: it is no proof either way."""
    examples = []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: s[1])
        cards = [m for m in CARD.finditer(text) if len(NOT_DIGIT.sub("", m[0])) >= 12]
        if any(a[2] > b[1] for a, b in zip(spans, spans[1:], strict=False)) or any(
                all(m.end() <= s or m.start() >= e for _, s, e in spans) for m in cards):
            continue
        examples.append((text, spans))
        if spans:
            changed, moved, at = "", [], 0
            for kind, start, end in spans:
                changed += text[at:start]
                item = looser_form(kind, text[start:end])
                moved.append((kind, len(changed), len(changed) + len(item)))
                changed, at = changed + item, end
            examples.append((changed + text[at:], moved))
    return examples


def train(texts: list[str]) -> np.ndarray:
    """Weights of the field, by stochastic gradient ascent on the labels' log-likelihood."""
    prepared = []
    for text, spans in training_examples(texts):
        lattice = Lattice(text)
        place = {(lattice.borders[a], lattice.borders[b]): k
                 for k, (a, b) in enumerate(lattice.segments)}
        if lattice.segments and all(s[1:] in place for s in spans):
            truth = np.zeros((len(lattice.segments), len(KINDS)))
            for kind, start, end in spans:
                truth[place[start, end], KINDS.index(kind)] = 1
            prepared.append((lattice, truth))
    weights = np.zeros(FEATURES)
    weights[[_bucket(f"{kind}{('bias',)}") for kind in KINDS]] = -4.0
    order = np.random.default_rng(7)
    for epoch in range(EPOCHS):
        for n in order.permutation(len(prepared)):
            lattice, truth = prepared[n]
            step = (truth - lattice.expected(weights)) * (0.3 / (1 + epoch))
            np.add.at(weights, lattice.features, np.repeat(
                step[:, :, None], lattice.features.shape[2], axis=2))
        weights *= 0.999
    return weights


def find_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """All spans of a text: the patterns' finds, then learnt spans that overlap none of them."""
    known = [(*span, False) for span in pattern_spans(text)]
    starts, ends = [], []  # what the patterns cover, overlapping finds merged
    for start, end in sorted((start, end) for _, start, end, _ in known):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for start, end in snippets(text):
        for kind, a, b in best_spans(text[start:end], weights):
            before = bisect_left(starts, b + start) - 1  # the last that begins before its end
            if before < 0 or ends[before] <= a + start:
                known.append((kind, a + start, b + start, True))
    return known


def short_snippets(text: str) -> list[str]:
    """The snippets of a text; long ones in parts, divided at white space where there is any."""
    found = []
    for start, end in snippets(text):
        while end - start > SNIPPET:
            cut = max(text.rfind(" ", start + 1, start + SNIPPET),
                      text.rfind("\n", start + 1, start + SNIPPET))
            cut = cut if cut > 0 else start + SNIPPET
            found.append(text[start:cut])
            start = cut
        found.append(text[start:end])
    return found


def sample_snippets(docs: DataFrame, size: int = SAMPLE) -> list[str]:
    """Up to ``size`` short snippets, chosen by a hash of their place and text, so that the same
    documents always give the same sample."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([short_snippets(t or "") for t in texts.to_pylist()], pa.list_(pa.string()))

    rows = docs.select(F.explode(F.array_distinct(cut("text"))).alias("snippet"))
    return [r.snippet for r in
            rows.orderBy(F.xxhash64("snippet"), "snippet").limit(size).collect()]


def spans_column(text: Column, weights: np.ndarray) -> Column:
    """All spans of each text; a null text has none."""

    @F.arrow_udf(SPAN)
    def spans(texts: pa.Array) -> pa.Array:
        fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("learnt", pa.bool_())])
        return pa.array([[dict(zip(("kind", "start", "end", "learnt"), s, strict=True))
                          for s in find_spans(t or "", weights)] for t in texts.to_pylist()],
                        pa.list_(fields))

    return spans(text)


def personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` (any columns, with ``text``) and the column ``personal_spans``: kind, start and
    end in code points (end exclusive) and whether the span was learnt. Repeated rows stay; an
    empty table gives no rows."""
    weights = train(sample_snippets(docs, sample))
    return docs.withColumn("personal_spans", spans_column(F.col("text"), weights))


def mask_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with each item of personal data in ``text`` replaced by its kind in brackets."""
    weights = train(sample_snippets(docs, sample))

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask(t, find_spans(t, weights))
                         for t in texts.to_pylist()], pa.string())

    return docs.withColumn("text", masked("text"))


def mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with spans replaced; overlapping spans become one, named for the first."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def span_report(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per document the number of pattern finds of each kind, a digest of these finds, and all
    spans as text (kind:start:end, by kind, then start)."""
    found = personal_data(docs.select("doc_id", "text"), sample)
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform("personal_spans", lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"), s["learnt"].alias("learnt"))))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("ranked", lambda s: ~s["learnt"])
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", ranked.alias("ranked")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(known), 256).alias("base_sha256"), written("ranked").alias("spans"))


def run_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_report(read_table(spark, data_dir, "documents"))
