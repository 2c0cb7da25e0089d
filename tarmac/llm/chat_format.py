"""Format conversations as training text with a loss mask, and read the text back.

A conversation is one text. Each run of turns by one role opens with a header, and every turn
closes with an end mark::

    ### user: Hello</turn>Are you there?</turn>
    ### assistant: Yes.</turn>

Turn texts can't imitate these marks: a backslash is doubled, and one is put inside ``###`` and
``</turn>``. Everything here is made of Spark expressions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, COLON, TURN_END = "### ", ": ", "</turn>"
SPANS = "array<struct<start:int,length:int>>"
BLOCK = 256  # turns or spans handled together, so that time doesn't grow with the square of their number


def blocks(items: Column) -> Column:
    """An array in parts of BLOCK elements."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")),
                       lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))


def escape(text: Column) -> Column:
    """``text`` without header or end marks; ``unescape`` gives it back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")),
                            r"(#(?=##)|<(?=/turn>))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; other columns are
    ignored): conv_id, ``formatted`` and ``loss_spans``, the (start, length) in characters of each
    assistant text in ``formatted``.

    Turns are sorted by turn, then role and text; repeated rows stay. A null text or role is
    empty, a null turn comes first, and rows without a conv_id make one conversation."""
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), ":", r"\\:")
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-2 ** 63)).alias("turn"), role.alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")))).alias("turns"))
    before = lambda i: F.get("turns", i - 1)["role"]
    opening = lambda t, i: F.when(i == 0, F.concat(F.lit(HEADER), t["role"], F.lit(COLON))).when(
        before(i) != t["role"], F.concat(F.lit("\n" + HEADER), t["role"], F.lit(COLON))).otherwise("")
    merged = collected.withColumn("turns", F.transform("turns", lambda t, i: F.struct(
        opening(t, i).alias("opening"), t["text"].alias("text"),
        (t["role"] == "assistant").alias("learnt"))))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(
        t["opening"], t["text"], F.lit(TURN_END))), "")
    size = lambda t: F.length(t["opening"]) + F.length(t["text"]) + len(TURN_END)
    parts = merged.withColumn("parts", blocks(F.col("turns"))).withColumn("sizes", F.transform(
        "parts", lambda part: F.aggregate(part, F.lit(0), lambda n, t: n + size(t))))
    add_span = lambda done, t: F.struct(
        (done["at"] + size(t)).alias("at"),
        F.when(t["learnt"], F.array_append(done["spans"], F.struct(
            (done["at"] + F.length(t["opening"])).alias("start"),
            F.length(t["text"]).alias("length")))).otherwise(done["spans"]).alias("spans"))
    spans = F.flatten(F.transform("parts", lambda part, i: F.aggregate(part, F.struct(
        F.aggregate(F.slice("sizes", 1, i), F.lit(0), lambda n, m: n + m).alias("at"),
        F.array().cast(SPANS).alias("spans")), add_span, lambda done: done["spans"])))
    return parts.select("conv_id", whole.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: array of (role, text)."""
    runs = F.filter(F.split(formatted, HEADER), lambda _, i: i > 0)
    role = r"(?s)^((?:[^:\\]++|\\.)*+): (.*)$"
    divided = F.transform(runs, lambda run: F.struct(  # each run is split once, not for every turn
        unescape(F.regexp_extract(run, role, 1)).alias("role"),
        F.split(F.regexp_extract(run, role, 2), TURN_END).alias("texts")))
    return F.flatten(F.transform(divided, lambda run: F.transform(
        F.slice(run["texts"], 1, F.size(run["texts"]) - 1),  # nothing follows the last end mark
        lambda text: F.struct(run["role"].alias("role"), unescape(text).alias("text")))))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    filled = F.filter(blocks(spans), lambda part: F.size(part) > 0)
    first = lambda part: F.get(part, F.lit(0))["start"]
    last = lambda part: F.element_at(part, -1)
    cut = F.transform(filled, lambda part: F.struct(  # short texts, in which places are found soon
        part.alias("spans"), first(part).alias("start"), F.substring(
            formatted, first(part) + 1, last(part)["start"] + last(part)["length"] - first(part))
        .alias("text")))
    return F.array_join(F.transform(cut, lambda c: F.array_join(F.transform(
        c["spans"], lambda s: unescape(F.substring(
            c["text"], s["start"] - c["start"] + 1, s["length"]))), "")), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what can be read back from each formatted conversation."""
    done = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
