"""Conversations formatted as training text, with a loss mask.

Turns of one role that follow each other form one message:
``<|role|>assistant<|text|>first turn<|more|>second turn<|end|>`` and a line break.
Where a turn's own text could be read as a control string, of this template or of
other common ones, a backslash goes behind its first character; texts that already
have such backslashes get one more, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What follows the opening character of <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``formatted`` text and ``mask``.

    Takes rows with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are in order of ``turn`` (null first), then role and text; repeated
    rows are turns of their own. Null roles and texts count as empty. ``mask`` divides
    the formatted text into runs of ``chars`` characters, with ``loss`` true for the
    texts of the assistant, so markers and other roles are never trained on.
    """
    own = turns.select("conv_id", F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                                           escape(F.coalesce("text", F.lit(""))).alias("text")).alias("turn"))
    ordered = own.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    pieces = ordered.withColumn("pieces", F.expr("""transform(turns, (t, i) -> struct(
        if(i > 0 AND turns[i - 1].role = t.role, '<|more|>', concat('<|role|>', t.role, '<|text|>')) AS head,
        t.text AS text,
        if(i + 1 < size(turns) AND get(turns, i + 1).role = t.role, '', '<|end|>\\n') AS tail,
        t.role = 'assistant' AS loss))"""))
    return pieces.select(
        "conv_id", F.expr("array_join(transform(pieces, p -> concat(p.head, p.text, p.tail)), '')").alias("formatted"),
        F.expr("""flatten(transform(pieces, p -> array(struct(length(p.head) AS chars, false AS loss),
                                                       struct(length(p.text) AS chars, p.loss AS loss),
                                                       struct(length(p.tail) AS chars, false AS loss))))""").alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    messages = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = unescape(F.regexp_extract(message, r"(?s)^<\|role\|>(.*?)<\|text\|>", 1))
        texts = F.split(F.regexp_replace(message, r"(?s)^<\|role\|>.*?<\|text\|>", ""), r"<\|more\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def read_loss(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, as the turns had it."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))
    cut = F.aggregate(mask, start, lambda done, run: F.struct(
        (done["at"] + run["chars"]).alias("at"),
        F.when(run["loss"], F.concat(done["texts"], F.array(unescape(F.substring(formatted, done["at"], run["chars"])))))
        .otherwise(done["texts"]).alias("texts")))
    return F.array_join(cut["texts"], "")
