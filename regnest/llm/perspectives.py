"""Conversations of several parties, rendered once from each speaker's side.

In a speaker's rendering that speaker is the assistant, whose messages are to
be learned, and everyone else is a named user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regnest.session import materialize

#: Messages in one row of the result, so that no conversation is too long for a task.
PART_TURNS = 256


def _message(m: Column, speaker: str) -> Column:
    """One message as rendered text: before what is learned, and what may be learned."""
    own = F.coalesce(m["role"] == F.col(speaker), F.lit(False))
    name = F.when(m["role"].isNull(), "").otherwise(F.concat(F.lit(" name="), m["role"]))
    head = F.concat(F.lit("<|im_start|>"), F.when(own, "assistant").otherwise(F.concat(F.lit("user"), name)), F.lit("\n"))
    return F.struct(own.alias("own"), head.alias("head"),
                    F.concat(F.coalesce(m["text"], F.lit("")), F.lit("<|im_end|>")).alias("body"))


def _numbered(rows: DataFrame, part_turns: int) -> DataFrame:
    """``rows`` with ``number``, a message's place in its conversation (0 in all that fit into one part).

    All messages are sorted over ranges, so a conversation of any length is
    spread over many tasks; ``place`` counts on within each range.
    """
    tie = F.monotonically_increasing_id()
    placed, _ = materialize(
        rows.withColumn("tie", tie).orderBy("conv_id", "turn", "role", "text", "tie").drop("tie").withColumn("place", tie),
        "sorted-messages")
    span = F.shiftright("place", 33)  # the upper bits of such an id number the range
    runs = placed.groupBy("conv_id", span.alias("span")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv_id")
    before = F.sum("n").over(whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    long = runs.withColumn("before", F.coalesce(before, F.lit(0))).withColumn("all", F.sum("n").over(whole)).filter(
        F.col("all") > part_turns).select(F.col("conv_id").alias("of"), F.col("span").alias("in"), "first", "before")
    number = F.coalesce(F.col("place") - F.col("first") + F.col("before"), F.lit(0))
    joined = placed.join(long, placed["conv_id"].eqNullSafe(long["of"]) & (span == long["in"]), "left")
    return joined.select("conv_id", "turn", "role", "text", number.alias("number"))


def perspectives(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """``(conv_id, speaker, part, n_messages, text, learned)`` for every speaker of every conversation.

    ``text`` is the rendered dialogue and ``learned`` lists the spans of the
    speaker's own messages in it, end marks included (start and end in
    characters, end exclusive).  A conversation is cut into parts of
    ``part_turns`` messages; in order, its parts make up the whole dialogue.
    Messages follow each other by turn, then by role and text, repeated ones
    too; those without a turn come first.  A message without a role is an
    unnamed user's and gives no perspective of its own; one without a text is
    empty.  Messages without a conversation form one conversation.
    """
    rows = messages.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    numbered = _numbered(rows, part_turns)
    parts = numbered.groupBy("conv_id", F.floor(F.col("number") / part_turns).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    speakers = rows.filter(F.col("role").isNotNull()).groupBy(
        F.col("conv_id").alias("of"), F.col("role").alias("speaker")).agg(F.lit(1).alias("one"))
    each = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["of"])).withColumn(
        "rendered", F.transform("messages", lambda m: _message(m, "speaker")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(so_far: Column, m: Column) -> Column:
        begins = so_far["at"] + F.length(m["head"])
        ends = begins + F.length(m["body"])
        own = F.array(F.struct(begins.alias("start"), ends.alias("end")))
        return F.struct((ends + 1).alias("at"),
                        F.when(m["own"], F.concat(so_far["spans"], own)).otherwise(so_far["spans"]).alias("spans"))

    return each.select(
        "conv_id", "speaker", "part", F.size("messages").alias("n_messages"),
        F.array_join(F.transform("rendered", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("rendered", start, add, lambda x: x["spans"]).alias("learned"),
    )
