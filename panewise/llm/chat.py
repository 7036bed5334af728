"""Chat transcripts from event logs, rendered for training.

A conversation is logged as events.  ``message`` and ``edit`` set the text of
a turn, ``delta`` appends to it, and ``regenerate`` empties a turn and drops
all later ones.  Events are folded in order of their sequence numbers.

A turn is rendered as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with another line break.  Inside texts and roles, a backslash
goes between ``<`` and ``|`` (after any that stand there), so no text can
forge a mark and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the messages that a log of events
    (conv_id, seq, turn, kind, role, text) leaves.

    The role is that of the turn's last event that names one.  A null text or
    role is empty.  Events of a conversation that share a sequence number are
    redeliveries, of which one counts.  Events without a kind count as
    messages.  Other columns are ignored.
    """
    log = events.select("conv_id", "seq", "turn", F.coalesce("kind", F.lit("message")).alias("kind"), "role",
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    once = Window.partitionBy("conv_id", "seq").orderBy("turn", "kind", "role", "text")
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    later_of_turn = Window.partitionBy("conv_id", "turn").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    kept = (log.withColumn("nth", F.row_number().over(once)).filter("nth = 1")
            .withColumn("redone", F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later))
            .filter("redone IS NULL OR turn < redone")
            .withColumn("reset", F.count(F.when(F.col("kind") != "delta", 1)).over(later_of_turn))
            .filter("reset = 0"))
    parts = F.array_sort(F.collect_list(F.struct("seq", F.when(F.col("kind") == "regenerate", "").otherwise(F.col("text")).alias("text"))))
    return kept.groupBy("conv_id", "turn").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, segments) of each conversation in (conv_id, turn, role, text).

    The texts of the segments, joined, are the rendered transcript; a segment
    with ``loss`` true is to be learned: the escaped text of a turn whose
    role is ``learn_from``.  One row holds a whole conversation.
    """
    role = F.replace(F.replace(F.col("role"), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    turn = F.struct("turn", head.alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == learn_from).alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), t["loss"].alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", segments.alias("segments")))


def transcript(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered transcript, as they were."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        start = F.char_length(head) + 2
        body = F.substring(part, start, F.char_length(part) - start + 1 - len(END))
        role = F.replace(F.replace(unescape(head), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    marks = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(marks, F.lit(2), F.greatest(F.size(marks) - 1, F.lit(0))), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render a table of (conv_id, turn, role, text) as ``render`` does.

    Every row is one message, logged in order of ``turn``; rows that share a
    turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("seq"))
    return render(fold_events(events.select("conv_id", "seq", F.col("seq").alias("turn"), F.lit("message").alias("kind"), "role", "text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of the turns and the learned text of every
    conversation, read back from its rendered form."""
    rendered = format_conversations(conversations).select(
        "conv_id", transcript(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    turns = rendered.select("*", read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
