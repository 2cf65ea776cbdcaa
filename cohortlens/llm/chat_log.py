"""Chat conversations rebuilt from an event log and formatted for training.

A chat service logs what happens rather than what a conversation says in the
end: replies arrive in pieces, users edit their messages, and replies are
generated again. The log is partitioned by conversation and sorted by sequence
once; windows over that order tell which events still count, and the pieces
left are joined into messages and the messages into one text.

A formatted turn is ``<turn ROLE>``, a line break, the message, ``</turn>`` and a
line break. Where a message itself says ``<turn`` or ``</turn``, a backslash follows
its ``<``; one that has backslashes there already gets one more, so that
``turns`` can read every message back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of events: text added to a message, text that replaces it, and a fresh start from it on.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
END = "</turn>\n"
LEARNED_ROLE = "assistant"
#: The place of a message without one.
FIRST = -(1 << 63)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the events of each conversation into the messages that it ends with.

    events has conv_id, seq (order in the conversation), message (the message's
    place in it), kind, role and text. A ``delta`` adds its text to the message,
    an ``edit`` replaces what the message said so far, and a ``regenerate``
    withdraws the message and all after it; what later events say counts again.
    Other kinds are ignored. An event delivered again (equal in all these
    columns) counts once; different events with one seq apply in the order of
    message, kind, role and text. A null seq or message comes first, a null text is
    empty, and null conversation ids form one conversation. Returns conv_id,
    message, role (of the last event that names one) and text, a row for every
    message that is not withdrawn. An empty log gives an empty result.
    """
    fields = ["seq", "message", "kind", "role", "text"]
    log = events.select("conv_id", *fields[:-1], F.coalesce("text", F.lit("")).alias("text"))
    newest_first, event = [F.desc(c) for c in fields], F.struct(*fields)
    in_conversation = Window.partitionBy("conv_id").orderBy(*newest_first)
    later = in_conversation.rowsBetween(Window.unboundedPreceding, -1)
    later_in_message = Window.partitionBy("conv_id", "message").orderBy(*newest_first).rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce("message", F.lit(FIRST))
    live = (
        log.withColumn("again", event.eqNullSafe(F.lag(event).over(in_conversation)))
        .withColumn("restart", F.min(F.when(F.col("kind") == REGENERATE, place)).over(later))
        .withColumn("replaced", F.max(F.col("kind") == EDIT).over(later_in_message))
        .where(~F.col("again") & F.col("kind").isin(DELTA, EDIT))
        .where(F.coalesce(F.col("restart") > place, F.lit(True)) & ~F.coalesce("replaced", F.lit(False)))
    )
    pieces = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    return live.groupBy("conv_id", "message").agg(pieces.alias("pieces")).select(
        "conv_id",
        "message",
        F.try_element_at(F.filter("pieces.role", lambda role: role.isNotNull()), F.lit(-1)).alias("role"),
        F.array_join("pieces.text", "").alias("text"),
    )


def formatted_chats(messages: DataFrame) -> DataFrame:
    """Format every conversation, marking the text that a model should learn to write.

    messages has conv_id, message, role and text; other columns are ignored.
    Messages follow each other by message (null first), then role and text, and repeated rows
    are formatted repeatedly; null texts and roles are empty. Returns conv_id and
    segments, an array of (text, learn) that together are the formatted
    conversation; learn is true for the messages of the assistant. A conversation
    is one value, so it must stay under Spark's limit of 2 GB for one.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    segments = lambda t: F.array(
        segment(F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")), F.lit(False)),
        segment(escaped(t["text"]), t["role"] == LEARNED_ROLE),
        segment(F.lit(END), F.lit(False)),
    )
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def turns(text: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation, read back from its text."""
    parts = F.split(text, END)
    role = lambda part: F.url_decode(F.substring_index(F.substring(part, len("<turn ") + 1, 1 << 30), ">", 1))
    said = lambda part: unescaped(F.substr(part, F.locate(">\n", part) + 2))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(role(part).alias("role"), said(part).alias("text")))


def chat_digests(events: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, to compare two runs or two logs.

    Rebuilds and formats the conversations of an event log (see
    ``final_messages``), then reads them back: conv_id, n_turns, turns_sha256
    (each role and text followed by a line break), loss_chars and loss_sha256 (the
    text to be learned, without escapes), and formatted_chars.
    """
    chats = formatted_chats(final_messages(events))
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescaped(s["text"]))
    read = chats.select("conv_id", F.array_join("segments.text", "").alias("formatted"), F.array_join(learned, "").alias("learned"))
    read = read.select("*", turns(F.col("formatted")).alias("turns"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
