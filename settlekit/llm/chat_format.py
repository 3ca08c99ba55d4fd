"""Conversations rebuilt from an event log and rendered for training.

The log has one row per event: ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role``
and ``text``. A message's content is what follows its last reset:

* ``message`` starts a message with its whole text, ``edit`` replaces the text;
* ``regenerate`` discards the text so far, to be streamed anew;
* ``delta`` appends.

Messages stand in the order of their first event. A null text is empty; a null role is
the empty role; events that tie on ``seq`` are taken in order of kind and text. Rendering
marks each turn as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings inside a text
are escaped reversibly (a backslash goes between ``<`` and ``|``), so a reader finds
exactly the turns that were written. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """No ``<|`` is left in the result; each run of backslashes after ``<`` grows by one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_in(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message_id``, ``position`` (first ``seq``), ``role``, ``text``."""
    e = events.select("conv_id", "message_id", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    message = Window.partitionBy("conv_id", "message_id").orderBy("seq", "kind", "text")
    e = e.withColumn("version", F.sum(F.col("kind").isin(*RESETS).cast("int")).over(message))
    # Partial sums per version; only the last version of a message is joined into its text.
    versions = e.groupBy("conv_id", "message_id", "version").agg(
        F.min("seq").alias("position"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.sort_array(F.collect_list(F.struct("seq", "kind", "text"))).alias("parts"),
    )
    last = versions.groupBy("conv_id", "message_id").agg(
        F.min("position").alias("position"), F.max("role").alias("role"), F.max_by("parts", "version").alias("parts")
    )
    return last.select(
        "conv_id", "message_id", "position",
        F.coalesce("role.role", F.lit("")).alias("role"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
    )


def render_chats(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments`` (text, loss).

    The segments' texts in order are the formatted conversation. ``loss`` marks the
    segments that are trained on: the texts of ``trained_role``, without the markers."""
    seg = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no, m = F.lit(False), fold_messages(events)
    turn = m.select(
        "conv_id", "position", "message_id",
        F.array(
            seg(F.concat(F.lit(START), _role_in(F.col("role")), F.lit("\n")), no),
            seg(escape(F.col("text")), F.col("role") == trained_role),
            seg(F.lit(END + "\n"), no),
        ).alias("turn"),
    )
    chat = turn.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "message_id", "turn"))).alias("turns"))
    return chat.select("conv_id", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The formatted text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    body = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t.startswith(START))
    # Only the markers hold "<|", so the role ends at the first line break.
    return F.transform(
        F.transform(body, lambda t: F.substring(t, len(START) + 1, 2**31 - 1)),
        lambda t: F.struct(
            _role_out(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(F.substr(t, F.length(F.substring_index(t, "\n", 1)) + 2)).alias("text"),
        ),
    )


def events_of_turns(turns: DataFrame) -> DataFrame:
    """Finished turns (``conv_id``, ``turn``, ``role``, ``text``) as a log of one event each.

    Repeated turn numbers stay separate messages, in order of role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    t = turns.select("conv_id", "turn", "role", "text").withColumn("seq", F.row_number().over(order).cast("bigint"))
    return t.select("conv_id", "seq", F.col("seq").alias("message_id"), F.lit("message").alias("kind"), "role", "text")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from rendered conversations."""
    c = chats.select("conv_id", formatted().alias("f"), loss_text().alias("loss"))
    c = c.withColumn("turns", read_turns(F.col("f")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return c.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("f").cast("bigint").alias("formatted_chars"),
    )
