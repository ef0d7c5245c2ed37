"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds one event per row.  ``message`` starts a message or replaces it,
``delta`` appends streamed text, ``edit`` sets the text anew, ``regenerate``
drops what the message held so that later deltas start over.  The log is
shuffled once, by conversation; events then fold per message in order of their
sequence number, and the finished messages are joined into one transcript.  A
transcript is one string, so its conversation must fit into one task.

Template: ``<s>``, then per turn ``[INST] text [/INST]</s>`` for the user,
``[ANS]`` and ``[SYS]`` for assistant and system, ``[ROLE name]`` for others.
Control strings that occur inside a message are escaped reversibly, so a text
can neither close its turn nor open another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn is opened by its role's mark and closed by END.  Texts cannot hold
# OPEN: every one in them is written as OPEN + ESCAPE.
OPEN, CLOSE, ESCAPE = "[", "]", "~"
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("[ANS] ", " [/ANS]"), "system": ("[SYS] ", " [/SYS]")}
OTHER = ("[ROLE ", " [/ROLE]")
START = "<s>"
END = "</s>"


def escaped(text: Column) -> Column:
    """``text`` with the first character of every control string made harmless."""
    return F.replace(F.replace(text, F.lit(OPEN), F.lit(OPEN + ESCAPE)), F.lit("<"), F.lit("<" + ESCAPE))


def unescaped(text: Column) -> Column:
    """Inverse of :func:`escaped`."""
    return F.replace(F.replace(text, F.lit("<" + ESCAPE), F.lit("<")), F.lit(OPEN + ESCAPE), F.lit(OPEN))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id, turn, copy, role, text``.

    ``events`` has ``conv_id, turn, copy, seq, kind, role, text``; ``copy``
    tells messages apart that share a turn number.  A message's text is what
    its last ``message``, ``edit`` or ``regenerate`` event set, followed by all
    later deltas; null texts count as empty.  The role is that of the first
    event which names one.  Events of equal ``seq`` fold in order of kind and
    text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = F.array_sort(F.collect_list(event))
    folded = F.aggregate(
        F.col("_log"), F.array().cast("array<string>"),
        lambda parts, e: F.when(e["kind"] == "delta", F.concat(parts, F.array(e["text"])))
        .when(e["kind"] == "regenerate", F.array().cast("array<string>"))
        .otherwise(F.array(e["text"])), lambda parts: F.array_join(parts, ""))
    named = F.get(F.filter("_log", lambda e: e["role"].isNotNull()), F.lit(0))["role"]
    return (events.groupBy("conv_id", "turn", "copy").agg(log.alias("_log"))
            .select("conv_id", "turn", "copy", F.coalesce(named, F.lit("")).alias("role"), folded.alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    Turns follow ``turn``, then ``copy``.  ``segments`` cuts ``formatted`` into
    ``struct(text, learn)`` pieces in order; ``learn`` is true for the
    assistants' texts alone, the part that a training loss counts.
    """
    role, body = F.col("role"), escaped(F.col("text"))
    name_inside = F.replace(escaped(role), F.lit(CLOSE), F.lit(CLOSE + ESCAPE))
    head, tail = F.concat(F.lit(OTHER[0]), name_inside, F.lit(CLOSE + " ")), F.lit(OTHER[1])
    for name, (opening, closing) in MARKS.items():
        head = F.when(role == name, F.lit(opening)).otherwise(head)
        tail = F.when(role == name, F.lit(closing)).otherwise(tail)

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    turn = F.struct("turn", "copy", F.array(segment(head, F.lit(False)), segment(body, role == "assistant"),
                                            segment(F.concat(tail, F.lit(END)), F.lit(False))).alias("parts"))
    turns = F.array_sort(F.collect_list(turn))
    segments = F.concat(F.array(segment(F.lit(START), F.lit(False))), F.flatten(F.col("_turns.parts")))
    return (messages.groupBy("conv_id").agg(turns.alias("_turns"))
            .select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as ``array<struct<role, text>>``: the inverse of :func:`render`."""
    turns = F.split(F.substr(formatted, F.lit(len(START) + 1)), END, -1)
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def read(turn: Column) -> Column:
        named = F.regexp_extract(turn, r"(?s)^\[ROLE (.*?)\] ", 1)
        role = unescaped(F.replace(named, F.lit(CLOSE + ESCAPE), F.lit(CLOSE)))
        before, after = F.length(named) + len(OTHER[0]) + 2, F.lit(len(OTHER[1]))
        for name, (opening, closing) in MARKS.items():
            here = F.startswith(turn, F.lit(opening))
            role = F.when(here, F.lit(name)).otherwise(role)
            before = F.when(here, len(opening)).otherwise(before)
            after = F.when(here, len(closing)).otherwise(after)
        body = F.substr(turn, before + 1, F.length(turn) - before - after)
        return F.struct(role.alias("role"), unescaped(body).alias("text"))

    return F.transform(turns, read)


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id, turn, role, text``) as an event log.

    Every row is one message.  Rows of equal ``turn`` are separate messages in
    order of role and text; equal rows repeat.  Other columns are left out.
    """
    same_turn = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .withColumn("copy", F.row_number().over(same_turn))
            .withColumns({"seq": F.lit(0).cast("long"), "kind": F.lit("message")}))


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log and render it: ``conv_id, formatted, segments``."""
    return render(fold_events(events))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests read back from rendered conversations.

    ``turns_sha256`` covers each turn's role and text, both followed by a line
    break; ``loss_sha256`` and ``loss_chars`` cover the unescaped texts under
    the loss mask, joined without a separator.
    """
    learned = F.filter("segments", lambda s: s["learn"])
    loss = F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.withColumns({"_turns": parse(F.col("formatted")), "_loss": loss})
    return read.select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
