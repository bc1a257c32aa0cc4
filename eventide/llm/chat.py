"""Chat formatting from event logs.

A chat service logs what happens to a message: streamed pieces of text,
edits, and requests to generate it anew.  The log is folded into the final
messages, which are rendered with turn markers and a loss mask that covers
what an assistant said.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import map_batches

# Strings that mark turns.  In texts, a backslash after the first character
# disarms them; one that already has backslashes there gets one more.
_MARKER = r"(/?s>|/?INST\]|/?ROLE\]|/?SYS>>)"
_ARMED = rf"(<<|<|\[)(\\*){_MARKER}"
_DISARMED = rf"(<<|<|\[)\\(\\*){_MARKER}"
_OPENINGS = {"user": ("<s>[INST] ", " [/INST]"), "system": ("<<SYS>> ", " <</SYS>>"),
             "assistant": (" ", "</s>")}


def escape(text: Column) -> Column:
    """Make turn markers inside a text harmless; :func:`unescape` reverses it."""
    return F.regexp_replace(text, _ARMED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _DISARMED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Fold a log of ``conv_id, message, seq, kind, role, text`` into final messages.

    ``message`` orders the messages of a conversation.  In the order of
    ``seq``, a ``delta`` appends its text, an ``edit`` replaces the text so
    far and a ``regenerate`` discards it and starts with its own text, if any.
    Null texts and roles count as empty.  The log is partitioned by
    conversation and message, so a very long conversation spreads over tasks.
    """
    log = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(F.struct(
            "seq", (F.col("kind") != "delta").alias("anew"),
            F.coalesce("text", F.lit("")).alias("text")))).alias("log"),
        F.coalesce(F.max("role"), F.lit("")).alias("role"))
    start = F.coalesce(F.array_max(F.transform(
        "log", lambda e, i: F.when(e["anew"], i + 1))), F.lit(1))
    live = F.slice("log", start, F.size("log"))
    return log.select("conv_id", "message", "role",
                      F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Render each message; a conversation is its ``formatted`` parts in message order.

    ``loss_start`` and ``loss_length`` mark an assistant's text inside its
    part, in code points; the length is 0 for everyone else.
    """
    role, text = F.col("role"), escape(F.col("text"))
    start, end = F.concat(F.lit("[ROLE] "), escape(role), F.lit(" [/ROLE]")), F.lit("</s>")
    for name, (opening, closing) in _OPENINGS.items():
        start = F.when(role == name, opening).otherwise(start)
        end = F.when(role == name, closing).otherwise(end)
    said = role == "assistant"
    return messages.select(
        "conv_id", "message", F.concat(start, text, end).alias("formatted"),
        F.when(said, 1).otherwise(0).alias("loss_start"),
        F.when(said, F.char_length(text)).otherwise(0).alias("loss_length"))


def parse(parts: DataFrame) -> DataFrame:
    """Read role, text and learned text back from rendered parts."""
    whole = F.col("formatted")
    other = r"(?s)^\[ROLE\] (.*?) \[/ROLE\](.*)</s>$"
    role, text = F.regexp_extract(whole, other, 1), F.regexp_extract(whole, other, 2)
    for name, (opening, closing) in _OPENINGS.items():
        own = whole.startswith(opening)
        inner = F.substring(whole, len(opening) + 1,
                            F.char_length(whole) - len(opening) - len(closing))
        role, text = F.when(own, name).otherwise(role), F.when(own, inner).otherwise(text)
    learned = F.substring(whole, F.col("loss_start") + 1, F.col("loss_length"))
    return parts.select("conv_id", "message", unescape(role).alias("role"),
                        unescape(text).alias("text"), unescape(learned).alias("learned"),
                        F.char_length(whole).alias("chars"))


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its rendered parts.

    Digests run over a conversation's turns in order (role, newline, text,
    newline) and over the text under its loss mask.  Rows stream through a
    task sorted, so a conversation of any length needs memory for one batch.
    """
    turns = parse(parts)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message").select(
        "conv_id", "role", "text", "learned", "chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                 "formatted_chars"]
        kind = None
        current, state = None, None

        def row() -> pa.RecordBatch:
            n, said, loss, learned, chars = state
            values = [current, n, said.hexdigest(), loss, learned.hexdigest(), chars]
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state is not None:
                        yield row()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += chars
        if state is not None:
            yield row()

    return map_batches(ordered, run, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, "
                                     "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
