r"""Rebuild chats from event logs and render them as training text with a loss mask.

An assistant's answers reach the log as streamed pieces, and people edit or
regenerate messages later.  The log is the source of truth: a message's final
text is what its events leave behind, taken in the order of their sequence
numbers.  Rendered turns look like ``<s>role`` + line break + ``text</s>``.  Inside
a role or text, a backslash stands after the first character of every control
string and before every backslash: no control string is left whole for a
tokenizer to find, and the original can be read back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.workers import ship_by_value

ship_by_value(__name__)

#: Control strings of common chat templates, none of which a text may pass on.
CONTROL_STRINGS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>"]
LEARNED_ROLE = "assistant"
RESTARTS = ["edit", "regenerate"]
TURN = re.compile(r"<s>((?:\\.|[^\\\n])*)\n(.*)</s>", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, message_id, role, text) of an event log.

    ``events`` has conv_id, seq, message_id, kind, role and text.  ``delta``
    appends its text, ``edit`` replaces everything before it, and ``regenerate``
    drops everything before it; other kinds are ignored.  A message stands where
    its first event does, and has the role named last.  Events that are equal in
    all these columns were delivered twice and count once; null texts are empty.
    The work is split by message, so one endless conversation has no task to itself.
    """
    key = ["conv_id", "message_id"]
    known = events.select(*key, "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")).where(
        F.col("kind").isin("delta", *RESTARTS)).distinct()
    event = F.struct("seq", "kind", "role", "text")
    folded = known.groupBy(*key).agg(F.array_sort(F.collect_list(event)).alias("log"))
    text = F.aggregate("log", F.lit(""), lambda done, e: (
        F.when(e["kind"] == "edit", e["text"]).when(e["kind"] == "regenerate", F.lit(""))
        .otherwise(F.concat(done, e["text"]))))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return folded.select("conv_id", F.col("log")[0]["seq"].alias("position"), "message_id",
                         F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                         text.alias("text"))


def escaped(text: Column, more: str = "") -> Column:
    """Put a backslash into each control string, and before each backslash and character of ``more``."""
    inside = [f"(?<={re.escape(s[0])})(?={re.escape(s[1:])})" for s in CONTROL_STRINGS]
    return F.regexp_replace(text, "|".join([rf"(?=[\\{more}])", *inside]), r"\\")


def render_turns(messages: DataFrame) -> DataFrame:
    """Adds ``rendered``, and the part of it to learn: ``loss_start`` to ``loss_end``, in characters.

    A conversation's training text is its rendered turns end to end, in the
    order of ``position``.  Only the assistant's texts are learned; other turns
    have an empty range.
    """
    head = F.concat(F.lit("<s>"), escaped(F.col("role"), "\n"), F.lit("\n"))
    body = escaped(F.col("text"))
    learned = F.col("role") == LEARNED_ROLE
    return messages.withColumns({
        "rendered": F.concat(head, body, F.lit("</s>")),
        "loss_start": F.when(learned, F.length(head)).otherwise(0),
        "loss_end": F.when(learned, F.length(head) + F.length(body)).otherwise(0)})


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered turns of all conversations in an event log; see ``fold_events`` and ``render_turns``."""
    return render_turns(fold_events(events))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turn(rendered: str) -> tuple[str, str]:
    """Role and text of one rendered turn."""
    role, text = TURN.fullmatch(rendered).groups()
    return unescape(role), unescape(text)
