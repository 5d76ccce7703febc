"""Rebuild conversations from their event logs and render them for training.

A chat service logs events, not messages: a message may arrive as streamed
deltas, be edited, or be generated anew. The log is partitioned by
conversation and sorted by message and sequence number, so one pass folds the
events of a message into its final text while holding only that message.

Rendered text marks a turn as ``<turn role>``, text, ``</turn>``. Where a text
itself contains a mark, a backslash goes before it and backslashes in front of
it are doubled, so reading the marks back restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run of backslashes is only looked at from its start, so a long one is read once.
MARK = re.compile(r"(?<!\\)(\\*)(</?turn)")
ESCAPED_MARK = re.compile(r"(?<!\\)(\\+)(</?turn)")
TURN = re.compile(r"<turn ([^>\n]*)>\n(.*)\n</turn>\n", re.DOTALL)

RENDERED = "conversation long, turn long, role string, formatted string, loss_start long, loss_length long"
READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return MARK.sub(r"\1\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def _quote_role(role: str) -> str:
    return re.sub(r"[%>\n]", lambda m: f"%{ord(m[0]):02X}", role)


def _plain_role(role: str) -> str:
    return re.sub(r"%(25|3E|0A)", lambda m: chr(int(m[1], 16)), role)


def render_turn(role: str, text: str, learned: bool) -> tuple[str, int, int]:
    """The turn's formatted text, and start and length in it of the text to learn."""
    opening, body = f"<turn {_quote_role(role)}>\n", escape(text)
    return f"{opening}{body}\n</turn>\n", len(opening), len(body) if learned else 0


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, body = TURN.fullmatch(formatted).groups()
    return _plain_role(role), unescape(body)


def _fold(batches: Iterable[pa.RecordBatch], learned_roles: frozenset[str]) -> Iterator[pa.RecordBatch]:
    place, role, parts, live = None, "", [], False
    turns: dict[int | None, int] = {}
    rows: list[tuple] = []

    def close() -> None:
        if live:
            conversation = place[0]
            number = turns.get(conversation, 0)
            turns.clear()
            turns[conversation] = number + 1
            rows.append((conversation, number, role, *render_turn(role, "".join(parts), role in learned_roles)))

    def table() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        rows.clear()
        return pa.RecordBatch.from_arrays(made, names=[f.split()[0] for f in RENDERED.split(", ")])

    for batch in batches:
        for conversation, message, event, who, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if event == "message" or (conversation, message) != place:
                close()
                place, role, parts, live = (conversation, message), who or "", [], True
            if event == "delete":
                live = False
            elif event != "delta":  # message, edit and regenerate start the text anew
                parts, live = [], True
            if event != "delete":
                parts.append(text or "")
        yield table()
    close()
    yield table()


def render_conversations(events: DataFrame, learned_roles: Iterable[str] = ("assistant",)) -> DataFrame:
    """One row per final turn, in order within each conversation.

    ``events`` has the columns ``conversation, message, sequence, event, role,
    text``; others are ignored. ``message`` places a message in its
    conversation. By ``sequence``, ``message`` starts a message, ``delta``
    appends to it, ``edit`` and ``regenerate`` replace what it holds so far,
    ``delete`` removes it. Every ``message`` event is a turn of its own, also
    where rows are repeated or share a number; equal numbers are ordered by
    role and text. Null texts and roles are empty; null numbers come first.

    ``formatted`` is the turn as rendered; a conversation is these texts joined.
    The loss mask covers ``loss_length`` characters from ``loss_start``. Rows
    of a conversation stay together and in order in one partition, so a reader
    can stream a conversation of any length.
    """
    roles = frozenset(learned_roles)
    log = events.select("conversation", "message", "event", "role", "text", "sequence")
    ordered = log.repartition("conversation").sortWithinPartitions(
        "conversation", "message", "sequence", "role", "text"
    )
    columns = ordered.select("conversation", "message", "event", "role", "text")
    return columns.mapInArrow(lambda batches: _fold(batches, roles), RENDERED)


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state, rows = None, None, []

    def close() -> None:
        if state:
            n, turns, chars, loss, size = state
            rows.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), size))

    def table() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        rows.clear()
        return pa.RecordBatch.from_arrays(made, names=[f.split()[0] for f in READ_BACK.split(", ")])

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conversation", "formatted", "loss_start", "loss_length"))
        for conversation, formatted, start, length in zip(*columns, strict=True):
            if state is None or conversation != current:
                close()
                current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(formatted)
            learned = unescape(formatted[start : start + length])
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        yield table()
    close()
    yield table()


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its rendered turns.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` the text under the loss mask; both after unescaping.
    """
    return rendered.mapInArrow(_read_back, READ_BACK)


def message_events(conversations: DataFrame) -> DataFrame:
    """Finished messages (``conv_id, turn, role, text``) as an event log."""
    return conversations.select(
        F.col("conv_id").alias("conversation"),
        F.col("turn").alias("message"),
        F.lit(0).alias("sequence"),
        F.lit("message").alias("event"),
        "role",
        "text",
    )
