"""Final chat transcripts from event logs, rendered for training with a loss mask over the assistant's words."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

TURN_SCHEMA = "conv_id long, position long, role string, formatted string, loss_start long, loss_end long"

_CONTROL = re.compile(r"<(\\*)(/?turn)")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn)")
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>(.*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string (``<turn``, ``</turn``) and every escaped one; leave the rest."""
    return _CONTROL.sub(r"<\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"<\1\2", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """One marked-up turn, and where its text starts and ends in it."""
    head = "<turn " + re.sub(r"([\\>])", r"\\\1", role) + ">"
    body = escape(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one marked-up turn."""
    role, body = _TURN.fullmatch(formatted).groups()
    return re.sub(r"\\(.)", r"\1", role, flags=re.DOTALL), unescape(body)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def fold_events(events: Iterator[tuple[str, str | None, str | None]]) -> tuple[str, str] | None:
    """Final role and text of one message from its (kind, role, text) events in order; None if deleted last."""
    role, parts, deleted = "", [], False
    for kind, new_role, text in events:
        if kind != "delta":  # start, edit, regenerate and delete all drop the text so far
            parts = []
        deleted = kind == "delete"
        role = role if new_role is None else new_role
        if text:
            parts.append(text)
    return None if deleted else (role, "".join(parts))


def format_conversations(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Rebuild each conversation's final messages from its event log and render them, one row per message.

    ``events`` has conv_id and message (long), seq (long), kind, role and text. A ``start`` opens a message,
    ``delta`` appends streamed text, ``edit`` and ``regenerate`` replace all text so far, ``delete`` removes
    the message unless later events write it again. Events are partitioned by conversation and sorted by
    message and seq; one message is held at a time, so a long conversation needs no more memory than a short
    one. Events of equal seq are taken by kind, role and text. A null role or text leaves what is there
    (empty at first); a null conv_id is one conversation, and other columns are ignored.

    Returns conv_id, position (from 0), role, formatted (the marked-up turn, control strings in the text
    escaped reversibly) and loss_start and loss_end (where the text to learn is in ``formatted``; null for
    other roles). A conversation's rows stand together in order, so joining ``formatted`` gives its transcript.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                        ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for conv, of_conv in groupby(_rows(batches), key=lambda e: e[0]):
                position = 0
                for _, of_message in groupby(of_conv, key=lambda e: e[1]):
                    if final := fold_events(e[2:] for e in of_message):
                        formatted, start, end = render_turn(*final)
                        masked = final[0] == loss_role
                        yield conv, position, final[0], formatted, start if masked else None, end if masked else None
                        position += 1

        return _batches(turns(), schema)

    order = ["conv_id", "message", "seq", "kind", "role", "text"]
    return (events.select(*order).repartition("conv_id").sortWithinPartitions(*order).drop("seq")
            .mapInArrow(render, TURN_SCHEMA))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Read ``format_conversations``' rows back and digest each conversation, to compare transcripts by value.

    Must directly follow ``format_conversations``, whose rows come in order. Returns conv_id, n_turns,
    turns_sha256 (role and text of every turn, each followed by a newline), loss_chars and loss_sha256 (all
    text under the loss mask) and formatted_chars.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv, turns_of in groupby(_rows(batches), key=lambda t: t[0]):
                n, loss_chars, chars, every, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for _, formatted, start, end in turns_of:
                    role, text = parse_turn(formatted)
                    every.update(f"{role}\n{text}\n".encode())
                    if start is not None:
                        learned = unescape(formatted[start:end])
                        loss.update(learned.encode())
                        loss_chars += len(learned)
                    n, chars = n + 1, chars + len(formatted)
                yield conv, n, every.hexdigest(), loss_chars, loss.hexdigest(), chars

        return _batches(conversations(), schema)

    return turns.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
