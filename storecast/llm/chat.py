"""Chat transcripts from event logs, rendered for training with a loss mask.

A log holds one row per event: complete messages, streamed deltas, edits and
regenerations.  Events are partitioned by conversation, sorted by sequence and
folded into the final messages; a template then marks the turns, and control
strings inside texts are escaped so that the output reads back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_END = " </turn>\n"
_IN_TEXT = re.compile(r"\\|###|</turn>")
_IN_ROLE = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where the text lies in it."""
    head = "### " + _IN_ROLE.sub(r"\\\g<0>", role) + ": "
    body = _IN_TEXT.sub(r"\\\g<0>", text)
    return head + body + _END, len(head), len(head) + len(body)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn, as they were before rendering."""
    head = _TURN.match(formatted)
    if not head or not formatted.endswith(_END):
        raise ValueError("not a formatted turn")
    return unescape(head[1]), unescape(formatted[head.end():-len(_END)])


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Drop what later events of the same message made void, and place each message.

    ``events``: ``conv_id``, ``seq``, ``message`` (id, or null for a message of
    one event), ``kind``, ``role``, ``text``.  Kinds: ``message`` (whole text),
    ``delta`` (adds text), ``edit`` (replaces the text), ``regenerate`` (starts
    the text anew).  Adds ``place``, the sequence number a message began with.
    """
    alone = events.filter(F.col("message").isNull()).withColumn("place", F.col("seq"))
    message = Window.partitionBy("conv_id", "message")
    named = (events.filter(F.col("message").isNotNull())
             .withColumn("place", F.min("seq").over(message))
             .withColumn("_valid", F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(message))
             .withColumn("role", F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message))
             .filter(F.col("_valid").isNull() | (F.col("seq") >= F.col("_valid"))).drop("_valid"))
    return alone.unionByName(named)


def format_conversations(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per final turn: ``conv_id``, ``turn`` (from 0), ``formatted``, ``loss_from``, ``loss_to``.

    The turns of a conversation, joined in order, are its formatted text; the
    loss span (characters within the turn) covers texts of ``loss_role`` and
    is null elsewhere.  Rows stay in conversation and turn order within a
    partition.  A conversation is streamed, never held, so one of any length
    fits in memory.  Null roles and texts count as empty; events with equal
    sequence numbers are ordered by role and text; repeated one-event messages
    are turns of their own; other columns are ignored.
    """
    def turns(batches) -> Iterator[tuple]:
        key, role, parts = None, "", []
        for batch in batches:
            for row in batch.to_pylist():
                own = (row["conv_id"], row["place"], row["message"])
                if parts and (own != key or row["message"] is None):
                    yield key[0], role, "".join(parts)
                    parts = []
                key, role = own, row["role"] or ""
                parts.append(row["text"] or "")
        if parts:
            yield key[0], role, "".join(parts)

    def run(batches):
        rows, size, last, turn = [], 0, None, 0
        for number, (conv, role, text) in enumerate(turns(batches)):
            turn = turn + 1 if number and conv == last else 0
            last = conv
            formatted, start, end = render_turn(role, text)
            masked = role == loss_role
            rows.append((conv, turn, formatted, start if masked else None, end if masked else None))
            size += len(formatted)
            if size > 1 << 22:
                yield _turn_batch(rows)
                rows, size = [], 0
        if rows:
            yield _turn_batch(rows)

    ordered = (fold_events(events).select("conv_id", "place", "message", "seq", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "place", "message", "seq", "role", "text"))
    return ordered.mapInArrow(run, "conv_id long, turn long, formatted string, loss_from long, loss_to long")


def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["conv_id", "turn", "formatted", "loss_from", "loss_to"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of turns and summarise each conversation as read back from the output.

    ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``; every row is a
    complete message.  Returns turn count, a digest of roles and texts, length
    and digest of the text under the loss mask, and the formatted length.
    """
    events = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("seq"),
        F.lit(None).cast("string").alias("message"), F.lit("message").alias("kind"), "role", "text")

    def run(batches):
        conv, state = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state:
                        yield state.row(conv)
                    conv, state = row["conv_id"], _Digest()
                state.add(row)
        if state:
            yield state.row(conv)

    return format_conversations(events).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


class _Digest:
    """Running digests of one conversation."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, row: dict) -> None:
        role, text = read_turn(row["formatted"])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.n_turns += 1
        self.formatted_chars += len(row["formatted"])
        if row["loss_from"] is not None:
            masked = unescape(row["formatted"][row["loss_from"]:row["loss_to"]])
            self.loss.update(masked.encode())
            self.loss_chars += len(masked)

    def row(self, conv: int | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([conv], pa.int64()), pa.array([self.n_turns]), pa.array([self.turns.hexdigest()]),
             pa.array([self.loss_chars]), pa.array([self.loss.hexdigest()]), pa.array([self.formatted_chars])],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
