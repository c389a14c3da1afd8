"""Repair the structure of chat conversations at the least cost.

A sound conversation is empty, or alternates between user and assistant, from a
user turn to an assistant turn, after one system turn at most. Each row is kept,
given another role or deleted, and empty turns are inserted where one is missing.

The cheapest edits are the shortest way through a small graph: rows times the
last role so far. A way's weight is one integer. Its high digits are the cost;
its low ones spell the edits, three bits each, from the left, with zeros behind
the last. The smaller integer is then the cheaper way, or of equally cheap ones
the first in the alphabet. (Of two ways to the same place that cost the same,
neither can be the start of the other, since the rest would cost something.)
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from io import StringIO
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Letters of the edits in alphabetical order; their places are their digits.
EDITS = " DIKR"
D, I, K, R = 1, 2, 3, 4
ROLES = {"u": "user", "a": "assistant"}
#: What the conversation ends with so far, and which roles may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Any ending turns into any other at a lower cost than this, so a way that is
#: so much dearer than the cheapest can't win any more.
HOPELESS = 8
#: After so many rows, edits that all ways have in common are given out.
BLOCK = 256
BLANKS = " \t\n\v\f\r"

STEPS = ("conv_id {}, step long, edit string, role string, text string, turn long, new_turn boolean, "
         "fault string, illegal boolean, cost long")
REPORT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None
    new_turn: bool
    illegal: bool


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits that repair each conversation of
    ``messages (conv_id, turn, role, text)``, one row each.

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert), and
    ``step`` numbers a conversation's edits in order. ``role`` and ``text`` are
    the repaired message; a deleted one has its own. Rows of inserted messages
    have no ``turn`` and no ``fault``.

    ``fault`` is the first that fits: ``blank`` (only white space),
    ``duplicate`` (role and text of an earlier message) or ``truncated`` (not
    ended by ``.``, ``!`` or ``?``). The first two must be deleted. ``illegal``
    marks a message whose role can't follow that of the one before it, and
    ``new_turn`` the first message of each turn number.

    Messages are taken by turn, nulls first, then role and text. Null roles and
    texts count as empty. Rows without ``conv_id`` are one conversation. Other
    columns are ignored. An empty table gives no rows. Conversations are sorted,
    not collected: a task holds only the messages whose edits aren't settled yet.
    """
    key = messages.schema["conv_id"].dataType.simpleString()
    turn = F.asc_nulls_first("turn")
    rows = (messages.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turn))))
    by_order = rows.sortWithinPartitions("conv_id", turn, "role", "text", "copy")
    return by_order.mapInArrow(_repair, STEPS.format(key))


def repair_report(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages``: how many turn numbers are
    missing (``gaps``), how many messages have each fault, and of its repair the
    cost, the edits' letters (``audit``) and a checksum of the repaired
    ``role:text`` lines."""
    steps = repair_conversations(messages)
    # Each partition has whole conversations, in order, so none is moved again.
    return steps.mapInArrow(_report, REPORT.format(steps.schema["conv_id"].dataType.simpleString()))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, schema = None, None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *_SUMMARY])
        done = []
        for conv_id, *step in zip(*[column.to_pylist() for column in batch.columns]):
            if summary is None or conv_id != summary.key:
                if summary:
                    done.append(summary.row())
                summary = Summary(conv_id)
            summary.add(*step)
        if done:
            yield _table(done, schema)
    if summary:
        yield _table([summary.row()], schema)


class Summary:
    """Adds up the steps of one conversation."""

    def __init__(self, key):
        self.key, self.turns, self.n_turns, self.cost, self.illegal = key, (None, None), 0, 0, 0
        self.faults, self.audit, self.digest, self.between = Counter(), StringIO(), sha256(), b""

    def add(self, step, edit, role, text, turn, new_turn, fault, illegal, cost) -> None:
        if turn is not None:
            self.turns = turn if self.turns[0] is None else self.turns[0], turn
        self.n_turns += new_turn
        self.faults[fault] += 1
        self.illegal += illegal
        self.cost += cost
        self.audit.write(edit)
        if edit != "D":
            self.digest.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"

    def row(self) -> tuple:
        first, last = self.turns
        gaps = 0 if first is None else last - first + 1 - self.n_turns
        return (self.key, gaps, *(self.faults[fault] for fault in ("blank", "duplicate", "truncated")),
                self.illegal, self.cost, self.audit.getvalue(), self.digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, key, done = None, None, []
    schema = None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *_TYPES])
        for conv_id, turn, role, text, copy in zip(*[column.to_pylist() for column in batch.columns]):
            if conversation is None or conv_id != key:
                if conversation:
                    done += conversation.settle(last=True)
                conversation, key = Conversation(conv_id), conv_id
            conversation.add(turn, role, text, copy > 1)
            if len(conversation.open) >= conversation.room:
                done += conversation.settle()
        if done:
            yield _table(done, schema)
            done = []
    if conversation:
        yield _table(conversation.settle(last=True), schema)


_TYPES = [("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
          ("turn", pa.int64()), ("new_turn", pa.bool_()), ("fault", pa.string()), ("illegal", pa.bool_()),
          ("cost", pa.int64())]
_SUMMARY = [*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
            ("audit", pa.string()), ("repaired_sha256", pa.string())]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class Conversation:
    """Reads a conversation's messages in order and gives out their edits."""

    def __init__(self, key):
        self.key, self.before, self.turn, self.steps = key, None, None, 0
        self.ending, self.open, self.room = START, [], BLOCK

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else None if end in ".!?" else "truncated"
        illegal = self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.open.append(Message(turn, role, text, fault, turn is not None and turn != self.turn, illegal))
        self.before, self.turn = role[:1], turn

    def settle(self, last: bool = False) -> list[tuple]:
        """The edits that are certain: those that every way still open begins
        with, or the cheapest way's if these are the last messages."""
        ways = cheapest_ways(self.open, self.ending)
        if last:
            ways = {min(way for ending, way in ways.items() if ending in (START, ASSISTANT))}
        else:
            ways = set(ways.values())
        edits = [letters(way, len(self.open)) for way in ways]
        sure = next((k for k, some in enumerate(zip(*edits)) if len(set(some)) > 1), min(map(len, edits)))
        rows, used = [], 0
        for digit in edits[0][:sure]:
            message = None if digit == I else self.open[used]
            used += message is not None
            rows.append(self._apply(digit, message))
        del self.open[:used]
        self.room = 2 * len(self.open) + BLOCK
        return rows

    def _apply(self, digit: int, message: Message | None) -> tuple:
        role, cost = message and message.role, 0
        if digit in (I, R):
            role = next(ROLES[r] for r in NEXT[self.ending] if r in ROLES)
            cost = INSERT if digit == I else RELABEL
        if digit == D:
            cost = DELETE
        else:
            self.ending = NEXT[self.ending][role[0]]
            cost += TRUNCATED * (message is not None and message.fault == "truncated")
        self.steps += 1
        return (self.key, self.steps - 1, EDITS[digit], role, message.text if message else "",
                *((message.turn, message.new_turn, message.fault, message.illegal) if message else (None, False, None, False)),
                cost)


def cheapest_ways(messages: list[Message], ending: int) -> dict[int, int]:
    """For each ending that can be reached, the least integer of a way there."""
    top = _width(len(messages))

    def put(way: int, digit: int, cost: int) -> int:
        """Add an edit: its letter goes behind the last one that isn't zero."""
        last = ((way & -way).bit_length() - 1) // 3
        return way + (cost << top) + (digit << 3 * (last - 1))

    def least(ways: dict[int, int], ending: int, way: int) -> None:
        if ending not in ways or way < ways[ending]:
            ways[ending] = way

    def insert(ways: dict[int, int]) -> None:
        for before in (START, SYSTEM, ASSISTANT, USER):
            if before in ways:
                least(ways, ASSISTANT if before == USER else USER, put(ways[before], I, INSERT))

    # The first digit only marks where the letters begin.
    ways = {ending: 1 << top - 3}
    for message in messages:
        insert(ways)
        then: dict[int, int] = {}
        extra = TRUNCATED * (message.fault == "truncated")
        for before, way in ways.items():
            least(then, before, put(way, D, DELETE))
            if message.fault in ("blank", "duplicate"):
                continue
            for role, after in NEXT[before].items():
                if message.role[:1] == role:
                    least(then, after, put(way, K, extra))
                elif role in ROLES:
                    least(then, after, put(way, R, RELABEL + extra))
        limit = (min(then.values()) >> top) + HOPELESS
        ways = {ending: way for ending, way in then.items() if way >> top <= limit}
    insert(ways)
    return ways


def letters(way: int, n_messages: int) -> list[int]:
    """The digits of a way's edits."""
    low = way & (1 << _width(n_messages)) - 1
    return [int(digit) for digit in f"{low:o}".rstrip("0")[1:]]


def _width(n_messages: int) -> int:
    """Bits for a mark and all edits: at most two messages are inserted before
    each message and at the end."""
    return 3 * (3 * n_messages + 3)
