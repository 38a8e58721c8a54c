"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation has the role initials ``(s?(ua)+)?``: an optional system
turn, then user and assistant in turn.  Every stored turn is kept, given
another role or deleted, and empty turns may be inserted; the cheapest such
edits are wanted, and of several the ones whose initials sort first.

1. Spark finds each turn's first fault.  Repeats are looked up by conversation,
   role and digest, so one huge conversation is spread over many tasks.
2. Turns shrink to one byte each (role and fault) and stream through a task in
   order.  A dynamic programme walks them backward.  It keeps its vector of
   costs per state only at checkpoints, about the square root of the length
   apart; walking forward, it works out one block of vectors at a time and
   picks the first edit that still leads to the least cost.
3. The edits of a conversation then meet its texts again, which also stream, so
   no task ever holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_batches, staged

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("none", "blank", "duplicate", "truncated")

#: States: nothing written yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after the user or assistant turn that may follow each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIALS = "?sua"
LEGAL = {(1, 2), (2, 3), (3, 2)}
INFINITE = 1 << 60


def _kept(state: int, initial: int) -> int | None:
    """State after keeping a turn with this initial, if it may stand here."""
    if initial == SYSTEM:
        return SYSTEM if state == START else None
    return initial if initial == NEXT[state] else None


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs per state when empty turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user,
            min(costs[ASSISTANT], INSERT + costs[USER])]


def _before(turn: int, after: list[int]) -> list[int]:
    """Costs per state before a turn, from those after it."""
    initial, fault = turn & 3, FAULTS[turn >> 2]
    costs = [DELETE + c for c in after]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for state in range(4):
            costs[state] = min(costs[state], RELABEL + extra + after[NEXT[state]])
            kept = _kept(state, initial)
            if kept is not None:
                costs[state] = min(costs[state], extra + after[kept])
    return _with_inserts(costs)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Least cost and edits (K, R, D, I) for turns coded as ``initial + 4 * fault``."""
    n = len(turns)
    end = _with_inserts([0, INFINITE, INFINITE, 0])
    block = isqrt(n) + 1
    checkpoints, costs = {n: end}, end
    for at in range(n - 1, -1, -1):
        costs = _before(turns[at], costs)
        if at % block == 0:
            checkpoints[at] = costs
    total, state, edits = costs[START], START, []
    for first in range(0, n, block):
        stop = min(first + block, n)
        vectors = [checkpoints[stop]]
        for at in range(stop - 1, first - 1, -1):
            vectors.append(_before(turns[at], vectors[-1]))
        vectors.reverse()
        for at in range(first, stop):
            left, after = vectors[at - first], vectors[at - first + 1]
            initial, fault = turns[at] & 3, FAULTS[turns[at] >> 2]
            while True:
                if left[state] == DELETE + after[state]:
                    edits.append("D")
                    break
                if left[state] == INSERT + left[NEXT[state]]:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                kept = _kept(state, initial)
                extra = TRUNCATED if fault == "truncated" else 0
                if kept is not None and left[state] == extra + after[kept]:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = NEXT[state]
                break
    while end[state]:
        edits.append("I")
        state = NEXT[state]
    return total, "".join(edits)


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns used here; rows without turn, role and text only name a conversation."""
    role, text = F.col("role").cast("string"), F.col("text").cast("string")
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
        (F.col("turn").isNotNull() | role.isNotNull() | text.isNotNull()).alias("is_turn"),
    ).withColumn("digest", F.unhex(F.md5("text")))


def _faults(turns: DataFrame) -> DataFrame:
    """Every turn without its text, with a byte that codes role and first fault."""
    body = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.instr(F.lit(INITIALS[1:]), F.substring("role", 1, 1))
    narrow = turns.select("conv_id", "turn", "role", "digest", "is_turn",
                          F.when(F.col("role") == "", 0).otherwise(initial).alias("initial"), (body == "").alias("blank"),
                          (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("truncated"))
    seen = F.expr("row_number() OVER (PARTITION BY conv_id, is_turn, role, digest ORDER BY turn NULLS FIRST)") > 1
    fault: Column = F.when(F.col("blank"), 1).when(seen, 2).when(F.col("truncated"), 3).otherwise(0)
    return narrow.select("conv_id", "turn", "role", "digest", "is_turn", seen.alias("seen"), (F.col("initial") + 4 * fault).cast("int").alias("code"))


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Conversation:
    """What is known of one conversation while its turns stream by in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes = conv_id, bytearray()
        self.low = self.high = None
        self.different = self.illegal = 0

    def add(self, turn: int | None, code: int) -> None:
        if self.codes and (self.codes[-1] & 3, code & 3) not in LEGAL:
            self.illegal += 1
        self.codes.append(code)
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.different += 1

    def report(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.different
        counts = [sum(self.codes.count(i + 4 * fault) for i in range(4)) for fault in (1, 2, 3)]
        return (self.conv_id, gaps, *counts, self.illegal, *cheapest_edits(bytes(self.codes)))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in REPORT], ("audit", pa.string())])

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    now, done = None, []
    for b in batches:
        for conv_id, turn, is_turn, code in zip(*[c.to_pylist() for c in b.columns]):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.report())
                now = _Conversation(conv_id)
            if is_turn:
                now.add(turn, code)
        if len(done) > 1000:
            yield batch(done)
            done = []
    if now is not None:
        yield batch([*done, now.report()])


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns are taken in ascending order, null ones first,
    those of one number by role and then in a fixed order.  A null role or text
    counts as one space.  A row in which turn, role and text are all null is no
    turn: it makes sure that its conversation is reported, with zeros and no
    edits if nothing else is stored.  A null ``conv_id`` is a conversation like
    any other.  An empty table gives no rows.

    One row per conversation: ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``,
    one letter per edit: Keep, Relabel, Delete, Insert.
    """
    ordered = _faults(_turns(conversations)).repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "seen")
    return map_batches(ordered.select("conv_id", "turn", "is_turn", "code"), _reports,
                       "conv_id long, " + ", ".join(c + " long" for c in REPORT) + ", audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(row, None)`` for every audit, then ``(None, turn)`` for each repaired turn of its conversation."""
    edits, at, last, state = "", 0, 0, START

    def inserted():
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            state = NEXT[state]
            at += 1
            yield None, (None, ROLE[state], "", "I")

    for b in batches:
        for conv_id, turn, role, text, audit in zip(*[c.to_pylist() for c in b.columns]):
            if audit is not None:
                edits, at, state = audit["audit"], 0, START
                last = len(edits.rstrip("I"))
                yield (conv_id, audit), None
                continue
            yield from inserted()
            edit = edits[at]
            at += 1
            if edit != "D":
                state = NEXT[state] if edit == "R" or role[:1] != "s" else SYSTEM
                yield None, (turn, role if edit == "K" else ROLE[state], text, edit)
            if at == last:
                yield from inserted()


def _with_audits(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its turns in order."""
    turns = _turns(conversations).filter("is_turn").select("conv_id", "turn", "role", "text", "digest")
    heads = audits.select("conv_id", F.struct(*REPORT, "audit").alias("report"))
    return turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.col("report").isNull(), F.col("turn").asc_nulls_first(), "role", "digest") \
        .select("conv_id", "turn", "role", "text", "report")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn.

    ``place`` counts the turns of a conversation from 0; ``turn`` is the
    stored number (null if inserted) and ``edit`` says how the row came about.
    Input is read as in ``audit_conversations``.
    """
    def each(batches):
        conv_id, place, rows = None, 0, []
        names = ["conv_id", "place", "turn", "role", "text", "edit"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for head, turn in _edited(batches):
            if head:
                conv_id, place = head[0], 0
                continue
            rows.append((conv_id, place, *turn))
            place += 1
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    audits = staged(audit_conversations(conversations), "conversation_audits")
    return map_batches(_with_audits(conversations, audits), each,
                       "conv_id long, place long, turn long, role string, text string, edit string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``, the hash of the repaired ``role:text`` lines."""
    names = ["conv_id", *REPORT, "audit", "repaired_sha256"]
    types = [pa.int64()] * (1 + len(REPORT)) + [pa.string(), pa.string()]

    def each(batches):
        now, digest, rows = None, None, []
        for head, turn in _edited(batches):
            if head:
                if now:
                    rows.append((now[0], *now[1].values(), digest.hexdigest()))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
                now, digest, first = head, hashlib.sha256(), True
            else:
                digest.update((("" if first else "\n") + turn[1] + ":" + turn[2]).encode("utf-8", "replace"))
                first = False
        if now:
            rows.append((now[0], *now[1].values(), digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    audits = staged(audit_conversations(conversations), "conversation_audits")
    return map_batches(_with_audits(conversations, audits), each,
                       "conv_id long, " + ", ".join(c + " long" for c in REPORT) + ", audit string, repaired_sha256 string")
