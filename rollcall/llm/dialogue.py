"""Repair the structure of conversations by the cheapest edits.

A repaired conversation is empty, or has turns of user and assistant by turns
after an optional system turn. Every conversation is put in one partition and
streamed through it in turn order, in two passes. The first runs from the last
row to the first and carries the least cost of repairing the rest, one number
per state of the grammar. It leaves the best edit for every state on the row, in
one byte, which Spark's sort spills where a conversation is long. The second
runs forwards, follows those edits and carries a single state. Memory does not
grow with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States by the initials of the rows so far: none, s, u, a. User and assistant
# turns take turns; a system turn comes first or never.
_USER, _ASSISTANT = 2, 3
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ALTERNATE = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_EDITS = "DIKR"
# Least cost of ending a conversation in each state: a started exchange needs its answer.
_END = (0, 2 * INSERT, INSERT, 0)
_CHARACTER = r"[^\x20\x09-\x0D]"


def find_faults(rows: DataFrame) -> DataFrame:
    """Add ``fault``: ``blank``, ``duplicate`` (role and text of an earlier row), ``truncated`` or null.

    Rows of a conversation are put into one partition; ``copy`` numbers equal
    rows in turn order.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    text = F.coalesce("text", F.lit(""))
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when(~text.rlike(_CHARACTER), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def _step(rest: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Least costs from before a row, given those from after it, and the edit for each state, two bits each.

    Of edits at equal cost the first in the alphabet is taken. As the first
    letters differ, so do the sequences of edits, and the least one is found.
    """
    options = []
    for state in range(4):
        costs = {"D": DELETE + rest[state]}
        if fault not in ("blank", "duplicate"):
            flaw = TRUNCATED if fault else 0
            costs["R"] = REROLE + flaw + rest[_ALTERNATE[state]]
            if initial in _AFTER[state]:
                costs["K"] = flaw + rest[_AFTER[state][initial]]
        options.append(costs)
    least = [min(costs.values()) for costs in options]
    # Inserting an exchange of two turns never pays, so one turn is enough to look at.
    for state, costs in enumerate(options):
        costs["I"] = INSERT + least[_ALTERNATE[state]]
    chosen = [min(costs, key=lambda e: (costs[e], e)) for costs in options]
    best = tuple(costs[e] for costs, e in zip(options, chosen))
    return best, sum(_EDITS.index(e) << 2 * state for state, e in enumerate(chosen))


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``plan``, the best edits of every row; rows come from the last turn to the first."""
    known: dict[tuple, tuple] = {}
    current, rest = object(), _END
    for batch in batches:
        plans = []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv != current:
                current, rest = conv, _END
            key = rest, (role or "")[:1], fault
            if key not in known:
                costs, plan = _step(*key)
                # Only differences matter, so few cases ever occur.
                known[key] = tuple(c - min(costs) for c in costs), plan
            rest, plan = known[key]
            plans.append(plan)
        yield pa.record_batch([*batch.columns, pa.array(plans, pa.int16())], [*batch.schema.names, "plan"])


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the planned edits; rows come in turn order."""
    current, state, begun = None, 0, False

    class Out:
        def __init__(self):
            self.conv, self.row, self.edit, self.role = [], [], [], []

        def add(self, conv, row, edit, role):
            self.conv.append(conv)
            self.row.append(row)
            self.edit.append(edit)
            self.role.append(role)

        def insert(self, conv, state):
            state = _ALTERNATE[state]
            self.add(conv, None, "I", _ROLES[state])
            return state

        def batch(self, source):
            row = pa.array(self.row, pa.int64())
            taken = {c: source.column(c).take(row) for c in ("turn", "role", "text", "fault")}
            inserted = pc.equal(pa.array(self.edit, pa.string()), "I")
            return pa.record_batch({
                "conv_id": pa.array(self.conv, source.schema.field("conv_id").type), **taken,
                "text": pc.if_else(inserted, pa.scalar("", taken["text"].type), taken["text"]),
                "edit": pa.array(self.edit, pa.string()), "new_role": pa.array(self.role, pa.string())})

    last = None
    for batch in batches:
        out = Out()
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "plan"))
        for row, (conv, role, plan) in enumerate(zip(*columns)):
            if not begun or conv != current:
                while begun and _END[state]:
                    state = out.insert(current, state)
                current, state, begun = conv, 0, True
            while (edit := _EDITS[plan >> 2 * state & 3]) == "I":
                state = out.insert(conv, state)
            if edit == "R":
                state = _ALTERNATE[state]
                out.add(conv, row, edit, _ROLES[state])
            elif edit == "K":
                state = _AFTER[state][role[:1]]
                out.add(conv, row, edit, role)
            else:
                out.add(conv, row, edit, None)
        last = batch
        yield out.batch(batch)
    if begun and _END[state]:
        out = Out()
        while _END[state]:
            state = out.insert(current, state)
        yield out.batch(last)


def repair(conversations: DataFrame) -> DataFrame:
    """One row per edit of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), in order.

    ``edit`` is K (keep), R (another role), D (delete) or I (insert an empty
    turn), ``new_role`` the role after it, null for deleted rows; ``fault`` is
    the first fault of the row. Blank rows and repeats are deleted. Roles count
    by their first letter: s, u or a; a null or empty role fits nowhere. Of
    equally cheap repairs that with the least letters in order is taken. Null
    texts are blank; null turns come first; rows with equal turns are taken by
    role and text. A null ``conv_id`` is a conversation of its own. Other columns
    are left out.

    All rows of a conversation are in one partition, one after another.
    """
    fields = ", ".join(f"{c} {conversations.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    rows = find_faults(conversations.select("conv_id", "turn", "role", "text"))
    order = ["turn", "role", "text", "copy"]
    planned = rows.sortWithinPartitions("conv_id", *[F.desc_nulls_last(c) for c in order]) \
        .mapInArrow(_plan, f"{fields}, role string, text string, copy int, fault string, plan short")
    return planned.sortWithinPartitions("conv_id", *[F.asc_nulls_first(c) for c in order]) \
        .mapInArrow(_follow, f"{fields}, role string, text string, fault string, edit string, new_role string")


class _Summary:
    """Figures of one conversation, from its edits in order."""

    def __init__(self, conv):
        self.conv, self.faults = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.initial = None
        self.distinct = self.illegal = self.cost = 0
        self.audit, self.text, self.kept = bytearray(), hashlib.sha256(), False

    def add(self, turn, role, text, fault, edit, new_role):
        self.audit += edit.encode()
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.distinct = turn, self.distinct + 1
            initial = (role or "")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.cost += TRUNCATED if fault == "truncated" else 0
            self.text.update(f"{chr(10) if self.kept else ''}{new_role}:{text}".encode())
            self.kept = True

    def row(self):
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest())


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result: faults found, cost, edits and a digest of the new text."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None

        def batch(done):
            columns = list(zip(*[s.row() for s in done]))
            return pa.record_batch([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names)

        for part in batches:
            kind, done = part.schema.field("conv_id").type, []
            for conv, *edit in zip(*(part.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "fault", "edit", "new_role"))):
                if current is None or conv != current.conv:
                    done += [current] if current else []
                    current = _Summary(conv)
                current.add(*edit)
            if done:
                yield batch(done)
        if current:
            yield batch([current])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(summaries, f"conv_id {kind}, {', '.join(f'{n} long' for n in names[1:7])}, "
                                          "audit string, repaired_sha256 string")
