"""Conversation repair against a search through all repairs; conversations are made up for the tests."""

import hashlib
import heapq

import numpy as np
import pytest

from rollcall.llm import dialogue

RNG = np.random.default_rng(12)
SPACE = " \t\n\x0b\x0c\r"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and resulting turns of the cheapest repair, by uniform-cost search."""
    found, done = faults(rows), set()
    heap = [(0, "", 0, 0, ())]
    while True:
        cost, edits, at, state, out = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            return cost, edits, out
        if (at, state) in done:
            continue
        done.add((at, state))
        for letter, after in NEXT[state].items():
            if letter != "s":
                heapq.heappush(heap, (cost + 5, edits + "I", at, after, (*out, (NAMES[letter], ""))))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 2, edits + "D", at + 1, state, out))
        if found[at] in ("blank", "duplicate"):
            continue
        flaw = 5 if found[at] else 0
        for letter, after in NEXT[state].items():
            if (role or "")[:1] == letter:
                heapq.heappush(heap, (cost + flaw, edits + "K", at + 1, after, (*out, (role, text))))
            if letter != "s":
                heapq.heappush(heap, (cost + flaw + 1, edits + "R", at + 1, after, (*out, (NAMES[letter], text))))


def summary(rows):
    rows = sorted(rows, key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r])
    cost, edits, out = cheapest(rows)
    turns, found = {t for t, _, _ in rows if t is not None}, faults(rows)
    letters = [(role or "")[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(found.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    """Random roles and faults, nulls in every column, repeated turns, and one long conversation."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut off", " ", "", None, "é.", "more"]
    rows = []
    for conv in range(400):
        for turn in range(RNG.integers(1, 9)):
            rows.append((conv, None if RNG.random() < 0.05 else int(turn + (RNG.random() < 0.1)),
                         roles[RNG.integers(8)], texts[RNG.integers(9)] if RNG.random() < 0.5 else f"Number {turn}."))
    rows += [(1000, t, ("user", "assistant")[t % 7 % 2], f"{t}" + "." * (t % 11 > 0)) for t in range(3000)]
    rows += [(None, 1, "user", "Hm."), (None, 2, "assistant", "Hm."), (1001, 0, "system", "Alone.")]
    return rows


def test_repairs_equal_the_search(spark, conversations):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        table = spark.createDataFrame([(*r, "x", 1) for r in conversations],
                                      "conv_id long, turn int, role string, text string, edit string, plan int")
        got = {r[0]: tuple(r[1:]) for r in dialogue.summarise(dialogue.repair(table)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = {}
    for conv, *row in conversations:
        groups.setdefault(conv, []).append(tuple(row))
    assert got == {conv: summary(rows) for conv, rows in groups.items()}


def test_repaired_turns(spark):
    rows = [("c", 0, "system", "Be brief."), ("c", 1, "user", "Hello."), ("c", 2, "user", "Hello."), ("c", 3, "tool", "Hi!"),
            ("d", 0, "user", "One?"), ("d", 1, "assistant", "Two."), ("d", 2, "assistant", "Three.")]
    out = dialogue.repair(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    assert [(r.conv_id, r.turn, r.edit, r.new_role, r.fault) for r in out.orderBy("conv_id", "turn").collect()] == [
        ("c", 0, "K", "system", None), ("c", 1, "K", "user", None), ("c", 2, "D", None, "duplicate"),
        ("c", 3, "R", "assistant", None), ("d", 0, "K", "user", None), ("d", 1, "D", None, None), ("d", 2, "K", "assistant", None)]
    empty = dialogue.repair(out.select("conv_id", "turn", "role", "text").limit(0))
    assert empty.count() == 0 and dialogue.summarise(empty).count() == 0
