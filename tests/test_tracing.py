"""Mistyped IDs, old codes and badges scanned together against plain searches."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from rollcall.plans import gate
from tests import brute


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def site(request):
    root = request.getfixturevalue(request.param)
    scans, employees = rows(root, "scans"), rows(root, "employees")
    return root, scans, employees, brute.admission(scans, employees, gate.DEFAULT_SECRET)


def slips(text):
    """All texts from which one slip leads to ``text``, as tests of a given text."""
    def test(other):
        if other == text or abs(len(other) - len(text)) > 1:
            return False
        if len(other) == len(text):
            off = [i for i in range(len(text)) if text[i] != other[i]]
            return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and text[off[0]] == other[off[1]]
                                     and text[off[1]] == other[off[0]])
        short, long = sorted((other, text), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    return test


def meant(unknown, employees):
    held = brute.lookup(employees)
    out = {}
    for typed, n in unknown.items():
        test = slips(typed)
        who = sorted({e for known, people in held.items() if test(known) for e in people})
        out[typed] = (n, len(who), *(who[0] if len(who) == 1 else (None, None)))
    return out


def test_mistyped_ids(spark, site):
    root, _, employees, adm = site
    want = meant(collections.Counter(a["staff_id"] for a in adm.values() if a["reject"] == "staff_not_found"), employees)
    assert {r[0]: tuple(r[1:]) for r in gate.mistyped_staff_ids(spark, root).collect()} == want


def test_age_of_rejected_codes(spark, site):
    root, scans, employees, adm = site
    key, held = brute.b32(gate.DEFAULT_SECRET), brute.lookup(employees)
    times, day = [s["ts"] for s in scans], dt.timedelta(days=1)
    steps = collections.defaultdict(list)
    for step in range(brute.step_of(min(times) - day), brute.step_of(max(times) + day) + 1):
        steps[brute.totp(key, step)].append(step)
    sent = {s["scan_id"]: brute.decode(s["body"])[2] for s in brute.distinct_scans(scans)}
    want, people = {}, collections.defaultdict(set)
    for i, a in adm.items():
        if a["reject"] == "invalid_token":
            own, who = brute.step_of(a["ts"]), held.get(a["staff_id"], [])
            pf = who[0][0] if len(who) == 1 else None
            step = min(steps.get(sent[i], []), key=lambda s: (abs(own - s), s), default=None)
            want[i] = (a["staff_id"], pf, step, None if step is None else own - step)
            people[step] |= {pf} - {None}
    got = {r.scan_id: (r.staff_id, r.pf, r.code_step, r.steps_off, r.n_people) for r in gate.rejected_code_age(spark, root).collect()}
    assert got == {i: (*w, None if w[2] is None else len(people[w[2]])) for i, w in want.items()}
    assert any(w[3] for w in want.values()) and not {-1, 0, 1} & {w[3] for w in want.values()}


@pytest.mark.parametrize("gap, days", [(10, 3), (60, 1)])
def test_badges_scanned_together(spark, site, gap, days):
    root, _, _, adm = site
    order = sorted((a for a in adm.values() if a["reject"] is None), key=lambda a: (a["ts"], a["scan_id"]))
    joint, present = collections.defaultdict(list), collections.defaultdict(set)
    for a in order:
        present[a["pf"]].add(a["date_only"])
    for a, b in zip(order, order[1:]):
        if a["pf"] != b["pf"] and (b["ts"] - a["ts"]).total_seconds() <= gap:
            joint[min(a["pf"], b["pf"]), max(a["pf"], b["pf"])].append(a["date_only"])
    want = {(a, b, len(set(d)), len(d), len(present[a]), len(present[b])) for (a, b), d in joint.items() if len(set(d)) >= days}
    got = gate.badges_scanned_together(spark, root, gap, days).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) and (want or days == 3)
