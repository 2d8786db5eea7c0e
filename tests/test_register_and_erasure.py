"""The attendance register, estimated checkouts and erasure against sequential versions."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from rollcall import schemas
from rollcall.operators import reports, upkeep
from rollcall.plans import gate, schema_checks
from tests import brute


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def register(logs, employees):
    """(pf, month) -> the three lists, one employee at a time."""
    staff = {brute.fold(e["pf"]) for e in employees}
    visits = collections.defaultdict(dict)
    for r in sorted(logs, key=lambda r: (r["arrival_time"], r["id"])):
        if brute.fold(r["pf"]) in staff:
            visits[brute.fold(r["pf"])].setdefault(r["date_only"], r["checkout_time"])
    site = sorted({d for days in visits.values() for d in days})
    out = {}
    for e in employees:
        own = visits[brute.fold(e["pf"])]
        for d in site:
            lists = out.setdefault((e["pf"], d.replace(day=1)), ([], [], []))
            if d in own:
                lists[0].append(d)
                lists[1].extend([d] if own[d] is None else [])
            elif d >= e["created_at"].date():
                lists[2].append(d)
    return {k: v for k, v in out.items() if any(v)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_register_equals_one_employee_at_a_time(spark, tables, request):
    root = request.getfixturevalue(tables)
    logs = [r.asDict() for r in gate.attendance_logs_from_scans(spark, root).collect()]
    got = gate.attendance_register(spark, root).collect()
    want = register(logs, rows(root, "employees"))
    assert {(r.pf, r.month): (r.present_dates, r.open_dates, r.absent_dates) for r in got} == want
    assert len(got) == len(want)


def test_register_starts_with_the_employee(spark):
    day, at = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 8)
    logs = spark.createDataFrame([(1, "a ", at, day, None), (2, "gone", at, day + dt.timedelta(1), at)], schemas.ATTENDANCE_LOGS)
    staff = spark.createDataFrame([("A", None, "x", None, at + dt.timedelta(5)), ("B", None, "y", "D", at),
                                   ("C", None, "z", "D", at + dt.timedelta(1))], schemas.EMPLOYEES)
    month = dt.date(2026, 3, 1)
    assert sorted(map(tuple, reports.attendance_register(logs, staff).collect())) == [
        ("A", "x", None, month, [day], [day], []), ("B", "y", "D", month, [], [], [day])]
    assert reports.attendance_register(logs.limit(0), staff).count() == 0


def test_estimated_checkouts(spark):
    day = dt.date(2026, 3, 2)
    at = lambda d, *t: dt.datetime(2026, 3, d, *t)
    visits = [(1, "A", at(2, 8), day, at(2, 9)), (2, "a ", at(3, 8), day, at(3, 8, 0, 0, 7)), (3, "A", at(4, 8), day, None),
              (4, "B", at(2, 8), day, at(2, 7)), (5, "B", at(3, 23, 59, 59, 999_999), day, None), (6, "C", at(2, 8), day, at(2, 12))]
    table = spark.createDataFrame(visits, schemas.ATTENDANCE_LOGS)
    got = {r.id: (r.checkout_time, r.basis) for r in upkeep.fill_missing_checkouts(table).collect()}
    assert got == {i: (out, "recorded") for i, _, _, _, out in visits if out} | {
        3: (at(4, 8, 0, 0, 7), "person"), 5: (at(4, 0), "site")}
    assert {r.basis for r in upkeep.fill_missing_checkouts(table.where("id IN (3, 5)")).collect()} == {"none"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_erased_people_leave_no_scan(spark, tables, request, tmp_path):
    root = request.getfixturevalue(tables)
    employees, scans = rows(root, "employees"), rows(root, "scans")
    people = [employees[3]["pf"].lower() + " ", next(e["pf"] for e in employees if e["id_number"]), "PF00000007", " "]
    given = {brute.fold(p) for p in people if p.strip()}
    ids = given | {brute.fold(e["id_number"]) for e in employees if brute.fold(e["pf"]) in given and (e["id_number"] or "").strip()}

    def carries(body):
        reason, staff_id, _, _ = brute.decode(body)
        return staff_id in ids if reason is None else any(i in (body or "").upper() for i in ids)

    want = collections.Counter((s["scan_id"], s["body"]) for s in scans if not carries(s["body"]))
    got = schema_checks.erase_people(spark, root, people, str(tmp_path / "next"))
    assert collections.Counter((r.scan_id, r.body) for r in got.collect()) == want
    assert 0 < sum(want.values()) < len(scans)
    for name in ("employees", "attendance_logs"):
        kept = rows(tmp_path / "next", name)
        assert len(kept) == sum(brute.fold(r["pf"]) not in given for r in rows(root, name))
    again = schema_checks.erase_people(spark, str(tmp_path / "next"), people, str(tmp_path / "again"))
    assert again.count() == sum(want.values())
