"""Late corrections against a replay after every arrival, and reconciliation against chosen differences."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators import corrections
from rollcall.plans import gate
from rollcall.plans.common import load
from rollcall.sources.tables import stored
from tests import brute
from tests.test_state_machine_random import generated


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def first_and_final(scans, logs):
    """scan_id -> (status among the scans that had arrived with it, status among all), group by group."""
    groups, out = collections.defaultdict(list), {}
    for s in scans:
        groups[s["pf"], s["date_only"]].append(s)
    for group in groups.values():
        final = brute.process({s["scan_id"]: s for s in group}, logs)
        for moment in {s["ingested_at"] for s in group}:
            known = brute.process({s["scan_id"]: s for s in group if s["ingested_at"] <= moment}, logs)
            out |= {s["scan_id"]: (known[s["scan_id"]], final[s["scan_id"]]) for s in group if s["ingested_at"] == moment}
    return out


def test_first_status_on_generated_scans(spark, monkeypatch):
    """Arrivals in any order with ties, a hot badge over many stretches of time, and stored rows."""
    import random

    monkeypatch.setattr(corrections, "SLOT_SECONDS", 20)
    scans, logs = generated(3, n=700)
    rng = random.Random(1)
    for s in scans:
        s.update(date_only=s["ts"].date(), reject=None, ingested_at=dt.datetime(2026, 4, 1) + dt.timedelta(seconds=rng.randrange(400)))
    admitted = spark.createDataFrame([(s["scan_id"], s["ts"], s["ingested_at"], s["pf"], "x", s["date_only"], s["confirm"]) for s in scans],
                                     "scan_id long, ts timestamp, ingested_at timestamp, pf string, name string, date_only date, confirm boolean")
    table = spark.createDataFrame([tuple(r[c] for c in schemas.ATTENDANCE_LOGS.names) for r in logs], schemas.ATTENDANCE_LOGS)
    got = corrections.corrected_statuses(admitted, table, lambda df: stored(df, "days")).collect()
    want = first_and_final(scans, logs)
    assert {r.scan_id: (r.first_status, r.status) for r in got} == want
    assert sum(a != b for a, b in want.values()) > 50


def test_only_days_with_overtaken_scans_are_followed(spark):
    """Scans made up for this test: one person's arrive in order, of the others' one arrives before the check-in or checkout."""
    day, saved = dt.datetime(2026, 3, 2, 8), []
    arrivals = {"in order": [0, 1, 2], "before check-in": [5, 1, 6], "before checkout": [0, 5, 2]}
    scans = [(10 * n + i, day + dt.timedelta(minutes=i), day + dt.timedelta(minutes=at), pf, "x", day.date(), i == 1)
             for n, (pf, times) in enumerate(arrivals.items()) for i, at in enumerate(times)]
    admitted = spark.createDataFrame(scans, "scan_id long, ts timestamp, ingested_at timestamp, pf string, name string, date_only date, confirm boolean")

    def save(df):
        saved.append(stored(df, "days"))
        return saved[-1]

    got = corrections.corrected_statuses(admitted, spark.createDataFrame([], schemas.ATTENDANCE_LOGS), save).collect()
    assert {r.pf for r in saved[-1].collect()} == {"before check-in", "before checkout"}
    assert {r.scan_id: (r.first_status, r.status) for r in got if r.first_status != r.status} == {
        11: ("checked_in", "checked_out"), 22: ("confirm_checkout", "completed")}
    assert len(got) == 9


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_late_scan_corrections(spark, tables, request):
    root = request.getfixturevalue(tables)
    scans, logs = rows(root, "scans"), rows(root, "attendance_logs")
    adm = brute.admission(scans, rows(root, "employees"), gate.DEFAULT_SECRET)
    arrived = {s["scan_id"]: s["ingested_at"] for s in brute.distinct_scans(scans)}
    badge = collections.Counter(a["pf"] for a in adm.values()).most_common(2)[-1][0]
    logs = [r for r in logs if r["date_only"] >= dt.date(2026, 3, 1)]
    admitted = [a | {"ingested_at": arrived[i]} for i, a in adm.items() if a["reject"] is None and a["pf"] != badge]
    late = {i for i, (a, b) in first_and_final(admitted, logs).items() if a != b}
    want = collections.defaultdict(lambda: [0, 0, set()])
    for i, a in adm.items():
        day = want[a["date_only"]]
        day[0] += 1
        day[1] += i in late
        day[2] |= {a["pf"]} if i in late else set()
    got = {r.date_only: (r.n_scans, r.n_changed, r.n_people) for r in gate.late_scan_corrections(spark, root).collect()}
    assert got.keys() == want.keys()
    for d, (n, changed, people) in want.items():
        # The badge left out of the replay, which takes its square, can only add changes.
        assert got[d][0] == n and got[d][1] >= changed and len(people) <= got[d][2] <= len(people) + 1


def test_reconciliation_findings(spark, sf001, tmp_path):
    """Changed copies of a restated table give the finding that fits each change."""
    day = dt.date(2026, 3, 10)
    restated = stored(gate.restate_attendance_dates(spark, sf001, [day]), "restated")
    _, scanned = gate.scanned_logs(spark, sf001, [day], str(tmp_path / "admission"))
    scanned = stored(scanned, "scanned")
    today = restated.where(F.col("date_only") == F.lit(day))
    assert {r.finding for r in corrections.reconcile(today, scanned).collect()} == {"match"}
    ids = [r.id for r in today.where("checkout_time IS NOT NULL").orderBy("id").limit(3).collect()]
    hour = F.expr("INTERVAL 1 HOUR")
    changed = today.where(F.col("id") != ids[0]).withColumns({
        "arrival_time": F.when(F.col("id") == ids[1], F.col("arrival_time") + hour).otherwise(F.col("arrival_time")),
        "checkout_time": F.when(F.col("id") != ids[2], F.col("checkout_time"))}).unionByName(
            today.limit(1).withColumns({"id": F.lit(-1).cast("long"), "pf": F.lit("nobody ")}))
    found = collections.Counter(r.finding for r in corrections.reconcile(changed, scanned).collect())
    assert found == {"missing": 1, "arrival_differs": 1, "checkout_differs": 1, "unsupported": 1, "match": today.count() - 3}


def test_chosen_dates_are_restated(spark, sf001):
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 2, 3)]
    (logs,) = load(spark, sf001, "attendance_logs")
    adm = {i: a for i, a in brute.admission(rows(sf001, "scans"), rows(sf001, "employees"), gate.DEFAULT_SECRET).items()
           if a["date_only"] in days}
    visits = {}
    for i, status in brute.process(adm, []).items():
        a = adm[i]
        visit = visits.setdefault((a["pf"], a["date_only"]), [None, None, None])
        second = a["ts"].replace(microsecond=0, tzinfo=None)
        if status == "checked_in":
            visit[:2] = i, second
        elif status == "checked_out":
            visit[2] = second
    want = [(i, pf, arrival, day, out) for (pf, day), (i, arrival, out) in visits.items() if i is not None]
    want += [tuple(r) for r in logs.collect() if r.date_only not in days]
    got = [tuple(r) for r in gate.restate_attendance_dates(spark, sf001, days).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.finding for r in gate.attendance_reconciliation(spark, sf001, days).collect()} >= {"missing", "unsupported"}
