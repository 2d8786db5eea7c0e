"""Reports derived from admission, decoding and the stored tables, against brute force."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from rollcall.operators import reports as R
from rollcall.plans import admin, gate, reports
from tests import brute


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def adm(sf001):
    return brute.admission(rows(sf001, "scans"), rows(sf001, "employees"), gate.DEFAULT_SECRET)


def naive(t):
    return t.replace(tzinfo=None)


def test_unknown_ids_and_token_failures(spark, sf001, adm):
    unknown = collections.defaultdict(list)
    for r in adm.values():
        if r["reject"] == "staff_not_found":
            unknown[r["staff_id"]].append(naive(r["ts"]))
    want = {k: (len(v), min(v), max(v)) for k, v in unknown.items()}
    got = {r.staff_id: (r.n_scans, r.first_ts, r.last_ts)
           for r in gate.unknown_staff_ids(spark, sf001).collect()}
    assert got == want
    lk = brute.lookup(rows(sf001, "employees"))
    fails = collections.defaultdict(list)
    for r in adm.values():
        if r["reject"] == "invalid_token" and len(lk.get(r["staff_id"], [])) == 1:
            fails[lk[r["staff_id"]][0]].append(naive(r["ts"]))
    want = {pf: (name, len(v), max(v)) for (pf, name), v in fails.items()}
    got = {r.pf: (r.name, r.n_invalid_token, r.last_ts)
           for r in gate.token_failures_by_staff(spark, sf001).collect()}
    assert got == want


def test_gate_load_and_status_daily(spark, sf001, adm):
    load = collections.Counter()
    bad = collections.Counter()
    for r in adm.values():
        s = brute.step_of(r["ts"])
        load[s] += 1
        bad[s] += r["reject"] == "invalid_token"
    got = {r.step: (r.n_scans, r.n_invalid_token) for r in gate.gate_load_per_step(spark, sf001).collect()}
    assert got == {s: (n, bad[s]) for s, n in load.items()}
    status = brute.process(adm, rows(sf001, "attendance_logs"))
    daily = collections.Counter((adm[k]["date_only"], v) for k, v in status.items())
    got = {(r.date_only, r.status): r.n_scans for r in gate.scan_status_daily(spark, sf001).collect()}
    assert got == dict(daily)
    assert sum(got.values()) == len(adm)


def test_top_scanned_ids(spark, sf001):
    counts = collections.Counter()
    for s in brute.distinct_scans(rows(sf001, "scans")):
        reason, sid, _, _ = brute.decode(s["body"])
        if reason is None:
            counts[sid] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.staff_id, r.n_scans) for r in gate.top_scanned_ids(spark, sf001).collect()]
    assert sorted(got) == [(i + 1, k, n) for i, (k, n) in enumerate(want)]


def test_token_schedule_matches_hmac(spark, sf001, tmp_path):
    sched = gate.token_schedule(spark, sf001, out_dir=str(tmp_path / "t")).collect()
    key = brute.b32(gate.DEFAULT_SECRET)
    assert all(r.token == brute.totp(key, r.step) for r in sched)
    steps = sorted(r.step for r in sched)
    assert steps == list(range(steps[0], steps[-1] + 1))
    scans = rows(sf001, "scans")
    assert steps[0] == brute.step_of(min(s["ts"] for s in scans)) - 1
    assert steps[-1] == brute.step_of(max(s["ts"] for s in scans)) + 1


def test_restate_all_scan_days(spark, sf001, adm):
    status = brute.process(adm, [])
    got = gate.restate_attendance_dates(spark, sf001).collect()
    scan_days = {r["date_only"] for r in adm.values()}
    kept = [r for r in rows(sf001, "attendance_logs") if r["date_only"] not in scan_days]
    rebuilt = [r for r in got if r.date_only in scan_days]
    assert len(got) - len(rebuilt) == len(kept)
    assert len(rebuilt) == sum(1 for v in status.values() if v == "checked_in")


def test_approximate_reports_within_bounds(spark, sf001):
    exact = {r.date_only: r.present for r in reports.daily_presence_counts(spark, sf001).collect()}
    approx = {r.date_only: r.approx_present
              for r in reports.approx_daily_distinct_staff(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    lags = collections.defaultdict(list)
    for s in brute.distinct_scans(rows(sf001, "scans")):
        lags[s["ts"].date()].append((s["ingested_at"] - s["ts"]).total_seconds())
    for r in gate.scan_lag_quantiles(spark, sf001).collect():
        xs = sorted(lags[r.day])
        n = len(xs)
        assert r.n_scans == n
        for q, v in [(0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)]:
            lo = sum(1 for x in xs if x < v - 1e-6)
            hi = sum(1 for x in xs if x <= v + 1e-6)
            assert lo - 0.005 * n - 1 <= q * n <= hi + 0.005 * n + 1


def test_failed_logins(spark, sf001):
    events = {e["event_id"]: e for e in rows(sf001, "admin_activity") if e["action"] == "login_failed"}
    known = {brute.fold(m["username"]) for m in rows(sf001, "masters")}
    by = collections.defaultdict(list)
    for e in events.values():
        by[brute.fold(e["username"])].append(naive(e["ts"]))
    want = {k: (len(v), min(v), max(v), k in known) for k, v in by.items()}
    got = {r.username_folded: (r.n_failed, r.first_ts, r.last_ts, r.known)
           for r in admin.failed_logins_by_account(spark, sf001).collect()}
    assert got == want


def test_arrival_quantiles_within_rank_bounds(spark, sf001):
    emp = {brute.fold(e["pf"]): e for e in rows(sf001, "employees")}
    deps = {brute.fold(d["code"]): d["code"] for d in rows(sf001, "departments")}
    xs = collections.defaultdict(list)
    for r in rows(sf001, "attendance_logs"):
        e = emp.get(brute.fold(r["pf"]))
        code = deps.get(brute.fold(e["department_code"])) if e else None
        if code is not None:
            t = r["arrival_time"]
            xs[code].append(t.hour * 3600 + t.minute * 60 + t.second + t.microsecond / 1e6)
    got = reports.approx_arrival_quantiles(spark, sf001).collect()
    assert {r.code for r in got} == set(xs)
    for r in got:
        vals = sorted(xs[r.code])
        n = len(vals)
        assert r.n_rows == n
        for q, v in [(0.5, r.p50_s), (0.9, r.p90_s)]:
            lo = sum(1 for x in vals if x < v - 1e-6)
            hi = sum(1 for x in vals if x <= v + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_stored_schedule_check_agrees_with_secret_check(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from rollcall.operators import admission as A

    decoded = gate.decoded_scans(spark, sf001).where(F.col("reason").isNull())
    schedule = gate.token_schedule(spark, sf001, out_dir=str(tmp_path / "t"))
    by_table = {r.scan_id: r.token_ok
                for r in A.verify_against_schedule(decoded, schedule).collect()}
    by_secret = {r.scan_id: r._token_ok for r in A.with_token_check(decoded).collect()}
    assert by_table == by_secret
    assert 0 < sum(by_table.values()) < len(by_table)


def test_weekly_timesheet_rows(spark):
    t = dt.datetime
    logs = spark.createDataFrame([
        (1, "pf1 ", t(2026, 3, 2, 8), dt.date(2026, 3, 2), t(2026, 3, 2, 9, 0, 1)),
        (2, "PF1", t(2026, 3, 8, 23), dt.date(2026, 3, 8), t(2026, 3, 9, 1)),
        (3, "PF1", t(2026, 3, 9, 8), dt.date(2026, 3, 9), None),
        (4, "PF1", t(2026, 3, 10, 8), dt.date(2026, 3, 10), t(2026, 3, 10, 7)),
        (5, "PF9", t(2026, 3, 10, 8), dt.date(2026, 3, 10), None)],
        "id long, pf string, arrival_time timestamp, date_only date, checkout_time timestamp")
    staff = spark.createDataFrame([("Pf1", "A"), ("PF2", "B")], "pf string, name string")
    assert sorted(map(tuple, R.weekly_timesheet(logs, staff).collect())) == [
        ("Pf1", "A", dt.date(2026, 3, 2), 2, 0, 3601 + 7200), ("Pf1", "A", dt.date(2026, 3, 9), 2, 2, 0)]
