"""Streaming and scheduled jobs end equal to the batch jobs, across batches and restarts."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.plans import admin, gate, incremental
from rollcall.plans.common import load
from rollcall.streaming import admin_jobs, day_merges, scan_groups, scan_jobs


def split_into_files(spark, root, name, order_col, parts, folder):
    """Write a stored table as ``parts`` files in arrival order (later files arrive later)."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b:03d}")
    return [f"{folder}/part{b:03d}" for b in range(1, parts + 1)]


def feed(chunks, source, upto):
    """Make the first ``upto`` chunk folders visible in the stream source folder."""
    import os
    import shutil
    os.makedirs(source, exist_ok=True)
    for c in chunks[:upto]:
        name = os.path.basename(c)
        for f in os.listdir(c):
            if f.endswith(".parquet") and not os.path.exists(f"{source}/{name}-{f}"):
                shutil.copy(f"{c}/{f}", f"{source}/{name}-{f}")


@pytest.fixture(scope="module")
def small(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def run_in_two_sessions(start, chunks, source):
    feed(chunks, source, len(chunks) // 2)
    start(True).awaitTermination()
    feed(chunks, source, len(chunks))
    start(True).awaitTermination()


def test_scan_outcomes_stream_equals_batch(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(day_merges, "MERGE_AFTER", 1)
    chunks = split_into_files(spark, small, "scans", "ingested_at", 6, str(tmp_path / "chunks"))
    source = str(tmp_path / "source")
    employees, logs = load(spark, small, "employees", "attendance_logs")
    state = str(tmp_path / "state")
    run_in_two_sessions(lambda now: scan_jobs.start_scan_outcomes(
        spark, source, employees, logs, state, available_now=now, max_files=1), chunks, source)
    got = {r.scan_id: r.status for r in scan_groups.read_outcomes(spark, state).collect()}
    want = {r.scan_id: r.status for r in gate.process_scans(spark, small).collect()}
    assert got == want
    cols = ["pf", "arrival_time", "date_only", "checkout_time"]
    assert sorted(scan_groups.read_logs(spark, state).select(cols).collect()) == sorted(
        gate.attendance_logs_from_scans(spark, small).select(cols).collect())
    snapshot = scan_groups.write_logs_snapshot(spark, state, str(tmp_path / "snapshot"))
    assert sorted(snapshot.select(cols).collect()) == sorted(
        scan_groups.read_logs(spark, state).select(cols).collect())


def test_ingest_admission_presence_and_load_streams(spark, small, tmp_path):
    chunks = split_into_files(spark, small, "scans", "ingested_at", 5, str(tmp_path / "chunks"))
    source = str(tmp_path / "source")
    (employees,) = load(spark, small, "employees")
    ing, adm, pres, load_ = (str(tmp_path / n) for n in ["ing", "adm", "pres", "load"])
    run_in_two_sessions(lambda now: scan_jobs.start_ingest(
        spark, source, ing, available_now=now, max_files=1), chunks, source)
    run_in_two_sessions(lambda now: scan_jobs.start_admission(
        spark, source, employees, adm, available_now=now, max_files=2), chunks, source)
    run_in_two_sessions(lambda now: scan_jobs.start_daily_presence(
        spark, source, employees, pres, available_now=now, max_files=1), chunks, source)
    run_in_two_sessions(lambda now: scan_jobs.start_gate_load(
        spark, source, load_, available_now=now, max_files=1), chunks, source)

    typed = spark.read.parquet(f"{ing}/typed").drop("day", "batch_id")
    assert sorted(typed.collect()) == sorted(gate.ingest_scans(spark, small).collect())
    quarantine = spark.read.parquet(f"{ing}/quarantine").drop("day", "batch_id")
    assert sorted(quarantine.collect()) == sorted(gate.scan_quarantine(spark, small).collect())
    assert sorted(scan_jobs.read_admission(spark, adm).collect()) == sorted(
        gate.scan_admission(spark, small).collect())
    want_presence = scan_jobs.daily_presence_from_admission(gate.scan_admission(spark, small))
    assert sorted(scan_jobs.read_daily_presence(spark, pres).collect()) == sorted(
        want_presence.collect())
    assert sorted(scan_jobs.read_gate_load(spark, load_).collect()) == sorted(
        gate.gate_load_per_step(spark, small).collect())


def test_admin_streams_equal_batch(spark, small, tmp_path):
    chunks = split_into_files(spark, small, "admin_activity", "event_id", 6,
                              str(tmp_path / "chunks"))
    source = str(tmp_path / "source")
    so, se = str(tmp_path / "so"), str(tmp_path / "se")
    run_in_two_sessions(lambda now: admin_jobs.start_session_outcomes(
        spark, source, so, available_now=now, max_files=1), chunks, source)
    later, shown = str(tmp_path / "later"), []
    for upto in (1, 2, 3, 4, 5, 6):
        feed(chunks, later, upto)
        admin_jobs.start_admin_sessions(spark, later, se, available_now=True).awaitTermination()
        shown.append(set(admin_jobs.read_admin_sessions(spark, se).collect()))
    admin_jobs.close_open_sessions(spark, se)
    admin_jobs.close_open_sessions(spark, se)
    # A session that has been shown never changes.
    shown.append(set(admin_jobs.read_admin_sessions(spark, se).collect()))
    assert shown[0] and all(a <= b for a, b in zip(shown, shown[1:])) and len(set(map(len, shown))) > 4
    assert sorted(admin_jobs.read_session_outcomes(spark, so).collect()) == sorted(
        admin.session_outcomes(spark, small).collect())
    assert sorted(admin_jobs.read_admin_sessions(spark, se).collect()) == sorted(
        admin.admin_sessions(spark, small).collect())


def test_event_too_late_for_its_session_is_kept_apart(spark, tmp_path):
    from rollcall import schemas

    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    events = [[(1, 0), (2, 600), (3, 9000)], [(4, 700), (5, 8500), (6, 9100)]]
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for part, rows in enumerate(events):
        path = str(tmp_path / "chunks" / f"part{part}")
        spark.createDataFrame([(i, "c", day + dt.timedelta(seconds=s), "request", None, "/") for i, s in rows],
                              schemas.ADMIN_ACTIVITY).coalesce(1).write.parquet(path)
        feed([path], source, 1)
        admin_jobs.start_admin_sessions(spark, source, out, lateness_s=3600, available_now=True).awaitTermination()
    admin_jobs.close_open_sessions(spark, out)
    assert sorted(r.n_events for r in admin_jobs.read_admin_sessions(spark, out).collect()) == [2, 3]
    assert [r.event_id for r in spark.read.parquet(f"{out}/too_late").collect()] == [4]


def test_incremental_runs_with_a_failed_run_equal_batch(spark, small, tmp_path):
    state = str(tmp_path / "state")
    cuts = incremental.cutoffs(spark, small, 3)
    incremental.run_once(spark, small, state, cuts[0])
    # a run that writes its outputs but fails before committing the bookmark
    failed = incremental.run_once(spark, small, state, cuts[1], commit=False)
    again = incremental.run_once(spark, small, state, cuts[1])
    assert failed == again
    incremental.run_once(spark, small, state, cuts[2])
    before = sorted(scan_groups.read_outcomes(spark, state).collect())
    incremental.run_once(spark, small, state, cuts[2] + dt.timedelta(seconds=1))
    assert sorted(scan_groups.read_outcomes(spark, state).collect()) == before
    want = {r.scan_id: r.status for r in gate.process_scans(spark, small).collect()}
    assert {r.scan_id: r.status for r in before} == want


def test_runs_killed_after_any_write_lose_nothing(spark, small, tmp_path, monkeypatch):
    from rollcall.streaming import exactly_once

    class Killed(Exception):
        pass

    write, left = exactly_once.write_batch, []

    def write_until_killed(*args, **kwargs):
        write(*args, **kwargs)
        if left:
            left[0] -= 1
            if not left[0]:
                raise Killed

    monkeypatch.setattr(exactly_once, "write_batch", write_until_killed)
    monkeypatch.setattr(day_merges, "MERGE_AFTER", 1)
    cuts = incremental.cutoffs(spark, small, 6)
    state = str(tmp_path / "state")
    # Writes before the failure, its cut-off and that of the next attempt: earlier, equal and later ones.
    for writes, failed, retried in [(1, 1, 0), (2, 2, 2), (3, 3, 4), (4, 5, 4)]:
        left[:] = [writes]
        with pytest.raises(Killed):
            incremental.run_once(spark, small, state, cuts[failed])
        left.clear()
        incremental.run_once(spark, small, state, cuts[retried])
    incremental.run_once(spark, small, state, cuts[5])
    incremental.run_once(spark, small, state, cuts[0])
    got = {r.scan_id: r.status for r in scan_groups.read_outcomes(spark, state).collect()}
    assert got == {r.scan_id: r.status for r in gate.process_scans(spark, small).collect()}
    cols = ["pf", "arrival_time", "date_only", "checkout_time"]
    assert sorted(scan_groups.read_logs(spark, state).select(cols).collect()) == sorted(
        gate.attendance_logs_from_scans(spark, small).select(cols).collect())


def test_admin_streams_with_events_late_by_days(spark, tmp_path):
    import random

    from rollcall import schemas
    from rollcall.operators import sessions
    from tests.test_sessions_random import generated_activity

    rows = generated_activity(7, n=500)
    random.Random(3).shuffle(rows)
    source = str(tmp_path / "source")
    chunks = []
    for i in range(6):
        part = rows[i::6]
        path = str(tmp_path / "chunks" / f"part{i:03d}")
        spark.createDataFrame(part, schemas.ADMIN_ACTIVITY).coalesce(1).write.parquet(path)
        chunks.append(path)
    so, se = str(tmp_path / "so"), str(tmp_path / "se")
    run_in_two_sessions(lambda now: admin_jobs.start_session_outcomes(
        spark, source, so, available_now=now, max_files=1), chunks, source)
    run_in_two_sessions(lambda now: admin_jobs.start_admin_sessions(
        spark, source, se, lateness_s=100 * 86400, available_now=now, max_files=1), chunks, source)
    admin_jobs.close_open_sessions(spark, se)
    batch = spark.createDataFrame(rows, schemas.ADMIN_ACTIVITY)
    assert sorted(admin_jobs.read_session_outcomes(spark, so).collect()) == sorted(
        sessions.session_outcomes(batch).collect())
    assert sorted(admin_jobs.read_admin_sessions(spark, se).collect()) == sorted(
        sessions.activity_sessions(batch).collect())


def test_scan_outcomes_stream_with_scans_late_by_days(spark, tmp_path):
    import json
    import random

    from rollcall import schemas
    from rollcall.operators.admission import DEFAULT_SECRET
    from tests import brute
    from tests.test_state_machine_random import generated

    scans, logs = generated(11, n=900)
    key = brute.b32(DEFAULT_SECRET)
    rng = random.Random(5)
    order = list(range(len(scans)))
    rng.shuffle(order)
    base = min(s["ts"] for s in scans)
    raw = []
    for rank, i in enumerate(order):
        s = scans[i]
        body = json.dumps({"staff_id": s["pf"].lower(), "token": brute.totp(key, brute.step_of(s["ts"])),
                           "confirm": s["confirm"]})
        raw.append((s["scan_id"], s["ts"], base + dt.timedelta(days=4, seconds=rank), body))
    people = sorted({s["pf"] for s in scans})
    employees = spark.createDataFrame([(p, None, p.lower(), None, None) for p in people],
                                      schemas.EMPLOYEES)
    stored = spark.createDataFrame(
        [(r["id"], r["pf"], r["arrival_time"], r["date_only"], r["checkout_time"]) for r in logs],
        schemas.ATTENDANCE_LOGS)
    chunks = []
    for b in range(8):
        path = str(tmp_path / "chunks" / f"part{b:03d}")
        part = sorted(raw, key=lambda r: r[2])[b::8]
        spark.createDataFrame(part, schemas.SCANS).coalesce(1).write.parquet(path)
        chunks.append(path)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    run_in_two_sessions(lambda now: scan_jobs.start_scan_outcomes(
        spark, source, employees, stored, state, available_now=now, max_files=1), chunks, source)
    got = {r.scan_id: r.status for r in scan_groups.read_outcomes(spark, state).collect()}
    adm = brute.admission([dict(scan_id=r[0], ts=r[1], ingested_at=r[2], body=r[3]) for r in raw],
                          [dict(pf=p, id_number=None, name=p.lower()) for p in people],
                          DEFAULT_SECRET)
    assert got == brute.process(adm, logs)
    from rollcall.operators import outcomes as O
    labelled = O.label_scans(spark.createDataFrame(
        [(a["scan_id"], a["ts"], a["pf"], a["name"], a["date_only"], a["confirm"])
         for a in adm.values() if a["reject"] is None],
        "scan_id long, ts timestamp, pf string, name string, date_only date, confirm boolean"),
        stored)
    cols = ["pf", "arrival_time", "date_only", "checkout_time"]
    assert sorted(scan_groups.read_logs(spark, state).select(cols).collect()) == sorted(
        O.next_logs(stored, labelled).select(cols).collect())


def test_incremental_attendance_table_equals_batch(spark, small, tmp_path):
    state = str(tmp_path / "state")
    for cut in incremental.cutoffs(spark, small, 4):
        incremental.run_once(spark, small, state, cut)
    cols = ["pf", "arrival_time", "date_only", "checkout_time"]
    assert sorted(scan_groups.read_logs(spark, state).select(cols).collect()) == sorted(
        gate.attendance_logs_from_scans(spark, small).select(cols).collect())
