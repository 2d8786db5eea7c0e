"""Gate jobs against a sequential replay of the rules, on the stored tables."""

import pyarrow.parquet as pq
import pytest

from rollcall.plans import gate
from tests import brute

SECRET = gate.DEFAULT_SECRET


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(root):
    scans, employees = rows(root, "scans"), rows(root, "employees")
    adm = brute.admission(scans, employees, SECRET)
    return scans, adm, brute.process(adm, rows(root, "attendance_logs"))


def test_ingest_and_quarantine_partition_the_scans(spark, root, expected):
    scans, _, _ = expected
    want = {}
    for s in brute.distinct_scans(scans):
        want[s["scan_id"]] = brute.decode(s["body"])
    decoded = gate.decoded_scans(spark, root).select(
        "scan_id", "reason", "staff_id", "token", "confirm").collect()
    got = {r.scan_id: (r.reason, r.staff_id, r.token, r.confirm) for r in decoded}
    assert got == want


def test_admission_matches_replay(spark, root, expected):
    _, adm, _ = expected
    got = {r.scan_id: (r.staff_id, r.pf, r.name, r.date_only, r.reject)
           for r in gate.scan_admission(spark, root).collect()}
    want = {k: (v["staff_id"], v["pf"], v["name"], v["date_only"], v["reject"]) for k, v in adm.items()}
    assert got == want


def test_process_scans_matches_replay(spark, root, expected):
    _, adm, status = expected
    got = {r.scan_id: r.status for r in gate.process_scans(spark, root).collect()}
    assert got == status
    assert set(got.values()) >= {"checked_in", "checked_out", "confirm_checkout", "completed"}


def test_next_logs_follow_outcomes_and_are_idempotent(spark, root, tmp_path):
    from pyspark.sql import functions as F
    from rollcall.operators import admission as A
    from rollcall.operators import outcomes as O
    from rollcall.plans.common import load

    logs, employees = load(spark, root, "attendance_logs", "employees")
    adm = A.admit(gate.decoded_scans(spark, root), A.staff_lookup(employees))
    admitted = adm.where(F.col("reject").isNull())
    first = O.next_logs(logs, O.label_scans(admitted, logs))
    first.write.parquet(str(tmp_path / "once"))
    once = spark.read.parquet(str(tmp_path / "once"))
    twice = O.next_logs(once, O.label_scans(admitted, once))
    cols = ["id", "pf", "arrival_time", "date_only", "checkout_time"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())
    # every stored row is kept, copies included, and one row is added per check-in
    n_in = O.label_scans(admitted, logs).where(F.col("status") == "checked_in").count()
    assert once.count() == logs.count() + n_in
    assert once.select("id").distinct().count() == logs.select("id").distinct().count() + n_in
