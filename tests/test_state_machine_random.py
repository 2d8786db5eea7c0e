"""Check-in state machine on generated scans: a hot badge, timestamp ties, stored open/closed rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators import outcomes as O
from tests import brute

UTC = dt.timezone.utc


def generated(seed, n=1500):
    rng = random.Random(seed)
    people = ["PF00000007"] * 8 + [f"PF0000{i:04d}" for i in range(10, 30)]
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    scans = []
    for i in range(n):
        pf = rng.choice(people)
        ts = base + dt.timedelta(seconds=rng.choice(range(0, 3 * 86400, 7)))
        scans.append(dict(scan_id=10_000 + i, ts=ts, pf=pf, name=pf.lower(), date_only=ts.date(),
                          confirm=rng.random() < 0.3, reject=None))
    logs = []
    for j, pf in enumerate(people[7:]):
        if rng.random() < 0.5:
            day = base + dt.timedelta(days=rng.choice([0, 1]))
            closed = rng.random() < 0.5
            logs.append(dict(id=j + 1, pf=pf.lower() + " ", arrival_time=day + dt.timedelta(hours=6),
                             date_only=day.date(),
                             checkout_time=day + dt.timedelta(hours=9) if closed else None))
    return scans, logs


def test_labels_match_replay_on_generated_scans(spark):
    for seed in range(3):
        scans, logs = generated(seed)
        adm = spark.createDataFrame(
            [(s["scan_id"], s["ts"], s["pf"], s["name"], s["date_only"], s["confirm"]) for s in scans],
            "scan_id long, ts timestamp, pf string, name string, date_only date, confirm boolean")
        stored = spark.createDataFrame(
            [(r["id"], r["pf"], r["arrival_time"], r["date_only"], r["checkout_time"]) for r in logs],
            schemas.ATTENDANCE_LOGS)
        got = {r.scan_id: r.status for r in O.label_scans(adm, stored).collect()}
        want = brute.process({s["scan_id"]: s for s in scans}, logs)
        assert got == want
        # shuffling the input order and partitioning changes nothing
        again = {r.scan_id: r.status
                 for r in O.label_scans(adm.repartition(7).orderBy(F.rand(seed)), stored).collect()}
        assert again == got


def test_group_keys_merge_over_any_split(spark):
    import random

    scans, _ = generated(4, n=800)
    rng = random.Random(9)
    schema = "scan_id long, ts timestamp, pf string, name string, date_only date, confirm boolean"
    rows = [(s["scan_id"], s["ts"], s["pf"], s["name"], s["date_only"], s["confirm"]) for s in scans]
    whole = O.group_keys(O.keyed_scans(spark.createDataFrame(rows, schema)))
    for _ in range(2):
        cut = [rng.random() < 0.3 for _ in rows]
        old = [r for r, c in zip(rows, cut) if c]
        new = [r for r, c in zip(rows, cut) if not c]
        old_keys = O.group_keys(O.keyed_scans(spark.createDataFrame(old, schema)))
        new_keys = O.group_keys(O.keyed_scans(spark.createDataFrame(new, schema)))
        # groups seen only in the old part keep their old keys
        merged = O.merge_group_keys(new_keys, old_keys).unionByName(
            old_keys.join(new_keys.select("pf", "date_only"), ["pf", "date_only"], "left_anti"))
        cols = ["pf", "date_only", "_k1", "_c1", "_c2"]
        assert sorted(merged.select(cols).collect()) == sorted(whole.select(cols).collect())
