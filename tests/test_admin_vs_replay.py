"""Administrator jobs against sequential replays of the session and roster rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from rollcall.plans import admin
from tests import brute


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_session_outcomes_match_replay(spark, root):
    want = brute.sessions(rows(root, "admin_activity"))
    got = {r.event_id: r.status for r in admin.session_outcomes(spark, root).collect()}
    assert got == want
    assert {"ok", "session_expired", "not_logged_in"} <= set(got.values())


def test_admin_sessions_match_replay(spark, root):
    naive = [dict(e, ts=e["ts"].replace(tzinfo=None)) for e in rows(root, "admin_activity")]
    want = brute.gap_sessions(naive)
    got = admin.admin_sessions(spark, root).collect()
    assert {(r.client_id, r.session_start, r.last_event, r.n_events) for r in got} == want
    assert all(r.session_end - r.last_event == dt.timedelta(seconds=900) for r in got)


def test_account_replay(spark, root):
    masters, changes = rows(root, "masters"), rows(root, "account_changes")
    outcomes, roster = brute.replay_accounts(masters, changes)
    got = {r.change_id: r.outcome for r in admin.apply_account_changes(spark, root).collect()}
    assert got == outcomes
    table = admin.account_roster_after_changes(spark, root).collect()
    assert {brute.fold(r.username): (r.username, r.password) for r in table} == roster
    ids = [r.id for r in table]
    assert len(ids) == len(set(ids))
    stored = {m["username"]: m["id"] for m in masters}
    top = max(stored.values())
    for r in table:
        assert r.id == stored[r.username] if r.username in stored and r.id <= top else r.id > top
    plain = {c["password"] for c in changes if c["password"]}
    assert not plain & {r.password for r in table}


def test_login_sessions_match_replay(spark, root):
    from rollcall.operators import sessions as SE
    from rollcall.plans.common import load

    (activity,) = load(spark, root, "admin_activity")
    want = brute.login_sessions(rows(root, "admin_activity"))
    got = SE.login_sessions(activity).collect()
    assert len(got) == len(want)
    assert sorted(((r.client_id, r.username, round(r.active_s, 6)) for r in got), key=repr) == sorted(
        ((c, u, round(a, 6)) for (c, _), (u, a) in want.items()), key=repr)
    assert any(r.active_s > 0 for r in got)
    table = admin.session_lengths_by_account(spark, root).collect()
    assert sum(r.n_sessions for r in table) == len(want)


def utc(t):
    return t and t.replace(tzinfo=dt.timezone.utc)


def test_change_audit_matches_replay(spark, root):
    want = brute.change_audit(rows(root, "account_changes"), rows(root, "admin_activity"))
    got = {r.change_id: (r.n_browsers, r.client_id, utc(r.login_ts)) for r in admin.account_change_audit(spark, root).collect()}
    assert got == want


def test_change_audit_on_made_up_sessions(spark):
    """Several browsers per account, changes at the very moment of an event, and gaps of exactly the timeout."""
    import random

    from rollcall import schemas
    from rollcall.operators import accounts, sessions
    from tests.test_sessions_random import generated_activity

    rng = random.Random(4)
    events = [dict(zip(schemas.ADMIN_ACTIVITY.names, r)) for r in generated_activity(5, n=1500)[:1500]]
    for e in events:
        # Browsers that take turns on one clock, so that several are signed in at once.
        e["client_id"] = e["client_id"] and rng.choice(["b1", "b2", "b3"])
        e["username"] = rng.choice(["ann", "Ann ", "bob", None]) if e["action"] == "login" else None
    times = [rng.choice(events)["ts"] + dt.timedelta(seconds=rng.choice([0, 0, 1, 300, 899, 900, 901])) for _ in range(600)]
    changes = [dict(change_id=i, ts=t, actor=rng.choice(["ANN", "bob", "eve"]), action="add", username="x", password=None,
                    password_hash=None) for i, t in enumerate(times)]
    got = accounts.audit_changes(
        spark.createDataFrame([tuple(c.values()) for c in changes], schemas.ACCOUNT_CHANGES),
        sessions.signed_in_spans(spark.createDataFrame([tuple(e.values()) for e in events], schemas.ADMIN_ACTIVITY)))
    aware = [dict(e, ts=utc(e["ts"])) for e in events]
    want = brute.change_audit([dict(c, ts=utc(c["ts"])) for c in changes], aware)
    assert {r.change_id: (r.n_browsers, r.client_id, utc(r.login_ts)) for r in got.collect()} == want
    assert len({n for n, *_ in want.values()}) > 2
