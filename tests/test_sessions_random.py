"""Session jobs on generated activity: gaps near the timeout, midnight crossings, one hot browser."""

import datetime as dt
import random

from rollcall import schemas
from rollcall.operators import sessions
from tests import brute


def generated_activity(seed, n=600):
    rng = random.Random(seed)
    t = {c: dt.datetime(2026, 3, 1, 23, 0) for c in ["hot", "b", "c"]}
    out = []
    for i in range(n):
        c = rng.choice(["hot"] * 6 + ["b", "c", None])
        key = c or "b"
        t[key] += dt.timedelta(seconds=rng.choice([0, 1, 300, 899, 900, 901, 1800, 7200]))
        action = rng.choice(["login", "request", "request", "request", "logout", "login_failed"])
        out.append((i, c, t[key], action, None, "/admin"))
    out += out[:5]  # delivered twice
    return out


def test_sessions_match_replay_on_generated_rows(spark):
    for seed in range(3):
        rows = generated_activity(seed)
        df = spark.createDataFrame(rows, schemas.ADMIN_ACTIVITY)
        events = [dict(event_id=r[0], client_id=r[1], ts=r[2], action=r[3]) for r in rows]
        got = {r.event_id: r.status for r in sessions.session_outcomes(df).collect()}
        assert got == brute.sessions(events)
        got = {(r.client_id, r.session_start, r.last_event, r.n_events)
               for r in sessions.activity_sessions(df).collect()}
        assert got == brute.gap_sessions(events)
