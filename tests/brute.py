"""Sequential, row-at-a-time implementations of the rules, used only by the tests.

They follow the written rules one request at a time, the way a request
handler would, so the Spark operators can be compared with a
straightforward replay.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json
import struct

CONFIRM_WORDS = {"true", "false", "1", "0", "yes", "no", "on", "off", "t", "f", "y", "n"}
TRUE_WORDS = {"true", "1", "yes", "on", "t", "y"}
PADDING = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                   0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def fold(s):
    return None if s is None else s.rstrip(" ").upper()


def decode(body):
    """(reason, staff_id, token, confirm) for one raw body."""
    if body is None or body == "":
        return "not_json", None, None, None
    try:
        v = json.loads(body)
    except ValueError:
        return "not_json", None, None, None
    if not isinstance(v, dict):
        return "not_json", None, None, None
    sid, tok = v.get("staff_id"), v.get("token")
    if sid is None or tok is None:
        return "missing_field", None, None, None
    c = v.get("confirm")
    c_ok = (c is None or isinstance(c, bool)
            or (isinstance(c, int) and c in (0, 1))
            or (isinstance(c, str) and c.lower() in CONFIRM_WORDS))
    if not isinstance(sid, str) or not isinstance(tok, str) or not c_ok:
        return "bad_type", None, None, None
    clean = sid.strip(PADDING).upper()
    if clean == "":
        return "blank_staff_id", None, None, None
    confirm = False if c is None else (c if isinstance(c, bool) else str(c).lower() in TRUE_WORDS)
    return None, clean, tok, confirm


def totp(key: bytes, step: int, digits: int = 10) -> str:
    h = hmac.new(key, struct.pack(">q", step), hashlib.sha1).digest()
    o = h[-1] & 0x0F
    code = (int.from_bytes(h[o:o + 4], "big") & 0x7FFFFFFF) % 10 ** digits
    return str(code).zfill(digits)


def b32(secret: str) -> bytes:
    s = secret.upper()
    return base64.b32decode(s + "=" * (-len(s) % 8))


def step_of(ts: dt.datetime) -> int:
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    return micros // 45_000_000


def lookup(employees):
    """folded id -> list of (pf, name) of distinct employees offering it."""
    out = {}
    for e in employees:
        ids = {fold(e["pf"])}
        if e["id_number"] is not None:
            ids.add(fold(e["id_number"]))
        for k in ids:
            out.setdefault(k, []).append((e["pf"], e["name"]))
    return out


def distinct_scans(scans):
    best = {}
    for s in scans:
        cur = best.get(s["scan_id"])
        if cur is None or s["ingested_at"] < cur["ingested_at"]:
            best[s["scan_id"]] = s
    return list(best.values())


def admission(scans, employees, secret):
    key = b32(secret)
    lk = lookup(employees)
    out = {}
    for s in distinct_scans(scans):
        reason, sid, tok, confirm = decode(s["body"])
        row = dict(scan_id=s["scan_id"], ts=s["ts"], staff_id=sid, pf=None, name=None,
                   date_only=s["ts"].date(), confirm=confirm, reject=None)
        if reason:
            row["reject"] = "invalid_request"
        else:
            st = step_of(s["ts"])
            if tok not in {totp(key, st + d) for d in (-1, 0, 1)}:
                row["reject"] = "invalid_token"
            elif sid not in lk:
                row["reject"] = "staff_not_found"
            elif len(lk[sid]) > 1:
                row["reject"] = "ambiguous_staff"
            else:
                row["pf"], row["name"] = lk[sid][0]
        out[s["scan_id"]] = row
    return out


def process(admitted, logs):
    """Sequential replay of the check-in/check-out rules: scan_id -> status."""
    stored = {}
    for r in logs:
        k = (fold(r["pf"]), r["date_only"])
        cur = stored.get(k)
        if cur is None or (r["arrival_time"], r["id"]) < (cur["arrival_time"], cur["id"]):
            stored[k] = r
    groups = {}
    for r in admitted.values():
        if r["reject"] is None:
            groups.setdefault((r["pf"], r["date_only"]), []).append(r)
    status = {}
    for (pf, day), rows in groups.items():
        rows.sort(key=lambda r: (r["ts"], r["scan_id"]))
        row = stored.get((fold(pf), day))
        state = "none" if row is None else ("open" if row["checkout_time"] is None else "closed")
        for r in rows:
            if state == "none":
                status[r["scan_id"]] = "checked_in"
                state = "open"
            elif state == "open":
                if r["confirm"]:
                    status[r["scan_id"]] = "checked_out"
                    state = "closed"
                else:
                    status[r["scan_id"]] = "confirm_checkout"
            else:
                status[r["scan_id"]] = "completed"
    for r in admitted.values():
        if r["reject"] is not None:
            status[r["scan_id"]] = r["reject"]
    return status


def sessions(events, timeout_s=900):
    """Sequential session rules: event_id -> status."""
    distinct = {e["event_id"]: e for e in events}
    out = {}
    by_client = {}
    for e in distinct.values():
        if e["client_id"] is None:
            out[e["event_id"]] = "not_logged_in" if e["action"] == "request" else {
                "login": "logged_in", "logout": "logged_out", "login_failed": "login_failed"}[e["action"]]
        else:
            by_client.setdefault(e["client_id"], []).append(e)
    for evs in by_client.values():
        evs.sort(key=lambda e: (e["ts"], e["event_id"]))
        last = None
        for e in evs:
            a = e["action"]
            if a == "login":
                out[e["event_id"]], last = "logged_in", e["ts"]
            elif a == "logout":
                out[e["event_id"]], last = "logged_out", None
            elif a == "login_failed":
                out[e["event_id"]] = "login_failed"
            elif last is None:
                out[e["event_id"]] = "not_logged_in"
            elif (e["ts"] - last).total_seconds() > timeout_s:
                out[e["event_id"]], last = "session_expired", None
            else:
                out[e["event_id"]], last = "ok", e["ts"]
    return out


def gap_sessions(events, gap_s=900):
    distinct = {e["event_id"]: e for e in events if e["client_id"] is not None}
    by_client = {}
    for e in distinct.values():
        by_client.setdefault(e["client_id"], []).append(e["ts"])
    out = set()
    for c, ts in by_client.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() <= gap_s:
                n += 1
            else:
                out.add((c, start, prev, n))
                start, n = t, 1
            prev = t
        out.add((c, start, prev, n))
    return out


def password_rule(pw, action):
    p = pw or ""
    if len(p) < 8:
        return "too_short"
    if not any("A" <= ch <= "Z" for ch in p):
        return "no_upper"
    if action == "add" and not any("0" <= ch <= "9" for ch in p):
        return "no_digit"
    return None


def replay_accounts(masters, changes):
    """(change_id -> outcome, final roster {folded: (username, password_hash)})."""
    roster = {fold(m["username"]): (m["username"], m["password"]) for m in masters}
    out = {}
    for c in sorted(changes, key=lambda c: (c["ts"], c["change_id"])):
        k, a = fold(c["username"]), c["action"]
        if a == "add":
            rule = password_rule(c["password"], a)
            if rule:
                out[c["change_id"]] = rule
            elif k in roster:
                out[c["change_id"]] = "username_taken"
            else:
                out[c["change_id"]] = "added"
                roster[k] = (c["username"], c["password_hash"])
        elif a == "delete":
            if c["username"] == c["actor"]:
                out[c["change_id"]] = "self_delete"
            elif k in roster:
                out[c["change_id"]] = "deleted"
                del roster[k]
            else:
                out[c["change_id"]] = "not_found"
        elif a == "change_password":
            rule = password_rule(c["password"], a)
            if rule:
                out[c["change_id"]] = rule
            elif k in roster:
                out[c["change_id"]] = "updated"
                roster[k] = (roster[k][0], c["password_hash"])
            else:
                out[c["change_id"]] = "not_found"
    return out, roster


def login_sessions(events, timeout_s=900):
    """(client, login event id) -> (username, active seconds) by sequential replay."""
    distinct = {e["event_id"]: e for e in events if e["client_id"] is not None}
    by_client = {}
    for e in distinct.values():
        by_client.setdefault(e["client_id"], []).append(e)
    out = {}
    for c, evs in by_client.items():
        evs.sort(key=lambda e: (e["ts"], e["event_id"]))
        last = current = None
        for e in evs:
            a = e["action"]
            if a == "login":
                current, last = e, e["ts"]
                out[(c, e["event_id"])] = (e["username"], 0.0)
            elif a == "logout":
                last = None
            elif a == "request" and last is not None:
                if (e["ts"] - last).total_seconds() > timeout_s:
                    last = None
                else:
                    last = e["ts"]
                    out[(c, current["event_id"])] = (
                        current["username"], (e["ts"] - current["ts"]).total_seconds())
    return out


def change_audit(changes, events, timeout_s=900):
    """change_id -> (browsers signed in as the actor, latest active one, its login time), one change at a time."""
    by_client, out = {}, {}
    for e in {e["event_id"]: e for e in events if e["client_id"] is not None}.values():
        by_client.setdefault(e["client_id"], []).append(e)
    for evs in by_client.values():
        evs.sort(key=lambda e: (e["ts"], e["event_id"]))
    for c in changes:
        found = []
        for client, evs in by_client.items():
            login = last = None
            for e in evs:
                if e["ts"] > c["ts"]:
                    break
                if e["action"] == "login":
                    login, last = e, e["ts"]
                elif e["action"] == "logout":
                    last = None
                elif e["action"] == "request" and last is not None:
                    last = e["ts"] if (e["ts"] - last).total_seconds() <= timeout_s else None
            if (last is not None and (c["ts"] - last).total_seconds() <= timeout_s
                    and login["username"] is not None and fold(login["username"]) == fold(c["actor"])):
                found.append((-(last - EPOCH) // dt.timedelta(microseconds=1), client, login["ts"]))
        out[c["change_id"]] = (len(found), *(min(found)[1:] if found else (None, None)))
    return out
