"""Declared schemas of the stored and event tables.

Files are always read with these schemas, never with inference, so a file
with a drifting type fails loudly instead of changing query semantics.
"""

from pyspark.sql import types as T

S, L, TS, D, B = T.StringType(), T.LongType(), T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


DEPARTMENTS = _struct(("code", S, True), ("name", S, True))

EMPLOYEES = _struct(("pf", S, True), ("id_number", S, True), ("name", S, True),
                    ("department_code", S, True), ("created_at", TS, True))

ATTENDANCE_LOGS = _struct(("id", L, True), ("pf", S, True), ("arrival_time", TS, True),
                          ("date_only", D, True), ("checkout_time", TS, True))

MASTERS = _struct(("id", L, True), ("username", S, True), ("password", S, True),
                  ("created_at", TS, True))

SCANS = _struct(("scan_id", L, True), ("ts", TS, True), ("ingested_at", TS, True),
                ("body", S, True))

ADMIN_ACTIVITY = _struct(("event_id", L, True), ("client_id", S, True), ("ts", TS, True),
                         ("action", S, True), ("username", S, True), ("path", S, True))

ACCOUNT_CHANGES = _struct(("change_id", L, True), ("ts", TS, True), ("actor", S, True),
                          ("action", S, True), ("username", S, True), ("password", S, True),
                          ("password_hash", S, True))

TABLES = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "attendance_logs": ATTENDANCE_LOGS,
    "masters": MASTERS,
    "scans": SCANS,
    "admin_activity": ADMIN_ACTIVITY,
    "account_changes": ACCOUNT_CHANGES,
}

# Typed check-in requests after decoding the JSON body.
TYPED_SCANS = _struct(("scan_id", L, True), ("ts", TS, True), ("ingested_at", TS, True),
                      ("staff_id", S, True), ("token", S, True), ("confirm", B, True))

# One status per scan.
OUTCOMES = _struct(("scan_id", L, True), ("ts", TS, True), ("pf", S, True), ("name", S, True),
                   ("date_only", D, True), ("status", S, True))
