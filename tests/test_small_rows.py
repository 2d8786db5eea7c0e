"""Operators on small hand-built rows, including odd ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.links import scan_url, token_from_url
from rollcall.functions.totp import totp_token
from rollcall.operators import accounts, integrity, reports, upkeep
from rollcall.sources import scans as S
from rollcall.sources.sinks import write_csv_report, write_json_records

UTC = dt.timezone.utc


def test_totp_vectors(spark):
    key = b"12345678901234567890"
    df = spark.createDataFrame([(0,), (2,), (37868160,)], "step long")
    got = [r.t for r in df.select(totp_token("step", key).alias("t")).orderBy("step").collect()]
    assert got == ["1284755224", "0137359152", "0954468549"]


def test_token_links_round_trip(spark):
    df = spark.createDataFrame([("0012345678",), ("1000000000",)], "token string")
    urls = df.select("token", scan_url("https://gate.example.test:8000", "token").alias("url"))
    assert urls.first().url == "https://gate.example.test:8000/scan?token=0012345678"
    assert [r.token for r in urls.collect()] == [
        r.t for r in urls.select(token_from_url("url").alias("t")).collect()]
    odd = spark.createDataFrame([("https://x/scan?a=1&token=12%2034&token=9",), ("https://x/scan",),
                                 ("https://x/scan?tokens=1",)], "url string")
    assert [r.t for r in odd.select(token_from_url("url").alias("t")).collect()] == ["12 34", None, None]


def test_decode_rules(spark):
    # made-up request bodies covering every rule
    bodies = [
        '{"staff_id": " pf01 ", "token": "0123", "confirm": true}',
        '{"staff_id": "\\u3000x\\ufeff", "token": " 1 ", "confirm": "YES"}',
        '{"staff_id": "a", "token": "1", "confirm": 1}',
        '{"staff_id": 12, "token": "1"}',
        '{"staff_id": "a", "token": "1", "confirm": "maybe"}',
        '{"staff_id": "a", "token": "1", "confirm": 2}',
        '{"staff_id": "\\t\\n", "token": "1"}',
        '{"token": "1"}', '{"staff_id": null, "token": "1"}',
        '[1]', 'null', '', None, '{"staff_id": "a", "tok',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "scan_id long, body string")
    got = [(r.reason, r.staff_id, r.token, r.confirm)
           for r in S.decode_bodies(df).orderBy("scan_id").collect()]
    assert got == [
        (None, "PF01", "0123", True), (None, "X", " 1 ", True), (None, "A", "1", True),
        ("bad_type", None, None, None), ("bad_type", None, None, None),
        ("bad_type", None, None, None), ("blank_staff_id", None, None, None),
        ("missing_field", None, None, None), ("missing_field", None, None, None),
        ("not_json", None, None, None), ("not_json", None, None, None),
        ("not_json", None, None, None), ("not_json", None, None, None),
        ("not_json", None, None, None)]


def test_csv_report_bytes(spark, tmp_path):
    # made-up staff rows with commas, quotes, padding and accents
    rows = [("O'BRIEN, \"AL\"", "PF1", "ENV ", "R&D", "2026-02-10 08:00:00", None),
            ("ÉMILE", "CA2", "OPS", "", "2026-02-09 07:00:00", "2026-02-09 17:00:00")]
    df = spark.createDataFrame(rows, "name string, pf string, department_code string, "
                                     "department string, arrival string, checkout string")
    path = write_csv_report(df.orderBy(F.desc("arrival")), str(tmp_path),
                            dt.datetime(2026, 3, 1, 9, 5, 7), header=reports.EXPORT_HEADER)
    assert path.endswith("attendance_report_2026-03-01_09-05-07.csv")
    assert open(path, encoding="utf-8").read() == (
        "Name,Pf,Department Code,Department,Arrival,Checkout\n"
        "\"O'BRIEN, \"\"AL\"\"\",PF1,ENV ,R&D,2026-02-10 08:00:00,\n"
        "ÉMILE,CA2,OPS,,2026-02-09 07:00:00,2026-02-09 17:00:00\n")
    empty = write_csv_report(df.limit(0), str(tmp_path / "e"), dt.datetime(2026, 3, 1),
                             header=reports.EXPORT_HEADER)
    assert open(empty).read() == "Name,Pf,Department Code,Department,Arrival,Checkout\n"


def test_json_records_keep_nulls(spark, tmp_path):
    df = spark.createDataFrame([("PF1", 1, "1 Day"), (None, 2, "2 Days")],
                               "pf string, days_present long, days_label string")
    write_json_records(df, str(tmp_path / "j"))
    lines = [json.loads(x) for f in sorted((tmp_path / "j").glob("part-*"))
             for x in open(f) if x.strip()]
    assert {"pf": None, "days_present": 2, "days_label": "2 Days"} in lines


def test_days_present_folds_and_labels(spark):
    logs = spark.createDataFrame([
        (1, "pf1", dt.datetime(2026, 2, 9, 8, tzinfo=UTC), dt.date(2026, 2, 9), None),
        (2, "PF1 ", dt.datetime(2026, 2, 10, 8, tzinfo=UTC), dt.date(2026, 2, 10), None),
        (3, "CA2", dt.datetime(2026, 2, 10, 8, tzinfo=UTC), dt.date(2026, 2, 10), None),
        (3, "CA2", dt.datetime(2026, 2, 10, 8, tzinfo=UTC), dt.date(2026, 2, 10), None),
        (4, "CA3", dt.datetime(2026, 2, 20, 8, tzinfo=UTC), dt.date(2026, 2, 20), None)],
        schemas.ATTENDANCE_LOGS)
    got = {tuple(r) for r in reports.days_present(logs, "2026-02-09", "2026-02-15").collect()}
    assert got == {("PF1 ", 2, "2 Days"), ("CA2", 2, "2 Days")}
    assert reports.days_present(logs, "2026-02-15", "2026-02-09").count() == 0


def test_dashboard_on_empty_input(spark):
    emp = spark.createDataFrame([], schemas.EMPLOYEES)
    logs = spark.createDataFrame([], schemas.ATTENDANCE_LOGS)
    assert [tuple(r) for r in reports.dashboard_stats(emp, logs, "2026-03-02").collect()] == [
        (0, 0, 0, 0)]


def test_credential_rules(spark):
    # made-up candidate passwords
    df = spark.createDataFrame([(1, "add", "u", "short1A"), (2, "add", "u", "longenough1"),
                                (3, "add", "u", "LongEnough"), (4, "change_password", "u", "LongEnough"),
                                (5, "add", "u", None), (6, "add", "u", "ÄÖÜäöüß12"),
                                (7, "add", "u", "Longenough1")],
                               "change_id long, action string, username string, password string")
    got = {r.change_id: r.failed_rule for r in accounts.credential_policy(df).collect()}
    assert got == {1: "too_short", 2: "no_upper", 3: "no_digit", 4: None, 5: "too_short",
                   6: "no_upper", 7: None}
    assert "password" not in accounts.credential_policy(df).columns


def test_integrity_checks_on_seeded_rows(spark):
    # made-up rows seeded with one violation of each kind
    deps = spark.createDataFrame([("HRM", "Human"), ("hrm ", "Dup"), (None, "x" * 101)],
                                 schemas.DEPARTMENTS)
    emps = spark.createDataFrame([
        ("PF1", "11", "A", "hrm", dt.datetime(2020, 1, 1, tzinfo=UTC)),
        ("PF2", "PF1", "B", "NOPE", None),
        ("PF3", None, "C", None, dt.datetime(2020, 1, 1, tzinfo=UTC))], schemas.EMPLOYEES)
    logs = spark.createDataFrame([
        (1, "pf1", dt.datetime(2026, 2, 9, 8, tzinfo=UTC), dt.date(2026, 2, 9), None),
        (1, "pf1", dt.datetime(2026, 2, 9, 8, tzinfo=UTC), dt.date(2026, 2, 9), None),
        (2, "PF9", dt.datetime(2026, 2, 9, 9, tzinfo=UTC), dt.date(2026, 2, 9), None)],
        schemas.ATTENDANCE_LOGS)
    masters = spark.createDataFrame([(1, "root", "h", None), (2, "ROOT ", "h", None)],
                                    schemas.MASTERS)
    tables = {"departments": deps, "employees": emps, "attendance_logs": logs, "masters": masters}
    uniq = {(r.table_name, r.key_columns, r.key_value, r.n_rows)
            for r in integrity.unique_violations(tables).collect()}
    assert uniq == {("departments", "code", "HRM", 2), ("attendance_logs", "id", "1", 2),
                    ("attendance_logs", "pf,date_only", "PF1|2026-02-09", 2),
                    ("masters", "username", "ROOT", 2)}
    cols = {tuple(r) for r in integrity.column_violations(tables).collect()}
    assert cols == {("departments", None, "code", "not_null"),
                    ("departments", None, "name", "max_length"),
                    ("employees", "PF2", "created_at", "not_null"),
                    ("masters", "1", "created_at", "not_null"),
                    ("masters", "2", "created_at", "not_null")}
    orph = {tuple(r) for r in integrity.orphan_rows(tables).collect()}
    assert orph == {("employees", "PF2", "department_code", "NOPE"),
                    ("attendance_logs", "2", "pf", "PF9")}


def test_nested_views_keep_childless_parents(spark):
    deps = spark.createDataFrame([("A", "Dept A"), ("B", "Dept B")], schemas.DEPARTMENTS)
    emps = spark.createDataFrame([("PF2", None, "Two", "a ", None), ("PF1", None, "One", "A", None)],
                                 schemas.EMPLOYEES)
    roster = {r.code: [tuple(s) for s in r.staff]
              for r in upkeep.department_roster(deps, emps).collect()}
    assert roster == {"A": [("PF1", "One"), ("PF2", "Two")], "B": []}
    logs = spark.createDataFrame([
        (1, "pf1", dt.datetime(2026, 2, 9, 8, tzinfo=UTC), dt.date(2026, 2, 9),
         dt.datetime(2026, 2, 9, 9, tzinfo=UTC)),
        (2, "PF1", dt.datetime(2026, 2, 9, 8, tzinfo=UTC), dt.date(2026, 2, 9), None)],
        schemas.ATTENDANCE_LOGS)
    hist = {r.pf: [v.checkout_time for v in r.visits]
            for r in upkeep.employee_history(emps, logs).collect()}
    assert hist["PF2"] == [] and hist["PF1"][0] is None and len(hist["PF1"]) == 2


def test_jobs_use_the_site_clock_whatever_the_session_zone(spark, sf001):
    from rollcall.plans import reports as plans
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r.date_only: r.present for r in plans.daily_presence_counts(spark, sf001).collect()}
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {r.date_only: r.present
                   for r in plans.daily_presence_counts(spark, sf001).collect()}


def test_visit_state_and_staff_category(spark):
    logs = spark.createDataFrame([
        (1, "PF1", dt.datetime(2026, 2, 9, 8, tzinfo=UTC), dt.date(2026, 2, 9), None),
        (2, "PF1", dt.datetime(2026, 2, 10, 8, tzinfo=UTC), dt.date(2026, 2, 10),
         dt.datetime(2026, 2, 10, 7, tzinfo=UTC))], schemas.ATTENDANCE_LOGS)
    assert [r.visit_state for r in reports.with_visit_state(logs).orderBy("id").collect()] == [
        "open", "completed"]
    assert reports.on_day(logs, "2026-02-10").count() == 1
    emps = spark.createDataFrame([("ca1", None, "A", None, None), ("PF2", None, "B", None, None),
                                  ("xCA", None, "C", None, None)], schemas.EMPLOYEES)
    assert [r.category for r in reports.with_staff_category(emps).orderBy("name").collect()] == [
        "casual", "permanent", "permanent"]
