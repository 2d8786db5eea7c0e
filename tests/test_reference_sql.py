"""Jobs compared with their reference SQL in DuckDB over the same stored tables."""

import datetime as dt

import duckdb
import pytest

from rollcall.plans import admin, gate, reports, schema_checks

TABLES = ["departments", "employees", "attendance_logs", "masters", "scans", "admin_activity",
          "account_changes"]

CASES = {
    "days_present_report": (reports.days_present_report, reports.DAYS_PRESENT_SQL),
    "attendance_export": (reports.attendance_export, reports.ATTENDANCE_EXPORT_SQL),
    "dashboard_stats": (reports.dashboard_stats, reports.DASHBOARD_STATS_SQL),
    "daily_presence_counts": (reports.daily_presence_counts, reports.DAILY_PRESENCE_COUNTS_SQL),
    "department_daily_attendance": (reports.department_daily_attendance,
                                    reports.DEPARTMENT_DAILY_ATTENDANCE_SQL),
    "absent_staff": (reports.absent_staff, reports.ABSENT_STAFF_SQL),
    "visit_durations": (reports.visit_durations, reports.VISIT_DURATIONS_SQL),
    "open_visits": (reports.open_visits, reports.OPEN_VISITS_SQL),
    "employee_attendance_summary": (reports.employee_attendance_summary,
                                    reports.EMPLOYEE_ATTENDANCE_SUMMARY_SQL),
    "department_headcount": (reports.department_headcount, reports.DEPARTMENT_HEADCOUNT_SQL),
    "on_site_roll_call": (reports.on_site_roll_call, reports.ON_SITE_ROLL_CALL_SQL),
    "attendance_streaks": (reports.attendance_streaks, reports.ATTENDANCE_STREAKS_SQL),
    "department_open_visit_rate": (reports.department_open_visit_rate,
                                   reports.DEPARTMENT_OPEN_VISIT_RATE_SQL),
    "peak_occupancy": (reports.peak_occupancy, reports.PEAK_OCCUPANCY_SQL),
    "repair_employees": (schema_checks.repair_employees, schema_checks.REPAIR_EMPLOYEES_SQL),
    "fill_missing_checkouts": (schema_checks.fill_missing_checkouts, schema_checks.FILL_MISSING_CHECKOUTS_SQL),
    "late_arrivals": (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "orphan_rows": (schema_checks.orphan_rows, schema_checks.ORPHAN_ROWS_SQL),
    "unique_violations": (schema_checks.unique_violations, schema_checks.UNIQUE_VIOLATIONS_SQL),
    "dedupe_attendance_logs": (schema_checks.dedupe_attendance_logs,
                               schema_checks.DEDUPE_ATTENDANCE_LOGS_SQL),
    "cascade_delete_department": (schema_checks.cascade_delete_department,
                                  schema_checks.CASCADE_DELETE_DEPARTMENT_SQL),
    "fill_defaults": (admin.fill_defaults, admin.FILL_DEFAULTS_SQL),
    "list_accounts": (admin.list_accounts, admin.LIST_ACCOUNTS_SQL),
    "credential_policy_check": (admin.credential_policy_check, admin.CREDENTIAL_POLICY_CHECK_SQL),
    "login_account_match": (admin.login_account_match, admin.LOGIN_ACCOUNT_MATCH_SQL),
    "account_last_login": (admin.account_last_login, admin.ACCOUNT_LAST_LOGIN_SQL),
    "admin_route_usage": (admin.admin_route_usage, admin.ADMIN_ROUTE_USAGE_SQL),
    "staff_id_lookup": (gate.staff_id_lookup, gate.STAFF_ID_LOOKUP_SQL),
    "ambiguous_staff_ids": (gate.ambiguous_staff_ids, gate.AMBIGUOUS_STAFF_IDS_SQL),
    "redelivered_scans": (gate.redelivered_scans, gate.REDELIVERED_SCANS_SQL),
    "late_scan_counts": (gate.late_scan_counts, gate.LATE_SCAN_COUNTS_SQL),
}


def canonical(value):
    if value is None:
        return None
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def rowset(rows):
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def duck(request):
    root = request.getfixturevalue(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name):
    root, con = duck
    job, sql = CASES[name]
    got = job(spark, root).collect()
    want = con.execute(sql).fetchall()
    assert rowset(got) == rowset(want)


def test_export_file_is_latest_first(spark, sf001, tmp_path):
    import csv
    import datetime as dt
    reports.attendance_export(spark, sf001, run_ts=dt.datetime(2026, 3, 30, 12, 0, 1),
                              out_dir=str(tmp_path))
    path = tmp_path / "attendance_report_2026-03-30_12-00-01.csv"
    with open(path, newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["Name", "Pf", "Department Code", "Department", "Arrival", "Checkout"]
    arrivals = [r[4] for r in rows[1:]]
    assert arrivals == sorted(arrivals, reverse=True)
    assert len(arrivals) == reports.attendance_export(spark, sf001, out_dir=str(tmp_path / "b")).count()


def test_account_list_is_newest_first(spark, sf001):
    created = [r.created_at for r in admin.list_accounts(spark, sf001).collect()]
    known = [c for c in created if c is not None]
    assert known == sorted(known, reverse=True)
    assert created[len(known):] == [None] * (len(created) - len(known))
