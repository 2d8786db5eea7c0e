"""Attendance report jobs over the stored daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import reports as R
from rollcall.plans.common import load
from rollcall.session import new_work_dir
from rollcall.sources.sinks import write_csv_report, write_json_records
from rollcall.sources.tables import stored

DEFAULT_RANGE = (dt.date(2026, 2, 9), dt.date(2026, 2, 15))


def days_present_report(spark: SparkSession, root: str, start=DEFAULT_RANGE[0],
                        end=DEFAULT_RANGE[1], out_dir: str | None = None) -> DataFrame:
    """Rows per staff number in an inclusive date range, written as JSON records."""
    (logs,) = load(spark, root, "attendance_logs")
    result = R.days_present(logs, start, end)
    target = out_dir or new_work_dir(spark, "days_present")
    write_json_records(result, target)
    return spark.read.schema(result.schema).json(target)


DAYS_PRESENT_SQL = """
SELECT min(pf) AS pf, count(*) AS days_present,
       CASE WHEN count(*) = 1 THEN '1 Day' ELSE CAST(count(*) AS VARCHAR) || ' Days' END AS days_label
FROM attendance_logs
WHERE date_only BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'
GROUP BY upper(rtrim(pf))
"""


def attendance_export(spark: SparkSession, root: str, start=DEFAULT_RANGE[0],
                      end=DEFAULT_RANGE[1], run_ts: dt.datetime | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Upper-cased export of a date range, latest arrival first, written as one CSV file.

    The joins run once: the file and the returned rows come from their written result.
    """
    logs, employees, departments = load(spark, root, "attendance_logs", "employees", "departments")
    rows = R.export_rows(stored(R.export_links(logs, employees, departments, start, end), "export-rows"))
    write_csv_report(rows, out_dir or new_work_dir(spark, "export"),
                     run_ts or dt.datetime.now(dt.timezone.utc), header=R.EXPORT_HEADER)
    return rows


ATTENDANCE_EXPORT_SQL = """
SELECT upper(e.name) AS name, upper(e.pf) AS pf, upper(e.department_code) AS department_code,
       upper(d.name) AS department,
       strftime(l.arrival_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS arrival,
       strftime(l.checkout_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS checkout
FROM attendance_logs l
JOIN employees e ON upper(rtrim(l.pf)) = upper(rtrim(e.pf))
JOIN departments d ON upper(rtrim(e.department_code)) = upper(rtrim(d.code))
WHERE l.date_only BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'
"""


def dashboard_stats(spark: SparkSession, root: str, as_of=dt.date(2026, 3, 2)) -> DataFrame:
    """Total staff, arrivals on a day, permanent and casual staff in one row."""
    employees, logs = load(spark, root, "employees", "attendance_logs")
    return R.dashboard_stats(employees, logs, as_of)


DASHBOARD_STATS_SQL = """
WITH staff AS (SELECT coalesce(upper(pf) LIKE 'CA%', false) AS casual FROM employees),
     arrivals AS (SELECT count(*) AS n FROM attendance_logs WHERE date_only = DATE '2026-03-02')
SELECT count(*) AS total_employees, (SELECT n FROM arrivals) AS today_attendance,
       count(*) FILTER (NOT casual) AS permanent, count(*) FILTER (casual) AS casuals
FROM staff
"""


def daily_presence_counts(spark: SparkSession, root: str) -> DataFrame:
    """People present, people with open visits and rows per stored day."""
    (logs,) = load(spark, root, "attendance_logs")
    return R.daily_presence(logs)


DAILY_PRESENCE_COUNTS_SQL = """
SELECT date_only, count(DISTINCT upper(rtrim(pf))) AS present,
       count(DISTINCT CASE WHEN checkout_time IS NULL THEN upper(rtrim(pf)) END) AS still_open,
       count(*) AS log_rows
FROM attendance_logs GROUP BY date_only
"""


def approx_daily_distinct_staff(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct people per day (within a few percent)."""
    (logs,) = load(spark, root, "attendance_logs")
    return R.approx_daily_present(logs)


def department_daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staff with a row per department and day."""
    logs, employees, departments = load(spark, root, "attendance_logs", "employees", "departments")
    return R.department_daily(logs, employees, departments)


DEPARTMENT_DAILY_ATTENDANCE_SQL = """
SELECT d.code AS code, l.date_only AS date_only, count(DISTINCT e.pf) AS present
FROM attendance_logs l
JOIN employees e ON upper(rtrim(l.pf)) = upper(rtrim(e.pf))
JOIN departments d ON upper(rtrim(e.department_code)) = upper(rtrim(d.code))
GROUP BY d.code, l.date_only
"""


def approx_arrival_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile arrival time of day per department."""
    logs, employees, departments = load(spark, root, "attendance_logs", "employees", "departments")
    return R.arrival_quantiles(logs, employees, departments)


def absent_staff(spark: SparkSession, root: str, day=dt.date(2026, 2, 10)) -> DataFrame:
    """Employees without an attendance row on a day."""
    employees, logs = load(spark, root, "employees", "attendance_logs")
    return R.absent_staff(employees, logs, day)


ABSENT_STAFF_SQL = """
SELECT e.pf, e.name, e.department_code FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM attendance_logs l
                  WHERE l.date_only = DATE '2026-02-10' AND upper(rtrim(l.pf)) = upper(rtrim(e.pf)))
"""


def visit_durations(spark: SparkSession, root: str) -> DataFrame:
    """Length of every completed visit in whole seconds, negative ones kept."""
    (logs,) = load(spark, root, "attendance_logs")
    return R.visit_durations(logs)


VISIT_DURATIONS_SQL = """
SELECT DISTINCT id, pf, date_only,
       CAST(floor((epoch_us(checkout_time) - epoch_us(arrival_time)) / 1000000.0) AS BIGINT) AS duration_s
FROM attendance_logs WHERE checkout_time IS NOT NULL AND arrival_time IS NOT NULL
"""


def open_visits(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored visits without a checkout."""
    (logs,) = load(spark, root, "attendance_logs")
    return R.open_visits(logs, start, end)


OPEN_VISITS_SQL = """
SELECT DISTINCT id, pf, arrival_time, date_only FROM attendance_logs WHERE checkout_time IS NULL
"""


def employee_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Days present, open days, first and last day per employee."""
    employees, logs = load(spark, root, "employees", "attendance_logs")
    return R.employee_summary(employees, logs)


EMPLOYEE_ATTENDANCE_SUMMARY_SQL = """
SELECT e.pf, e.name, count(DISTINCT l.date_only) AS days_present,
       count(DISTINCT CASE WHEN l.checkout_time IS NULL THEN l.date_only END) AS open_days,
       min(l.date_only) AS first_day, max(l.date_only) AS last_day
FROM employees e LEFT JOIN attendance_logs l ON upper(rtrim(l.pf)) = upper(rtrim(e.pf))
GROUP BY e.pf, e.name
"""


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Permanent and casual staff per department, plus a bucket for the unassigned."""
    employees, departments = load(spark, root, "employees", "departments")
    return R.department_headcount(employees, departments)


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.code, d.name,
       count(e.pf) FILTER (WHERE upper(e.pf) NOT LIKE 'CA%') AS permanent,
       count(e.pf) FILTER (WHERE upper(e.pf) LIKE 'CA%') AS casual,
       count(e.pf) AS total
FROM departments d LEFT JOIN employees e ON upper(rtrim(e.department_code)) = upper(rtrim(d.code))
GROUP BY d.code, d.name
UNION ALL
SELECT NULL, NULL, count(*) FILTER (WHERE upper(pf) NOT LIKE 'CA%'),
       count(*) FILTER (WHERE upper(pf) LIKE 'CA%'), count(*)
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d
                  WHERE upper(rtrim(d.code)) = upper(rtrim(e.department_code)))
"""


def on_site_roll_call(spark: SparkSession, root: str, day=dt.date(2026, 3, 2)) -> DataFrame:
    """People still on site on a day: arrived and not checked out."""
    logs, employees, departments = load(spark, root, "attendance_logs", "employees", "departments")
    return R.on_site(logs, employees, departments, day)


ON_SITE_ROLL_CALL_SQL = """
WITH o AS (
  SELECT upper(rtrim(pf)) AS k, min(pf) AS log_pf, min(arrival_time) AS arrival_time
  FROM attendance_logs WHERE date_only = DATE '2026-03-02' AND checkout_time IS NULL
  GROUP BY upper(rtrim(pf)))
SELECT coalesce(e.pf, o.log_pf) AS pf, e.name AS name, d.name AS department, o.arrival_time
FROM o LEFT JOIN employees e ON upper(rtrim(e.pf)) = o.k
LEFT JOIN departments d ON upper(rtrim(d.code)) = upper(rtrim(e.department_code))
"""


def attendance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive present days per staff number."""
    (logs,) = load(spark, root, "attendance_logs")
    return R.attendance_streaks(logs)


ATTENDANCE_STREAKS_SQL = """
WITH d AS (SELECT upper(rtrim(pf)) AS k, date_only, min(pf) AS pf
           FROM attendance_logs GROUP BY 1, 2),
i AS (SELECT k, pf, date_only,
             date_only - CAST(row_number() OVER (PARTITION BY k ORDER BY date_only) AS INTEGER) AS island
      FROM d),
s AS (SELECT k, island, count(*) AS len, min(date_only) AS s, max(date_only) AS e FROM i GROUP BY 1, 2),
r AS (SELECT k, len, s, e, row_number() OVER (PARTITION BY k ORDER BY len DESC, s) AS rn,
             sum(len) OVER (PARTITION BY k) AS days, count(*) OVER (PARTITION BY k) AS n FROM s)
SELECT (SELECT min(pf) FROM d WHERE d.k = r.k) AS pf, len AS longest_streak, s AS streak_start,
       e AS streak_end, CAST(days AS BIGINT) AS days_present, n AS n_streaks
FROM r WHERE rn = 1
"""


def department_open_visit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of visits left open per department."""
    logs, employees, departments = load(spark, root, "attendance_logs", "employees", "departments")
    return R.open_visit_rate(logs, employees, departments)


DEPARTMENT_OPEN_VISIT_RATE_SQL = """
SELECT d.code AS code, CAST(date_trunc('week', l.date_only) AS DATE) AS week_start,
       count(*) AS visits, count(*) FILTER (WHERE l.checkout_time IS NULL) AS open_visits,
       count(*) FILTER (WHERE l.checkout_time IS NULL) / count(*) AS open_rate
FROM attendance_logs l
JOIN employees e ON upper(rtrim(l.pf)) = upper(rtrim(e.pf))
JOIN departments d ON upper(rtrim(e.department_code)) = upper(rtrim(d.code))
GROUP BY 1, 2
"""


def late_arrivals(spark: SparkSession, root: str, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1],
                  cutoff_s: int = 9 * 3600) -> DataFrame:
    """Arrivals after 09:00 per staff number in a date range, for punctuality reviews."""
    (logs,) = load(spark, root, "attendance_logs")
    return R.late_arrivals(logs, start, end, cutoff_s)


LATE_ARRIVALS_SQL = """
SELECT min(pf) AS pf, count(*) AS arrivals,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(date_trunc('day', arrival_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') > 32400000000) AS late_arrivals,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(date_trunc('day', arrival_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') > 32400000000) / count(*) AS late_share
FROM attendance_logs
WHERE date_only BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'
GROUP BY upper(rtrim(pf))
"""


def peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Largest number of people on site at once per day, for evacuation and canteen planning."""
    (logs,) = load(spark, root, "attendance_logs")
    return R.peak_occupancy(logs)


PEAK_OCCUPANCY_SQL = """
WITH visits AS (
  SELECT upper(rtrim(pf)) AS pf, arrival_time AT TIME ZONE 'UTC' AS a,
         coalesce(checkout_time AT TIME ZONE 'UTC', date_only + INTERVAL 1 DAY) AS z
  FROM attendance_logs),
present AS (SELECT * FROM visits WHERE z > a),
instants AS (
  SELECT a AS t FROM present
  UNION
  SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, z - INTERVAL 1 MICROSECOND,
                                INTERVAL 1 DAY)) FROM present),
counted AS (SELECT t, count(DISTINCT pf) AS n FROM instants JOIN present ON a <= t AND t < z GROUP BY t)
SELECT CAST(t AS DATE) AS day, n AS peak, t AS peak_start FROM counted
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) = 1
"""
