"""Integrity, repair and nesting jobs over the attendance schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import admission as A
from rollcall.operators import integrity as I
from rollcall.operators import upkeep as U
from rollcall.plans.common import load, load_schema_tables
from rollcall.session import new_work_dir
from rollcall.sources.tables import read_written, stored, table_path, write_table

# Staff number of the badge that tests the gate.
TEST_BADGE = "PF00000007"


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, per declared key."""
    return I.unique_violations(load_schema_tables(spark, root))


UNIQUE_VIOLATIONS_SQL = """
SELECT 'departments' AS table_name, 'code' AS key_columns, upper(rtrim(code)) AS key_value,
       count(*) AS n_rows
FROM departments WHERE code IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'employees', 'pf', upper(rtrim(pf)), count(*)
FROM employees WHERE pf IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'employees', 'id_number', upper(rtrim(id_number)), count(*)
FROM employees WHERE id_number IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'attendance_logs', 'id', CAST(id AS VARCHAR), count(*)
FROM attendance_logs WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'attendance_logs', 'pf,date_only', upper(rtrim(pf)) || '|' || strftime(date_only, '%Y-%m-%d'),
       count(*)
FROM attendance_logs WHERE pf IS NOT NULL AND date_only IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'masters', 'id', CAST(id AS VARCHAR), count(*)
FROM masters WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'masters', 'username', upper(rtrim(username)), count(*)
FROM masters WHERE username IS NOT NULL GROUP BY 3 HAVING count(*) > 1
"""


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and maximum length violations."""
    return I.column_violations(load_schema_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key names no parent."""
    return I.orphan_rows(load_schema_tables(spark, root))


ORPHAN_ROWS_SQL = """
SELECT DISTINCT 'employees' AS table_name, e.pf AS row_key, 'department_code' AS column_name,
       e.department_code AS value
FROM employees e
WHERE e.department_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM departments d WHERE upper(rtrim(d.code)) = upper(rtrim(e.department_code)))
UNION ALL
SELECT DISTINCT 'attendance_logs', CAST(l.id AS VARCHAR), 'pf', l.pf
FROM attendance_logs l
WHERE l.pf IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM employees e WHERE upper(rtrim(e.pf)) = upper(rtrim(l.pf)))
"""


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and check, twenty rows."""
    tables = load_schema_tables(spark, root)
    return I.integrity_report(tables, A.ambiguous_ids(tables["employees"]))


def dedupe_attendance_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per person and day, written as the cleaned attendance table."""
    (logs,) = load(spark, root, "attendance_logs")
    target = out_dir or new_work_dir(spark, "dedupe_logs")
    clean = U.dedupe_logs(logs)
    write_table(clean, target, ["date_only"])
    return spark.read.schema(clean.schema).parquet(target).select("id", "pf", "arrival_time", "date_only",
                                             "checkout_time")


DEDUPE_ATTENDANCE_LOGS_SQL = """
SELECT id, pf, arrival_time, date_only, checkout_time FROM (
  SELECT *, row_number() OVER (PARTITION BY upper(rtrim(pf)), date_only
                               ORDER BY arrival_time, id) AS rn
  FROM attendance_logs) WHERE rn = 1
"""


def fill_missing_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """One row per person and day, with missing checkouts estimated from the usual stay."""
    (logs,) = load(spark, root, "attendance_logs")
    return U.fill_missing_checkouts(stored(U.dedupe_logs(logs), "visits"))


FILL_MISSING_CHECKOUTS_SQL = """
WITH kept AS (
  SELECT *, upper(rtrim(pf)) AS k, epoch_us(checkout_time) - epoch_us(arrival_time) AS stay FROM attendance_logs
  QUALIFY row_number() OVER (PARTITION BY upper(rtrim(pf)), date_only ORDER BY arrival_time, id) = 1),
own AS (SELECT k, quantile_disc(stay, 0.5) AS own FROM kept WHERE stay >= 0 GROUP BY k),
site AS (SELECT quantile_disc(stay, 0.5) AS site FROM kept WHERE stay >= 0)
SELECT id, pf, arrival_time, date_only,
       CASE WHEN checkout_time IS NOT NULL THEN checkout_time
            WHEN coalesce(own, site) IS NOT NULL
            THEN least(arrival_time + to_microseconds(coalesce(own, site)),
                       date_trunc('day', arrival_time) + INTERVAL 1 DAY) END AS checkout_time,
       CASE WHEN checkout_time IS NOT NULL THEN 'recorded' WHEN own IS NOT NULL THEN 'person'
            WHEN site IS NOT NULL THEN 'site' ELSE 'none' END AS basis
FROM kept LEFT JOIN own USING (k) CROSS JOIN site
"""


def erase_people(spark: SparkSession, root: str, people: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """The raw scans without those of given people (default: the gate test badge).

    The next scans, employees and attendance tables are written.
    """
    employees, logs, scans = load(spark, root, "employees", "attendance_logs", "scans")
    target = out_dir or new_work_dir(spark, "erase_people")
    for name, rows in U.erase_people(employees, logs, scans, [TEST_BADGE] if people is None else people).items():
        write_table(rows, table_path(target, name))
    return read_written(spark, table_path(target, "scans"), scans.schema)


def repair_employees(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """An employees table in which every staff ID names one person; removed values are written beside it."""
    employees, departments = load(spark, root, "employees", "departments")
    target = out_dir or new_work_dir(spark, "repair_employees")
    repaired, aside = U.repair_employees(employees, departments)
    write_table(aside, f"{target}/set_aside")
    write_table(repaired, f"{target}/employees")
    return spark.read.schema(repaired.schema).parquet(f"{target}/employees")


REPAIR_EMPLOYEES_SQL = """
WITH kept AS (
  SELECT * FROM employees
  QUALIFY row_number() OVER (PARTITION BY upper(rtrim(pf)) ORDER BY created_at, pf) = 1),
ids AS (
  SELECT pf, upper(rtrim(pf)) AS id FROM kept
  UNION
  SELECT pf, upper(rtrim(id_number)) FROM kept WHERE id_number IS NOT NULL),
shared AS (SELECT id FROM ids GROUP BY id HAVING count(*) > 1)
SELECT pf, CASE WHEN upper(rtrim(id_number)) NOT IN (SELECT id FROM shared) THEN id_number END AS id_number,
       name, (SELECT min(code) FROM departments d
              WHERE upper(rtrim(d.code)) = upper(rtrim(k.department_code))) AS department_code, created_at
FROM kept k
"""


def cascade_delete_department(spark: SparkSession, root: str, codes: list[str] | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Delete departments with their staff and attendance; write the next tables."""
    departments, employees, logs = load(spark, root, "departments", "employees",
                                        "attendance_logs")
    nxt, removed = U.cascade_delete(departments, employees, logs, ["HRM"] if codes is None else codes)
    target = out_dir or new_work_dir(spark, "cascade_delete")
    for name, df in nxt.items():
        write_table(df, f"{target}/{name}")
    write_table(removed, f"{target}/removed")
    return spark.read.parquet(f"{target}/removed").select("table_name", "row_key")


CASCADE_DELETE_DEPARTMENT_SQL = """
WITH dg AS (SELECT code FROM departments WHERE upper(rtrim(code)) = 'HRM'),
     eg AS (SELECT pf FROM employees WHERE upper(rtrim(department_code)) = 'HRM'),
     lg AS (SELECT id FROM attendance_logs l
            WHERE upper(rtrim(l.pf)) IN (SELECT upper(rtrim(pf)) FROM eg))
SELECT DISTINCT 'departments' AS table_name, code AS row_key FROM dg
UNION ALL SELECT DISTINCT 'employees', pf FROM eg
UNION ALL SELECT DISTINCT 'attendance_logs', CAST(id AS VARCHAR) FROM lg
"""


def department_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each department with its staff nested."""
    departments, employees = load(spark, root, "departments", "employees")
    return U.department_roster(departments, employees)


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with their attendance rows nested."""
    employees, logs = load(spark, root, "employees", "attendance_logs")
    return U.employee_history(employees, logs)
