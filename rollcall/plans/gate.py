"""Gate jobs: decoding scans, admission, the check-in state machine and feed health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.links import scan_url, token_from_url as url_token
from rollcall.functions.totp import STEP_SECONDS, decode_secret, totp_token
from rollcall.operators import admission as A
from rollcall.operators import corrections, feed, tracing
from rollcall.operators import outcomes as O
from rollcall.operators.reports import attendance_register as register, weekly_timesheet as weekly
from rollcall.operators.upkeep import dedupe_logs
from rollcall.plans.common import load
from rollcall.session import new_work_dir
from rollcall.sources import scans as S
from rollcall.schemas import ATTENDANCE_LOGS
from rollcall.sources.tables import read_written, stored, write_table

DEFAULT_SECRET = A.DEFAULT_SECRET
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_BASE_URL = "https://gate.example.test:8000"


# ---------------------------------------------------------------- decoding

def decoded_scans(spark: SparkSession, root: str, dates: list | None = None) -> DataFrame:
    """Distinct scans, of chosen ``dates`` only or all, with their decoded request fields and quarantine reason."""
    (raw,) = load(spark, root, "scans")
    scans = S.distinct_scans(raw)
    return S.decode_bodies(scans if dates is None else scans.where(F.to_date("ts").isin(dates)))


def ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write the typed scan table and the quarantine table; return them as read back.

    Bodies are decoded once for both; only those of bad requests are kept.
    """
    decoded = decoded_scans(spark, root)
    decoded = stored(decoded.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))), "decoded")
    target = out_dir or new_work_dir(spark, "ingest")
    tables = {"typed_scans": S.typed_scans(decoded), "scan_quarantine": S.quarantined_scans(decoded)}
    for name, rows in tables.items():
        rows = rows.withColumn("day", F.to_date("ts"))
        write_table(rows, f"{target}/{name}", ["day"])
        # An empty partitioned table has no file to take the schema from.
        tables[name] = spark.read.schema(rows.schema).parquet(f"{target}/{name}").drop("day")
    return tables


def ingest_scans(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed check-in requests as typed rows (written as the typed scan table)."""
    return ingest(spark, root)["typed_scans"]


def scan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw scans whose body fails the request schema, with the first failed rule."""
    return ingest(spark, root)["scan_quarantine"]


# ---------------------------------------------------------------- admission

def written_steps(raw: DataFrame) -> DataFrame:
    """The token steps of a scan table, written first: their known size spares the scans a shuffle to meet the codes."""
    return stored(A.scan_steps(raw), "scan_steps")


def admitted_scans(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET,
                   dates: list | None = None) -> DataFrame:
    """Every distinct scan (of chosen ``dates``) with its admission decision."""
    employees, raw = load(spark, root, "employees", "scans")
    return A.admit(decoded_scans(spark, root, dates), stored(A.staff_lookup(employees), "staff_lookup"),
                   secret, steps=written_steps(raw))


def scan_admission(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Admission per scan: the employee, or the first failed check."""
    return admitted_scans(spark, root, secret).select(
        "scan_id", "ts", "staff_id", "pf", "name", "date_only", "reject")


def staff_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every folded staff ID to the one employee it names."""
    (employees,) = load(spark, root, "employees")
    return A.staff_lookup(employees)


STAFF_ID_LOOKUP_SQL = """
WITH ids AS (
  SELECT DISTINCT pf, name, k FROM (
    SELECT pf, name, upper(rtrim(pf)) AS k FROM employees
    UNION ALL
    SELECT pf, name, upper(rtrim(id_number)) FROM employees WHERE id_number IS NOT NULL))
SELECT k AS staff_id,
       CASE WHEN count(*) = 1 THEN min(pf) END AS pf,
       CASE WHEN count(*) = 1 THEN min(name) END AS name,
       count(*) AS n_employees
FROM ids GROUP BY k
"""


def ambiguous_staff_ids(spark: SparkSession, root: str) -> DataFrame:
    """Folded IDs that would resolve to two or more employees."""
    (employees,) = load(spark, root, "employees")
    return A.ambiguous_ids(employees)


AMBIGUOUS_STAFF_IDS_SQL = """
WITH ids AS (
  SELECT DISTINCT pf, k FROM (
    SELECT pf, upper(rtrim(pf)) AS k FROM employees
    UNION ALL
    SELECT pf, upper(rtrim(id_number)) FROM employees WHERE id_number IS NOT NULL))
SELECT k AS staff_id, count(*) AS n_employees, list_sort(list(pf)) AS pfs
FROM ids GROUP BY k HAVING count(*) > 1
"""


# ---------------------------------------------------------------- state machine

def person_days(df: DataFrame) -> DataFrame:
    """Write a summary of one row per person and day."""
    return stored(df, "person_days")


def label_admitted(adm: DataFrame, logs: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(all scans with status, labelled admitted scans) from an admission table."""
    labelled = O.label_scans(adm.where(F.col("reject").isNull()), logs, person_days)
    rejected = adm.where(F.col("reject").isNotNull()).select(
        "scan_id", "ts", F.lit(None).cast("string").alias("pf"),
        F.lit(None).cast("string").alias("name"), "date_only", F.col("reject").alias("status"))
    every = labelled.select("scan_id", "ts", "pf", "name", "date_only", "status") \
        .unionByName(rejected)
    return every, labelled


def write_admission(spark: SparkSession, root: str, path: str, secret: str = DEFAULT_SECRET,
                    dates: list | None = None) -> DataFrame:
    """Write the admission decisions once and return the written table.

    Labelling reads the admitted scans several times (group keys, then the
    join back); reading a written table instead of recomputing decoding,
    token checks and staff resolution each time also cuts the lineage, so a
    lost executor costs a re-read rather than a re-run of the whole feed.
    """
    adm = admitted_scans(spark, root, secret, dates).select(
        "scan_id", "ts", "ingested_at", "staff_id", "pf", "name", "date_only", "confirm", "reject")
    write_table(adm, path)
    return spark.read.parquet(path)


def run_process_scans(spark: SparkSession, root: str, out_dir: str | None = None,
                      secret: str = DEFAULT_SECRET) -> dict[str, str]:
    """Write per-scan outcomes and the next attendance table; return their paths.

    Outputs are a deterministic function of the inputs (new log ids are scan
    ids), so a run that is tried again, in a new folder, writes identical tables.
    """
    target = out_dir or new_work_dir(spark, "process_scans")
    (logs,) = load(spark, root, "attendance_logs")
    adm = write_admission(spark, root, f"{target}/admission", secret)
    every, _ = label_admitted(adm, logs)
    paths = {"outcomes": f"{target}/scan_outcomes", "logs": f"{target}/attendance_logs"}
    # Sorted by day inside each file: day filters skip row groups by their
    # min/max statistics without one small file per day and task.
    write_table(every.sortWithinPartitions("date_only"), paths["outcomes"])
    written = spark.read.parquet(paths["outcomes"])
    write_table(O.next_logs(logs, written.where(F.col("pf").isNotNull())), paths["logs"],
                ["date_only"])
    return paths


def process_scans(spark: SparkSession, root: str) -> DataFrame:
    """One status per distinct scan under the check-in/check-out rules."""
    paths = run_process_scans(spark, root)
    return spark.read.parquet(paths["outcomes"]).select(
        "scan_id", "ts", "pf", "name", "date_only", "status")


def attendance_logs_from_scans(spark: SparkSession, root: str) -> DataFrame:
    """The attendance table after applying all scans to the stored one."""
    paths = run_process_scans(spark, root)
    return read_written(spark, paths["logs"], ATTENDANCE_LOGS)


def weekly_timesheet(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's weekly time on site after all scans, with the days left to settle."""
    (employees,) = load(spark, root, "employees")
    return weekly(dedupe_logs(attendance_logs_from_scans(spark, root)), employees)


def attendance_register(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's dates present, left open and absent per month, after all scans."""
    (employees,) = load(spark, root, "employees")
    return register(stored(dedupe_logs(attendance_logs_from_scans(spark, root)), "visits"), employees)


def restate_attendance_dates(spark: SparkSession, root: str, dates: list | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Rebuild the rows of chosen days from all raw scans; other days stay as stored.

    Without ``dates`` every day that has a scan is rebuilt.
    """
    (logs,) = load(spark, root, "attendance_logs")
    target = out_dir or new_work_dir(spark, "restate")
    days, rebuilt = scanned_logs(spark, root, dates, f"{target}/admission")
    write_table(logs.join(days, "date_only", "left_anti").unionByName(rebuilt), f"{target}/attendance_logs", ["date_only"])
    return read_written(spark, f"{target}/attendance_logs", ATTENDANCE_LOGS)


def scanned_logs(spark: SparkSession, root: str, dates: list | None, path: str) -> tuple[DataFrame, DataFrame]:
    """(chosen days, the attendance rows that raw scans alone support on them); admission is written to ``path``.

    Without ``dates`` every day that has a scan is chosen. Only scans of the
    chosen days are decoded.
    """
    adm = write_admission(spark, root, path, dates=dates)
    days = adm.select("date_only").distinct() if dates is None else spark.createDataFrame(
        [(d,) for d in dates], "date_only date").distinct()
    (logs,) = load(spark, root, "attendance_logs")
    return days, O.next_logs(logs.limit(0), O.label_scans(adm.where(F.col("reject").isNull()), None, person_days))


def attendance_reconciliation(spark: SparkSession, root: str, dates: list | None = None) -> DataFrame:
    """Stored attendance against what the raw scans support, per person and day of ``dates`` (default: days with scans)."""
    (logs,) = load(spark, root, "attendance_logs")
    days, scanned = scanned_logs(spark, root, dates, f"{new_work_dir(spark, 'reconciliation')}/admission")
    return corrections.reconcile(logs.join(days, "date_only", "left_semi"), scanned)


def late_scan_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Scans per day, and those whose status a later arrival changed."""
    (logs,) = load(spark, root, "attendance_logs")
    adm = write_admission(spark, root, f"{new_work_dir(spark, 'corrections')}/admission")
    return corrections.corrections_daily(adm, corrections.corrected_statuses(
        adm.where(F.col("reject").isNull()), logs, person_days))


def scan_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Scans per day and final status."""
    paths = run_process_scans(spark, root)
    return feed.status_daily(spark.read.parquet(paths["outcomes"]))


# ---------------------------------------------------------------- feed health

def redelivered_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scan ids stored more than once."""
    (raw,) = load(spark, root, "scans")
    return feed.redelivered(raw)


REDELIVERED_SCANS_SQL = """
SELECT scan_id, count(*) AS copies, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM scans GROUP BY scan_id HAVING count(*) > 1
"""


def first_arrivals(raw: DataFrame) -> DataFrame:
    """When each scan was made and first arrived; bodies are not read."""
    return raw.groupBy("scan_id").agg(F.min("ts").alias("ts"), F.min("ingested_at").alias("ingested_at"))


def late_scan_counts(spark: SparkSession, root: str, lateness_s: int = 3600) -> DataFrame:
    """Per day: scans, scans later than the lateness bound, and the largest lag."""
    (raw,) = load(spark, root, "scans")
    return feed.late_counts(first_arrivals(raw), lateness_s)


LATE_SCAN_COUNTS_SQL = """
WITH s AS (SELECT scan_id, min(ts) AS ts, min(ingested_at) AS ing FROM scans GROUP BY scan_id)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_scans,
       count(*) FILTER (WHERE epoch_us(ing) - epoch_us(ts) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(ing) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_lag_s
FROM s GROUP BY 1
"""


def scan_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lag percentiles per day."""
    (raw,) = load(spark, root, "scans")
    return feed.lag_quantiles(first_arrivals(raw))


def top_scanned_ids(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The staff IDs sending the most well-formed scans."""
    return feed.top_ids(S.typed_scans(decoded_scans(spark, root)), k)


def unknown_staff_ids(spark: SparkSession, root: str) -> DataFrame:
    """Typed IDs with a valid token that name no employee."""
    return feed.unknown_ids(admitted_scans(spark, root))


def mistyped_staff_ids(spark: SparkSession, root: str) -> DataFrame:
    """Typed IDs that name nobody, with the employee who was probably meant."""
    (employees,) = load(spark, root, "employees")
    return tracing.meant_staff(stored(unknown_staff_ids(spark, root).select("staff_id", "n_scans"), "unknown-ids"), employees)


def rejected_code_age(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Scans with a wrong code, and when that code was valid, up to a day before and after all scans."""
    (employees,) = load(spark, root, "employees")
    found, margin = scan_time_range(spark, root), dt.timedelta(days=1, seconds=-STEP_SECONDS)
    start, end = (found[0] - margin, found[1] + margin) if found else (EPOCH, EPOCH)
    rejected = stored(admitted_scans(spark, root, secret).where(F.col("reject") == "invalid_token")
                      .select("scan_id", "ts", "staff_id", "token"), "rejected-codes")
    return tracing.code_age(rejected, stored(build_token_schedule(spark, secret, start, end).select("step", "token"), "codes"),
                            stored(A.staff_lookup(employees), "staff_lookup"))


def badges_scanned_together(spark: SparkSession, root: str, max_gap_s: int = 10, min_days: int = 3) -> DataFrame:
    """Pairs of employees whose badges are scanned right after each other on several days."""
    admitted = stored(admitted_scans(spark, root).where(F.col("reject").isNull())
                      .select("scan_id", "ts", "pf", "date_only"), "admitted")
    return tracing.scanned_together(admitted, max_gap_s, min_days)


def token_failures_by_staff(spark: SparkSession, root: str) -> DataFrame:
    """Token rejections per uniquely identified employee."""
    employees, raw = load(spark, root, "employees", "scans")
    lookup = stored(A.staff_lookup(employees), "staff_lookup")
    adm = A.admit(decoded_scans(spark, root), lookup, steps=written_steps(raw))
    return feed.token_failures(adm, lookup)


def gate_load_per_step(spark: SparkSession, root: str) -> DataFrame:
    """Scans and token rejections per 45-second token step."""
    (raw,) = load(spark, root, "scans")
    return feed.gate_load(A.check_tokens(decoded_scans(spark, root), steps=written_steps(raw)))


# ---------------------------------------------------------------- tokens and links

def scan_time_range(spark: SparkSession, root: str) -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest scan minus one step and latest scan plus one step (two values); None without scans."""
    (raw,) = load(spark, root, "scans")
    # Collected timestamps would be in the zone of the machine, so counts from the epoch are.
    row = raw.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    if row[0] is None:
        return None
    step = dt.timedelta(seconds=STEP_SECONDS)
    return (EPOCH + dt.timedelta(microseconds=row[0]) - step,
            EPOCH + dt.timedelta(microseconds=row[1]) + step)


def _epoch_step(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = (t - EPOCH) // dt.timedelta(microseconds=1)
    return micros // (STEP_SECONDS * 1_000_000)


def schedule_between(spark: SparkSession, root: str, secret: str, start: dt.datetime | None,
                     end: dt.datetime | None) -> DataFrame:
    """The token schedule of a range; what isn't given is taken from the scans, no steps if there are none."""
    if start is None or end is None:
        found = scan_time_range(spark, root)
        if found is None:
            return build_token_schedule(spark, secret, EPOCH, EPOCH).limit(0)
        start, end = start or found[0], end or found[1]
    return build_token_schedule(spark, secret, start, end)


def build_token_schedule(spark: SparkSession, secret: str, start: dt.datetime,
                         end: dt.datetime) -> DataFrame:
    """``(step, valid_from, token)`` for every 45 s step from start to end, inclusive."""
    first, last = _epoch_step(start), _epoch_step(end)
    key = decode_secret(secret)
    return (spark.range(first, last + 1).select(F.col("id").alias("step"))
            .select("step", F.timestamp_seconds(F.col("step") * STEP_SECONDS).alias("valid_from"),
                    totp_token("step", key).alias("token")))


def token_schedule(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET,
                   start: dt.datetime | None = None, end: dt.datetime | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """The gate token table for a range (default: the scans' range), kept private.

    The folder is created with owner-only permissions before writing, since
    the tokens let anyone check in during their step.
    """
    sched = schedule_between(spark, root, secret, start, end)
    target = out_dir or new_work_dir(spark, "token_schedule")
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.setPermission(path, jvm.org.apache.hadoop.fs.permission.FsPermission.valueOf("drwx------"))
    write_table(sched, f"{target}/schedule")
    return spark.read.parquet(f"{target}/schedule")


def qr_scan_urls(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET,
                 start: dt.datetime | None = None, end: dt.datetime | None = None,
                 base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The link the gate display encodes for each token step."""
    sched = schedule_between(spark, root, secret, start, end)
    return sched.select("step", "valid_from", scan_url(base, "token").alias("url"))


def tokens_from_links(links: DataFrame) -> DataFrame:
    """Recover the gate token of each logged link ``(step, url)``."""
    return links.select("step", "url", url_token("url").alias("token"))
