"""Streaming jobs run over a stored table as a finite feed.

Each job treats the table's files as the stream source, runs until every
available row is processed (``availableNow``) and returns the job's output
table. In production the same ``start_*`` functions run continuously on a
folder that receives new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.common import load
from rollcall.session import new_work_dir
from rollcall.streaming import admin_jobs, scan_groups, scan_jobs


def table_source(root: str, name: str) -> str:
    """A file-stream source pattern for one stored table."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def _finish(query) -> None:
    query.awaitTermination()


def stream_ingest_scans(spark: SparkSession, root: str) -> DataFrame:
    """Decode arriving scans into typed rows, quarantining bad bodies."""
    out = new_work_dir(spark, "stream_ingest")
    _finish(scan_jobs.start_ingest(spark, table_source(root, "scans"), out, available_now=True))
    return scan_jobs.read_typed(spark, out)


def stream_admit_scans(spark: SparkSession, root: str) -> DataFrame:
    """Admission decisions for arriving scans."""
    (employees,) = load(spark, root, "employees")
    out = new_work_dir(spark, "stream_admit")
    _finish(scan_jobs.start_admission(spark, table_source(root, "scans"), employees, out,
                                      available_now=True))
    return scan_jobs.read_admission(spark, out)


def stream_daily_presence(spark: SparkSession, root: str) -> DataFrame:
    """Live count of admitted staff per day."""
    (employees,) = load(spark, root, "employees")
    out = new_work_dir(spark, "stream_presence")
    _finish(scan_jobs.start_daily_presence(spark, table_source(root, "scans"), employees, out,
                                           available_now=True))
    return scan_jobs.read_daily_presence(spark, out)


def stream_gate_load(spark: SparkSession, root: str) -> DataFrame:
    """Scans and token rejections per token step on the live feed."""
    out = new_work_dir(spark, "stream_gate_load")
    _finish(scan_jobs.start_gate_load(spark, table_source(root, "scans"), out,
                                      available_now=True))
    return scan_jobs.read_gate_load(spark, out)


def stream_scan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The check-in/check-out state machine on the live feed."""
    employees, logs = load(spark, root, "employees", "attendance_logs")
    out = new_work_dir(spark, "stream_outcomes")
    _finish(scan_jobs.start_scan_outcomes(spark, table_source(root, "scans"), employees, logs,
                                          out, available_now=True))
    scan_groups.write_logs_snapshot(spark, out, f"{out}/attendance_logs")
    return scan_groups.read_outcomes(spark, out)


def stream_session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Session-rule outcomes of arriving administrator events."""
    out = new_work_dir(spark, "stream_sessions")
    _finish(admin_jobs.start_session_outcomes(spark, table_source(root, "admin_activity"), out,
                                              available_now=True))
    return admin_jobs.read_session_outcomes(spark, out)


def stream_admin_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of arriving administrator events, each shown once."""
    out = new_work_dir(spark, "stream_admin_sessions")
    _finish(admin_jobs.start_admin_sessions(spark, table_source(root, "admin_activity"), out,
                                            available_now=True))
    admin_jobs.close_open_sessions(spark, out)
    return admin_jobs.read_admin_sessions(spark, out)
