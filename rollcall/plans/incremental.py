"""Scheduled incremental processing of the scan table with a bookmark.

Each run takes the scans whose ``ingested_at`` lies after the bookmark of the
last committed run and up to its own cut-off, merges them into the outcome
and attendance tables (relabelling the person-days whose keys they change,
see ``streaming.scan_groups``), and only then commits a new bookmark. A run
that fails before committing is simply run again, with any cut-off: every
attempt writes under its own id, the bookmark names the one that succeeded,
and the rows of the others are never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.common import load
from rollcall.session import new_work_dir
from rollcall.streaming import exactly_once as X
from rollcall.streaming import scan_groups


def last_bookmark(spark: SparkSession, state_dir: str) -> tuple[int, dt.datetime | None]:
    """(number of committed runs, cut-off of the last one)."""
    done = X.bookmarks(spark, state_dir)
    row = done and done.orderBy(F.desc("run")).first()
    return (row["run"], row["cutoff"]) if row else (0, None)


def commit_bookmark(spark: SparkSession, state_dir: str, run: int, attempt: int,
                    cutoff: dt.datetime) -> None:
    (spark.createDataFrame([(run, attempt, cutoff)], X.BOOKMARK)
     .write.mode("overwrite").parquet(f"{state_dir}/bookmark/run={run}"))


def run_once(spark: SparkSession, root: str, state_dir: str, cutoff: dt.datetime,
             commit: bool = True) -> int:
    """Process scans ingested after the bookmark and up to ``cutoff``; return the run number."""
    scans, employees, logs = load(spark, root, "scans", "employees", "attendance_logs")
    scan_groups.init_state(spark, state_dir, logs)
    done, since = last_bookmark(spark, state_dir)
    run, attempt = done + 1, X.new_attempt(spark, state_dir)
    window = F.col("ingested_at") <= F.lit(cutoff).cast("timestamp")
    if since is not None:
        window = window & (F.col("ingested_at") > F.lit(since).cast("timestamp"))
    scan_groups.apply_batch(spark, state_dir, scans.where(window), attempt, employees)
    if commit:
        # A cut-off before the last one finds nothing new and must not move the bookmark back.
        commit_bookmark(spark, state_dir, run, attempt, max(cutoff, since or cutoff))
    return run


def cutoffs(spark: SparkSession, root: str, runs: int) -> list[dt.datetime]:
    """``runs`` evenly spaced cut-offs ending at the latest arrival (two values collected)."""
    (scans,) = load(spark, root, "scans")
    row = scans.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return []
    return [lo + (hi - lo) * (i / runs) for i in range(1, runs)] + [hi]


def incremental_scan_batch(spark: SparkSession, root: str, runs: int = 4,
                           state_dir: str | None = None) -> DataFrame:
    """Process the scan table in ``runs`` scheduled runs and return the final outcomes."""
    target = state_dir or new_work_dir(spark, "incremental")
    for cut in cutoffs(spark, root, runs):
        run_once(spark, root, target, cut)
    return scan_groups.read_outcomes(spark, target)
