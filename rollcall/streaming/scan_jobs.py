"""Streaming jobs over the raw scan feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.session import use_site_zone
from rollcall.operators import admission as A
from rollcall.operators import feed
from rollcall.sources import scans as S
from rollcall.sources.tables import fit_shuffles, read_written, stored, stored_for_now
from rollcall.streaming import exactly_once as X
from rollcall.streaming import scan_groups

TYPED = "scan_id long, ts timestamp, ingested_at timestamp, staff_id string, token string, confirm boolean"
ADMISSION = "scan_id long, ts timestamp, staff_id string, pf string, name string, date_only date, reject string"
LOAD = "step long, step_start timestamp, n_scans long, n_invalid_token long"


def scan_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Raw scan rows as a stream from a folder (or glob) of Parquet files."""
    use_site_zone(spark)
    fit_shuffles(spark, source)
    reader = spark.readStream.schema(schemas.SCANS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           interval: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval or "1 minute")
    return writer.start()


def _new_scans(spark, out, batch, batch_id):
    """Distinct scans of a batch not written by an earlier batch, and the days of all its rows."""
    days = X.as_dates(X.touched_values(batch.select(F.to_date("ts").alias("day")), "day"))
    fresh = S.distinct_scans(batch).withColumn("day", F.to_date("ts"))
    earlier = X.earlier_rows(spark, out, batch_id, days)
    if earlier is not None:
        fresh = fresh.join(earlier.select("scan_id"), "scan_id", "left_anti")
    return fresh, days


def start_ingest(spark: SparkSession, source: str, out_dir: str, available_now: bool = False,
                 interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Decode scans as they arrive into ``typed`` and ``quarantine`` tables, once per scan_id."""
    keys_path = f"{out_dir}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, days = _new_scans(spark, keys_path, batch, batch_id)
        if not days:
            return
        decoded = S.decode_bodies(fresh).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        with stored_for_now(decoded, "decoded") as decoded:
            X.write_batch(decoded.select("scan_id", "day"), keys_path, batch_id)
            X.write_batch(S.typed_scans(decoded).withColumn("day", F.to_date("ts")),
                          f"{out_dir}/typed", batch_id)
            X.write_batch(S.quarantined_scans(decoded).withColumn("day", F.to_date("ts")),
                          f"{out_dir}/quarantine", batch_id)

    return _start(scan_stream(spark, source, max_files), handle, f"{out_dir}/_checkpoint",
                  available_now, interval)


def read_typed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed scans stored so far."""
    return read_written(spark, f"{out_dir}/typed", TYPED)


def start_admission(spark: SparkSession, source: str, employees: DataFrame, out_dir: str,
                    secret: str = A.DEFAULT_SECRET, available_now: bool = False,
                    interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Admit scans as they arrive against a static employee table, once per scan_id.

    A scan's decision depends only on its own row and the employees, so a
    redelivery needs no more than the check that its id was written before.
    """
    lookup = stored(A.staff_lookup(employees), "staff_lookup")
    path = f"{out_dir}/admission"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, days = _new_scans(spark, path, batch, batch_id)
        if not days:
            return
        adm = A.admit(S.decode_bodies(fresh), lookup, secret, steps=A.steps_of_days(spark, days))
        X.write_batch(adm.select("scan_id", "ts", "staff_id", "pf", "name", "date_only",
                                 "reject", "day"), path, batch_id)

    return _start(scan_stream(spark, source, max_files), handle, f"{out_dir}/_checkpoint",
                  available_now, interval)


def read_admission(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, f"{out_dir}/admission", ADMISSION)


def daily_presence_from_admission(admission: DataFrame) -> DataFrame:
    """Distinct admitted employees per day from the admission table."""
    return (admission.where(F.col("reject").isNull())
            .select("date_only", "pf").distinct()
            .groupBy("date_only").agg(F.count(F.lit(1)).alias("present")))


def start_daily_presence(spark: SparkSession, source: str, employees: DataFrame, out_dir: str,
                         available_now: bool = False, interval: str | None = None,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep the person-days admitted at the gate; each micro-batch adds only new ones.

    The live count per day is a read of the ``person_days`` table grouped by day.
    """
    lookup = stored(A.staff_lookup(employees), "staff_lookup")
    seen, pdays = f"{out_dir}/seen", f"{out_dir}/person_days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, days = _new_scans(spark, seen, batch, batch_id)
        if not days:
            return
        adm = A.admit(S.decode_bodies(fresh), lookup, steps=A.steps_of_days(spark, days)).select(
            "scan_id", "day", "date_only", "pf", "reject")
        with stored_for_now(adm, "admitted") as adm:
            X.write_batch(adm.select("scan_id", "day"), seen, batch_id)
            new_days = (adm.where(F.col("reject").isNull())
                        .select(F.col("date_only").alias("day"), "pf").distinct())
            earlier = X.earlier_rows(spark, pdays, batch_id, days)
            if earlier is not None:
                new_days = new_days.join(earlier.select("day", "pf"), ["day", "pf"], "left_anti")
            X.write_batch(new_days, pdays, batch_id)

    return _start(scan_stream(spark, source, max_files), handle, f"{out_dir}/_checkpoint",
                  available_now, interval)


def read_daily_presence(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_written(spark, f"{out_dir}/person_days", "pf string, day date")
            .groupBy(F.col("day").alias("date_only")).agg(F.count(F.lit(1)).alias("present")))


def start_gate_load(spark: SparkSession, source: str, out_dir: str,
                    secret: str = A.DEFAULT_SECRET, available_now: bool = False,
                    interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Per token step, add each micro-batch's new scans and token rejections.

    Counts are written as per-batch increments; the current figure of a step
    is the sum of its increments, so late scans simply add to their step.
    """
    seen, incr = f"{out_dir}/seen", f"{out_dir}/increments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, days = _new_scans(spark, seen, batch, batch_id)
        if not days:
            return
        checked = A.check_tokens(S.decode_bodies(fresh), secret, steps=A.steps_of_days(spark, days)).select(
            "scan_id", "day", "ts", "reject")
        with stored_for_now(checked, "checked") as checked:
            X.write_batch(checked.select("scan_id", "day"), seen, batch_id)
            X.write_batch(feed.gate_load(checked).withColumn("day", F.to_date("step_start")),
                          incr, batch_id)

    return _start(scan_stream(spark, source, max_files), handle, f"{out_dir}/_checkpoint",
                  available_now, interval)


def read_gate_load(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_written(spark, f"{out_dir}/increments", LOAD)
            .groupBy("step", "step_start")
            .agg(F.sum("n_scans").cast("long").alias("n_scans"),
                 F.sum("n_invalid_token").cast("long").alias("n_invalid_token")))


def start_scan_outcomes(spark: SparkSession, source: str, employees: DataFrame,
                        logs: DataFrame, state_dir: str, secret: str = A.DEFAULT_SECRET,
                        available_now: bool = False, interval: str | None = None,
                        max_files: int | None = None) -> StreamingQuery:
    """Run the check-in/check-out rules on the live feed, keeping outcomes and logs current.

    Each micro-batch merges its scans into per-person-day keys and relabels
    only person-days whose keys changed (see ``scan_groups``), so late scans
    correct the statuses they affect and a replayed batch rewrites the same
    partitions. Read the results with ``scan_groups.read_outcomes`` and
    ``scan_groups.read_logs``.
    """
    scan_groups.init_state(spark, state_dir, logs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scan_groups.apply_batch(spark, state_dir, batch, batch_id, employees, secret)

    return _start(scan_stream(spark, source, max_files), handle, f"{state_dir}/_checkpoint",
                  available_now, interval)
