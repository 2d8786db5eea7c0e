"""Live scan outcomes maintained through per-person-day keys.

The status of a scan depends only on its own order key and three keys of its
person-day: the first scan, the first confirmed scan and the second
confirmed scan (plus the stored row's state). Those keys merge: the keys of
old and new scans together follow from the old keys and the new scans' keys.
Each micro-batch therefore

* stores its new distinct scans with their admission decision,
* merges the new scans' keys into the stored keys of the person-days it touches,
* labels its new scans, and relabels older scans only where their label can
  change: all of a person-day whose first scan or stored state changed, else
  those at or after the earlier of the old and new checkout keys (so a
  normal checkout relabels nothing and the batch reads only its own scans),
* writes a new version of the attendance rows of the person-days it touches.

Work per batch follows the batch and the person-days it changes, not the
size of the day. Tables are partitioned by ``day`` and ``batch_id``, and the
batches of a day are merged now and then (see ``day_merges``); the
current outcome of a scan, the current keys and attendance rows of a
person-day are those of the latest batch that wrote them, and a replayed
batch overwrites its own partitions. Scheduled runs write each attempt under
its own batch id; attempts that were never committed are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import fold
from rollcall.operators import admission as A
from rollcall.operators import outcomes as O
from rollcall.schemas import TABLES
from rollcall.sources import scans as S
from rollcall.sources.tables import read_written, stored_for_now, write_table
from rollcall.streaming import day_merges as M
from rollcall.streaming import exactly_once as X

GROUP = ["pf", "date_only"]
# Tables of the live state, and the keys of which only the latest row counts.
STATE = {"received": None, "group_keys": GROUP, "outcomes": ["scan_id"], "attendance_versions": ["_fpf", "date_only"]}
OUTCOMES = "scan_id long, ts timestamp, pf string, name string, date_only date, status string"


def init_state(spark: SparkSession, state_dir: str, logs: DataFrame) -> None:
    """Keep the starting attendance history once, partitioned by day."""
    if not X.exists(spark, f"{state_dir}/base_logs"):
        write_table(logs, f"{state_dir}/base_logs", ["date_only"])


def _relabel_from(merged: DataFrame, before: DataFrame) -> DataFrame:
    """Person-days whose older scans may change label, with the smallest key that may.

    With the first scan and the stored state unchanged, a scan's label
    depends only on its position relative to the checkout key, so only scans
    at or after the earlier of the old and new checkout keys can change. A
    changed first scan or state relabels the whole person-day.
    """
    b = before.select(*GROUP, F.col("_k1").alias("_k1o"), F.col("_ck").alias("_cko"),
                      F.col("_state").alias("_so"))
    everything = ~(F.col("_k1").eqNullSafe(F.col("_k1o")) & F.col("_state").eqNullSafe(F.col("_so")))
    moved = ~F.col("_ck").eqNullSafe(F.col("_cko"))
    start = (F.when(everything, F.lit(0).cast("decimal(38,0)"))
             .when(moved, F.least("_ck", "_cko")))
    return (merged.join(b, GROUP).select(*GROUP, start.alias("_from"))
            .where(F.col("_from").isNotNull()))


def apply_batch(spark: SparkSession, state_dir: str, raw: DataFrame, batch_id: int,
                employees: DataFrame, secret: str = A.DEFAULT_SECRET) -> None:
    """Apply one micro-batch of raw scan rows (idempotent for a given batch id)."""
    days = X.as_dates(X.touched_values(raw.select(F.to_date("ts").alias("day")), "day"))
    if not days:
        return
    fresh = S.distinct_scans(raw).withColumn("day", F.to_date("ts"))
    received_path = f"{state_dir}/received"
    keys_path = f"{state_dir}/group_keys"
    places = M.merge_days(spark, state_dir, STATE, days, batch_id)
    earlier = M.read_days(spark, received_path, places, days)
    if earlier is not None:
        earlier = X.without_failed(earlier.where(F.col("batch_id") < batch_id), state_dir, batch_id)
        fresh = fresh.join(earlier.select("scan_id"), "scan_id", "left_anti")
    adm = A.admit(S.decode_bodies(fresh), A.staff_lookup(employees), secret,
                  steps=A.steps_of_days(spark, days))
    M.write_days(adm.select("scan_id", "ts", "ingested_at", "staff_id", "pf", "name",
                            "confirm", "reject", "day"), received_path, places, batch_id)
    received = (X.without_failed(M.read_days(spark, received_path, places, days), state_dir, batch_id)
                .where(F.col("batch_id") <= batch_id)
                .withColumn("date_only", F.col("day")))
    new = received.where(F.col("batch_id") == batch_id)
    rejects = new.where(F.col("reject").isNotNull()).select(
        "scan_id", "ts", F.lit(None).cast("string").alias("pf"),
        F.lit(None).cast("string").alias("name"), "date_only", F.col("reject").alias("status"))
    admitted = received.where(F.col("reject").isNull())
    new_keys = O.group_keys(O.keyed_scans(admitted.where(F.col("batch_id") == batch_id)))
    base = spark.read.schema(TABLES["attendance_logs"]).parquet(f"{state_dir}/base_logs").where(F.col("date_only").isin(days))

    old_keys = M.read_days(spark, keys_path, places, days)
    if old_keys is not None:
        old_keys = old_keys.where(F.col("batch_id") < batch_id)
        old_keys = M.latest(X.without_failed(old_keys, state_dir, batch_id), GROUP).join(new_keys.select(*GROUP), GROUP, "left_semi") \
            .select(*GROUP, "_k1", "_c1", "_c2")
        merged = O.merge_group_keys(new_keys, old_keys)
    else:
        merged = new_keys
    # Which older scans a person-day relabels is kept with its keys; without any, older scans are not read.
    if old_keys is not None:
        merged = O.with_state(merged, base)
        merged = merged.join(_relabel_from(merged, O.with_state(old_keys, base)), GROUP, "left")
    else:
        merged = O.with_state(merged, base).withColumn("_from", F.lit(None).cast("decimal(38,0)"))
    with stored_for_now(merged, "person_days") as merged:
        _write_results(spark, state_dir, admitted, rejects, merged, base, places, batch_id)


def _write_results(spark, state_dir, admitted, rejects, merged, base, places, batch_id):
    """Write the labels, keys and attendance rows that follow from the merged keys of a batch's person-days."""
    keys_path = f"{state_dir}/group_keys"
    relabel = O.keyed_scans(admitted.where(F.col("batch_id") == batch_id))
    changed = merged.where(F.col("_from").isNotNull()).select(*GROUP, "_from")
    if not changed.isEmpty():
        older = O.keyed_scans(admitted.where(F.col("batch_id") < batch_id)).join(changed, GROUP)
        relabel = relabel.unionByName(older.where(F.col("_key") >= F.col("_from")).drop("_from"))
    labels = (relabel.join(merged.select(*GROUP, "_state", "_k1", "_ck"), GROUP)
              .select("scan_id", "ts", "pf", "name", "date_only",
                      O.status_column().alias("status")))
    M.write_days(labels.unionByName(rejects).withColumn("day", F.col("date_only")),
                 f"{state_dir}/outcomes", places, batch_id)
    M.write_days(merged.select(*GROUP, "_k1", "_c1", "_c2").withColumn("day", F.col("date_only")),
                 keys_path, places, batch_id)

    effects = O.effects_from_keys(merged)
    touched = merged.select(fold("pf").alias("_fpf"), "date_only").distinct()
    group_base = base.withColumn("_fpf", fold("pf")).join(touched, ["_fpf", "date_only"],
                                                           "left_semi").drop("_fpf")
    rows = O.apply_checkouts(group_base, effects).unionByName(
        O.insert_arrivals(group_base, effects))
    M.write_days(rows.withColumn("_fpf", fold("pf")).withColumn("day", F.col("date_only")),
                 f"{state_dir}/attendance_versions", places, batch_id)


def read_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current status of every scan received so far."""
    rows = M.read_days(spark, f"{state_dir}/outcomes", M.day_places(spark, state_dir))
    if rows is None:
        return spark.createDataFrame([], OUTCOMES)
    rows = X.without_failed(rows, state_dir)
    return M.current(rows, ["scan_id"], f"{state_dir}/outcomes").select("scan_id", "ts", "pf", "name", "date_only", "status")


def read_logs(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current attendance table: stored rows, replaced per person-day by the latest version."""
    base = spark.read.schema(TABLES["attendance_logs"]).parquet(f"{state_dir}/base_logs").select(
        "id", "pf", "arrival_time", "date_only", "checkout_time")
    versions = M.read_days(spark, f"{state_dir}/attendance_versions", M.day_places(spark, state_dir))
    if versions is None:
        return base
    versions = X.without_failed(versions, state_dir)
    current = M.current(versions, ["_fpf", "date_only"], f"{state_dir}/attendance_versions")
    untouched = (base.withColumn("_fpf", fold("pf"))
                 .join(versions.select("_fpf", "date_only").distinct(), ["_fpf", "date_only"],
                       "left_anti"))
    cols = ["id", "pf", "arrival_time", "date_only", "checkout_time"]
    return untouched.select(cols).unionByName(current.select(cols))


def write_logs_snapshot(spark: SparkSession, state_dir: str, out_path: str) -> DataFrame:
    """Materialise the current attendance table in the new folder ``out_path``, partitioned by day.

    Run it on a schedule (or when a finite feed is drained); readers then use
    a plain table instead of the versioned view.
    """
    write_table(read_logs(spark, state_dir), out_path, ["date_only"])
    return read_written(spark, out_path, TABLES["attendance_logs"])
