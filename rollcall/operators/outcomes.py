"""The check-in/check-out state machine over admitted scans, and the next log table.

Scans of one person and day are ordered by ``(ts, scan_id)``. Without a
stored row the first scan checks in, the first later confirmed scan checks
out, scans in between ask for confirmation and later ones are repeats. A
stored open row skips the check-in; a stored closed row makes every scan a
repeat.

Every label depends only on three per-group keys: the first scan, the first
confirmed scan and the first confirmed scan after the first one. All three
are minimums, so they are computed with partially aggregated group-bys and
joined back, never by sorting a whole person-day in one task: a badge that
sends a third of all scans costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import fold

# Parts into which the confirmed scans of a person-day are dealt, a power of two.
PARTS = 64

STATUSES = ["checked_in", "confirm_checkout", "checked_out", "completed"]

_ID_SPAN = Decimal(10 ** 20)
_ID_OFFSET = Decimal(2 ** 63)


def _dec(value: Decimal) -> F.Column:
    return F.lit(value).cast("decimal(38,0)")


def order_key(ts="ts", scan_id="scan_id") -> F.Column:
    """``(ts, scan_id)`` as one ``decimal(38,0)`` with the same ordering.

    Minimums over it run as hash aggregations (a struct or string buffer
    would force a sort-based aggregation of every map task's input).
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    sid = (F.col(scan_id).cast("decimal(38,0)") + _dec(_ID_OFFSET))
    return (micros * _dec(_ID_SPAN) + sid).cast("decimal(38,0)")


def key_scan_id(key) -> F.Column:
    return (F.pmod(key, _dec(_ID_SPAN))
            - _dec(_ID_OFFSET)).cast("long")


def key_ts(key) -> F.Column:
    micros = F.floor(key / _dec(_ID_SPAN)).cast("long")
    return F.timestamp_micros(micros)


def stored_visits(logs: DataFrame) -> DataFrame:
    """Per folded pf and day, the stored row with the earliest arrival, then id."""
    key = order_key("arrival_time", "id")
    return (logs.groupBy(fold("pf").alias("_fpf"), "date_only")
            .agg(F.min(key).alias("_k"),
                 F.min_by(F.col("checkout_time"), key).alias("_s_checkout"))
            .select("_fpf", "date_only", key_ts(F.col("_k")).alias("_s_arrival"),
                    key_scan_id(F.col("_k")).alias("_s_id"), "_s_checkout"))


def keyed_scans(admitted: DataFrame) -> DataFrame:
    """Admitted scans with their ``(ts, scan_id)`` order key."""
    return admitted.select("scan_id", "ts", "pf", "name", "date_only", "confirm",
                           order_key().alias("_key"))


def group_keys(keyed: DataFrame) -> DataFrame:
    """Per person-day: first scan key, first and second confirmed scan keys.

    The two smallest confirmed keys come from parts of each person-day: the two
    smallest of the whole are among those of its parts, and no task gets all
    scans of a hot badge.
    """
    part = ["pf", "date_only", "_part"]
    first = keyed.groupBy("pf", "date_only").agg(F.min("_key").alias("_k1"))
    # Said here as the join needs it, so that both uses of the least keys share one shuffle.
    known = F.col("pf").isNotNull() & F.col("date_only").isNotNull()
    confirmed = keyed.where(F.col("confirm") & known).select(
        "pf", "date_only", F.xxhash64("_key").bitwiseAND(PARTS - 1).alias("_part"), "_key")
    least = confirmed.groupBy(*part).agg(F.min("_key").alias("_least"))
    second = (confirmed.join(least, part).where(F.col("_key") > F.col("_least"))
              .groupBy(*part).agg(F.min("_key").alias("_least")))
    both = (least.unionByName(second).groupBy("pf", "date_only")
            .agg(F.sort_array(F.collect_list("_least")).alias("_c"))
            .select("pf", "date_only", F.get("_c", F.lit(0)).alias("_c1"), F.get("_c", F.lit(1)).alias("_c2")))
    return first.join(both, ["pf", "date_only"], "left")


def merge_group_keys(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keys of the union of two disjoint scan sets of the same person-days.

    The two smallest confirmed keys of a union are among the two smallest of
    each part, so per-person-day keys can be maintained incrementally.
    """
    o = old.select("pf", "date_only", F.col("_k1").alias("_k1o"), F.col("_c1").alias("_c1o"),
                   F.col("_c2").alias("_c2o"))
    confirmed = F.array_sort(F.array_compact(F.array("_c1", "_c2", "_c1o", "_c2o")))
    return (new.join(o, ["pf", "date_only"], "left")
            .select("pf", "date_only", F.least("_k1", "_k1o").alias("_k1"),
                    F.try_element_at(confirmed, F.lit(1)).alias("_c1"),
                    F.try_element_at(confirmed, F.lit(2)).alias("_c2")))


def with_stored_visit(keys: DataFrame, logs: DataFrame) -> DataFrame:
    """Add the stored row of each person-day: ``_s_id``, ``_s_arrival`` and ``_s_checkout``, null if there is none."""
    return (keys.withColumn("_fpf", fold("pf"))
            .join(stored_visits(logs), ["_fpf", "date_only"], "left").drop("_fpf"))


def resolve_state(keys: DataFrame) -> DataFrame:
    """Add ``_state`` (``none``, ``open``, ``closed``) and the checkout key ``_ck`` from keys and stored row.

    A stored row that this state machine itself created from the group's
    first scan (its id is that scan's id and its arrival that scan's time)
    counts as no stored row, so applying the same scans twice changes nothing.
    """
    own = ((F.col("_s_id") == key_scan_id(F.col("_k1")))
           & (F.col("_s_arrival") == F.date_trunc("second", key_ts(F.col("_k1")))))
    keys = keys.withColumn("_state", F.when(F.col("_s_id").isNull() | own, "none")
                           .when(F.col("_s_checkout").isNull(), "open").otherwise("closed"))
    return with_checkout_key(keys)


def with_checkout_key(keys: DataFrame) -> DataFrame:
    """Add ``_ck``, the key of the scan that checks out, given the state."""
    return keys.withColumn("_ck", F.when(F.col("_state") == "open", F.col("_c1"))
                           .when(F.col("_c1") == F.col("_k1"), F.col("_c2"))
                           .otherwise(F.col("_c1")))


def with_state(keys: DataFrame, logs: DataFrame | None) -> DataFrame:
    """Add the stored-row state and the checkout key; without ``logs`` nothing is stored."""
    if logs is None:
        return with_checkout_key(keys.withColumn("_state", F.lit("none")))
    return resolve_state(with_stored_visit(keys, logs)).drop("_s_id", "_s_arrival", "_s_checkout")


def status_column() -> F.Column:
    """Status of a scan from its key and its group's ``_state``, ``_k1`` and ``_ck``."""
    key, ck = F.col("_key"), F.col("_ck")
    return (F.when(F.col("_state") == "closed", "completed")
            .when((F.col("_state") == "none") & (key == F.col("_k1")), "checked_in")
            .when(ck.isNull() | (key < ck), "confirm_checkout")
            .when(key == ck, "checked_out")
            .otherwise("completed"))


def label_scans(admitted: DataFrame, logs: DataFrame | None = None,
                save: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Status of each admitted scan.

    ``admitted`` has ``scan_id, ts, pf, name, date_only, confirm`` with one row
    per scan_id. ``logs`` is the stored attendance table, or None for empty
    history. ``save`` may write the summary of one row per person-day and
    return it as read back, so that a hot badge can be split in the join to it.
    """
    keyed = keyed_scans(admitted)
    summary = save(with_state(group_keys(keyed), logs)
                   .select("pf", "date_only", "_state", "_k1", "_ck"))
    # The order key is made again after the join, not shuffled with every scan.
    return (admitted.select("scan_id", "ts", "pf", "name", "date_only", "confirm")
            .join(summary, ["pf", "date_only"]).withColumn("_key", order_key())
            .select("scan_id", "ts", "pf", "name", "date_only", "confirm",
                    status_column().alias("status")))


def effects_from_keys(keys: DataFrame) -> DataFrame:
    """Per person-day effects (check-in scan, checkout time) from keys with state."""
    checks_in = F.col("_state") == "none"
    return keys.select("pf", "date_only",
                       F.when(checks_in, key_ts(F.col("_k1"))).alias("_in_ts"),
                       F.when(checks_in, key_scan_id(F.col("_k1"))).alias("_in_id"),
                       F.when(F.col("_state") != "closed", key_ts(F.col("_ck"))).alias("_out"))


def group_effects(labelled: DataFrame) -> DataFrame:
    """Per person-day: the check-in scan (time and id) and the checkout scan time, if any."""
    checked_in = F.col("status") == "checked_in"
    return (labelled.groupBy("pf", "date_only")
            .agg(F.min(F.when(checked_in, F.col("ts"))).alias("_in_ts"),
                 F.min(F.when(checked_in, F.col("scan_id"))).alias("_in_id"),
                 F.min(F.when(F.col("status") == "checked_out", F.col("ts"))).alias("_out")))


def apply_checkouts(logs: DataFrame, effects: DataFrame) -> DataFrame:
    """Set the checkout (whole seconds) of open rows whose person-day checked out.

    Rows that already have a checkout keep it, so applying twice is harmless.
    """
    closes = (effects.where(F.col("_out").isNotNull())
              .groupBy(fold("pf").alias("_fpf"), "date_only")
              .agg(F.min(F.date_trunc("second", F.col("_out"))).alias("_close")))
    return (logs.withColumn("_fpf", fold("pf"))
            .join(closes, ["_fpf", "date_only"], "left")
            .select("id", "pf", "arrival_time", "date_only",
                    F.coalesce(F.col("checkout_time"), F.col("_close")).alias("checkout_time")))


def insert_arrivals(logs: DataFrame, effects: DataFrame) -> DataFrame:
    """New rows for person-days that checked in and have no stored row.

    The new row's id is the check-in scan's id, so a retry writes the same ids.
    """
    return (effects.where(F.col("_in_id").isNotNull())
            .withColumn("_fpf", fold("pf"))
            .join(logs.select(fold("pf").alias("_fpf"), "date_only"),
                  ["_fpf", "date_only"], "left_anti")
            .select(F.col("_in_id").alias("id"), "pf",
                    F.date_trunc("second", F.col("_in_ts")).alias("arrival_time"),
                    "date_only",
                    F.date_trunc("second", F.col("_out")).alias("checkout_time")))


def next_logs(logs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The attendance table after applying labelled scans.

    Every stored row is kept, copies included, with open rows closed by a
    ``checked_out`` scan; each person-day with a ``checked_in`` scan and no
    stored row gets a new row.
    """
    effects = group_effects(labelled)
    return apply_checkouts(logs, effects).unionByName(insert_arrivals(logs, effects))
