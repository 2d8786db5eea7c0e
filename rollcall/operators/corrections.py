"""What late scans changed: statuses on arrival against final ones, and stored rows against the scans.

A scan's first status is the one it had when it arrived, from the scans that had
arrived by then. It follows from the same three keys of a person-day as the final
one: the first scan, and the first and second confirmed scan. All are minimums,
so their values at any arrival are running minimums in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators import outcomes as O

GROUP = ["pf", "date_only"]
# A person-day is cut into stretches of arrival time, so that no task gets all scans of a hot badge.
SLOT_SECONDS = 600


def _running_least(rows: DataFrame, values: dict[str, str], before: bool = False) -> DataFrame:
    """Add, per person-day, the least of each value among rows that arrived up to a row, equal times included.

    With ``before`` only earlier rows count, taken by arrival time and key.
    """
    within = Window.partitionBy(*GROUP, "_slot")
    within = within.orderBy("ingested_at", "_key").rowsBetween(Window.unboundedPreceding, -1) if before else \
        within.orderBy("ingested_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*GROUP).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*GROUP, "_slot").agg(*[F.min(v).alias(n) for n, v in values.items()]).select(
        *GROUP, "_slot", *[F.min(n).over(earlier).alias(f"{n}_carry") for n in values])
    rows = rows.select("*", *[F.min(v).over(within).alias(n) for n, v in values.items()]).join(carry, [*GROUP, "_slot"])
    return rows.withColumns({n: F.least(n, f"{n}_carry") for n in values}).drop(*[f"{n}_carry" for n in values])


def keys_on_arrival(admitted: DataFrame) -> DataFrame:
    """Every admitted scan with its person-day's keys as they were when it arrived: ``_k1``, ``_c1`` and ``_c2``."""
    rows = admitted.select("scan_id", "pf", "date_only", "ingested_at", O.order_key().alias("_key"),
                           F.floor(F.unix_micros("ingested_at") / (SLOT_SECONDS * 1_000_000)).alias("_slot"),
                           F.when(F.col("confirm"), O.order_key()).alias("_confirmed"))
    # Whenever a confirmed scan joins earlier ones, the greater of it and their least is a candidate for the second.
    rows = _running_least(rows, {"_least": "_confirmed"}, before=True)
    rows = rows.withColumn("_other", F.when(F.col("_least").isNotNull() & F.col("_confirmed").isNotNull(),
                                            F.greatest("_least", "_confirmed"))).drop("_least")
    return _running_least(rows, {"_k1": "_key", "_c1": "_confirmed", "_c2": "_other"})


def _changeable_days(scans: DataFrame) -> DataFrame:
    """Person-days with a scan that arrived before their first one, or before a checkout that it follows."""
    def arrival(which: Column) -> Column:
        return F.min(F.when(which, F.col("ingested_at")))

    first, out = F.col("_k1_final"), F.col("_ck_final")
    return (scans.withColumn("_key", O.order_key()).groupBy(*GROUP)
            .agg(F.min("ingested_at").alias("_any"), arrival(F.col("_key") == first).alias("_first"),
                 arrival(F.col("_key") > out).alias("_after"), arrival(F.col("_key") == out).alias("_out"))
            .where((F.col("_any") < F.col("_first")) | (F.col("_after") < F.col("_out"))).select(*GROUP))


def corrected_statuses(admitted: DataFrame, logs: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``scan_id``, ``pf``, ``date_only``, ``first_status`` and ``status`` of every admitted scan.

    A status can change only if the scan arrived before the first scan of its
    person-day, or before a checkout that it follows. Person-days without such a
    scan keep their statuses, and only the others are followed in arrival order.

    ``save`` writes a table of one row per person-day and returns it as read
    back, so that a hot badge is split in the join to it.
    """
    scans = admitted.select("scan_id", "ts", *GROUP, "ingested_at", "confirm")
    final = O.resolve_state(O.with_stored_visit(O.group_keys(O.keyed_scans(admitted)), logs))
    final = save(final.select(*GROUP, "_s_id", "_s_arrival", "_s_checkout", *[
        F.col(c).alias(f"{c}_final") for c in ("_state", "_k1", "_ck")]))
    changeable = save(_changeable_days(scans.join(final.select(*GROUP, "_k1_final", "_ck_final"), GROUP)))

    def with_final_status(rows: DataFrame, *others: str) -> DataFrame:
        return rows.select("scan_id", *GROUP, *others, "_key", *[
            F.col(f"{c}_final").alias(c) for c in ("_state", "_k1", "_ck")]).select(
                "scan_id", *GROUP, *others, O.status_column().alias("status"))

    followed = keys_on_arrival(scans.join(changeable, GROUP, "left_semi")).join(final, GROUP)
    followed = with_final_status(O.resolve_state(followed).withColumn("first_status", O.status_column()), "first_status")
    settled = with_final_status(scans.join(changeable, GROUP, "left_anti").join(final, GROUP).withColumn("_key", O.order_key()))
    return followed.unionByName(settled.withColumn("first_status", F.col("status")))


def corrections_daily(scans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per day of ``scans`` (``date_only``, one row per scan): scans, changed statuses and the people they concern."""
    changed = statuses.where(F.col("first_status") != F.col("status")).groupBy("date_only").agg(
        F.count("*").alias("n_changed"), F.count_distinct("pf").alias("n_people"))
    return scans.groupBy("date_only").agg(F.count("*").alias("n_scans")).join(changed, "date_only", "left").select(
        "date_only", "n_scans", F.coalesce("n_changed", F.lit(0)).alias("n_changed"),
        F.coalesce("n_people", F.lit(0)).alias("n_people"))


def reconcile(stored: DataFrame, scanned: DataFrame) -> DataFrame:
    """Compare two attendance tables per person and day; each side's first arrival stands for the day.

    ``finding`` is ``missing`` (not stored), ``unsupported`` (no scans for it),
    ``arrival_differs``, ``checkout_differs`` or ``match``. Staff numbers
    compare, and are returned, in upper case without trailing spaces.
    """
    def side(logs: DataFrame, name: str) -> DataFrame:
        return O.stored_visits(logs).select(F.col("_fpf").alias("pf"), "date_only", F.lit(True).alias(name), F.col(
            "_s_arrival").alias(f"{name}_arrival"), F.col("_s_checkout").alias(f"{name}_checkout"))

    finding = (F.when(F.col("stored").isNull(), "missing").when(F.col("scanned").isNull(), "unsupported")
               .when(F.col("stored_arrival") != F.col("scanned_arrival"), "arrival_differs")
               .when(~F.col("stored_checkout").eqNullSafe(F.col("scanned_checkout")), "checkout_differs").otherwise("match"))
    return side(stored, "stored").join(side(scanned, "scanned"), ["pf", "date_only"], "full").select(
        "pf", "date_only", finding.alias("finding"), "stored_arrival", "stored_checkout", "scanned_arrival", "scanned_checkout")
