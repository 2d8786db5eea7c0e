"""Table upkeep: key repair, missing checkouts, erasure, cascading deletes, defaults and nested views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import fold
from rollcall.sources.scans import decode_bodies


def dedupe_logs(logs: DataFrame) -> DataFrame:
    """One row per folded pf and day: earliest arrival, then smallest id.

    A min over a struct is a mergeable aggregate, so a person-day with many
    copies is reduced map-side before the shuffle.
    """
    return (logs.groupBy(fold("pf").alias("_fpf"), "date_only")
            .agg(F.min(F.struct("arrival_time", "id", "pf", "checkout_time")).alias("_r"))
            .select(F.col("_r.id").alias("id"), F.col("_r.pf").alias("pf"),
                    F.col("_r.arrival_time").alias("arrival_time"), "date_only",
                    F.col("_r.checkout_time").alias("checkout_time")))


def fill_missing_checkouts(visits: DataFrame) -> DataFrame:
    """Visits of one row per person and day, with missing checkouts estimated from the usual stay.

    The usual stay is the median of the person's own completed visits, else of
    everyone's; of two middle values the lower counts. Nobody stays past the
    midnight after they arrived. Recorded checkouts are kept, even those before
    the arrival, which count as no stay. ``basis`` is ``recorded``, ``person``,
    ``site`` or, if no visit was ever completed, ``none``.
    """
    keyed = visits.withColumn("_fpf", fold("pf"))
    stays = keyed.select("_fpf", (F.unix_micros("checkout_time") - F.unix_micros("arrival_time")).alias("_stay")) \
        .where("_stay >= 0")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _stay)").cast("long")
    own = stays.groupBy("_fpf").agg(median.alias("_own"))
    midnight = F.date_trunc("day", "arrival_time") + F.expr("INTERVAL 1 DAY")
    usual = F.timestamp_micros(F.unix_micros("arrival_time") + F.coalesce("_own", "_site"))
    return (keyed.join(own, "_fpf", "left").crossJoin(F.broadcast(median_stay(stays)))
            .select("id", "pf", "arrival_time", "date_only",
                    F.when(F.col("checkout_time").isNotNull(), F.col("checkout_time"))
                    .when(F.coalesce("_own", "_site").isNotNull(), F.least(usual, midnight)).alias("checkout_time"),
                    F.when(F.col("checkout_time").isNotNull(), "recorded").when(F.col("_own").isNotNull(), "person")
                    .when(F.col("_site").isNotNull(), "site").otherwise("none").alias("basis")))


def median_stay(stays: DataFrame) -> DataFrame:
    """The lower median of all ``_stay`` values as ``_site``, in one row; null if there are none.

    Stays are counted per second first. Only those counts, at most one for each
    second of the longest stay, are put in order, then the stays of the middle second.
    """
    second = F.floor(F.col("_stay") / 1_000_000).alias("_second")
    counts = stays.groupBy(second).agg(F.count("*").alias("_n"))
    reached = counts.select("_second", "_n", F.sum("_n").over(Window.orderBy("_second")).alias("_upto"),
                            F.sum("_n").over(Window.partitionBy()).alias("_all"))
    rank = F.ceil(F.col("_all") / 2)
    middle = reached.where((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank)) \
        .select("_second", (rank - F.col("_upto") + F.col("_n")).alias("_rank"))
    upto = F.sum("_n").over(Window.orderBy("_stay"))
    return (stays.withColumn("_second", second).join(F.broadcast(middle), "_second")
            .groupBy("_stay", "_rank").agg(F.count("*").alias("_n")).withColumn("_upto", upto)
            .where("_upto >= _rank").agg(F.min("_stay").alias("_site")))


def erase_people(employees: DataFrame, logs: DataFrame, scans: DataFrame, people: list[str]) -> dict[str, DataFrame]:
    """The next ``employees``, ``attendance_logs`` and ``scans`` without the people of given staff numbers.

    A well-formed scan goes if its staff ID is a given number or another ID of
    that person. Any other body goes if its text has such an ID anywhere. An ID
    that someone else shares is erased all the same. Scans are filtered in one
    pass without a shuffle: the erased IDs are at most a few per given number.
    """
    given = sorted({p.rstrip(" ").upper() for p in people if p and p.strip()})
    erased = fold("pf").isin(given)
    found = employees.where(erased).select(F.explode(F.array(fold("pf"), fold("id_number"))).alias("id")) \
        .where("trim(id) != ''").distinct().collect()
    ids = sorted({*given, *(r.id for r in found)})
    text = F.upper("body")
    mentioned = F.exists(F.lit(ids).cast("array<string>"), lambda i: F.contains(text, i))
    carries = F.when(F.col("reason").isNull(), F.col("staff_id").isin(ids)).otherwise(mentioned)
    return {"employees": employees.where(~erased), "attendance_logs": logs.where(~erased),
            "scans": decode_bodies(scans).where(~F.coalesce(carries, F.lit(False))).select(scans.columns)}


def repair_employees(employees: DataFrame, departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employees that meet the table's keys, and what was set aside for it.

    Of rows whose pf fold alike the earliest created stays, then the smallest
    pf. An id_number that another kept employee has too, as pf or id_number, is
    cleared for all its holders. A department code takes its stored spelling or
    is cleared if it names no department. The second table has the stored row
    once per ``problem``: ``repeated_pf``, ``shared_id_number`` or
    ``unknown_department``.
    """
    fields = ["created_at", "pf", "id_number", "name", "department_code"]
    kept = employees.groupBy(fold("pf").alias("_fpf")).agg(F.min(F.struct(*fields)).alias("_r")) \
        .select("_fpf", "_r.*")
    shared = (kept.select(F.explode(F.array_distinct(F.array_compact(
                  F.array("_fpf", fold("id_number"))))).alias("_id"))
              .groupBy("_id").count().where(F.col("count") > 1).select("_id", F.lit(True).alias("_shared")))
    codes = departments.groupBy(fold("code").alias("_dep")).agg(F.min("code").alias("_code"))
    checked = (kept.withColumn("_id", fold("id_number")).join(shared, "_id", "left")
               .withColumn("_dep", fold("department_code")).join(codes, "_dep", "left"))
    repaired = checked.select(
        "pf", F.when(F.col("_shared").isNull(), F.col("id_number")).alias("id_number"), "name",
        F.col("_code").alias("department_code"), "created_at")
    dropped = (employees.withColumn("_fpf", fold("pf"))
               .join(kept.select("_fpf", F.struct(*fields).alias("_r")), "_fpf")
               .where(~F.struct(*fields).eqNullSafe(F.col("_r"))))
    aside = [(dropped, "repeated_pf"),
             (checked.where("_shared"), "shared_id_number"),
             (checked.where("department_code IS NOT NULL AND _code IS NULL"), "unknown_department")]
    first, *others = [rows.select(*employees.columns, F.lit(problem).alias("problem")) for rows, problem in aside]
    for rows in others:
        first = first.unionByName(rows)
    return repaired, first


def cascade_delete(departments: DataFrame, employees: DataFrame, logs: DataFrame,
                   codes: list[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete departments by code with their staff and those staff's attendance.

    Returns the next three tables and the removed rows ``(table_name, row_key)``.
    Staff with a null or unmatched department stay, with their rows.
    """
    spark = departments.sparkSession
    wanted = spark.createDataFrame([(c,) for c in codes], "code string").select(
        fold("code").alias("_k")).distinct()
    dep_gone = departments.withColumn("_k", fold("code")).join(wanted, "_k", "left_semi")
    emp_gone = (employees.withColumn("_k", fold("department_code"))
                .join(wanted, "_k", "left_semi"))
    gone_keys = emp_gone.select(fold("pf").alias("_p")).distinct()
    logs_k = logs.withColumn("_p", fold("pf"))
    logs_gone = logs_k.join(gone_keys, "_p", "left_semi")
    removed = (dep_gone.select(F.lit("departments").alias("table_name"),
                               F.col("code").cast("string").alias("row_key"))
               .unionByName(emp_gone.select(F.lit("employees").alias("table_name"),
                                            F.col("pf").alias("row_key")))
               .unionByName(logs_gone.select(F.lit("attendance_logs").alias("table_name"),
                                             F.col("id").cast("string").alias("row_key")))
               .distinct())
    nxt = {
        "departments": departments.withColumn("_k", fold("code"))
        .join(wanted, "_k", "left_anti").drop("_k"),
        "employees": employees.withColumn("_k", fold("department_code"))
        .join(wanted, "_k", "left_anti").drop("_k"),
        "attendance_logs": logs_k.join(gone_keys, "_p", "left_anti").drop("_p"),
    }
    return nxt, removed


def fill_defaults(masters: DataFrame, now) -> DataFrame:
    """Stored account rows with a missing creation time set to ``now``."""
    return masters.withColumn("created_at",
                              F.coalesce(F.col("created_at"), F.lit(now).cast("timestamp")))


def department_roster(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Each department with its staff as a sorted list of (pf, name); empty when none."""
    staff = (employees.where(F.col("department_code").isNotNull())
             .groupBy(fold("department_code").alias("_k"))
             .agg(F.sort_array(F.collect_list(F.struct("pf", "name"))).alias("_staff")))
    empty = F.array().cast("array<struct<pf:string,name:string>>")
    return (departments.withColumn("_k", fold("code")).join(staff, "_k", "left")
            .select("code", "name", F.coalesce(F.col("_staff"), empty).alias("staff")))


def employee_history(employees: DataFrame, logs: DataFrame) -> DataFrame:
    """Each employee with their attendance rows, sorted; empty when none."""
    visits = (logs.groupBy(fold("pf").alias("_k"))
              .agg(F.sort_array(F.collect_list(
                  F.struct("date_only", "arrival_time", "checkout_time"))).alias("_v")))
    empty = F.array().cast(
        "array<struct<date_only:date,arrival_time:timestamp,checkout_time:timestamp>>")
    return (employees.withColumn("_k", fold("pf")).join(visits, "_k", "left")
            .select("pf", "name", F.coalesce(F.col("_v"), empty).alias("visits")))
