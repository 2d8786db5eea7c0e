"""Admitting gate scans: token window check and staff ID resolution.

A typed staff ID may be a staff number (``pf``) or a national ID number. The
lookup table has one row per folded ID with the number of distinct employees
offering it, so resolving a scan is a single equi-join (an OR join on two
columns would plan as a nested loop). It is broadcast when its measured size
is small. A larger one is joined by a shuffle, where adaptive execution splits
a hot badge only if the lookup was written to a table first, as the batch jobs
do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import day_of, fold
from rollcall.functions.totp import STEP_SECONDS, decode_secret, token_step, totp_token

DEFAULT_SECRET = "HMBY6FJL7HXGYWDFZ2KJWTX26TF6OKDU"

# Rejections in the order they are checked.
REJECTS = ["invalid_request", "invalid_token", "staff_not_found", "ambiguous_staff"]


def staff_lookup(employees: DataFrame) -> DataFrame:
    """``(staff_id, pf, name, n_employees)``: every folded ID to the one employee it names.

    Each employee offers its pf and, when set, its id_number; a person whose two
    IDs fold to the same value offers it once. pf and name are null when the ID
    names two or more employees.
    """
    offered = employees.select(
        "pf", "name",
        F.explode(F.array_distinct(F.array_compact(
            F.array(fold("pf"), fold("id_number"))))).alias("staff_id"))
    return (offered.groupBy("staff_id")
            .agg(F.count(F.lit(1)).alias("n_employees"),
                 F.min(F.struct("pf", "name")).alias("_e"))
            .select("staff_id",
                    F.when(F.col("n_employees") == 1, F.col("_e.pf")).alias("pf"),
                    F.when(F.col("n_employees") == 1, F.col("_e.name")).alias("name"),
                    "n_employees"))


def ambiguous_ids(employees: DataFrame) -> DataFrame:
    """Folded IDs that belong to two or more employees, with their sorted pf values."""
    offered = employees.select(
        "pf", F.explode(F.array_distinct(F.array_compact(
            F.array(fold("pf"), fold("id_number"))))).alias("staff_id"))
    return (offered.groupBy("staff_id")
            .agg(F.count(F.lit(1)).alias("n_employees"),
                 F.sort_array(F.collect_list("pf")).alias("pfs"))
            .where(F.col("n_employees") > 1))


def scan_steps(raw: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Distinct token steps of a scan table: a one-column read and a hash aggregation."""
    return raw.select(token_step(ts_col).alias("_step")).distinct()


def steps_of_days(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    """All token steps that touch the given days: a table of known size that needs no pass over scans."""
    if not days:
        return spark.range(0).toDF("_step")
    # A day more on each side, since the site clock may be ahead of UTC or behind it.
    first, last = ((day - dt.date(1970, 1, 1)).days * 86_400 // STEP_SECONDS for day in (
        min(days) - dt.timedelta(days=1), max(days) + dt.timedelta(days=2)))
    start = F.col("_step") * STEP_SECONDS
    return spark.range(first, last + 1).toDF("_step").where(
        day_of(F.timestamp_seconds(start)).isin(days) | day_of(F.timestamp_seconds(start + STEP_SECONDS - 1)).isin(days))


def with_token_check(scans: DataFrame, secret: str = DEFAULT_SECRET, window: int = 1,
                     ts_col: str = "ts", token_col: str = "token",
                     steps: DataFrame | None = None) -> DataFrame:
    """Add ``_token_ok``: the token is the code of the scan's step or a neighbour step.

    Codes are computed once per distinct step that occurs in the scans, not per
    scan: the steps table has at most one row per 45 seconds of the covered
    time, whatever the scan volume, and the check is an equi-join on
    ``(step, token)``. Adaptive execution broadcasts the codes table when its
    measured size is small and falls back to a shuffle join otherwise.
    ``steps`` may be any superset of the scans' steps (for instance
    ``scan_steps`` of the raw table, which avoids re-deriving ``scans``).
    """
    key = decode_secret(secret)
    keyed = scans.withColumn("_step", token_step(ts_col))
    if steps is None:
        steps = keyed.select("_step").distinct()
    spread = F.sequence(F.col("_step") - window, F.col("_step") + window)
    # Each needed step's code is computed once; the small step table is spread
    # over the default parallelism so the HMACs do not run in a single task.
    code_steps = (steps.select(F.explode(spread).alias("_step")).distinct()
                  .repartition(scans.sparkSession.sparkContext.defaultParallelism))
    codes = code_steps.select("_step", totp_token("_step", key).alias("_code"))
    offers = (codes.select(F.explode(spread).alias("_offer_step"), "_code")
              .distinct().withColumn("_token_ok", F.lit(True)))
    return (keyed.join(offers, (keyed["_step"] == offers["_offer_step"])
                       & (keyed[token_col] == offers["_code"]), "left")
            .drop("_offer_step", "_code", "_step")
            .withColumn("_token_ok", F.coalesce(F.col("_token_ok"), F.lit(False))))


def check_tokens(decoded: DataFrame, secret: str = DEFAULT_SECRET, steps: DataFrame | None = None) -> DataFrame:
    """Decoded scans with ``reject`` for a malformed request or a wrong token; employees are not looked up."""
    return with_token_check(decoded, secret, steps=steps).withColumn(
        "reject", F.when(F.col("reason").isNotNull(), "invalid_request").when(~F.col("_token_ok"), "invalid_token"))


def admit(decoded: DataFrame, lookup: DataFrame, secret: str = DEFAULT_SECRET,
          steps: DataFrame | None = None) -> DataFrame:
    """Admission decision per scan.

    Input: decoded distinct scans (``scan_id, ts, staff_id, token, confirm,
    reason``). Output adds ``pf, name, date_only, reject``; ``reject`` is the
    first failed check or null, and pf/name are set only for admitted scans.
    """
    checked = with_token_check(decoded, secret, steps=steps)
    lk = lookup.select(F.col("staff_id").alias("_sid"), F.col("pf").alias("_pf"),
                       F.col("name").alias("_name"), "n_employees")
    joined = checked.join(lk, checked["staff_id"] == lk["_sid"], "left")
    reject = (F.when(F.col("reason").isNotNull(), "invalid_request")
              .when(~F.col("_token_ok"), "invalid_token")
              .when(F.col("n_employees").isNull(), "staff_not_found")
              .when(F.col("n_employees") > 1, "ambiguous_staff"))
    return (joined.withColumn("reject", reject)
            .withColumn("pf", F.when(F.col("reject").isNull(), F.col("_pf")))
            .withColumn("name", F.when(F.col("reject").isNull(), F.col("_name")))
            .withColumn("date_only", day_of("ts"))
            .drop("_sid", "_pf", "_name", "_token_ok"))


def verify_against_schedule(scans: DataFrame, schedule: DataFrame, window: int = 1) -> DataFrame:
    """Token check against a stored token table ``(step, token)`` instead of the secret.

    Each schedule row is offered to its own step and its neighbours, so the band
    condition becomes an equi-join on ``(step, token)``. The schedule has one
    row per 45 s step of the covered time range, which bounds its size by the
    range, not by the data.
    """
    offers = (schedule.select("step", "token",
                              F.explode(F.sequence(F.lit(-window), F.lit(window))).alias("_d"))
              .select((F.col("step") + F.col("_d")).alias("_step"), F.col("token").alias("_tok"))
              .distinct())
    keyed = scans.withColumn("_step", token_step("ts"))
    hits = keyed.join(offers, (keyed["_step"] == offers["_step"]) & (keyed["token"] == offers["_tok"]),
                      "left_semi").select("scan_id").withColumn("_hit", F.lit(True))
    return (keyed.join(hits, "scan_id", "left")
            .withColumn("token_ok", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hit", "_step"))
