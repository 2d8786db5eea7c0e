"""Administrator accounts: roster replay, password rules and login matching.

Usernames compare folded (case and trailing spaces ignored; leading spaces
count). Plain passwords are only ever read to evaluate the rules and are
dropped in the same projection; outputs carry hashes or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import fold, idle_exceeded
from rollcall.operators.numbering import numbered
from rollcall.operators.sessions import time_slot

ACCOUNT_ACTIONS = ["add", "delete", "change_password"]


def credential_failure(password, action) -> F.Column:
    """First failed password rule, or null: length 8, an ASCII capital, an ASCII digit.

    Password changes skip the digit rule, as the account screens do; a null
    password counts as empty.
    """
    p = F.coalesce(F.col(password) if isinstance(password, str) else password, F.lit(""))
    a = F.col(action) if isinstance(action, str) else action
    return (F.when(F.length(p) < 8, "too_short")
            .when(~p.rlike("[A-Z]"), "no_upper")
            .when((a == "add") & ~p.rlike("[0-9]"), "no_digit"))


def credential_policy(changes: DataFrame) -> DataFrame:
    """Rule check of every add and password change, without the password."""
    return (changes.where(F.col("action").isin("add", "change_password"))
            .select("change_id", "action", "username",
                    credential_failure("password", "action").alias("failed_rule")))


def replay_changes(masters: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of each roster change applied in ``(ts, change_id)`` order.

    Whether a username exists before a change depends only on the last earlier
    add that passed the rules (the name then exists, added or taken) or the
    last earlier delete that was not a self-deletion (the name then is gone),
    else on the initial roster. That is a running ``last`` over the changes of
    one folded username, so no sequential loop is needed.
    """
    rule = credential_failure("password", "action")
    ch = (changes.select("change_id", "ts", "actor", "action", "username", "password_hash",
                         rule.alias("_rule"))
          .withColumn("_k", fold("username")))
    attempt = (F.when((F.col("action") == "add") & F.col("_rule").isNull(), F.lit(True))
               .when((F.col("action") == "delete") & (F.col("username") != F.col("actor")),
                     F.lit(False)))
    roster = masters.select(fold("username").alias("_k")).distinct().withColumn("_init", F.lit(True))
    before = Window.partitionBy("_k").orderBy("ts", "change_id").rowsBetween(
        Window.unboundedPreceding, -1)
    ch = (ch.withColumn("_attempt", attempt).join(roster, "_k", "left")
          .withColumn("_exists", F.coalesce(F.last("_attempt", ignorenulls=True).over(before),
                                            F.col("_init"), F.lit(False))))
    act, exists = F.col("action"), F.col("_exists")
    outcome = (F.when(act == "add", F.coalesce(F.col("_rule"), F.when(exists, "username_taken")
                                                .otherwise("added")))
               .when(act == "delete", F.when(F.col("username") == F.col("actor"), "self_delete")
                     .when(exists, "deleted").otherwise("not_found"))
               .when(act == "change_password", F.coalesce(F.col("_rule"), F.when(exists, "updated")
                                                          .otherwise("not_found"))))
    return ch.withColumn("outcome", outcome).drop("_rule", "_init")


def roster_after(masters: DataFrame, replayed: DataFrame) -> DataFrame:
    """The account table after the replayed changes.

    Stored accounts keep id, username and creation time and take the hash of
    their last password change. Re-created or new accounts get the username
    as typed, the hash of the add or a later change, the add's time as
    creation time, and ids above every stored id in order of the adds.
    """
    order = F.struct("ts", "change_id")
    per_key = (replayed.groupBy("_k").agg(
        F.max_by("_attempt", F.when(F.col("_attempt").isNotNull(), order)).alias("_last"),
        F.max(F.when(F.col("outcome") == "added",
                     F.struct("ts", "change_id", "username", "password_hash"))).alias("_add"),
        F.max(F.when(F.col("outcome") == "updated",
                     F.struct("ts", "change_id", "password_hash"))).alias("_upd")))
    stored = masters.withColumn("_k", fold("username"))
    base = stored.join(per_key, "_k", "left")
    kept = (base.where(F.coalesce(F.col("_last"), F.lit(True)) & F.col("_add").isNull())
            .select("id", "username",
                    F.coalesce(F.col("_upd.password_hash"), F.col("password")).alias("password"),
                    "created_at"))
    max_id = masters.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    added = per_key.where(F.col("_last") & F.col("_add").isNotNull())
    later_upd = F.struct(F.col("_upd.ts"), F.col("_upd.change_id")) > F.struct(
        F.col("_add.ts"), F.col("_add.change_id"))
    created = (numbered(added, F.col("_add.ts"), F.col("_add.change_id")).join(F.broadcast(max_id))
               .select((F.col("_max") + F.col("number") + 1).cast("long").alias("id"),
                       F.col("_add.username").alias("username"),
                       F.when(F.col("_upd").isNotNull() & later_upd, F.col("_upd.password_hash"))
                       .otherwise(F.col("_add.password_hash")).alias("password"),
                       F.col("_add.ts").alias("created_at")))
    return kept.unionByName(created)


def audit_changes(changes: DataFrame, spans: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Each account change with the browsers that were signed in as its actor at that time.

    ``spans`` are those of ``sessions.signed_in_spans`` with the same timeout. A
    span reaches into the next slot of that length at most, so changes meet
    spans by name and slot, and a busy account is spread over its active time.
    """
    offered = spans.select(fold("username").alias("_name"), "client_id", "login_ts", "active_ts", "next_ts", F.explode(
        F.array(time_slot("active_ts", timeout_s), time_slot("active_ts", timeout_s) + 1)).alias("_slot"))
    asked = changes.select("change_id", "ts", fold("actor").alias("_name"), time_slot("ts", timeout_s).alias("_slot"))
    current = ((F.col("ts") >= F.col("active_ts")) & ~idle_exceeded("ts", "active_ts", timeout_s)
               & (F.col("next_ts").isNull() | (F.col("ts") < F.col("next_ts"))))
    latest = F.min(F.struct((-F.unix_micros("active_ts")).alias("order"), "client_id", "login_ts"))
    found = (asked.join(offered, ["_name", "_slot"]).where(current)
             .groupBy("change_id").agg(F.count("*").alias("n"), latest.alias("_at")))
    return (changes.join(found, "change_id", "left")
            .select("change_id", "ts", "actor", "action", "username", F.coalesce("n", F.lit(0)).cast("long").alias("n_browsers"),
                    F.col("_at.client_id").alias("client_id"), F.col("_at.login_ts").alias("login_ts")))


def login_attempts(activity: DataFrame) -> DataFrame:
    """Distinct login and failed-login events."""
    return (activity.where(F.col("action").isin("login", "login_failed"))
            .dropDuplicates(["event_id"]))


def match_logins(activity: DataFrame, masters: DataFrame) -> DataFrame:
    """Each login attempt with the roster username it names, if any."""
    roster = masters.select(fold("username").alias("_k"), F.col("username").alias("matched_username"))
    return (login_attempts(activity).withColumn("_k", fold("username"))
            .join(roster, "_k", "left")
            .select("event_id", "ts", "username", "matched_username",
                    F.col("matched_username").isNotNull().alias("known")))


def failed_logins(activity: DataFrame, masters: DataFrame) -> DataFrame:
    """Failed logins per folded typed name, marking names on the roster."""
    roster = masters.select(fold("username").alias("username_folded")).distinct() \
        .withColumn("_known", F.lit(True))
    fails = (activity.where(F.col("action") == "login_failed").dropDuplicates(["event_id"])
             .groupBy(fold("username").alias("username_folded"))
             .agg(F.count(F.lit(1)).alias("n_failed"), F.min("ts").alias("first_ts"),
                  F.max("ts").alias("last_ts")))
    return (fails.join(roster, "username_folded", "left")
            .select("username_folded", "n_failed", "first_ts", "last_ts",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


def last_logins(masters: DataFrame, activity: DataFrame) -> DataFrame:
    """Latest successful login and login count per roster account."""
    logins = (activity.where(F.col("action") == "login").dropDuplicates(["event_id"])
              .groupBy(fold("username").alias("_k"))
              .agg(F.max("ts").alias("last_login"), F.count(F.lit(1)).alias("_n")))
    return (masters.withColumn("_k", fold("username")).join(logins, "_k", "left")
            .select("username", "last_login",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_logins")))


def session_lengths(masters: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per typed login name (folded): sessions, total and longest active time, roster match."""
    roster = masters.select(fold("username").alias("username_folded"),
                            F.col("username").alias("account"))
    per_name = (sessions.groupBy(fold("username").alias("username_folded"))
                .agg(F.count(F.lit(1)).alias("n_sessions"),
                     F.sum("active_s").alias("total_active_s"),
                     F.max("active_s").alias("longest_active_s")))
    return per_name.join(roster, "username_folded", "left").select(
        "username_folded", "account", "n_sessions", "total_active_s", "longest_active_s")
