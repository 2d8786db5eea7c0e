"""Administrator sessions: request outcomes under the idle timeout, and activity sessions.

Session rules: a login starts a session, a logout ends it, a request more
than ``timeout`` seconds after the last activity expires it, any other
request is served and refreshes the timer. State is per browser (client_id).

Both jobs reduce the sequential rules to running maxima over a browser's
events in ``(ts, event_id)`` order. Running maxima are computed per browser
and hour with window functions, plus a carry from the browser's earlier hours
taken from a per-hour summary (one row per browser and hour). No window ever
spans a browser's whole history, so a browser with a third of all events is
still spread over as many tasks as it has active hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import idle_exceeded

SESSION_STATUSES = ["logged_in", "logged_out", "login_failed", "ok", "session_expired",
                    "not_logged_in"]


def distinct_events(activity: DataFrame) -> DataFrame:
    """One row per event_id (delivered copies are identical)."""
    return activity.dropDuplicates(["event_id"])


def running_max(ev: DataFrame, values: dict[str, Column], inclusive: bool = False,
                initial: DataFrame | None = None) -> DataFrame:
    """Add, per browser, the maximum of each value over earlier events (or up to this one).

    ``ev`` needs ``client_id``, ``_slot`` (the hour of ``ts``), ``ts`` and
    ``event_id``. Inside an hour a window partitioned by (browser, hour)
    supplies the running maximum; the maximum of all earlier hours comes from
    a per-hour summary, whose window per browser has at most 24 rows per
    active day. ``initial`` (``client_id`` and one column per value name)
    carries maxima of events that precede ``ev`` entirely, for resuming from
    stored summaries.
    """
    end = 0 if inclusive else -1
    in_slot = (Window.partitionBy("client_id", "_slot").orderBy("ts", "event_id")
               .rowsBetween(Window.unboundedPreceding, end))
    earlier_slots = (Window.partitionBy("client_id").orderBy("_slot")
                     .rowsBetween(Window.unboundedPreceding, -1))
    summary = ev.groupBy("client_id", "_slot").agg(
        *[F.max(v).alias(f"{n}_slot") for n, v in values.items()])
    carry = summary.select("client_id", "_slot", *[
        F.max(f"{n}_slot").over(earlier_slots).alias(f"{n}_carry") for n in values])
    if initial is not None:
        start = initial.select("client_id", *[F.col(n).alias(f"{n}_init") for n in values])
        carry = carry.join(start, "client_id", "left").select(
            "client_id", "_slot",
            *[F.greatest(f"{n}_carry", f"{n}_init").alias(f"{n}_carry") for n in values])
    ev = ev.select("*", *[F.max(v).over(in_slot).alias(f"{n}_in") for n, v in values.items()])
    ev = ev.join(carry, ["client_id", "_slot"], "left")
    for n in values:
        ev = ev.withColumn(n, F.greatest(f"{n}_in", f"{n}_carry")).drop(f"{n}_in", f"{n}_carry")
    return ev


# Per-day maxima a browser's later days need to resume the session rules.
OUTCOME_CARRIES = ["_prev_active", "_term", "_login"]
# Per-day maxima a browser's later days need to resume gap sessions.
GAP_CARRIES = ["_prev", "_session"]


def keyed_events(events: DataFrame) -> DataFrame:
    """Browser events with their day and ``(ts, event_id)`` order key."""
    return (events.where(F.col("client_id").isNotNull())
            .withColumn("_day", F.to_date("ts"))
            .withColumn("_slot", F.date_trunc("hour", "ts"))
            .withColumn("_key", F.struct("ts", "event_id")))


def label_events(ev: DataFrame, timeout_s: int = 900,
                 initial: DataFrame | None = None) -> DataFrame:
    """Session status of browser events, optionally resuming from earlier carries.

    Returns ``event_id, client_id, ts, status, _day`` and the per-event values
    whose per-day maxima resume the rules later (``OUTCOME_CARRIES``).
    """
    act = F.col("action")
    active = F.when(act.isin("login", "request"), F.col("ts"))
    ev = running_max(ev.withColumn("_active_v", active), {"_prev_active": F.col("_active_v")},
                     initial=initial)
    ev = ev.withColumn("_idle", F.coalesce(idle_exceeded("ts", "_prev_active", timeout_s),
                                           F.lit(False)))
    ends = (act == "logout") | ((act == "request") & F.col("_idle"))
    ev = (ev.withColumn("_term_v", F.when(ends, F.col("_key")))
          .withColumn("_login_v", F.when(act == "login", F.col("_key"))))
    ev = running_max(ev, {"_term": F.col("_term_v"), "_login": F.col("_login_v")},
                     initial=initial)
    closed = F.col("_login").isNull() | (F.coalesce(F.col("_term") > F.col("_login"), F.lit(False)))
    request_status = (F.when(closed, "not_logged_in")
                      .when(F.col("_idle"), "session_expired")
                      .otherwise("ok"))
    by_action = (F.when(act == "login", "logged_in").when(act == "logout", "logged_out")
                 .when(act == "login_failed", "login_failed"))
    status = F.when(act == "request", request_status).otherwise(by_action)
    session = F.coalesce(F.col("_login_v"), F.col("_login"))
    return ev.select("event_id", "client_id", "ts", status.alias("status"), "_day",
                     session.alias("_session_key"),
                     F.col("_active_v").alias("_prev_active"), F.col("_term_v").alias("_term"),
                     F.col("_login_v").alias("_login"))


def anonymous_outcomes(events: DataFrame) -> DataFrame:
    """Events without a browser belong to no session and need no ordering."""
    act = F.col("action")
    status = (F.when(act == "request", "not_logged_in").when(act == "login", "logged_in")
              .when(act == "logout", "logged_out").when(act == "login_failed", "login_failed"))
    return (events.where(F.col("client_id").isNull())
            .select("event_id", "client_id", "ts", status.alias("status")))


def session_outcomes(activity: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Status of every distinct administrator event.

    The last activity before an event is the latest earlier login or request
    (a login opens a segment and is itself an activity, so this never reaches
    into an earlier session). A request is ``session_expired`` when its gap to
    that activity exceeds the timeout and the session was still open; the
    session is open when the latest earlier login comes after the latest
    earlier terminator (a logout or an expiring request).
    """
    events = distinct_events(activity).select("event_id", "client_id", "ts", "action")
    labelled = label_events(keyed_events(events), timeout_s)
    return (labelled.select("event_id", "client_id", "ts", "status")
            .unionByName(anonymous_outcomes(events)))


def login_sessions(activity: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Each successful login with the active time of the session it started.

    The session's events are those whose latest login is this one; its active
    time runs from the login to the last request it served (zero when none).
    """
    events = distinct_events(activity).select("event_id", "client_id", "ts", "action", "username")
    labelled = label_events(keyed_events(events), timeout_s)
    served = (labelled.where(F.col("status") == "ok")
              .groupBy("client_id", "_session_key").agg(F.max("ts").alias("_last_served")))
    logins = (events.where((F.col("action") == "login") & F.col("client_id").isNotNull())
              .select("client_id", "username", "ts",
                      F.struct("ts", "event_id").alias("_session_key")))
    active = F.unix_micros(F.coalesce("_last_served", "ts")) - F.unix_micros("ts")
    return (logins.join(served, ["client_id", "_session_key"], "left")
            .select("client_id", "username", F.col("ts").alias("login_ts"),
                    (active / F.lit(1_000_000.0)).alias("active_s")))


def signed_in_spans(activity: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Times at which a browser was signed in: one row per login and served request.

    From ``active_ts`` on, for ``timeout_s`` seconds at most and only before
    ``next_ts``, the browser ``client_id`` is in the session that ``username``
    began at ``login_ts``. Spans of one browser don't overlap.
    """
    events = distinct_events(activity).select("event_id", "client_id", "ts", "action", "username")
    # The login's username travels in its key, after the parts that order it.
    keyed = keyed_events(events).withColumn("_key", F.struct("ts", "event_id", "username"))
    changes = label_events(keyed, timeout_s).where(
        F.col("status").isin("logged_in", "logged_out", "ok", "session_expired")) \
        .withColumn("_slot", time_slot("ts", timeout_s))
    # What ends a span comes within the timeout, so in the same slot or first in the next one.
    following = changes.groupBy("client_id", (F.col("_slot") - 1).alias("_slot")).agg(F.min("ts").alias("_following"))
    within = Window.partitionBy("client_id", "_slot").orderBy("ts", "event_id")
    return (changes.withColumn("_next", F.lead("ts").over(within)).join(following, ["client_id", "_slot"], "left")
            .where(F.col("status").isin("logged_in", "ok"))
            .select("client_id", F.col("_session_key.username").alias("username"), F.col("_session_key.ts").alias("login_ts"),
                    F.col("ts").alias("active_ts"), F.coalesce("_next", "_following").alias("next_ts")))


def time_slot(ts, seconds: int) -> Column:
    """Number of the ``seconds`` long stretch since the epoch that holds a time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def gap_session_parts(ev: DataFrame, gap_s: int = 900,
                      initial: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(per browser-day pieces of each gap session, per browser-day carries).

    An event starts a session when the latest earlier event of its browser is
    more than ``gap_s`` seconds before it; its session is the latest start at
    or before it. Pieces are ``(client_id, _day, _session, first, last, n)``.
    """
    ev = running_max(ev, {"_prev": F.col("ts")}, initial=initial)
    starts = F.col("_prev").isNull() | idle_exceeded("ts", "_prev", gap_s)
    ev = ev.withColumn("_start", F.when(starts, F.col("_key")))
    ev = running_max(ev, {"_session": F.col("_start")}, inclusive=True, initial=initial)
    pieces = (ev.groupBy("client_id", "_day", "_session")
              .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                   F.count(F.lit(1)).alias("_n")))
    carries = (ev.groupBy("client_id", "_day")
               .agg(F.max("ts").alias("_prev"), F.max("_start").alias("_session")))
    return pieces, carries


def sessions_from_parts(pieces: DataFrame, gap_s: int = 900) -> DataFrame:
    """Merge per-day pieces into whole sessions."""
    return (pieces.groupBy("client_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("last_event"),
                 F.sum("_n").cast("long").alias("n_events"))
            .select("client_id", "session_start", "last_event",
                    (F.col("last_event") + F.make_dt_interval(secs=F.lit(gap_s)))
                    .alias("session_end"), "n_events"))


def activity_sessions(activity: DataFrame, gap_s: int = 900) -> DataFrame:
    """Gap sessions per browser: an event within ``gap_s`` seconds of the previous one joins it.

    Sessions are built per browser-day (see ``gap_session_parts``) and merged
    with a partially aggregated group-by.
    """
    ev = keyed_events(distinct_events(activity).select("event_id", "client_id", "ts"))
    pieces, _ = gap_session_parts(ev, gap_s)
    return sessions_from_parts(pieces, gap_s)


def route_usage(activity: DataFrame) -> DataFrame:
    """Page requests per day and path with distinct browsers."""
    req = distinct_events(activity).where(F.col("action") == "request")
    return (req.groupBy(F.to_date("ts").alias("day"), "path")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("client_id").alias("n_clients")))


def session_status_daily(outcomes: DataFrame) -> DataFrame:
    """Event outcomes per day and status."""
    return (outcomes.groupBy(F.to_date("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n_events")))
