"""Streaming jobs over administrator activity.

Session rules are sequential per browser, and events may arrive out of
order. Each micro-batch stores its new distinct events; then, for every
browser it touched, it recomputes the days from the earliest day that got a
new event onwards. The rules resume from per-(browser, day) carries stored
by earlier batches, so a batch reads only summaries of older days, not their
events. Results are written per (browser, day) under the batch id, and the
current answer for a browser-day is its latest batch; events without a
browser are final at once.

Activity sessions are shown once, when they are closed: when no event that
could still arrive in time can extend them. The time up to which sessions are
closed, the horizon, follows the latest event at a fixed distance, the allowed
lateness. An event from before the horizon is too late for the sessions shown;
it is kept apart, never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.session import use_site_zone
from rollcall.operators import sessions as SE
from rollcall.sources.tables import read_written
from rollcall.streaming import exactly_once as X


OUTCOMES = "event_id long, client_id string, ts timestamp, status string, day date, batch_id long"
PIECES = ("client_id string, _session struct<ts: timestamp, event_id: long>, _first timestamp, _last timestamp, _n long, "
          "day date, batch_id long")
SESSIONS = "client_id string, session_start timestamp, last_event timestamp, session_end timestamp, n_events long"
HORIZON = "horizon long, batch_id long"
# An event may arrive this many seconds after a later one before its session is closed.
LATENESS_S = 3 * 86400


def activity_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    use_site_zone(spark)
    reader = spark.readStream.schema(schemas.ADMIN_ACTIVITY)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _store_new_events(spark, out_dir, batch, batch_id):
    """Store a batch's new events; return (events to recompute, touched browsers, anonymous)."""
    events_path = f"{out_dir}/events"
    fresh = SE.distinct_events(batch).withColumn("day", F.to_date("ts"))
    days = X.as_dates(X.touched_values(fresh, "day"))
    if not days:
        return None
    earlier = X.earlier_rows(spark, events_path, batch_id, days)
    if earlier is not None:
        fresh = fresh.join(earlier.select("event_id"), "event_id", "left_anti")
    X.write_batch(fresh, events_path, batch_id)
    stored = spark.read.parquet(events_path).where(F.col("batch_id") <= batch_id)
    mine = stored.where(F.col("batch_id") == batch_id)
    touched = (mine.where(F.col("client_id").isNotNull())
               .groupBy("client_id").agg(F.min("day").alias("_from")))
    redo = (stored.where(F.col("day") >= min(days)).join(touched, "client_id")
            .where(F.col("day") >= F.col("_from")).drop("batch_id", "day", "_from"))
    anonymous = mine.where(F.col("client_id").isNull()).drop("batch_id", "day")
    return redo, touched, anonymous, days


def _latest(rows: DataFrame) -> DataFrame:
    """Rows of the latest batch for each (browser, day)."""
    latest = rows.groupBy("client_id", "day").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["client_id", "day", "batch_id"], "left_semi")


def _initial_carries(spark, path, touched, batch_id, names, days):
    """Maxima of the stored per-day carries before each touched browser's first redone day."""
    if not X.exists(spark, path):
        return None
    rows = (spark.read.parquet(path)
            .where((F.col("batch_id") < batch_id) & (F.col("day") < max(days)))
            .join(touched, "client_id").where(F.col("day") < F.col("_from")).drop("_from"))
    return _latest(rows).groupBy("client_id").agg(*[F.max(n).alias(n) for n in names])


def _write_per_day(df: DataFrame, path: str, batch_id: int) -> None:
    X.write_batch(df.withColumnRenamed("_day", "day"), path, batch_id)


def _start(spark, source, out_dir, handle, available_now, interval, max_files):
    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (activity_stream(spark, source, max_files).writeStream.foreachBatch(persisted)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval or "1 minute")
    return writer.start()


def start_session_outcomes(spark: SparkSession, source: str, out_dir: str,
                           timeout_s: int = 900, available_now: bool = False,
                           interval: str | None = None,
                           max_files: int | None = None) -> StreamingQuery:
    """Label administrator events under the session rules as they arrive."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        got = _store_new_events(spark, out_dir, batch, batch_id)
        if got is None:
            return
        redo, touched, anonymous, days = got
        initial = _initial_carries(spark, f"{out_dir}/carries", touched, batch_id,
                                   SE.OUTCOME_CARRIES, days)
        labelled = SE.label_events(SE.keyed_events(redo), timeout_s, initial).persist()
        _write_per_day(labelled.select("event_id", "client_id", "ts", "status", "_day")
                       .unionByName(SE.anonymous_outcomes(anonymous)
                                    .withColumn("_day", F.to_date("ts"))),
                       f"{out_dir}/outcomes", batch_id)
        _write_per_day(labelled.groupBy("client_id", "_day")
                       .agg(*[F.max(n).alias(n) for n in SE.OUTCOME_CARRIES]),
                       f"{out_dir}/carries", batch_id)
        labelled.unpersist()

    return _start(spark, source, out_dir, handle, available_now, interval, max_files)


def read_session_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_written(spark, f"{out_dir}/outcomes", OUTCOMES)
    return (_latest(rows.where(F.col("client_id").isNotNull()))
            .unionByName(rows.where(F.col("client_id").isNull()))
            .select("event_id", "client_id", "ts", "status"))


def _horizon(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    """Time (microseconds since the epoch) up to which batches before ``batch_id`` have closed sessions."""
    rows = read_written(spark, f"{out_dir}/horizon", HORIZON).where(F.col("batch_id") < batch_id)
    return rows.agg(F.max("horizon")).first()[0]


def _close(spark: SparkSession, out_dir: str, pieces: DataFrame, since: int | None, until: int, gap_s: int,
           batch_id: int) -> None:
    """Show the sessions that end from ``since`` until before ``until``, then move the horizon there.

    Every session end falls between two horizons once, so no session is shown
    twice. A repeated batch writes the same rows to the same place.
    """
    def closing(end):
        return (end < until) & (F.lit(since is None) | (end >= (since or 0)))

    # Only days from the earliest start of a session that may close now are read.
    start = pieces.where(closing(F.unix_micros("_last") + gap_s * 1_000_000)).agg(F.to_date(F.min("_session.ts"))).first()[0]
    if start is not None:
        whole = SE.sessions_from_parts(pieces.where(F.col("day") >= F.lit(start)), gap_s)
        X.write_batch(whole.where(closing(F.unix_micros("session_end"))).withColumn("day", F.to_date("session_start")),
                      f"{out_dir}/sessions", batch_id)
    spark.createDataFrame([(until,)], "horizon long").coalesce(1).write.mode("overwrite").parquet(
        f"{out_dir}/horizon/batch_id={batch_id}")


def start_admin_sessions(spark: SparkSession, source: str, out_dir: str, gap_s: int = 900,
                         lateness_s: int = LATENESS_S, available_now: bool = False, interval: str | None = None,
                         max_files: int | None = None) -> StreamingQuery:
    """Activity sessions per browser, each shown once, when it is closed.

    Each browser-day stores the pieces of the sessions it holds; a session
    that spans days is the merge of its pieces. Events that arrive more than
    ``lateness_s`` seconds behind the latest one may find their session closed;
    they are written to ``too_late``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        since, time = _horizon(spark, out_dir, batch_id), F.unix_micros("ts")
        if since is not None:
            late = SE.distinct_events(batch.where(time < since))
            X.write_batch(late.withColumn("day", F.to_date("ts")), f"{out_dir}/too_late", batch_id)
            batch = batch.where(time >= since)
        got = _store_new_events(spark, out_dir, batch, batch_id)
        if got is None:
            return
        redo, touched, _, days = got
        initial = _initial_carries(spark, f"{out_dir}/carries", touched, batch_id,
                                   SE.GAP_CARRIES, days)
        pieces, carries = SE.gap_session_parts(SE.keyed_events(redo), gap_s, initial)
        _write_per_day(pieces, f"{out_dir}/pieces", batch_id)
        _write_per_day(carries, f"{out_dir}/carries", batch_id)
        until = batch.agg(F.max(time)).first()[0] - lateness_s * 1_000_000
        known = read_written(spark, f"{out_dir}/pieces", PIECES).where(F.col("batch_id") <= batch_id)
        _close(spark, out_dir, _latest(known), since, max(until, since or until), gap_s, batch_id)

    return _start(spark, source, out_dir, handle, available_now, interval, max_files)


def close_open_sessions(spark: SparkSession, out_dir: str, gap_s: int = 900) -> None:
    """Show all sessions that are still open, once a finite feed has been read to its end.

    Later events may only follow if they begin new sessions.
    """
    pieces = read_written(spark, f"{out_dir}/pieces", PIECES)
    last, batch_id = pieces.agg(F.max(F.unix_micros("_last")), F.max("batch_id")).first()
    if last is not None:
        # A negative number, as the stream counts its own batches upwards.
        _close(spark, out_dir, _latest(pieces), _horizon(spark, out_dir, batch_id + 1), last + gap_s * 1_000_000 + 1,
               gap_s, -1 - batch_id)


def read_admin_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions closed so far; rows are only ever added."""
    return read_written(spark, f"{out_dir}/sessions", SESSIONS)
