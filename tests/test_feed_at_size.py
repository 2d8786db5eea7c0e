"""What lets scan jobs keep up with a growing feed, read from their plans."""

import pytest
from pyspark.sql import functions as F

from rollcall.plans import gate
from rollcall.plans.common import load
from rollcall.session import shared_root
from rollcall.sources import tables
from rollcall.sources.scans import distinct_scans
from rollcall.streaming import scan_groups, scan_jobs


@pytest.fixture(scope="module")
def hour(spark, tmp_path_factory):
    """A folder with 100,000 scans of one hour, made up for these tests."""
    root = str(tmp_path_factory.mktemp("hour"))
    ts = F.timestamp_micros(1_772_445_600_000_000 + F.pmod(F.xxhash64("id"), F.lit(3_600_000_000)))
    spark.range(100_000).select(F.col("id").alias("scan_id"), ts.alias("ts"), ts.alias("ingested_at"), F.lit(
        '{"staff_id": "PF00000001", "token": "0123456789"}').alias("body")).write.parquet(f"{root}/scans.parquet")
    return root


def test_scans_meet_the_codes_of_their_steps_without_a_shuffle(spark, hour):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        load = gate.gate_load_per_step(spark, hour)
        plan = load._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert load.agg(F.sum("n_scans"), F.sum("n_invalid_token")).first()[:] == (100_000, 100_000)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_heavy_senders_are_counted_with_one_parse_per_body(spark, hour):
    top = gate.top_scanned_ids(spark, hour)
    assert top._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 2
    assert [tuple(r) for r in top.collect()] == [(1, "PF00000001", 100_000)]


def test_scans_carry_their_arrival_time_once(spark, hour):
    scans = distinct_scans(spark.read.parquet(f"{hour}/scans.parquet"))
    assert scans._jdf.queryExecution().sparkPlan().toString().count("partial_min") == 1


def test_micro_batches_are_not_cached_whole(spark, hour, tmp_path):
    cached = []
    scan_jobs._start(scan_jobs.scan_stream(spark, f"{hour}/scans.parquet"), lambda batch, _: cached.append(
        batch.storageLevel.useMemory), str(tmp_path), True, None).awaitTermination()
    assert cached == [False]


def test_shuffles_start_with_more_partitions_for_larger_tables(spark, hour, monkeypatch):
    session = spark.newSession()
    load(session, hour, "scans")
    assert session.conf.get(tables.FIRST_PARTITIONS, None) is None
    monkeypatch.setattr(tables, "SHUFFLE_BYTES", 20_000)
    load(session, hour, "scans")
    first = int(session.conf.get(tables.FIRST_PARTITIONS))
    assert first > 20
    load(session, hour)
    assert int(session.conf.get(tables.FIRST_PARTITIONS)) == first


def test_rows_that_a_micro_batch_needs_twice_are_written_for_that_time(spark, hour, tmp_path, monkeypatch):
    def cached(*_):
        raise AssertionError("a cached table keeps the partitions of its shuffle")

    monkeypatch.setattr(type(spark.range(1)), "persist", cached)
    scan_jobs.start_ingest(spark, f"{hour}/scans.parquet", str(tmp_path / "typed"), True).awaitTermination()
    scan_jobs.start_gate_load(spark, f"{hour}/scans.parquet", str(tmp_path / "load"), available_now=True).awaitTermination()
    assert scan_jobs.read_typed(spark, str(tmp_path / "typed")).count() == 100_000
    assert scan_jobs.read_gate_load(spark, str(tmp_path / "load")).agg(F.sum("n_scans")).first()[0] == 100_000
    assert not [name for name in tables.folder_names(spark, shared_root(spark)) if name.startswith(("decoded-", "checked-"))]


def test_outcomes_of_a_single_batch_are_read_as_written(spark, hour, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", None)
    employees = spark.createDataFrame([("PF00000001", None, "A", "X", None)], tables.schemas.TABLES["employees"])
    logs = spark.createDataFrame([], tables.schemas.TABLES["attendance_logs"])
    raw, state = spark.read.parquet(f"{hour}/scans.parquet"), str(tmp_path)
    scan_groups.init_state(spark, state, logs)
    scan_groups.apply_batch(spark, state, raw.where("scan_id < 99990"), 0, employees)
    one = scan_groups.read_outcomes(spark, state)
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString() and one.count() == 99_990
    scan_groups.apply_batch(spark, state, raw, 1, employees)
    assert scan_groups.read_outcomes(spark, state).count() == 100_000
