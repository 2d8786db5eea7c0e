"""A badge that sends a third of all scans is split in every join it takes part in."""

import re

import pytest
from pyspark.sql import functions as F

from rollcall.operators import admission as A
from rollcall.operators import outcomes as O
from rollcall.sources.tables import stored

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    # Rows this few would end up in one map task, whose output can't be split.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def split_joins(df):
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("skew=true")


def test_hot_badge_is_split(spark, no_broadcast):
    badge = F.when(F.col("id") % 3 == 0, "PF0").otherwise(F.concat(F.lit("PF"), F.col("id") % 5000))
    scans = stored(spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("scan_id"), F.timestamp_seconds(F.col("id") + 1_772_000_000).alias("ts"),
        badge.alias("staff_id"), F.lit("1").alias("token"), (F.col("id") % 2 == 0).alias("confirm"),
        F.lit(None).cast("string").alias("reason")).repartition(8), "scans")
    employees = spark.range(5000).select(
        F.concat(F.lit("PF"), "id").alias("pf"), F.lit(None).cast("string").alias("id_number"),
        F.lit("x").alias("name"))
    lookup = stored(A.staff_lookup(employees), "lookup")
    assert split_joins(A.admit(scans, lookup)) >= 1

    day = F.to_date(F.lit("2026-03-02"))
    admitted = stored(scans.select("scan_id", "ts", F.col("staff_id").alias("pf"), F.lit("x").alias("name"),
                                   day.alias("date_only"), "confirm").repartition(8), "admitted")
    labelled = O.label_scans(admitted, None, lambda df: stored(df, "person-days"))
    assert split_joins(labelled) == 1


def test_confirmed_scans_of_a_badge_are_dealt_over_tasks(spark, no_broadcast):
    scans = stored(spark.range(0, 6_000, 1, 4).select(
        F.lit("PF0").alias("pf"), F.to_date(F.lit("2026-03-02")).alias("date_only"),
        F.col("id").cast("decimal(38,0)").alias("_key"), (F.col("id") > 7).alias("confirm")), "scans")
    keys = O.group_keys(scans)
    assert [tuple(map(int, r)) for r in keys.select("_k1", "_c1", "_c2").collect()] == [(0, 8, 9)]
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin(\(\w+=\w+\))? \[pf#\d+, date_only#\d+, _part#", plan)


def test_least_confirmed_scans_are_shuffled_once(spark, no_broadcast):
    scans = stored(spark.range(0, 6_000, 1, 4).select(
        F.concat(F.lit("PF"), F.col("id") % 50).alias("pf"), F.to_date(F.lit("2026-03-02")).alias("date_only"),
        F.col("id").cast("decimal(38,0)").alias("_key"), (F.col("id") > 99).alias("confirm")), "scans")
    keys = O.group_keys(scans).select("_k1", "_c1", "_c2")
    assert {tuple(map(int, r)) for r in keys.collect()} == {(i, i + 100, i + 150) for i in range(50)}
    assert "ReusedExchange" in keys._jdf.queryExecution().executedPlan().toString()
