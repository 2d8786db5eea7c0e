"""Numbers in a given order, over several ranges."""

from pyspark.sql import functions as F

from rollcall.operators.numbering import numbered


def test_numbers_follow_the_order(spark):
    rows = spark.range(0, 5000, 1, 6).select(F.when(F.col("id") > 3, (F.col("id") * 7919) % 5000).alias("x"), "id")
    got = numbered(rows, F.asc_nulls_last("x"), F.desc("id")).orderBy("number").collect()
    assert [r.number for r in got] == list(range(5000))
    assert [(r.x, r.id) for r in got] == sorted(((r.x, r.id) for r in got), key=lambda r: (r[0] is None, r[0] or 0, -r[1]))
    assert numbered(rows.limit(0), F.col("x")).count() == 0
