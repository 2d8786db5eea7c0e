"""Consecutive numbers in a given order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources.tables import stored


def numbered(df: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """``df`` with 0, 1, 2, ... in ``order`` as column ``name``.

    Rows are dealt into ranges of the order and written, since a second
    evaluation could draw other ranges. Each range is numbered on its own; what
    comes before it is the sum of a few counts.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    every = sizes.agg(F.collect_list(F.struct("_range", "_n")).alias("_all"))
    before = sizes.join(F.broadcast(every)).select("_range", F.aggregate(
        F.filter("_all", lambda r: r["_range"] < F.col("_range")), F.lit(0).cast("long"),
        lambda total, r: total + r["_n"]).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(before, "_range").withColumn(
        name, F.col("_before") + F.col("_place") - 1).drop("_range", "_before", "_place")
