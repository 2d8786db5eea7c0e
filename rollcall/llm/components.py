"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import stored


def _star(edges: DataFrame, name: str) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them: larger ones first, then smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    large = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                   .filter("a != b").distinct(), name)
    least = large.groupBy("a").agg(F.min("b").alias("root"))
    return stored(large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .unionByName(least.select("a", F.col("root").alias("b"))).filter("a != b").distinct(), name)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, of every id in ``links`` (``a``, ``b``).

    Alternating star operations: in each round every node passes its smallest
    neighbour on to the others, until all ids hang on the smallest one. The
    smallest ids themselves are not listed.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    state = None
    while True:
        # Equal edge tables have equal counts and sums of hashes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state, edges = now, _star(edges, "links")
