"""Remove lines that many sites share.

A HyperLogLog sketch of the sites per line hash merges by aggregation, so a
line on every page costs no more than any other. Lines whose estimate is near
the threshold get an exact count of distinct sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import free_name, if_small, replace_text, stored
from rollcall.sources.tables import read_table

MIN_SITES = 10
NEAR = 0.2


def line_hash(line):
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, near: float = NEAR) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` sites, with the smallest ``doc_id`` that has each.

    Estimates within the share ``near`` of the threshold are replaced by exact
    counts. Lines are compared without surrounding spaces; blank lines don't
    count. A null ``source`` is a site of its own.
    """
    lines = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"),
                        F.explode(F.split("text", "\n")).alias("line")) \
        .filter(F.trim("line") != "").select("doc_id", "site", line_hash("line").alias("line"))
    spread = stored(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"),
            F.min("doc_id").alias("first_id"))
        .filter(F.col("sites") >= min_sites * (1 - near)), "line-spread")
    unsure = spread.filter(F.col("sites") < min_sites * (1 + near))
    exact = lines.join(if_small(unsure.select("line")), "line").groupBy("line", "site").count() \
        .groupBy("line").agg(F.count("*").alias("exact")).filter(F.col("exact") >= min_sites)
    sure = spread.filter(F.col("sites") >= min_sites * (1 + near))
    return sure.select("line", "first_id").unionByName(
        unsure.join(exact, "line", "left_semi").select("line", "first_id"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, near: float = NEAR) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share.

    The document with the smallest ``doc_id`` keeps a shared line, so no
    content is lost from the corpus: of many copies of one document, the first
    stays whole. Every row stays, with its other columns; a document of shared
    lines only is left with an empty text. Null texts stay null.
    """
    shared = stored(widespread_lines(docs, min_sites, near), "boilerplate")
    found = docs.select("doc_id", F.explode(F.array_distinct(F.transform(
        F.split("text", "\n"), line_hash))).alias("line")) \
        .join(if_small(shared), "line").filter("doc_id > first_id") \
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    key, lines = free_name(docs, "key"), free_name(docs, "lines")
    joined = docs.join(found.toDF(key, lines), F.col("doc_id") == F.col(key), "left")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains(lines, line_hash(line))), "\n"))
    return replace_text(joined, text).select(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without lines that ten or more sites share."""
    return remove_boilerplate(read_table(spark, root, "documents"))
