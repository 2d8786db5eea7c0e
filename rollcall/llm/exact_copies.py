"""Exact deduplication that keeps frequent texts out of the shuffle.

A frequent-items sketch (Misra-Gries counters, merged by aggregation) names
the digests that could fill a partition. Their exact winners are worked out
with map-side aggregation and broadcast; their rows are settled where they are
read. All other digests are too rare to skew anything and are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import stored
from rollcall.sources.tables import read_table

FREQUENT = 1000
TRACKED = 16_384


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; texts of ASCII only take the faster function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_copies(docs: DataFrame, frequent: int = FREQUENT, tracked: int = TRACKED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the group of equal texts it belongs to.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty. ``keep_id`` is the group's largest ``doc_id`` and
    ``kept`` marks its row; rows that repeat that id are all marked. A null id
    stays only in a group that has no other.

    The ``frequent`` most frequent digests, by a sketch with ``tracked``
    counters, are settled without a shuffle. The split decides where the work
    is done, never the result.
    """
    text = F.coalesce("text", F.lit(""))
    digests = stored(docs.select("doc_id", F.sha2(lower_ascii(text), 256).alias("text_sha256")),
                     "text-digests")
    candidates = digests.agg(
        F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top")
    ).select(F.explode("top.item").alias("text_sha256"))
    winners = stored(
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                    F.count("*").alias("group_size"))
        .filter("group_size > 1"), "frequent-texts")

    hot = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti").withColumns({
        "keep_id": F.max("doc_id").over(group), "group_size": F.count("*").over(group)})
    return hot.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts; the latest document of a group stays."""
    return exact_copies(read_table(spark, root, "documents"))


DOCUMENT_COPIES_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
