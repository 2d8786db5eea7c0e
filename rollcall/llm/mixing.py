"""Mix sources to target weights, in shards that all hold about the same mixture.

The documents of a source are laid end to end in a random order. The mix takes
that line from the start until the source's target is met, more than once where
the target is above its size. The line is cut into blocks of equal length. How
many blocks of each source a shard gets is drawn by a tree: the root holds all
blocks, and each node deals its own to two halves of its shards by a
multivariate hypergeometric draw, so counts are exact at every level. A
permutation then says which blocks these are, and each shard is shuffled on its
own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import if_small, stored
from rollcall.operators.numbering import numbered
from rollcall.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SHARE, MOST = 1.5, 2
BLOCK_WORDS, SHARD_BLOCKS = 1 << 14, 64
# The draw takes no more blocks than this; with more text they get longer.
MOST_BLOCKS = 1 << 28
# Sources beyond this many share their places in the tree, not their targets.
STRATA = 10_000
_BUCKET_ROWS = 5_000


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words in ``text``; null has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def targets(sources: DataFrame, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``sources`` (``source``, ``weight``, ``source_size``) with ``target``, the words to take.

    Together the sources get ``share`` times their words, by weight. None gets
    more than ``most`` times its own; what that leaves over goes to the others,
    again by weight, until none is above.
    """
    words, rate = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        full = F.col("weight") * rate >= F.col("source_size") * most
        used, weight = sources.agg(F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (share * words - most * (used or 0)) / weight if weight else rate
        if higher <= rate:
            return sources.withColumn("target", F.when(full, F.col("source_size") * most).otherwise(
                F.col("weight") * rate).cast("double"))
        rate = higher


def deal_blocks(spark: SparkSession, blocks: list[int], shards: int, seed: int = 1) -> DataFrame:
    """How many blocks of each stratum every shard gets: ``stratum``, ``shard``, ``first`` and ``n``.

    ``blocks`` counts the blocks per stratum. Shards get equally many, give or
    take one, and every block goes to one shard. Each task walks from the root
    to its own shards; a node's draw depends on nothing but the seed and its
    place, so all tasks agree.
    """
    total = sum(blocks)

    def split(low, high, left, first, wanted):
        """Yield (shard, first, left) for the wanted shards from ``low`` to ``high``."""
        if low >= wanted[1] or high <= wanted[0]:
            return
        if high - low == 1:
            yield low, first, left
            return
        middle = (low + high) // 2
        share = middle * total // shards - low * total // shards
        mine = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(left, share)
        yield from split(low, middle, mine, first, wanted)
        yield from split(middle, high, left - mine, first + mine, wanted)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.array(batch.column("id"))
            if not len(wanted):
                continue
            start = np.zeros(len(blocks), np.int64)
            for shard, first, n in split(0, shards, np.array(blocks, np.int64), start, (wanted[0], wanted[-1] + 1)):
                has = np.flatnonzero(n)
                yield pa.record_batch({"stratum": has, "shard": np.full(len(has), shard), "first": first[has], "n": n[has]})

    return spark.range(shards).mapInArrow(deal, "stratum long, shard long, first long, n long")


def aims(docs: DataFrame, weights: DataFrame, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of the sources of ``docs`` (``source``, ``size``).

    ``weights`` has one ``weight`` per ``source``, null being a source too.
    Sources without a weight are left out.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    known = stored(weights.join(sizes, weights["source"].eqNullSafe(sizes["source"])).select(
        sizes["source"], "weight", "source_size", "documents"), "source-sizes")
    return stored(targets(known, share, most).drop("weight"), "targets")


def draw(docs: DataFrame, aimed: DataFrame, block_words: int = BLOCK_WORDS,
         shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``source``, ``size``) that the mix takes, once for every time it does.

    ``aimed`` is the result of ``aims``. Adds ``words`` to take from the start
    of the document (all but the last of a source's documents are taken
    whole), ``shard`` and ``place``, by which the shard is sorted. The same
    documents give the same mix. Documents without words are never taken.
    """
    spark = docs.sparkSession
    aimed = stored(numbered(aimed, F.asc_nulls_last("source")).withColumn("aim", F.round("target").cast("long")), "lines")
    words, rows = aimed.agg(F.sum("aim"), F.max("documents")).first()
    block = max(block_words, (words or 0) // MOST_BLOCKS + 1)
    parts = (rows or 0) // _BUCKET_ROWS + 1

    # Sources of one stratum come one after another; the permutation spreads them.
    stratum = Window.partitionBy("stratum").orderBy("number")
    aimed = aimed.withColumn("stratum", F.col("number") % STRATA).withColumn("blocks", F.ceil(F.col("aim") / block)) \
        .withColumn("skip", F.sum("blocks").over(stratum) - F.col("blocks"))
    counts = {r.stratum: r.blocks for r in aimed.groupBy("stratum").agg(F.sum("blocks").alias("blocks")).collect()}
    blocks = [counts.get(i, 0) for i in range(max(counts, default=-1) + 1)]
    strides = spark.createDataFrame([(i, n, _stride(n)) for i, n in enumerate(blocks)], "stratum long, n_blocks long, stride long")
    aimed = if_small(stored(aimed.join(F.broadcast(strides), "stratum").select(
        F.col("source").alias("known"), "source_size", "aim", "stratum", "skip", "n_blocks", "stride"), "lines"))

    # Where a document starts in its source's line: the words of earlier parts, and of earlier rows of its own.
    order = F.xxhash64("doc_id")
    dealt = docs.join(aimed, F.col("source").eqNullSafe(F.col("known"))).drop("known") \
        .withColumns({"order": order, "part": F.pmod(order, F.lit(parts))})
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = docs.groupBy("source", F.pmod(order, F.lit(parts)).alias("part")).agg(F.sum("size").alias("before")) \
        .withColumn("before", F.coalesce(F.sum("before").over(earlier), F.lit(0))).withColumnsRenamed(
            {"source": "known", "part": "known_part"})
    before = if_small(stored(before, "part-starts"))
    own = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(own), F.lit(0))) \
        .join(before, F.col("source").eqNullSafe(F.col("known")) & (F.col("part") == F.col("known_part"))) \
        .withColumn("start", F.col("start") + F.col("before"))

    at = F.col("start") + F.col("time") * F.col("source_size")
    times = F.sequence(F.lit(0), F.ceil(F.col("aim") / F.col("source_size")) - 1)
    taken = placed.filter("size > 0 AND aim > 0").withColumn("time", F.explode(times)) \
        .withColumn("words", F.least("size", F.col("aim") - at)).filter("words > 0") \
        .withColumn("turn", (F.col("skip") + F.floor(at / block)) * F.col("stride") % F.col("n_blocks"))
    shards = -(-sum(blocks) // shard_blocks) or 1
    shares = deal_blocks(spark, blocks, shards).select("stratum", "shard", F.explode(
        F.sequence("first", F.col("first") + F.col("n") - 1)).alias("turn"))
    return taken.join(shares, ["stratum", "turn"]).select(
        *docs.columns, "words", "shard", F.xxhash64("order", "time", "shard").alias("place"))


def _stride(n: int) -> int:
    """A step that visits all of ``n`` places in turn, far from the last one each time."""
    step = max(int(n * 0.618), 1)
    while gcd(step, n) > 1:
        step += 1
    return step


def mix(docs: DataFrame, weights: DataFrame, share: float = SHARE, most: int = MOST, **blocks) -> DataFrame:
    """``shard``, ``doc_id``, ``source``, ``text`` and ``words`` of the mix, each shard in one partition and shuffled.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are left
    out. A text that is not taken whole ends after its last word taken.
    """
    sized = measured(docs.select("doc_id", "source", "text"))
    drawn = draw(sized, aims(sized, weights, share, most), **blocks)
    # Cut before white space that follows a word, so that the pieces put together are the text.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), "")) \
        .otherwise(F.col("text"))
    return drawn.repartition("shard").sortWithinPartitions("shard", "place").select(
        "shard", "doc_id", "source", text.alias("text"), "words")


def alternating_weights(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """The ``weights`` in turn for the sources of ``docs`` by code point, null last."""
    return numbered(docs.select("source").distinct(), F.asc_nulls_last("source")).select(
        "source", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)).alias("weight"))


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document, repeats counted."""
    docs = stored(measured(read_table(spark, root, "documents")).select("doc_id", "source", "size"), "document-sizes")
    aimed = aims(docs, alternating_weights(docs))
    taken = draw(docs, aimed).select("doc_id", "source", F.lit(0).alias("size"), "words").unionByName(
        docs.withColumn("words", F.lit(0))).groupBy("doc_id", "source").agg(
            F.sum("size").alias("size"), F.sum("words").alias("taken"))
    return taken.join(if_small(aimed), taken["source"].eqNullSafe(aimed["source"])).select(
        "doc_id", "size", "source_size", "target", "taken")
