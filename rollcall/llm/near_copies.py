"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

Shingles weigh by their count in the document and, mildly, by their rarity.
Improved consistent weighted sampling turns a document into samples that agree
with probability equal to the similarity; bands of samples put similar
documents into common buckets. In a bucket each document is compared with one
leader first, on whole texts, which puts most copies into classes.

Documents that their leader doesn't link may still be near copies of each
other: the family may share a template, or differ by about as much as a link
allows. They are put into buckets again, by samples of the text that their
leader lacks. Those that only share the template have none of that in common.
Besides, each is compared with another leader for every bucket it is in.

At last all documents that share a bucket but no class yet are compared with
each other, so that no link is lost for want of a leader. Large buckets are cut
into blocks that are compared two at a time, so no task grows with a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from rollcall.llm.batches import Words, mix, slices, windows
from rollcall.llm.components import components
from rollcall.llm.tables import free_name, stored
from rollcall.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
# Inverse document frequency takes at most this share off a shingle's weight,
# and nothing up to one in COMMON documents. Undamped, a large family of copies
# would make its own common text worthless and lose its links.
RARITY, COMMON = 0.1, 10
COUNTERS, CHUNKS = 1 << 16, 64
# Documents and bytes of text in a block of a large bucket.
BLOCK, BLOCK_BYTES = 500, 16 << 20
# Samples, and documents with their texts, that are compared in one call; most buckets hold a few only.
GROUP_ROWS, GROUP_TEXTS = 4000, 200
_DRAWS, _BLOCK = 1 << 14, 1 << 14


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, shingle) pairs in order, and their counts; a shorter text is one shingle."""
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), count)
    grams = windows(words.hashes, SHINGLE)
    inside = np.flatnonzero(np.arange(len(grams)) + SHINGLE <= words.first[row[:len(grams)] + 1])
    row, grams = row[inside], grams[inside]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = [windows(words.hashes[words.first[i]:words.first[i + 1]], count[i])[0] for i in short]
    row = np.concatenate([row, short])
    grams = np.concatenate([grams, np.array(whole, np.uint64)])
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (grams[1:] != grams[:-1]))[:len(row)])
    return row[new], grams[new], np.diff(np.append(new, len(row)))


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight factors, 1 - ``RARITY`` to 1, by a shingle's counter; from the documents that have it.

    Every document counts. The counters are of fixed size, so shingles share
    them: the factor tells common shingles from the rest, at any corpus size.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(COUNTERS, np.int64), 0
        for part in slices(batches, "text"):
            total += np.bincount((shingles(Words(part.column("text")))[1] % np.uint64(COUNTERS)).astype(np.int64),
                                 minlength=COUNTERS)
            rows += part.num_rows
        yield pa.record_batch({
            "chunk": pa.array(np.arange(CHUNKS + 1), pa.int64()),
            "part": pa.array([TaskContext.get().partitionId() // 64] * (CHUNKS + 1), pa.int64()),
            "counts": pa.array([c.tobytes() for c in np.split(total, CHUNKS)]
                               + [np.array([rows]).tobytes()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
        return pa.table({"chunk": table.column("chunk")[:1], "part": pa.array([0], pa.int64()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "chunk long, part long, counts binary"
    # Two steps, so that no group holds the counts of all partitions of a large table.
    summed = docs.select("text").mapInArrow(count, schema).groupBy("chunk", "part").applyInArrow(add, schema) \
        .groupBy("chunk").applyInArrow(add, schema).collect()
    counts = [np.frombuffer(r.counts, np.int64) for r in sorted(summed)]
    if not counts:
        return np.ones(COUNTERS)
    rows = max(int(counts[-1][0]), 2)
    found = np.clip(np.concatenate(counts[:-1]), 1, rows)
    return 1 - RARITY * (1 - np.minimum(np.log(rows / found) / np.log(COMMON), 1))


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling scheme: gamma-distributed r and log c, uniform b."""
    rng = np.random.default_rng(5)
    size = _DRAWS, BANDS * ROWS
    return (rng.gamma(2, 1, size).astype(np.float32), np.log(rng.gamma(2, 1, size)).astype(np.float32),
            rng.random(size, np.float32))


def samples(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per column, as a hash of the shingle and its level."""
    r_all, c_all, b_all = _draws()
    best, out = np.full(BANDS * ROWS, np.inf, np.float32), np.zeros(BANDS * ROWS, np.uint64)
    column = np.arange(BANDS * ROWS)
    for at in range(0, len(grams), _BLOCK):
        part = grams[at:at + _BLOCK]
        draw = (part % np.uint64(_DRAWS)).astype(np.int64)
        r, b = r_all[draw], b_all[draw]
        level = np.floor(np.log(weights[at:at + _BLOCK]).astype(np.float32)[:, None] / r + b)
        value = c_all[draw] - r * (level - b + 1)
        least = value.argmin(axis=0)
        value, better = value[least, column], value[least, column] < best
        hashed = mix(part[least] + level[least, column].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        best, out = np.where(better, value, best), np.where(better, hashed, out)
    return out


def _signatures(docs: DataFrame, factors) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = factors.value
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            row, grams, counts = shingles(words)
            weights = counts * weight[(grams % np.uint64(COUNTERS)).astype(np.int64)]
            ends = np.searchsorted(row, np.arange(part.num_rows + 1))
            signed = [samples(grams[a:b], weights[a:b]) if b > a else None for a, b in zip(ends, ends[1:])]
            bands = [None if s is None else windows(s, ROWS)[::ROWS].view(np.int64) for s in signed]
            yield pa.record_batch({
                "doc_id": part.column("doc_id").cast(pa.int64()),
                "size": pc.binary_length(part.column("text")).cast(pa.int64()),
                "digest": pa.array([hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest()
                                    for a, b in zip(words.first, words.first[1:])], pa.binary()),
                "samples": pa.array([None if s is None else s.astype(np.uint32).tobytes() for s in signed], pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})

    return docs.mapInArrow(sign, "doc_id long, size long, digest binary, samples binary, bands array<long>")


@F.arrow_udf(DoubleType())
def _agreement(x: pa.Array, y: pa.Array) -> pa.Array:
    return pa.array(_equal(x, y).mean(axis=1))


@F.arrow_udf(BinaryType())
def _brief(prints: pa.Array, bands: pa.Array) -> pa.Array:
    """A byte of each sample and four of each band: half the size, and enough to tell which pairs may be alike."""
    parts = (np.frombuffer(b"".join(prints.to_pylist()), np.uint32).astype(np.uint8),
             np.asarray(pc.list_flatten(bands)).astype(np.uint32).view(np.uint8))
    return pa.array([row.tobytes() for row in np.hstack([p.reshape(len(prints), -1) for p in parts])], pa.binary())


def _equal(x: pa.Array, y: pa.Array) -> np.ndarray:
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(len(c), -1) for c in (x, y))
    return x == y


def buckets(keys: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``leader`` of every bucket of ``keys`` (``doc_id``, ``bucket``) with two or more documents.

    The leader is the document that shares the most buckets with others, the
    likely original of a family.
    """
    # Tables of one row per bucket or document are written, so that a large bucket is split in the joins to them.
    sizes = stored(keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket-sizes")
    members = stored(keys.join(sizes, "bucket"), "members")
    rank = stored(members.groupBy("doc_id").agg(F.sum("n").alias("rank")), "ranks")
    leaders = stored(members.join(rank, "doc_id").groupBy("bucket").agg(F.max_by(
        "doc_id", F.struct("rank", -F.col("doc_id"))).alias("leader")), "leaders")
    return stored(members.drop("n").join(leaders, "bucket"), "buckets")


def led_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs of a ``leader`` (``a``) and a member (``b``)."""
    return members.filter("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()


def other_leaders(members: DataFrame) -> DataFrame:
    """``members`` with another ``leader``, drawn at random for each bucket."""
    drawn = stored(members.groupBy("bucket").agg(F.max_by("doc_id", F.xxhash64("bucket", "doc_id")).alias("leader")), "drawn")
    return members.drop("leader").join(drawn, "bucket")


def compare(pairs: DataFrame, signed: DataFrame, docs: DataFrame, factors, similarity: float, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) whose samples agree in at least the share ``least``, judged on whole texts.

    ``linked`` tells if the weighted Jaccard similarity is at least
    ``similarity``. If not, ``rest`` has samples of what ``b`` has and ``a`` lacks.
    """
    prints = signed.select("doc_id", "samples")
    likely = pairs.join(prints.toDF("b", "y"), "b").join(prints.toDF("a", "x"), "a") \
        .filter(_agreement("x", "y") >= least).select("a", "b")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = factors.value
        for half in slices(batches, "x"):
            for part in slices([half], "y"):
                sides = []
                for name in ("x", "y"):
                    row, grams, counts = shingles(Words(part.column(name)))
                    weights = counts * weight[(grams % np.uint64(COUNTERS)).astype(np.int64)]
                    sides.append((np.searchsorted(row, np.arange(part.num_rows + 1)), grams, weights))
                linked, rest = [], []
                for i in range(part.num_rows):
                    (g, v), (h, w) = ((grams[e[i]:e[i + 1]], ws[e[i]:e[i + 1]]) for e, grams, ws in sides)
                    _, p, q = np.intersect1d(g, h, assume_unique=True, return_indices=True)
                    common = np.minimum(v[p], w[q])
                    linked.append(common.sum() >= similarity * (v.sum() + w.sum() - common.sum()) - 1e-9)
                    left = w.copy()
                    left[q] -= common
                    more = left > 1e-9
                    rest.append(None if linked[-1] or not more.any() else samples(h[more], left[more]).view(np.int64))
                yield pa.record_batch({"a": part.column("a"), "b": part.column("b"), "linked": pa.array(linked, pa.bool_()),
                                       "rest": pa.array(rest, pa.list_(pa.int64()))})

    return likely.join(docs.toDF("b", "y"), "b").join(docs.toDF("a", "x"), "a").select("a", "b", "x", "y") \
        .mapInArrow(judge, "a long, b long, linked boolean, rest array<long>")


def apart(compared: DataFrame, linked: DataFrame) -> DataFrame:
    """Pairs of ``compared`` that ``linked`` (``id``, ``component``) leaves in different components."""
    def component(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.join(linked.toDF(column, name), column, "left").withColumn(name, F.coalesce(name, column))

    return component(component(compared.filter("NOT linked"), "a", "p"), "b", "q").filter("p != q")


def split_buckets(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Documents of buckets that hold several classes, once for every pair of blocks they take part in.

    Within the largest class of a bucket nothing is left to compare, so the
    pairs are made of a block of ``outside`` documents, those of other classes, and
    a block of all documents. ``tile`` names the pair, ``side`` the block: 0, 1, or 2
    for a small bucket, whose documents are listed once for both.
    """
    placed = stored(members.drop("leader").join(linked.toDF("doc_id", "component"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")), "bucket-classes")
    whole = F.struct(F.count("*").alias("n"), F.sum("size").alias("size"), "component")
    # The only pair of a bucket of two has been compared.
    sizes = placed.groupBy("bucket", "component").agg(whole.alias("part")).groupBy("bucket").agg(
        F.sum("part.n").alias("n"), F.sum("part.size").alias("size"), F.max("part").alias("most")).filter("n > 2 AND n > most.n")

    def blocks(n, size):
        return F.ceil(F.greatest(n / BLOCK, size / BLOCK_BYTES, F.lit(1))).cast("int")

    sizes = stored(sizes.select(
        "bucket", F.col("most.component").alias("main"), blocks(F.col("n"), F.col("size")).alias("columns"),
        blocks(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("rows")), "split-buckets")
    entries = placed.join(sizes, "bucket").withColumn("outside", F.col("component") != F.col("main"))

    def tiles(side: F.Column, own: str, other: str) -> DataFrame:
        ends = [F.pmod(F.xxhash64("doc_id"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))]
        return entries.select("bucket", "band", "doc_id", "component", "outside", side.alias("side"),
                              ends[0].cast("int").alias("own"), ends[1].alias("other"))

    # There are never more blocks of rows than of columns.
    entries = entries.withColumn("small", F.col("columns") == 1)
    row = tiles(F.when(~F.col("small"), 0), "rows", "columns").filter("outside AND side = 0")
    column = tiles(F.when(F.col("small"), 2).otherwise(1), "columns", "rows")
    return row.withColumn("tile", F.xxhash64("bucket", "own", "other")).unionByName(
        column.withColumn("tile", F.xxhash64("bucket", "other", "own"))).drop("bucket", "own", "other")


def links_between(members: DataFrame, linked: DataFrame, unique: DataFrame, docs: DataFrame, factors,
                  similarity: float, least: float) -> DataFrame:
    """Links (``a``, ``b``) between documents that share a bucket of ``members`` but no component of ``linked``.

    All such pairs whose samples agree in at least the share ``least`` are judged on whole texts.
    """
    entries = stored(split_buckets(members, linked), "split-entries")
    groups = entries.count() // GROUP_ROWS + 1

    def find(group: pa.Table) -> pa.Table:
        """Likely pairs of every tile: a row per document, with those it is to be compared with."""
        tile, side, band, ids, component = (np.array(group.column(c)) for c in ("tile", "side", "band", "doc_id", "component"))
        outside = np.array(group.column("outside"))
        brief = np.frombuffer(b"".join(group.column("brief").to_pylist()), np.uint8).reshape(len(ids), -1)
        prints, bands = brief[:, :BANDS * ROWS], brief[:, BANDS * ROWS:].copy().view(np.uint32)
        order = np.lexsort((side, tile))
        starts = np.flatnonzero(np.append(True, tile[order][1:] != tile[order][:-1]))
        found = []
        for part in np.split(order, starts[1:]):
            x, y = part[(side[part] == 0) | (side[part] == 2) & outside[part]], part[side[part] > 0]
            step = max(1, (1 << 16) // max(len(y), 1))
            for some in (x[at:at + step] for at in range(0, len(x), step)):
                # Two documents outside the largest class meet twice.
                i, j = np.nonzero((component[some][:, None] != component[y])
                                  & (~outside[y] | (ids[some][:, None] < ids[y])))
                # Pairs that share several buckets are taken in the first.
                first = (bands[some[i]] == bands[y[j]]).argmax(axis=1) == band[part[0]]
                likely = first & ((prints[some[i]] == prints[y[j]]).mean(axis=1) >= least)
                i, j = some[i[likely]], y[j[likely]]
                found += [(tile[part[0]], ids[a], ids[j[i == a]]) for a in np.unique(i)]
                found += [(tile[part[0]], ids[b], None) for b in np.unique(j)]
        tiles, documents, others = zip(*found) if found else ((), (), ())
        return pa.table({"tile": pa.array(tiles, pa.int64()), "doc_id": pa.array(documents, pa.int64()),
                         "others": pa.array(others, pa.list_(pa.int64()))})

    def judge(group: pa.Table) -> pa.Table:
        """Pairs of the group that are links; each document's weights are laid out once for all its partners."""
        text = group.column("text").combine_chunks()
        row, grams, counts = shingles(Words(text))
        weights = counts * factors.value[(grams % np.uint64(COUNTERS)).astype(np.int64)]
        ends, total = np.searchsorted(row, np.arange(len(text) + 1)), np.bincount(row, weights, len(text))
        known, place = np.unique(grams, return_inverse=True)
        laid = np.zeros(len(known))
        ids = group.column("doc_id").to_pylist()
        row_of = {doc_id: i for i, doc_id in enumerate(ids)}
        a, b = [], []
        for i, others in enumerate(group.column("others").to_pylist()):
            if not others:
                continue
            at = np.array([row_of[o] for o in others])
            length = ends[at + 1] - ends[at]
            first = np.cumsum(length) - length
            entry = np.arange(length.sum()) + np.repeat(ends[at] - first, length)
            own = slice(ends[i], ends[i + 1])
            laid[place[own]] = weights[own]
            common = np.bincount(np.repeat(np.arange(len(at)), length), np.minimum(laid[place[entry]], weights[entry]), len(at))
            laid[place[own]] = 0
            near = np.flatnonzero(common >= similarity * (total[i] + total[at] - common) - 1e-9)
            a += [ids[i]] * len(near)
            b += [others[k] for k in near]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    likely = stored(entries.join(unique.filter("samples IS NOT NULL").select("doc_id", _brief("samples", "bands").alias("brief")), "doc_id")
                    .groupBy(F.pmod("tile", F.lit(groups)).alias("group"))
                    .applyInArrow(find, "tile long, doc_id long, others array<long>"), "likely-pairs")
    groups_of_texts = likely.count() // GROUP_TEXTS + 1
    return likely.join(docs, "doc_id").groupBy(F.pmod("tile", F.lit(groups_of_texts)).alias("group")) \
        .applyInArrow(judge, "a long, b long")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A class holds the documents connected by links, pairs with a weighted
    Jaccard similarity of at least ``similarity``; ``class_id`` is its smallest
    ``doc_id``, the one that is kept. Texts with the same words, apart from
    white space and the case of A to Z, are always in one class, and so are
    all texts without words, null included. Rows without an id stay, with a
    null class; rows that repeat a document are in its class and kept with it.
    """
    texts = docs.select("doc_id", "text")
    known = texts.filter("doc_id IS NOT NULL")
    factors = docs.sparkSession.sparkContext.broadcast(rarity(known))
    signed = stored(_signatures(known, factors), "signatures")
    # Of equal texts only the first goes on.
    firsts = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "first-texts")
    unique = stored(signed.join(firsts.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"])
                    .dropDuplicates(["doc_id"]), "unique-texts")
    members = buckets(unique.select("doc_id", "size", F.posexplode("bands").alias("band", "key")).select(
        "doc_id", "size", "band", F.xxhash64("band", "key").alias("bucket")))
    first = stored(compare(led_pairs(members), unique, known, factors, similarity, similarity - 0.3), "leader-pairs")
    links = first.filter("linked").select("a", "b")
    left = stored(apart(first, components(links)), "open-pairs")
    rest = buckets(left.select(F.col("b").alias("doc_id"), "a", F.posexplode("rest").alias("band", "key")).select(
        "doc_id", F.xxhash64("a", "band", "key").alias("bucket")))
    again = other_leaders(members).join(left.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi")
    second = compare(led_pairs(rest).unionByName(led_pairs(again)).distinct(), unique, known, factors, similarity, similarity - 0.15)
    linked = components(links.unionByName(second.filter("linked").select("a", "b")))
    between = links_between(members, linked, unique, known, factors, similarity, similarity - 0.2)
    linked = components(linked.toDF("a", "b").unionByName(between))
    classes = signed.select("doc_id", "digest").join(firsts, "digest") \
        .join(linked.toDF("first_id", "component"), "first_id", "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("class_id"))
    return texts.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))


def remove_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near copies."""
    dropped = near_copies(docs, similarity).filter("NOT kept").select("doc_id").distinct()
    key = free_name(docs, "key")
    return docs.join(dropped.toDF(key), F.col("doc_id") == F.col(key), "left_anti")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_copies(read_table(spark, root, "documents"))
