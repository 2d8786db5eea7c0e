"""Near-duplicate embeddings: binary codes by iterative quantisation, Hamming tables, exact reranking.

Rotations are learnt that map vectors to balanced binary codes with little
loss. Vectors are not centred: that would part the members of a large family,
whose mean is close to them all. The codes are cut into substrings; vectors that agree in one are
compared by their cosine in double precision. Keys get longer with the number
of vectors of a label, so buckets don't grow with the table, and further
tables make up for pairs that longer keys miss. Large buckets are cut into
blocks that are compared two at a time, so no task grows with a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import components
from rollcall.llm.tables import if_small, stored
from rollcall.sources.tables import read_table

COSINE = 0.93
SAMPLE = 20_000
MIN_BITS = 10
BUCKET = 8
RECALL = 0.95
BLOCK = 1000
# Rows that are compared in one call; most buckets hold a few only.
GROUP_ROWS = 4000


def learn_rotations(vectors: np.ndarray, count: int, rounds: int = 50) -> np.ndarray:
    """``count`` projections to balanced bits, side by side.

    Each turns the principal axes towards their own signs, from another start.
    """
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    reduced, rng, found = vectors @ axes, np.random.default_rng(3), []
    for _ in range(count):
        rotation = np.linalg.qr(rng.normal(size=axes.shape))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        found.append(axes @ rotation)
    return np.hstack(found)


def table_count(bits: int, cosine: float, recall: float = RECALL) -> int:
    """Tables needed to find a share ``recall`` of the pairs whose cosine is just ``cosine``.

    A bit agrees with the odds that a random plane has both vectors on one side.
    """
    agree = min(1 - acos(min(cosine, 1.0)) / pi, 0.999) ** bits
    return ceil(log(1 - recall) / log(1 - agree))


def _lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of a list column in double precision."""
    m = _lists(column)
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _keys(units: np.ndarray, axes: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Substrings of the codes as numbers, one column per table; none spans two rotations."""
    width = units.shape[1]
    each = width // bits
    places = [t // each * width + t % each * bits + b for t in range(tables) for b in range(bits)]
    code = units @ axes[:, places] >= 0
    return code.reshape(len(code), tables, bits) @ (1 << np.arange(bits))


def _usable() -> Column:
    """Whether a row can link with others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _bucket_links(units: np.ndarray, keys: np.ndarray, block: np.ndarray, ids: np.ndarray, weight: np.ndarray,
                  table: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors with links between two blocks of a bucket (or within one) that no earlier table has found.

    Returns their ids, numbers of links and smallest ids they are connected with here.
    """
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    if block[0] != block[-1]:
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    if table and len(a):
        fresh = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        a, b = a[fresh], b[fresh]
    if not len(a):
        return ids[:0], ids[:0], ids[:0]
    # Components within the bucket need one link per vector, not all.
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
    links = np.bincount(a, weight[b], len(ids)).astype(np.int64)
    hit = links > 0
    return ids[hit], links[hit], root[hit]


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE,
                   bucket_size: int = BUCKET) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its links and its component.

    Vectors with equal labels and equal dimensions link at a cosine of at
    least ``cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable and ``kept`` marks
    its row. Null labels and null, empty, zero or non-finite vectors link with
    nothing. The rotations are learnt from up to ``sample`` vectors; all are
    indexed, with about ``bucket_size`` unrelated vectors to a key. Equal
    vectors count in full but are compared once. Rows that repeat an id link
    like any others.
    """
    table = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    # Equal vectors are one entry with a weight, so a very common one is one row.
    usable = table.filter(_usable()).withColumn("digest", F.sha2(F.concat_ws(
        ",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256))
    ids = stored(usable.select("vec_id", "digest"), "vector-ids")
    unique = stored(usable.groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("width", F.size("embedding")), "unique-vectors")
    # A key takes at most half of a code, so that each rotation serves two tables or more.
    wanted = F.greatest(F.lit(MIN_BITS), F.ceil(F.log2(F.count("*") / bucket_size)))
    lengths = stored(unique.groupBy("label", "width").agg(
        F.greatest(F.lit(1), F.least(wanted, F.floor(F.col("width") / 2))).cast("int").alias("bits")), "key-lengths")
    models = {}
    for width, bits in lengths.groupBy("width").agg(F.max("bits")).collect():
        rows = unique.filter(F.col("width") == width).orderBy("digest").limit(sample).select("embedding").toArrow()
        rotations = ceil(table_count(bits, cosine) / (width // bits))
        models[width] = learn_rotations(_matrix(rows.column(0)), rotations)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.stack([np.array(batch.column("width")), np.array(batch.column("bits"))], axis=1)
            for width, bits in np.unique(kinds, axis=0).tolist():
                part = batch.filter(pa.array((kinds == (width, bits)).all(axis=1)))
                keys = _keys(_matrix(part.column("embedding")), models[width], bits, table_count(bits, cosine))
                yield pa.record_batch([*part.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                      [*part.schema.names, "keys"])

    fields = "digest string, id long, weight long, label int, embedding array<double>, width int, bits int"
    indexed = stored(unique.join(if_small(lengths), ["label", "width"]).withColumn("label", F.col("label").cast("int"))
                     .select("digest", "id", "weight", "label", "embedding", "width", "bits")
                     .mapInArrow(index, fields + ", keys array<long>"), "vector-index")
    slots = indexed.select("digest", "label", "width", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "width", "table", "key"]
    sizes = stored(slots.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK).cast("int")), "bucket-sizes")
    # Block b of a bucket takes part in the pairs (b, b), (b, b + 1), ...; many small buckets share a group.
    total = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    entries = indexed.select("digest", "id", "weight", "embedding", "keys", "label", "width",
                             F.posexplode("keys").alias("table", "key")) \
        .join(if_small(sizes.drop("n")), bucket).withColumn("block", own) \
        .withColumn("pair", F.explode(pairs)).select(*bucket, "pair.low", "pair.high", "block",
                                                     "id", "weight", "embedding", "keys") \
        .withColumn("group", F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(total // GROUP_ROWS + 1)))

    def compare(group: pa.Table) -> pa.Table:
        """Links within each bucket, or pair of its blocks, of the group."""
        places = np.stack([np.array(group.column(c)) for c in ("label", "table", "key", "low", "high", "block")])
        order = np.lexsort(places[::-1])
        places = places[:, order]
        starts = np.flatnonzero((places[:5, 1:] != places[:5, :-1]).any(axis=0)) + 1
        units = _matrix(group.column("embedding"))[order]
        ids, weight = (np.array(group.column(c))[order] for c in ("id", "weight"))
        # Labels of one group may differ in their number of tables.
        lists = group.column("keys").take(pa.array(order))
        found = []
        for start, end in zip([0, *starts], [*starts, len(order)]):
            part = slice(start, end)
            found.append(_bucket_links(units[part], _lists(lists[start:end]), places[5, part], ids[part],
                                       weight[part], places[1, start], cosine))
        return pa.table(dict(zip(("id", "links", "root"), map(np.concatenate, zip(*found)))))

    found = stored(entries.groupBy("width", "group").applyInArrow(
        compare, "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    entry = stored(unique.select("digest", "id", "weight").join(counts, "id", "left").join(joined, "id", "left")
                   .select("digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")), "vector-classes")
    result = ids.join(entry, "digest").select("vec_id", "n_links", "component_id")
    rest = table.filter(~_usable()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return linked_vectors(read_table(spark, root, "embeddings"))
