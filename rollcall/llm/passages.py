"""Find and remove passages that repeat across documents, with a sparse suffix array.

Only suffixes that start at a minimiser are kept: the place of the smallest
hash among neighbouring word runs, so copies of a passage keep the same
places. The suffixes are sorted over the whole cluster by a fingerprint of
their first words and compared with their neighbours. Where two agree, the
match is extended to the left and right: every run of the minimum length
around it is fingerprinted, sorted and compared in the same way. The result
is exact, as if all runs of all documents had been compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.batches import Words, slices, windows
from rollcall.llm.tables import free_name, replace_text, stored
from rollcall.sources.tables import read_table

MIN_WORDS = 50
RUN = 8
PLACES = "key long, doc_id long, place int"


def _minimisers(words: Words, run: int, reach: int) -> np.ndarray:
    """Places of the first smallest run hash among every ``reach`` neighbours within a row."""
    hashes = windows(words.hashes, run)
    if len(hashes) < reach:
        return np.zeros(0, np.int64)
    begins = np.arange(len(hashes) - reach + 1)
    last = np.repeat(words.first[1:], np.diff(words.first))[:len(begins)]
    begins = begins[begins + reach + run - 1 <= last]
    neighbours = np.lib.stride_tricks.sliding_window_view(hashes, reach)
    chosen = [np.unique(part + neighbours[part].argmin(axis=1))
              for part in np.array_split(begins, len(begins) // 65_536 + 1)]
    return np.unique(np.concatenate(chosen))


def repeats(places: DataFrame, name: str) -> DataFrame:
    """Rows of ``places`` whose ``key`` occurs at an earlier (``doc_id``, ``place``), with the earliest one.

    The table is sorted by key and place over all partitions, so that a
    frequent key fills several of them, and each row is compared with its
    neighbour. What a partition can't know is how its first key began; the last
    key of every partition tells.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, first, edge = None, (0, 0), True
        names = ["key", "doc_id", "place", "first_id", "first_place", "edge", "last"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_()]
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc, place = (c.to_numpy() for c in batch.columns)
            fresh = np.append(True, key[1:] != key[:-1])
            at = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
            first_id, first_place = doc[at], place[at]
            here = at == 0
            known = fresh.copy()
            if open_key == key[0]:
                first_id[here], first_place[here] = first
                known[0] = False
            edges = here & (edge if open_key in (None, key[0]) else False)
            edge = bool(edges[-1])
            open_key, first = key[-1], (first_id[-1], first_place[-1])
            keep = ~known | edges
            yield pa.record_batch([pa.array(c[keep], t) for c, t in zip(
                (key, doc, place, first_id, first_place, edges, np.zeros(len(key), bool)), types)], names)
        if open_key is not None:
            yield pa.record_batch([pa.array([c], t) for c, t in zip(
                (open_key, first[0], first[1], *first, True, True), types)], names)

    order = ["key", "doc_id", "place"]
    found = stored(places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, PLACES + ", first_id long, first_place int, edge boolean, last boolean"), name)
    ends = found.filter("last").groupBy("key").agg(F.min(F.struct("first_id", "first_place")).alias("begin"))
    own = F.struct("first_id", "first_place")
    return found.filter("NOT last").join(
        F.broadcast(ends.withColumn("edge", F.lit(True))), ["key", "edge"], "left") \
        .withColumn("begin", F.least(own, F.coalesce("begin", own))) \
        .select("doc_id", "place", F.col("begin.first_id"), F.col("begin.first_place")) \
        .filter("doc_id != first_id OR place != first_place")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, run: int = RUN) -> DataFrame:
    """Every run of ``min_words`` words that an earlier document has too: ``doc_id``, ``place``, ``first_id``.

    ``place`` is the run's first word, counted from 0; ``first_id`` is the
    smallest ``doc_id`` with the run. Words are separated by white space; the
    case of A to Z doesn't matter. Repeats within one document, null and short
    texts and rows without an id give nothing; rows that repeat a document
    count as one.
    """
    reach = (min_words - run) // 2
    # The first minimiser of a run lies within its first `reach` words, so this many follow.
    shared = min_words - reach + 1
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            at = _minimisers(words, run, reach)
            row = np.searchsorted(words.first, at, "right") - 1
            fits = at + shared <= words.first[row + 1]
            at, row = at[fits], row[fits]
            yield pa.record_batch({
                "key": pa.array(windows(words.hashes, shared)[at].view(np.int64)),
                "doc_id": part.column("doc_id").take(pa.array(row)).cast(pa.int64()),
                "place": pa.array((at - words.first[row]).astype(np.int32))})

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            runs = windows(words.hashes, min_words)
            ids, keys, places = [], [], []
            for row, found in enumerate(part.column("places")):
                first, count = words.first[row], words.first[row + 1] - words.first[row]
                at = np.unique(found.values.to_numpy()[:, None] - np.arange(reach))
                at = at[(at >= 0) & (at <= count - min_words)]
                keys.append(runs[first + at])
                places.append(at)
                ids.append(np.full(len(at), part.column("doc_id")[row].as_py()))
            yield pa.record_batch({
                "key": pa.array(np.concatenate(keys).view(np.int64)), "doc_id": pa.array(np.concatenate(ids)),
                "place": pa.array(np.concatenate(places).astype(np.int32))})

    matches = repeats(stored(texts.mapInArrow(suffixes, PLACES), "suffixes"), "suffix-matches")
    seeds = matches.select("doc_id", "place").unionByName(
        matches.select(F.col("first_id").alias("doc_id"), F.col("first_place").alias("place")).distinct()) \
        .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    runs = stored(texts.join(seeds, "doc_id").mapInArrow(extend, PLACES), "runs")
    return repeats(runs, "run-matches").filter("doc_id != first_id").select("doc_id", "place", "first_id")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal passages that earlier documents have too.

    ``doc_id``, ``start`` and ``words`` (first word and number of words), and
    ``first_ids``: the documents in which its runs occur first.
    """
    runs = repeated_runs(docs, min_words).groupBy("doc_id", "place").agg(F.min("first_id").alias("first_id"))
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("place", "first_id")).alias("runs")) \
        .mapInArrow(lambda batches: _merge(batches, min_words),
                    "doc_id long, start int, words int, first_ids array<long>")


def _merge(batches: Iterable[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Join the runs of each document that touch or overlap."""
    for batch in batches:
        out = []
        for doc_id, runs in zip(batch.column("doc_id").to_pylist(), batch.column("runs")):
            place, first = (runs.values.field(k).to_numpy() for k in (0, 1))
            order = np.argsort(place)
            place, first = place[order], first[order]
            cuts = np.flatnonzero(np.diff(place) > min_words) + 1
            for p, f in zip(np.split(place, cuts), np.split(first, cuts)):
                out.append((doc_id, int(p[0]), int(p[-1] - p[0]) + min_words, np.unique(f).tolist()))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())))],
            ["doc_id", "start", "words", "first_ids"])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier document has too.

    The document with the smallest ``doc_id`` keeps a passage. All rows and
    columns stay; text outside the passages is untouched, white space included.
    """
    spans = repeated_passages(docs, min_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "words")).alias("spans"))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for i, found in enumerate(spans):
            if not found.is_valid:
                continue
            words = Words(texts.slice(i, 1))
            data, at, kept = words.data.tobytes(), 0, []
            for s in sorted(found.as_py(), key=lambda s: s["start"]):
                kept.append(data[at:words.begin[s["start"]]])
                at = words.end[s["start"] + s["words"] - 1]
            out[i] = b"".join([*kept, data[at:]]).decode()
        return pa.array(out, pa.string())

    key, found = free_name(docs, "key"), free_name(docs, "spans")
    joined = docs.join(spans.toDF(key, found), F.col("doc_id") == F.col(key), "left")
    return replace_text(joined, F.arrow_udf(cut, "string")("text", found)).select(*docs.columns)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, with the document that keeps each."""
    return repeated_passages(read_table(spark, root, "documents"))
