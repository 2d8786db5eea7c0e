"""Quality classifier: evidence from a document's words, combined with what is known of its site.

Words and style of labelled documents give log odds of poor quality (logistic
regression over the features that differ significantly between good and poor).
The site's share of poor documents is the prior: the path's share is shrunk
towards the host's and the host's towards the global one, with strengths
estimated from the spread between groups (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.batches import Words, slices
from rollcall.llm.tables import free_name, if_small, stored
from rollcall.sources.tables import read_table

TRAINING_ROWS = 20_000
FEATURES = 10_000
MIN_ROWS = 8
MIN_Z = 4.0
_STYLE_BINS = 12


def _feature_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of a slice of texts as (row, feature) pairs: word hashes and binned style measures."""
    rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    data, ends = words.data, words.offsets

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(np.diff(ends), 1)

    capital = share((data >= 65) & (data <= 90))
    symbol = share((data > 32) & (data < 127) & ~np.isin(data, np.frombuffer(
        b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz.,", np.uint8)))
    count = np.diff(words.first)
    length = np.minimum(np.diff(ends) / np.maximum(count, 1) / 16, 1)
    repeated = 1 - np.bincount(np.unique(np.stack([rows.astype(np.uint64), words.hashes]), axis=1)[0]
                               .astype(np.int64), minlength=len(count)) / np.maximum(count, 1)
    style = [np.minimum(np.sqrt(m) * _STYLE_BINS, _STYLE_BINS - 1).astype(np.uint64)
             + np.uint64(100 * (k + 1)) for k, m in enumerate((capital, symbol, length, repeated))]
    everyone = np.arange(len(count))
    return np.concatenate([rows, *[everyone] * len(style)]), np.concatenate([words.hashes, *style])


def _fit(row: np.ndarray, column: np.ndarray, poor: np.ndarray, width: int,
         penalty: float = 1.0, steps: int = 300) -> np.ndarray:
    """Logistic regression on 0/1 features given as (row, column) pairs; the last weight is the intercept."""
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(row, weights[column], len(poor)) + weights[-1]
        error = 1 / (1 + np.exp(-odds)) - poor
        slope = np.append(np.bincount(column, error[row], width) + penalty * weights[:-1], error.sum())
        slope /= len(poor)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Log odds of poor quality per feature, from up to ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and a boolean ``poor``; the sample is the same
    for the same labels. Returns sorted features, their log odds and a base.
    """
    sample = labels.filter("poor IS NOT NULL").groupBy("doc_id").agg(F.max("poor").alias("poor")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, feature = _feature_rows(Words(part.column("text")))
            row, feature = np.unique(np.stack([row.astype(np.uint64), feature]), axis=1)
            yield pa.record_batch({"feature": pa.array(feature.view(np.int64)),
                                   "poor": part.column("poor").take(pa.array(row.astype(np.int64)))})

    known = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                   .dropDuplicates(["doc_id"]).select("text", "poor"), "labelled")
    poor, total = known.agg(F.count_if("poor"), F.count("*")).first()
    good = total - poor
    odds = F.log((F.col("p") + 0.5) / (poor + 1)) - F.log((F.col("g") + 0.5) / (good + 1))
    z = F.abs(odds) / F.sqrt(1 / (F.col("p") + 0.5) + 1 / (F.col("g") + 0.5))
    table = (known.mapInArrow(features, "feature long, poor boolean").groupBy("feature")
             .agg(F.count_if("poor").alias("p"), F.count_if(~F.col("poor")).alias("g"))
             .filter(F.col("p") + F.col("g") >= MIN_ROWS).withColumn("z", z).filter(F.col("z") >= MIN_Z)
             .orderBy(F.desc("z"), "feature").limit(FEATURES).select("feature").toPandas())
    keys = np.sort(table["feature"].to_numpy(np.int64).view(np.uint64))
    if not len(keys) or not poor or not good:
        return np.zeros(0, np.uint64), np.zeros(0), 0.0

    def matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, column = _known(keys, Words(part.column("text")))
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({"poor": part.column("poor"), "columns": pa.ListArray.from_arrays(
                pa.array(ends), pa.array(column.astype(np.int32)))})

    sample = known.mapInArrow(matches, "poor boolean, columns array<int>").toPandas()
    weights = _fit(np.repeat(np.arange(len(sample)), sample["columns"].map(len)),
                   np.concatenate(sample["columns"].to_list()).astype(np.int64),
                   sample["poor"].to_numpy(float), len(keys))
    # The intercept holds the sample's own share, which the site's prior replaces.
    return keys, weights[:-1], float(weights[-1] - np.log(poor / good))


def _known(keys: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, column) pairs of the features that are among ``keys``, by row."""
    row, feature = _feature_rows(words)
    at = np.minimum(np.searchsorted(keys, feature), len(keys) - 1)
    hit = keys[at] == feature
    return np.divmod(np.unique(row[hit] * len(keys) + at[hit]), len(keys))


def evidence(model: tuple[np.ndarray, np.ndarray, float]):
    """A column function: log odds by which a text's features speak for poor quality."""
    keys, odds, base = model

    def of(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices([pa.record_batch({"text": texts})], "text"):
            row, column = _known(keys, Words(part.column("text")))
            out.append(np.bincount(row, odds[column], part.num_rows) + base)
        return pa.array(np.concatenate(out))

    return F.arrow_udf(of, "double") if len(keys) else lambda text: F.lit(0.0)


def site_priors(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Shrunken shares of poor documents per (host, path) and per host, and the global share."""
    def strength(groups: DataFrame) -> float:
        """Prior rows that a parent's share is worth to its groups, by the method of moments.

        ``groups`` has ``n`` rows and ``p`` poor ones per group, ``all_n`` and
        ``all_p`` of its parent, and the ``prior`` share that scales the
        variance. Groups vary around their own parent, so parents that differ
        don't make their groups look varied.
        """
        share = F.col("all_p") / F.col("all_n")
        extra, free = groups.agg(
            F.sum(F.col("n") * F.pow(F.col("p") / F.col("n") - share, 2) / (F.col("prior") * (1 - F.col("prior")))
                  - 1 + F.col("n") / F.col("all_n")),
            F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("all_n"))).first()
        return 1 / min(max(extra / free if free else 0, 1e-3), 0.5) - 1

    paths = stored(labelled.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count_if("poor").alias("p")), "site-labels")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    n, p = hosts.agg(F.sum("n"), F.sum("p")).first()
    share = ((p or 0) + 0.5) / ((n or 0) + 1)
    by_host = strength(hosts.select("n", "p", F.lit(n or 1).alias("all_n"), F.lit(p or 0).alias("all_p"), F.lit(share).alias("prior")))
    hosts = stored(hosts.select("host", F.col("n").alias("all_n"), F.col("p").alias("all_p"), (
        (F.col("p") + by_host * share) / (F.col("n") + by_host)).alias("prior")), "host-priors")
    paths = paths.join(if_small(hosts), "host")
    by_path = strength(paths)
    paths = paths.select("host", "path", ((F.col("p") + by_path * F.col("prior")) / (F.col("n") + by_path)).alias("path_share"))
    hosts = hosts.select("host", F.col("prior").alias("host_share"))
    return stored(paths, "path-priors"), hosts, share


def judge(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with ``poor``: the probability that a document is of poor quality.

    ``labels`` has ``doc_id`` and a boolean ``poor``. A site without labelled
    documents gets its host's share, else the global one. Null hosts and paths
    are groups of their own. Null and empty texts are judged by their site and
    by having no words. Without any labels all documents get one half or less.
    """
    sites = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (host, path)]
    labelled = docs.select("doc_id", sites[0].alias("host"), sites[1].alias("path")) \
        .join(labels.select("doc_id", "poor").filter("poor IS NOT NULL"), "doc_id")
    paths, hosts, share = site_priors(labelled)
    score = evidence(train(docs, labels))
    names = {n: free_name(docs, n) for n in ("h1", "p1", "h2", "host_share", "path_share")}
    joined = docs \
        .join(if_small(paths).toDF(names["h1"], names["p1"], names["path_share"]),
              (sites[0] == F.col(names["h1"])) & (sites[1] == F.col(names["p1"])), "left") \
        .join(if_small(hosts).toDF(names["h2"], names["host_share"]), sites[0] == F.col(names["h2"]), "left")
    prior = F.coalesce(F.col(names["path_share"]), F.col(names["host_share"]), F.lit(share))
    odds = F.log(prior / (1 - prior)) + score(F.col("text"))
    return joined.select(*docs.columns, (1 / (1 + F.exp(-odds))).alias(free_name(docs, "poor")))


def remove_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are more likely poor than not."""
    judged = judge(docs, labels)
    return judged.filter(F.col(judged.columns[-1]) <= 0.5).select(*docs.columns)


def poor_labels(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled as of low quality or as toxic are poor."""
    return read_table(spark, root, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("poor"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability of poor quality of every document, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return judge(docs, poor_labels(spark, root)).select(
        "doc_id", "source", "lang", "poor", (F.col("poor") <= 0.5).alias("kept"))
