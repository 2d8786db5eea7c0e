"""Filter URLs by host and path rules, and by boosted trees on lexical features where no rule fits."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import quality
from rollcall.llm.exact_copies import lower_ascii
from rollcall.llm.tables import if_small, stored
from rollcall.sources.tables import read_table

TRAINING_ROWS = 20_000
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_share"]


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
              Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical(urls: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    """Add the features of ``url``; ``suffixes`` has the share of blocked URLs per host suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    letters = F.split(url, "")
    counts = F.transform(F.array_distinct(letters), lambda c: F.char_length(url) - F.char_length(F.replace(url, c)))
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, n: total - F.when(
        n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    return urls.withColumn("suffix", F.substring_index("host", ".", -1)) \
        .join(suffixes, "suffix", "left").withColumns({
            "length": F.char_length(url).cast("double"),
            "depth": F.size(F.split("path", "/")).cast("double"),
            "digits": F.char_length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": entropy,
            "parameters": F.size(F.split(url, "[?&]")).cast("double") - 1,
            "suffix_share": F.coalesce("suffix_share", F.lit(share))})


def train(labelled: DataFrame, rows: int = TRAINING_ROWS):
    """Fit on up to ``rows`` labelled URLs (``url``, ``host``, ``path``, ``blocked`` as 0 or 1).

    The sample is the same for the same URLs and holds each once. Returns the trees, the table of
    suffix shares and the global share, both from all labelled URLs; the trees
    are None if the sample has fewer than two classes.
    """
    sample = stored(labelled.groupBy("url", "host", "path").agg(F.max("blocked").alias("blocked"))
                    .orderBy(F.xxhash64("url"), "url").limit(rows), "labelled-urls")
    blocked, total = labelled.agg(F.sum("blocked"), F.count("*")).first()
    share = (blocked or 0) / max(total, 1)
    suffixes = if_small(stored(labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        ((F.sum("blocked") + 10 * share) / (F.count("*") + 10)).alias("suffix_share")), "suffix-shares"))
    least, most = sample.agg(F.min("blocked"), F.max("blocked")).first()
    if least == most:
        return None, suffixes, share
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        lexical(sample, suffixes, share))
    trees = GBTClassifier(labelCol="blocked", maxIter=15, maxDepth=4, seed=1).fit(
        vectors.select("features", F.col("blocked").cast("double")))
    return trees, suffixes, share


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES,
               labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides; the trees decide the rest. They learn
    from ``labelled`` (``url``, ``blocked``), never from the rules, which know
    one verdict for most suffixes. Where all labels agree, so does the verdict;
    without labels it is allow. A null URL, or one without ``://``, has an empty host and path
    and fits no rule. Repeated rows are judged alike.
    """
    parts = [host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")]
    urls = pages.select("page_id", "url", *parts).withColumn(
        "found", apply_rules(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame([], "url string, blocked boolean")
    trees, suffixes, share = train(labelled.filter("blocked IS NOT NULL").select(
        "url", *parts, F.col("blocked").cast("int").alias("blocked")))
    if trees is None:
        judged = urls.withColumn("prediction", F.lit(float(share > 0.5)))
    else:
        judged = _predict(trees, lexical(urls, suffixes, share))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))


def _predict(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features))


def labels_from_text(pages: DataFrame, docs: DataFrame, poor: DataFrame) -> DataFrame:
    """``url`` and ``blocked`` of every row of ``pages`` (``url``, ``html``): is its text more likely poor than not?

    The words of ``docs`` (``doc_id``, ``text``) that ``poor`` labels tell
    poor texts from good ones. Pages without HTML get a null.
    """
    bad, total = poor.agg(F.count_if("poor"), F.count("poor")).first()
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    odds = quality.evidence(quality.train(docs, poor))(text) + math.log((bad + 0.5) / (total - bad + 0.5))
    return pages.select("url", F.when(F.col("html").isNotNull(), odds > 0).alias("blocked"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, root, "pages")
    labelled = labels_from_text(pages, read_table(spark, root, "documents"), quality.poor_labels(spark, root))
    return judge_urls(pages, labelled=stored(labelled, "page-labels"))
