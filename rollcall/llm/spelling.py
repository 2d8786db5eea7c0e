"""Group spelling variants: words that one inserted, deleted or replaced letter turns into another.

An index of variable-length grams finds the pairs. A gram starts at every
letter and is as short as it can be without being frequent, so the lists of
words that share one stay short. One edit touches only the grams that read the
edited letter; how many that are at most is known per word. Of a word's grams,
sorted by rarity, near words therefore share one of the first few: as many as
an edit can touch, plus one. Only those are indexed, and every pair found is
verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import stored
from rollcall.sources.tables import read_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST, RAREST = 5, 3
GRAM, LONGEST_GRAM = 2, 5
# A gram is frequent above this share of all gram positions, so at most
# 1 / FREQUENT grams of each length are, whatever the number of words.
FREQUENT = 1 / 20_000
_START, _END = "\x02", "\x03"


def count_words(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """``word`` and its occurrences ``n`` over all of ``docs`` (``text``).

    Words are runs of Latin letters with A to Z lower-cased, of at least
    ``shortest`` letters and ``rarest`` occurrences. Null texts have none.
    """
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word")) \
        .filter(F.char_length("word") >= shortest) \
        .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= rarest)


def frequent_grams(words: DataFrame, share: float = FREQUENT) -> dict[str, int]:
    """Grams at more than ``share`` of all positions, with their counts; at most 1 / ``share`` per length."""
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    positions = words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    starts = words.select(marked.alias("word")).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.char_length("word") - GRAM + 1)))
    grams = starts.select(F.explode(F.array(*[
        F.when(F.char_length("word") - F.col("at") + 1 >= size, F.substring("word", F.col("at"), F.lit(size)))
        for size in range(GRAM, LONGEST_GRAM + 1)])).alias("gram")).filter("gram IS NOT NULL")
    found = grams.groupBy("gram").agg(F.count("*").alias("n")).filter(F.col("n") > positions * share)
    return {r.gram: r.n for r in found.collect()}


def rarest_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The grams that a near word shares at least one of, each with its place in the word.

    A gram grows letter by letter until it isn't frequent, so it depends on
    its own letters only and an edit outside them leaves it as it is.
    """
    marked, grams = _START + word + _END, []
    touched = [0] * (len(marked) + 1)
    for at in range(len(marked) - GRAM + 1):
        end = at + GRAM
        while end < len(marked) and end - at < LONGEST_GRAM and marked[at:end] in frequent:
            end += 1
        gram = marked[at:end]
        grams.append((frequent.get(gram, 0), gram, at))
        touched[at] += 1
        touched[end] -= 1
    most = here = 0
    for change in touched:
        here += change
        most = max(most, here)
    return [(gram, at) for _, gram, at in sorted(grams)[:most + 1]]


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of near words in ``words`` (``word``, ``n``), once each, with ``n_a`` and ``n_b``."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rarest_grams(w, frequent.value) for w in batch.column("word").to_pylist()]
            row = pa.array([i for i, grams in enumerate(found) for _ in grams], pa.int64())
            yield pa.record_batch({
                "gram": pa.array([g for grams in found for g, _ in grams], pa.string()),
                "at": pa.array([at for grams in found for _, at in grams], pa.int32()),
                "word": batch.column("word").take(row), "n": batch.column("n").take(row)})

    grams = stored(words.select("word", "n").mapInArrow(index, "gram string, at int, word string, n long")
                   .withColumn("size", F.char_length("word")), "gram-index")
    # A shared gram is at the same place, or one further in the longer word if the edit comes before it.
    shifts = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(size).alias("size")) for at, size in ((0, 0), (0, 1), (1, 1))])
    lookups = grams.withColumn("shift", F.explode(shifts)).select(
        "gram", (F.col("at") + F.col("shift.at")).alias("at"), (F.col("size") + F.col("shift.size")).alias("size"),
        F.col("word").alias("a"), F.col("n").alias("n_a"))
    return lookups.join(grams.withColumnsRenamed({"word": "b", "n": "n_b"}), ["gram", "at", "size"]) \
        .filter((F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))) \
        .filter(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, of every row of ``forms`` (``word``, ``form``).

    Each round doubles the steps taken. Forms must not go round in circles.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = stored(steps.join(steps.toDF("root", "next"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if further.filter("moved").isEmpty():
            return steps
        steps = further.drop("moved")


def variants(docs: DataFrame, ratio: int = 2) -> DataFrame:
    """Every word of ``docs`` (``text``) with its main spelling.

    ``form`` is the most frequent word one edit away (of ties the smallest in
    code-point order), if it occurs at least ``ratio`` times as often; else
    null. ``root`` is the last word reached by following forms, the word
    itself without one. ``n`` and ``form_n`` are occurrences, ``n_near`` is the
    number of words one edit away. Which rows hold a word makes no difference;
    other columns are not read. No texts give no rows.
    """
    words = stored(count_words(docs), "words")
    pairs = stored(near_pairs(words), "near-words")
    sides = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    taken = -F.col("best.order") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.near")).alias("form"),
        F.when(taken, -F.col("best.order")).alias("form_n")), "word-forms")
    return found.join(follow(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variants(read_table(spark, root, "documents"))
