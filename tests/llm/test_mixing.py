"""Mixing sources to target weights on small tables; texts are made up for the tests."""

import collections

import numpy as np
import pytest

from rollcall.llm import mixing

RNG = np.random.default_rng(11)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, " ".join(f"d{i}w{k}" for k in range(RNG.integers(0, 60)))) for i in range(2000)]
    rows += [(2000, "long", "\n".join(f"x{k}" for k in range(5000))), (2001, "s1", None), (2002, "s1", " \n"), (None, "s2", "no id"),
             (3, "s3", rows[3][2]), (2003, "void", "")]
    return spark.createDataFrame([(*r, 7, "y") for r in rows], "doc_id long, source string, text string, size int, shard string")


def test_targets_share_what_capped_sources_leave(spark):
    def of(sizes, weights, share):
        table = spark.createDataFrame([(f"{i}", w, s) for i, (s, w) in enumerate(zip(sizes, weights))],
                                      "source string, weight int, source_size long")
        return [r.target for r in mixing.targets(table, share).orderBy("source").collect()]

    assert of([100, 100, 100], [1, 1, 1], 1.5) == [150, 150, 150]
    assert of([10, 100, 1000], [1, 1, 2], 1.0) == [20, 200, 890]
    assert of([0, 50], [3, 1], 1.5) == [0, 75]
    assert of([10, 20], [1, 1], 5) == [20, 40]


def test_mix_meets_targets_with_whole_texts(spark, docs):
    weights = mixing.alternating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"long": 3, "s1": 1, "s2": 2, "s3": 3, "void": 1, None: 2}
    rows = mixing.mix(docs, weights, block_words=100, shard_blocks=30).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    sized = mixing.measured(docs)
    taken, cut = collections.Counter(), collections.Counter()
    for r in rows:
        assert len(r.text.split()) == r.words > 0 and texts[r.doc_id].startswith(r.text)
        taken[r.source] += r.words
        cut[r.source] += r.text != texts[r.doc_id]
    aims = {r.source: r.target for r in mixing.aims(sized, weights).collect()}
    assert all(abs(taken[s] - t) <= 0.5 for s, t in aims.items()) and max(cut.values()) <= 1 and aims["void"] == 0
    assert sum(aims.values()) == pytest.approx(1.5 * sum(len((t or "").split()) for t in [*texts.values(), texts[3]]))
    times = collections.Counter(r.doc_id for r in rows)
    assert max(n for i, n in times.items() if i != 3) <= 2
    again = mixing.mix(docs.repartition(7), weights, block_words=100, shard_blocks=30).collect()
    assert sorted(rows, key=str) == sorted(again, key=str)


def test_shards_hold_about_the_same_mixture(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "a b c d e f g h i j") for i in range(6000)], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 3)], "source string, weight int")
    rows = mixing.mix(docs, weights, share=1.0, block_words=50, shard_blocks=200).collect()
    words = collections.defaultdict(collections.Counter)
    for r in rows:
        words[r.shard][r.source] += r.words
    assert len(words) == 6 and all(abs(sum(c.values()) - 10_000) <= 100 for c in words.values())
    assert all(abs(c[f"s{k}"] / 10_000 - (k + 1) / 6) < 0.12 for c in words.values() for k in range(3))


def test_tree_deals_every_block_once(spark):
    blocks = [500, 0, 7, 93]
    got = mixing.deal_blocks(spark, blocks, 7).collect()
    places = collections.Counter((r.stratum, p) for r in got for p in range(r.first, r.first + r.n))
    assert places == {(s, p): 1 for s, n in enumerate(blocks) for p in range(n)}
    sizes = collections.Counter()
    for r in got:
        sizes[r.shard] += r.n
    assert sorted(sizes.values()) == [85, 85, 86, 86, 86, 86, 86]


def test_nothing_to_mix(spark, docs):
    for rows in (docs.limit(0), docs.filter("source = 'void'")):
        assert mixing.mix(rows, mixing.alternating_weights(rows)).collect() == []
