"""Spelling variants against a comparison of all pairs; texts are made up for the tests."""

import collections
import itertools

import numpy as np

from rollcall.llm import spelling

RNG = np.random.default_rng(13)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, shortest=5, rarest=3):
    words = collections.Counter()
    for text in texts:
        for run in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").split():
            words["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in words.items() if len(w) >= shortest and n >= rarest}
    near = collections.defaultdict(list)
    for a, b in itertools.combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(spark, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(docs).collect()}


def test_random_words_of_few_letters(spark):
    """Many words one edit apart, with repeated letters, and grams that are frequent at every length."""
    words = ["".join(RNG.choice(list("abÀ"), n)) for n in RNG.integers(5, 9, 700)]
    texts = [" ".join(RNG.choice(words, 400)) for _ in range(20)] + ["aaaaaaaaaaaaaaaa " * 50, "aaaaaaaaaaaaaaa " * 3]
    want = expected(texts)
    assert len(want) > 200 and found(spark, texts) == want


def test_frequent_grams_grow(spark, monkeypatch):
    """With short lists wanted, common beginnings and endings are indexed by long grams."""
    monkeypatch.setattr(spelling.frequent_grams, "__defaults__", (0.002,))
    words = [f"{a}{b}{c}" for a in ("under", "over") for b in ("sta", "sto", "tra") for c in ("tion", "tions", "ment", "mant")]
    texts = [f"{w} " * (3 + 2 * i) for i, w in enumerate(words)]
    assert found(spark, texts) == expected(texts)


def test_chains_ties_and_odd_texts(spark):
    texts = [None, "", "12 -- ", "Color " * 20 + "colour " * 8 + "colours " * 3 + "éCOLE " * 4, "tie1aaaaa bbbbba bbbbbc " * 4,
             "bbbbbb " * 2, "rares rares", "É" * 3 + "école " * 3]
    got = found(spark, texts)
    assert got == expected(texts)
    assert got["colours"] == ("colour", "color", 3, 1, 8) and got["color"][0] is None
    assert "rares" not in got and found(spark, []) == {} and found(spark, ["one two"]) == {}
