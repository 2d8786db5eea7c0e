"""Corpus operators on small tables with odd rows; all texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm import (boilerplate, byte_pairs, exact_copies, near_copies, packing, passages, quality,
                          url_filter, vectors, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, key string"
RNG = np.random.default_rng(0)


def prose(n, start=0):
    return " ".join(f"w{start + i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, empty and long texts, copies, repeated rows and clashing column names."""
    texts = [None, "", " \n ", "a", "Same Text", "same text", "É same", "é same", prose(300), prose(300) + " end",
             prose(60) + " " + prose(100, 1000), prose(60) + " " + prose(100, 2000), prose(40_000, 5000)]
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else f"s{i}", 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_exact_copies(docs, empty):
    found = {r.doc_id: r for r in exact_copies.exact_copies(docs).collect()}
    assert len(found) == 13 and found[0].keep_id == 1 and found[0].group_size == 2
    assert found[4].keep_id == 5 and found[4].group_size == 3 and not found[4].kept and found[5].kept
    assert found[6].keep_id == 6
    assert rows(exact_copies.exact_copies(empty)) == []


def test_boilerplate(spark, docs, empty):
    pages = spark.createDataFrame([(i, f"own {i}\n Shared line\nlast", f"s{i}") for i in range(12)]
                                  + [(12, "own\nShared line", None), (13, None, "s1")], "doc_id long, text string, source string")
    out = dict(rows(boilerplate.remove_boilerplate(pages).select("doc_id", "text")))
    assert out[0] == "own 0\n Shared line\nlast" and out[5] == "own 5" and out[12] == "own" and out[13] is None
    assert boilerplate.remove_boilerplate(docs).columns == docs.columns
    assert sorted(rows(boilerplate.remove_boilerplate(docs)), key=str) == sorted(rows(
        docs.withColumn("n_chars", F.char_length("text"))), key=str)
    assert rows(boilerplate.remove_boilerplate(empty)) == []


def test_near_copies(docs, empty):
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert [classes[i] for i in range(13)] == [0, 0, 0, 3, 4, 4, 6, 7, 8, 8, 10, 11, 12]
    kept = near_copies.remove_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 6, 7, 8, 10, 11, 12]
    assert rows(near_copies.near_copies(empty)) == []


def test_near_copies_within_a_template(spark):
    """Pairs at 0.85 in a family whose other members are alike at only 0.7."""
    texts = [f"{prose(200)} {prose(20, 1000 * (i // 2 + 1))} {prose(18, 100_000 + 100 * i)}" for i in range(160)]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i in range(160)}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    """Copies of a text that isn't there, some further from each other than a link allows, and a template with sub-families."""
    copies = []
    for i in range(300):
        words = [f"c{k}" for k in range(300)]
        for k in RNG.choice(300, RNG.integers(1, 8), replace=False):
            words[k] = f"c{k}edit{i}"
        copies.append(" ".join(words))
    template = [f"{prose(200)} {prose(25, 1000 * (i // 5 + 1))} {prose(RNG.integers(8, 20), 1_000_000 + 100 * i)}" for i in range(300)]
    texts = [*copies, *template, *(prose(50, 2_000_000 + 100 * i) for i in range(50))]
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    shingles = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    for family in (range(300), range(300, 600)):
        alike = [(i, j, len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j]))
                 for i in family for j in range(i + 1, family.stop)]
        # Weights for rarity move a pair's similarity by less than 0.01.
        links = [classes[i] == classes[j] for i, j, s in alike if s >= 0.81]
        assert len(links) > 500 and sum(links) >= 0.9 * len(links)
    # The template alone links no two documents of different sub-families.
    assert len({classes[i] for i in range(300, 600)}) >= 60 and all(classes[i] == i for i in range(600, 650))


@pytest.mark.parametrize("block", [500, 40])
def test_near_copies_without_a_common_leader(spark, monkeypatch, block):
    """A family alike at about 0.7, of which few pairs are links by chance: every link joins a class."""
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng, texts = np.random.default_rng(4), []
    for i in range(300):
        words = [f"c{k}" for k in range(300)]
        for k in rng.choice(300, rng.integers(4, 6), replace=False):
            words[k] = f"c{k}edit{i}"
        texts.append(" ".join(words))
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    shingles = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    # Common words weigh a tenth less, which takes up to 0.02 off a similarity.
    links = [(i, j) for i in range(300) for j in range(i + 1, 300)
             if len(shingles[i] & shingles[j]) >= 0.82 * len(shingles[i] | shingles[j])]
    assert len(links) > 20 and [(i, j) for i, j in links if classes[i] != classes[j]] == []


def test_repeated_passages(docs, empty):
    found = {(r.doc_id, r.start, r.words, *r.first_ids) for r in passages.repeated_passages(docs).collect()}
    assert found == {(9, 0, 300, 8), (10, 0, 60, 8), (11, 0, 60, 8)}
    out = dict(rows(passages.remove_repeated_passages(docs).select("doc_id", "text")))
    assert out[8] == prose(300) and out[9].strip() == "end" and out[11].strip() == prose(100, 2000)
    assert out[0] is None and rows(passages.remove_repeated_passages(empty)) == []


def test_passages_equal_brute_force(spark):
    """Random texts from few words, put together from shared parts."""
    parts = [" ".join(f"v{x}" for x in RNG.integers(0, 50, n)) for n in RNG.integers(10, 80, 12)]
    texts = [" ".join(parts[k] for k in RNG.integers(0, 12, 5)) for _ in range(30)]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = text.split()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) != i:
                expected.setdefault(i, set()).update(range(k, k + 50))
    got = {}
    for r in passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.words))
    assert got == expected


def test_quality_on_held_out_documents(spark, docs, empty):
    good, bad = ["fine", "clear", "useful"], ["FREE!!", "win!!", "cash!!"]
    texts = [(i, " ".join(RNG.choice(bad if i % 4 == 0 else good, 20)), f"s{i % 3}", "en") for i in range(400)]
    corpus = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    labels = corpus.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 == 0).alias("poor"))
    kept = {r.doc_id for r in quality.remove_poor(corpus, labels).collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert quality.remove_poor(docs, labels.limit(0)).count() == 14
    assert quality.remove_poor(docs, labels).columns == docs.columns
    assert rows(quality.judge(empty, labels)) == []


def test_sparse_paths_take_their_hosts_share(spark):
    """Hosts differ, the paths of a host don't; on another host they do."""
    rows = [("low", f"p{i % 300}", bool(RNG.random() < 0.08)) for i in range(3600)]
    rows += [("high", f"p{i}", bool(RNG.random() < 0.8)) for i in range(1000)]
    table = spark.createDataFrame(rows, "host string, path string, poor boolean")
    paths, hosts, _ = quality.site_priors(table)
    share = dict(map(tuple, hosts.select("host", "host_share").collect()))
    assert abs(share["low"] - 0.08) < 0.03 and abs(share["high"] - 0.8) < 0.05
    assert all(abs(r.path_share - share[r.host]) < 0.06 for r in paths.collect())
    varied = spark.createDataFrame([("mixed", f"p{i % 20}", i % 20 < 10) for i in range(4000)], "host string, path string, poor boolean")
    found = {r.path: r.path_share for r in quality.site_priors(varied)[0].collect()}
    assert all(abs(found[f"p{i}"] - (i < 10)) < 0.02 for i in range(20))


def test_packing_and_byte_pairs_equal_the_library(docs, empty):
    name = packing.read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(name)
    got = {}
    for r in packing.pack(docs.dropDuplicates(["doc_id"]), name).orderBy("doc_id", "start").collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.start == len(got.get(r.doc_id, []))
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert got == {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}

    name = packing.read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(name)
    for r in byte_pairs.encode_decode(docs, name).collect():
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids and r.decoded == texts[r.doc_id]
    assert rows(packing.pack(empty, name)) == [] and rows(byte_pairs.encode_decode(empty, name)) == []


def test_odd_texts_encode_like_the_library():
    texts = ["  a  b", "a\n\nb \n c", "it's I'M", "a <|endoftext|> b", "ΑΣ İ é e\u0301 ½", "a\x1cb\xa0c\u3000", "\0 a\0", "x.,y, z."]
    for name, make, kind in (("word_bpe_49k.json", packing.WordTokens, "<u4"), ("byte_bpe_50k.json", byte_pairs.BytePairs, "<i4")):
        spec = packing.read_tokenizer(name)
        mine, library = make(spec), Tokenizer.from_str(spec)
        for text in [*texts, *["".join(RNG.choice(list("ab's ,.\n\t é"), 9)) for _ in range(2000)]]:
            assert np.frombuffer(mine.encode(text), kind).tolist() == library.encode(text, add_special_tokens=False).ids


def test_url_rules_and_verdicts(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/1?x=/", "http://example.net/de/1", "http://x.org/fr/a#a",
            "https://a.example.com/de/", "http://notexample.com/de/", "x://org?u=http://net/", "http://x.org/free"]
    out = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [out[i].rule for i in range(9)] == [
        None, None, "example.net/en/", "net/", "org/fr/", "example.com/de/", None, None, None]
    assert out[2].host == "a.example.net" and out[2].path == "/en/1" and (out[7].host, out[7].path) == ("org", "")
    assert (out[0].host, out[0].path) == ("", "") and {r.verdict for r in out.values()} == {"allow", "block"}
    assert rows(url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"))) == []


def test_url_verdicts_follow_page_texts(spark):
    """Made-up pages: those under /win/ have poor texts, on every suffix."""
    good, bad = "fine clear useful " * 7, "FREE!! win!! cash!! " * 7
    corpus = spark.createDataFrame([(i, good if i % 2 else bad, i % 2 == 0) for i in range(400)],
                                   "doc_id long, text string, poor boolean")
    urls = [f"http://a{i}.{('com', 'org')[i % 2]}/{'win/x/y' if i % 4 < 2 else 'en'}/{i}" for i in range(200)]
    pages = spark.createDataFrame([(i, u, f"<p>{bad if '/win/' in u else good}</p>") for i, u in enumerate(urls)]
                                  + [(200, "http://example.com/de/1", None)], "page_id long, url string, html string")
    labelled = url_filter.labels_from_text(pages, corpus, corpus.select("doc_id", "poor"))
    out = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labelled=labelled).collect()}
    assert out == {i: "block" if i == 200 or "/win/" in urls[i] else "allow" for i in range(201)}
    unlabelled = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert unlabelled == {i: "block" if i == 200 else "allow" for i in range(201)}


def test_suffix_shares_count_all_labelled_urls(spark):
    labelled = spark.createDataFrame([(f"http://a.s{i % 40}/{i}", f"a.s{i % 40}", f"/{i}", i % 40 % 2) for i in range(400)],
                                     "url string, host string, path string, blocked int")
    _, suffixes, share = url_filter.train(labelled, rows=20)
    assert share == 0.5 and dict(rows(suffixes)) == {f"s{i}": (10 * (i % 2) + 5) / 20 for i in range(40)}


def test_warc_round_trip(spark, tmp_path):
    noise = "".join(map(chr, RNG.integers(32, 1000, 50_000)))
    pages = spark.createDataFrame([(3, "http://a/é", "same"), (1, None, "same"), (2, "u\r\nv", None), (5, "w", ""),
                                   *[(10 + i, "n", noise[i:]) for i in range(8)]], "page_id long, url string, html string")
    names = []
    for parts in (1, 5):
        folder = str(tmp_path / f"archive{parts}")
        manifest = warc.write_warc(pages.repartition(parts), folder, file_bytes=100_000)
        names.append({f: (tmp_path / f"archive{parts}" / f).read_bytes() for f in os.listdir(folder) if f.endswith(".gz")})
        assert {r.name for r in manifest.collect()} == set(names[-1]) and len(names[-1]) > 1
        out = {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
        assert len(out) == 12 and out[3].refers_to == 1 and out[1].record_type == "response" and out[3].payload_bytes == 4
        assert out[5].record_type == "revisit" and out[5].refers_to == 2 and out[10].payload_bytes == len(noise.encode())
    assert names[0] == names[1]
    folder = str(tmp_path / "none")
    warc.write_warc(pages.limit(0), folder)
    assert rows(warc.read_warc(spark, folder)) == []


def test_linked_vectors(spark):
    base = RNG.normal(size=(20, 16))
    near = np.concatenate([base, base + RNG.normal(scale=0.02, size=base.shape), base[:3] * 2, base[:3]])
    table = [(i, v.tolist(), i % 20 % 2 if i < 40 else (i - 40) % 3 % 2) for i, v in enumerate(near)]
    table += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, near[0].tolist(), None), (104, [], 0)]
    out = {r.vec_id: r for r in vectors.linked_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    units = near / np.linalg.norm(near, axis=1, keepdims=True)
    label = np.array([r[2] for r in table[:len(near)]])
    links = ((units @ units.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    assert [out[i].n_links for i in range(len(near))] == links.tolist()
    assert out[20].component_id == 0 and not out[20].kept and all(out[i].n_links == 0 and out[i].kept for i in range(100, 105))
    assert rows(vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"))) == []
