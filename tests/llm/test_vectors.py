"""Links between embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from rollcall.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def paired(rng, count, width, low, high):
    """Random unit vectors, each with a partner at a cosine between ``low`` and ``high``."""
    x, noise = rng.normal(size=(2, count, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosine = rng.uniform(low, high, size=(count, 1))
    return np.concatenate([x, cosine * x + np.sqrt(1 - cosine ** 2) * noise])


@pytest.mark.parametrize("bucket_size", [8, 0.001])
def test_pairs_near_the_threshold(spark, bucket_size):
    """Nine of ten links are found, none too many, also with keys as long as for a large table."""
    units = paired(np.random.default_rng(5), 600, 32, 0.9301, 0.97)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(units)], SCHEMA)
    links = (units @ units.T >= 0.93).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in vectors.linked_vectors(table, bucket_size=bucket_size).collect()}
    found = np.array([found[i] for i in range(len(units))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()


def test_large_bucket_in_blocks(spark, monkeypatch):
    """A family larger than a block, spread over several groups, keeps every link."""
    monkeypatch.setattr(vectors, "BLOCK", 20)
    monkeypatch.setattr(vectors, "GROUP_ROWS", 50)
    rng = np.random.default_rng(6)
    family = rng.normal(size=24) + rng.normal(scale=0.01, size=(150, 24))
    table = spark.createDataFrame([(i + 7, v.tolist(), i % 2) for i, v in enumerate(family)], SCHEMA)
    got = vectors.linked_vectors(table).collect()
    assert {(r.vec_id % 2, r.n_links, r.component_id) for r in got} == {(1, 74, 7), (0, 74, 8)}


def test_repeated_id_with_a_null_vector(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, None, 0), (2, [1.0, 2.0], 0), (None, [3.0], 0)], SCHEMA)
    assert sorted((r.vec_id or 0, r.n_links) for r in vectors.linked_vectors(table).collect()) == [
        (0, 0), (1, 0), (1, 1), (2, 1)]
