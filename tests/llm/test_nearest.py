"""The hash-prefix forest against brute force."""

import numpy as np
import pytest

from particula.llm.nearest import BLOCK_VECTORS, nearest_neighbours, search_block


def test_recall_on_random_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(len(vectors))
    asked = ids[::60]
    query, found, _ = search_block(vectors, ids, vectors[asked], asked, 20)
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -9
    best = np.argsort(-products, axis=1)[:, :20]
    hits = sum(len(np.intersect1d(found[query == q], b)) for q, b in zip(asked, best, strict=True))
    assert hits >= 0.9 * best.size


@pytest.mark.parametrize("spread", [0.0, 0.3, 0.5, 1.0])
def test_recall_on_full_blocks_and_unequal_lengths(spread):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((BLOCK_VECTORS, 64))
    vectors *= (np.exp(spread * rng.standard_normal(len(vectors))) / np.linalg.norm(vectors, axis=1))[:, None]
    ids = np.arange(len(vectors))
    asked = ids[::100]
    query, found, _ = search_block(vectors, ids, vectors[asked], asked, 20)
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    hits = sum(len(np.intersect1d(found[query == q], b)) for q, b in zip(asked, best, strict=True))
    assert hits >= 0.9 * best.size


@pytest.mark.parametrize("scale", [1e-30, 1e25, 1e120])
def test_size_of_values_changes_no_neighbours(scale):
    rng = np.random.default_rng(4)
    vectors, ids = rng.standard_normal((2_000, 16)), np.arange(2_000)
    plain = search_block(vectors, ids, vectors[:20], ids[:20], 20)
    scaled = search_block(vectors * scale, ids, vectors[:20] * scale, ids[:20], 20)
    assert (scaled[0] == plain[0]).all() and (scaled[1] == plain[1]).all()
    np.testing.assert_allclose(scaled[2], plain[2] * scale * scale)


def test_ties_odd_vectors_and_small_tables(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4)]) for i in range(300)]
    rows += [(300 + i, [1.0, 2.0, 0.0, 1.0]) for i in range(50)]
    odd = [(900, None), (901, [0.0] * 4), (902, [float("nan"), 1.0, 1.0, 1.0]), (903, [None, 1.0, 1.0, 1.0]), (904, [float("inf")] * 4), (905, []), (906, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    good = [(i, v) for i, v in rows if any(v)]
    expected = []
    for q, x in good:
        if q % 20 == 0:
            scored = sorted((-float(np.dot(x, v)), i) for i, v in good if i != q)[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    assert [tuple(r) for r in found] == expected
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
