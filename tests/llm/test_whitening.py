"""Bit-plane statistics and whitening against plain integer and floating-point arithmetic."""

import numpy as np
import pytest

from particula.llm.whitening import cross_products, fit_whitening, whitened


@pytest.mark.parametrize("least, most, shape", [(-70, 70, (1000, 5)), (-(2**61), 2**61, (100, 3)), (0, 1, (3, 2)), (5, 9, (64, 1))])
def test_cross_products_are_exact(least, most, shape):
    rows = np.random.default_rng(1).integers(least, most, shape)
    ones = np.column_stack([rows, np.ones(len(rows), np.int64)]).astype(object)
    assert (cross_products(rows) == ones.T @ ones).all()


def whitened_rows(vectors, **kwargs):
    return whitened(vectors, fit_whitening(vectors, **kwargs)).orderBy("vec_id", "component").collect()


def test_whitening_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.standard_normal((400, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]
    values[300:] = values[:100]
    rows = [(k, [float(x) for x in v], "x", 7) for k, v in enumerate(values)]
    # Made-up vectors that take no part.
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] * 6, [1.0, 2.0]]
    rows += [(1000 + k, v, None, None) for k, v in enumerate(odd)]
    found = whitened_rows(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string, component int").repartition(7), components=4)
    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in values]
    distinct = [list(v) for v in set(map(tuple, x))]
    n, sums = len(distinct), np.sum(np.array(distinct, dtype=object), axis=0)
    apart = np.array(distinct, float) - (sums / n).astype(float)
    energy, axes = np.linalg.eigh(apart.T @ apart / n)
    assert [(r.vec_id, r.component) for r in found] == [(k, c) for k in range(400) for c in (1, 2, 3, 4)]
    for r in found:
        exact = sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums, strict=True))
        plain = (np.array(x[r.vec_id], float) - (sums / n).astype(float)) @ axes[:, -r.component] / np.sqrt(energy[-r.component])
        assert (r.n, r.deviation) == (n, exact)
        assert abs(r.whitened) == pytest.approx(abs(plain), abs=1e-8)
        assert r.explained == pytest.approx(energy[-r.component] / energy.sum(), rel=1e-9) and r.identity_error < 1e-9
    signs = np.sign([[r.whitened for r in found[c::4]] for c in range(4)])
    plain = np.sign((np.array(x, float) - (sums / n).astype(float)) @ axes[:, ::-1][:, :4]).T
    assert all(abs((a * b).sum()) == 400 for a, b in zip(signs, plain, strict=True))


def test_tables_without_variance_and_very_large_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_rows(spark.createDataFrame([], schema)) == []
    assert whitened_rows(spark.createDataFrame([(1, None), (2, [])], schema)) == []
    assert whitened_rows(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)) == []
    large = whitened_rows(spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 0.0])], schema))
    assert [(r.vec_id, r.component, r.deviation) for r in large] == [(1, 1, None), (2, 1, None), (3, 1, 0)]
    assert sorted(round(abs(r.whitened), 6) for r in large) == [0, 1.224745, 1.224745]
