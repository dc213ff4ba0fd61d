import tracemalloc

import numpy as np
import pytest

from topicloom.operators import linear_solver as ls


def _dense_objective(x, y, s, c, k):
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])

    def fun(w):
        w = w.reshape(k, d + 1)
        m = xb @ w.T
        yy = np.where(y[:, None] == np.arange(k)[None, :], 1.0, -1.0)
        v = np.maximum(0.0, 1.0 - yy * m)
        f = 0.5 * float((w * w).sum()) + c * float((s[:, None] * v * v).sum())
        g = w + (-2.0 * c * s[:, None] * yy * v).T @ xb
        return f, g.ravel()

    return fun


def test_squared_hinge_matches_dense_solution(spark):
    rng = np.random.default_rng(7)
    n, d, k, c = 60, 9, 3, 2.0
    x = rng.random((n, d)) * (rng.random((n, d)) < 0.4)
    x[5] = 0.0  # a document without known terms
    y = rng.integers(0, k, n)
    s = np.where(y == 1, 2.5, 1.0)
    rows = []
    for i in range(n):
        nz = np.nonzero(x[i])[0]
        rows.append((int(y[i]), float(s[i]), [int(j) for j in nz], [float(x[i, j]) for j in nz]))
    df = spark.createDataFrame(rows, "label int, w double, idx array<int>, val array<double>").repartition(3)
    got = ls.fit_linear(df, k, d, c, gtol=1e-10, ftol=0.0)

    fun = _dense_objective(x, y, s, c, k)
    _, grad = fun(got.ravel())
    assert np.abs(grad).max() < 1e-5
    want, _ = ls.lbfgs(fun, np.zeros(k * (d + 1)), max_iter=5000, gtol=1e-12)
    assert np.abs(got.ravel() - want).max() < 1e-5


def test_sparse_rows_keep_documents_without_terms(spark):
    weights = spark.createDataFrame([(1, 0, 0.6), (1, 2, 0.8), (3, 1, 1.0)], "doc_id long, idx int, weight double")
    docs = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, label int")
    got = sorted((r["label"], r["idx"], r["val"]) for r in ls.sparse_rows(weights, docs).collect())
    assert got == [(0, [0, 2], [0.6, 0.8]), (1, [], []), (1, [1], [1.0])]


def test_products_of_sparse_rows_take_little_memory():
    """A thousand long rows against a hundred classes need no table of cells by classes."""
    rng = np.random.default_rng(5)
    sizes, width, classes = np.full(1000, 100), 500, 100
    cols, vals = rng.integers(0, width, sizes.sum()), rng.random(sizes.sum())
    rows, w, r = ls.SparseRows(sizes, cols, vals, width), rng.random((width + 1, classes)), rng.random((1000, classes))
    dense = np.zeros((1000, width + 1))
    np.add.at(dense, (np.repeat(np.arange(1000), sizes), cols), vals)
    dense[:, -1] = 1
    tracemalloc.start()
    forth, back = rows.times(w), rows.transposed_times(r)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(forth, dense @ w) and np.allclose(back, dense.T @ r)
    assert peak < sizes.sum() * classes * 8 / 4
