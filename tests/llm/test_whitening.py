"""Whitening against a direct eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from orderlake.llm.whitening import leading_eigenpairs, whiten

TABLE = "vec_id long, embedding array<float>, component string, x int"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [9, 9, 9, 1, 1, 0], np.linspace(1, 1.001, 150), [1, 0, 0, 0, 0, 0], [0, 0, 0], [3], 10.0 ** -np.arange(60)])
def test_leading_eigenpairs(values):
    """Close, equal, vanishing and widely spread eigenvalues."""
    values = np.sort(np.asarray(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    wanted = min(4, len(values))
    found, vectors = leading_eigenpairs(lambda x: matrix @ x, len(values), wanted)
    assert np.allclose(found, values[:wanted], atol=1e-13 * values[0])
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-13)


def test_equals_direct_decomposition(spark):
    """Made-up vectors with repeats, and some that take no part."""
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(120, 7)) * [3, 2.5, 1, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:30], np.zeros((1, 7), np.float32)])
    rows = [(k // 2, v.tolist(), "x", 1) for k, v in enumerate(vectors)] + [(None, vectors[0].tolist(), "x", 1)]
    odd = [None, [], [None] * 7, [float("nan")] + [0.0] * 6, [float("inf")] + [0.0] * 6, [1.0, 2.0]]
    got = whiten(spark.createDataFrame(rows + [(900 + k, v, "x", 1) for k, v in enumerate(odd)], TABLE)).collect()

    x = np.floor(256 * np.array([row[1] for row in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
    placed = (x - sums / n) @ turn / np.sqrt(values)
    want = [(row[0], k + 1, n, int(d), abs(placed[i, k])) for i, (row, d) in enumerate(zip(rows, ((n * x - sums) ** 2).sum(axis=1), strict=True)) for k in range(4)]
    got_rows = sorted(((r.vec_id, r.component, r.n, int(r.deviation), abs(r.whitened)) for r in got), key=str)
    for mine, theirs in zip(got_rows, sorted(want, key=str), strict=True):
        assert mine[:4] == theirs[:4] and mine[4] == pytest.approx(theirs[4], abs=1e-10)
    assert {r.component: r.explained for r in got} == pytest.approx({k + 1: v / (centred**2).sum() * n for k, v in enumerate(values)})
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-12


def test_large_entries_stay_exact(spark):
    rows = [(k, [2.0**30 * k, float(k % 3)], "x", 1) for k in range(5)]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, TABLE)).where("component = 1").collect()}
    x = [[256 * 2**30 * k, 256 * (k % 3)] for k in range(5)]
    sums = [sum(column) for column in zip(*x, strict=True)]
    assert found == {k: sum((5 * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for k, row in enumerate(x)}


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1)], [(1, [1.0, 2.0], "x", 1)] * 3])
def test_nothing_to_fit(spark, rows):
    """No rows, no usable vector, and equal vectors without any variance."""
    assert whiten(spark.createDataFrame(rows, TABLE)).count() == 0


def test_fewer_dimensions_than_components(spark):
    rows = [(k, [float(k), 1.0], "x", 1) for k in range(4)]
    assert {r.component for r in whiten(spark.createDataFrame(rows, TABLE)).collect()} == {1}
