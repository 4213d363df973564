"""Whitening against a dense eigenvalue solver.  All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from seekframe.llm import whitening

ROWS = "vec_id bigint, embedding array<float>, x string, value int"


def rows(spark, vectors):
    return spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(vectors)], ROWS)


def test_components_equal_a_dense_solver(spark):
    draw = np.random.RandomState(2)
    basis = np.linalg.qr(draw.normal(size=(12, 12)))[0]
    made = (draw.normal(size=(500, 12)) * 3.0 ** -np.arange(12)) @ basis.T * 40
    odd = [None, [1.0, None], [float("nan")] * 12, [float("inf")] * 12, [0.5] * 3, [], [0.25] * 12, [0.25] * 12]
    vectors = [[float(np.float32(v)) for v in r] for r in made] + odd
    got = whitening.whiten(rows(spark, vectors).repartition(5), offset=1000, components=6).orderBy("vec_id").collect()
    held = [v + [0.0] * (12 - len(v)) for v in vectors if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(1024 * np.array(held)).astype(int) + 1000
    n, centred = len(x), x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ components[:, ::-1] / np.sqrt(values[::-1]))[:, :6]
    white = np.array([r.white.whitened for r in got])
    assert len(got) == n and got[0].x == "a"
    np.testing.assert_allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    np.testing.assert_allclose(got[0].white.explained, values[::-1][:6] / values.sum(), rtol=1e-10)
    assert [r.white.deviation for r in got] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    # the last component's variance is 3e10 times smaller than the first's
    assert whitening.identity_error(whitening.whiten(rows(spark, vectors))) < 1e-7


def test_vectors_without_variance(spark):
    got = whitening.whiten(rows(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.white.n, r.white.deviation, r.white.whitened) for r in got] == [(3, 0, [])] * 3
    got = whitening.whiten(rows(spark, [[1.0, i / 4, i / 2] for i in range(4)])).collect()
    assert [len(r.white.whitened) for r in got] == [1] * 4
    for none in ([], [None]):
        empty = whitening.whiten(rows(spark, none or [None]).limit(len(none)))
        assert empty.count() == 0 and whitening.identity_error(empty) is None


def test_numbers_beyond_64_bits(spark):
    got = whitening.whiten(rows(spark, [[3e38, 1.0], [-3e38, 2.0], [0.0, 3.0]])).collect()
    assert got[0].white.deviation is None and np.isfinite([r.white.whitened for r in got]).all()


@pytest.mark.parametrize("width", [1, 2, 7, 40])
def test_factor_and_rotation(width):
    draw = np.random.RandomState(width)
    tall = draw.normal(size=(max(1, width - 2), width)) * 10.0 ** draw.randint(-4, 4, width)
    matrix = tall.T @ tall
    factor = whitening.pivoted_cholesky(matrix)
    scale = np.sqrt(np.outer(np.diag(matrix), np.diag(matrix)))
    assert factor.shape[1] <= len(tall)
    assert (np.abs(factor @ factor.T - matrix) <= 1e-12 * scale).all()
    columns = whitening.orthogonal_columns(factor)
    length = np.linalg.norm(columns, axis=0)
    assert np.abs(columns.T @ columns / np.outer(length, length) - np.eye(len(length))).max() < 1e-12
    np.testing.assert_allclose(length[0] ** 2, np.linalg.eigvalsh(matrix)[-1], rtol=1e-12)
