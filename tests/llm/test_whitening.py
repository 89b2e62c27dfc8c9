"""Whitening against a plain computation, on small vectors with odd ones."""

import numpy as np
import pytest

from zonal.llm.whitening import eigenvectors, whitened


def test_eigenvectors_are_right_to_double_precision():
    r = np.random.default_rng(1)
    turn = np.linalg.qr(r.normal(size=(12, 12)))[0]
    for values in (np.arange(12.0, 0, -1), [9, 9, 9, 5, 5 - 1e-9, 5 - 2e-9, 1, 1, 1, 1, 0, 0], [1e9, 1, 1, *[1e-3] * 9], [0.0] * 12):
        a = (turn * values) @ turn.T
        a = (a + a.T) / 2
        found, x = eigenvectors(a)
        assert np.abs(found - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-14 * max(values)
        assert np.abs(x.T @ x - np.eye(12)).max() < 1e-14
        assert np.abs(a @ x - x * found).max() <= 1e-14 * max(values)


def test_matches_a_plain_computation(spark):
    r = np.random.default_rng(2)
    vectors = (r.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32).astype(float).tolist()
    vectors += vectors[:1] * 50 + [None, [], [1.0] * 5, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int")
    got = whitened(table).orderBy("vec_id", "component").collect()
    x = np.floor(256 * np.array(vectors[:350], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    v = centred.T @ centred / n
    e, axes = np.linalg.eigh(v)
    e, axes = e[::-1][:4], axes[:, ::-1][:, :4]
    white = np.array([g.whitened for g in got]).reshape(350, 4)
    want = (x - sums / n) @ axes / np.sqrt(e)
    want *= np.sign((want * white).sum(0))
    assert np.abs(white - want).max() < 1e-9
    assert [(g.vec_id, g.component, g.n) for g in got] == [(i, c, n) for i in range(350) for c in (1, 2, 3, 4)]
    assert [g.deviation for g in got[::4]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert [g.explained for g in got[:4]] == pytest.approx(e / np.trace(v)) and got[0].identity_error < 1e-9


def test_few_and_huge_vectors(spark):
    def run(*vectors):
        table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        return whitened(table).orderBy("vec_id", "component").collect()

    assert run() == [] == run(None, [float("nan")])
    assert [(g.component, g.deviation, g.whitened, g.identity_error) for g in run([1.0, 2.0], [1.0, 2.0])] == [
        (1, 0, None, None), (2, 0, None, None)] * 2
    line = run([2.0 ** 40, 0.0], [-2.0 ** 40, 0.0], [0.0, 0.0], [1e300, 0.0])
    assert [g.whitened for g in line[::2]] == pytest.approx([1.5 ** 0.5, -1.5 ** 0.5, 0])
    assert [g.deviation for g in line[::2]] == [None, None, 0]
