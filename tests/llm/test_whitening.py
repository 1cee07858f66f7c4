"""Whitening against numpy's eigenvectors. All vectors are made up for the tests."""

import numpy as np

from lavoura.llm.whitening import one_sided_jacobi, pivoted_cholesky, principal_components, whiten

ROWS = "vec_id long, embedding array<float>, component string, n string, id string, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b", "c", "d") for i, v in vectors], ROWS)


def test_factor_and_rotation():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(200, 9)) * 10.0 ** np.arange(-4, 5)
    base[:, 3] = base[:, 5] - 2 * base[:, 7]  # one dimension follows from others
    matrix = base.T @ base / 200
    factor, order = pivoted_cholesky(matrix)
    assert factor.shape == (9, 8) and np.allclose(factor @ factor.T, matrix[np.ix_(order, order)], rtol=1e-9, atol=1e-12 * matrix.max())
    turned = one_sided_jacobi(factor)
    cosines = turned.T @ turned / np.outer(*[np.linalg.norm(turned, axis=0)] * 2)
    assert np.abs(cosines - np.eye(8)).max() < 1e-13
    found = principal_components(matrix * 200, 200, np.zeros(9, np.int64))
    assert np.allclose(found.variances[:5], np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-10)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(4)
    values = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(values)] + [(0, values[0].tolist()), (None, values[1].tolist())]
    bad = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1.0, 2.0]), (906, [1e30] * 6)]
    got = whiten(table(spark, vectors + bad), most=4).collect()
    x = np.floor(np.array([v for _, v in vectors], float) * 64) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    want = np.abs(centred @ axes[:, :4] / np.sqrt(values[:4]))
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {len(vectors)}
    sums = [int(s) for s in x.sum(0)]
    for i, (vec_id, _) in enumerate(vectors):
        own = sorted((r for r in got if r.vec_id == vec_id), key=lambda r: r.component)
        assert {r.deviation for r in own} == {sum((len(x) * int(a) - s) ** 2 for a, s in zip(x[i], sums))}
        assert np.allclose(np.abs([r.whitened for r in own]), np.repeat(want[i], len(own) // 4), atol=1e-9)
        assert np.allclose([r.explained for r in own], np.repeat(values[:4] / values.sum(), len(own) // 4))
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_no_variance_gives_no_components(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0])] * 5)).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0, 0.0]), (2, [2.0, 4.0, 0.0])])).count() == 2
