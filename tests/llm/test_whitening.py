"""Whitening against a plain eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from floorline.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(300, 20)) * np.logspace(-4, 3, 20),
    np.random.default_rng(2).integers(-2, 3, (60, 7)).astype(float),
    np.eye(6)[[0, 0, 1, 1, 2]], np.ones((5, 3)), np.zeros((4, 3))])
def test_rank_one_updates_keep_the_spectrum(rows):
    spectrum = Spectrum(rows.shape[1])
    for part in np.array_split(rows, 3):
        spectrum.add(part)
    scatter = rows.T @ rows
    assert np.allclose((spectrum.vectors * spectrum.values) @ spectrum.vectors.T, scatter, atol=1e-12 * max(1, np.abs(scatter).max()))
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(len(scatter)), atol=1e-12)


def test_whitened_vectors_match_the_plain_method(spark):
    draw = np.random.default_rng(3)
    good = [(i, row.tolist()) for i, row in enumerate((draw.normal(size=(200, 18)) * np.linspace(.1, 2, 18)).astype("f4"))]
    good += [(500, good[0][1]), (3, good[0][1]), (None, good[1][1])]  # repeats count once in the fit
    odd = [(600, None), (601, [None] + [0.0] * 17), (602, [float("nan")] * 18), (603, [float("-inf")] * 18), (604, []), (605, [1.0])]
    df = spark.createDataFrame([(*row, 1, "x") for row in good + odd], SCHEMA).repartition(40)
    rows = whiten(df).collect()

    x = np.array([np.floor(64 * np.array(v, "f8")).astype(int) + 1_000_000 for _, v in good])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = (a[..., ::-1][..., :16] for a in np.linalg.eigh(covariance))
    expected = (x - total / n) @ vectors / np.sqrt(values)
    found = {}
    for r in rows:
        found.setdefault((r.vec_id, r.deviation), {}).setdefault(r.component, []).append(r.whitened)
    turned = np.sign(expected[7] * [found[7, int(((n * x[7] - total) ** 2).sum())][c][0] for c in range(1, 17)])
    assert len(rows) == 16 * len(good) and {r.n for r in rows} == {n}
    for (vec_id, _), row, line in zip(good, x, expected):
        of_row = found[vec_id, int(((n * row - total) ** 2).sum())]
        assert np.allclose([of_row[c][0] for c in range(1, 17)], line * turned, atol=1e-8)
    assert np.allclose([{r.component: r.explained for r in rows}[c] for c in range(1, 17)], values / np.trace(covariance))
    assert max(r.identity_error for r in rows) < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_without_variance_nothing_is_whitened(spark, rows):
    assert whiten(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)).collect() == []


def test_fewer_axes_than_components(spark):
    rows = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], 1, "x") for i in range(9)], SCHEMA)).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 9
