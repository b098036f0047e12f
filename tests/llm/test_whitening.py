"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from adtrail.llm.jacobi_davidson import largest_eigenpairs
from adtrail.llm.whitening import whitened


@pytest.mark.parametrize(("dims", "rows"), [(5, 40), (64, 3000), (200, 900), (40, 12)])
def test_eigenpairs_reach_double_precision(dims, rows):
    x = np.random.default_rng(dims).normal(size=(rows, dims))
    v = x.T @ x / rows
    values, vectors = largest_eigenpairs(lambda w: v @ w, dims, 16)
    assert values == pytest.approx(np.linalg.eigvalsh(v)[::-1][:16], abs=1e-12)
    assert np.linalg.norm(v @ vectors - vectors * values, axis=0).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-13


def test_equals_dense_whitening(spark):
    x = (np.random.default_rng(2).normal(size=(400, 24)) * np.linspace(0.1, 2, 24)).astype(np.float32)
    x[100:250] = x[7]  # copies, which the fit counts once
    odd = [None, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [3e38] * 24, [], [1.0] * 3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(None, x[0].tolist(), 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, steps int").repartition(5)
    got = whitened(frame).toPandas()
    assert len(got) == 401 * 16 and got.vec_id.isna().sum() == 16

    steps = np.floor(x.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, centre = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (steps - centre) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    table = got.dropna().pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table * np.sign((table * want).sum(0)) - want).max() < 1e-8
    one = got.dropna().query("component == 1").sort_values("vec_id")
    assert (one.deviation.to_numpy() == ((n * steps - fit.sum(0)) ** 2).sum(1)).all() and set(got.n) == {n}
    assert one.explained.iloc[0] == pytest.approx(values[-1] / values.sum()) and got.identity_error.max() < 1e-10


def test_tables_without_spread(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    assert whitened(frame).count() == 0
    assert whitened(frame.limit(0)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whitened(two).collect()) == [(1, 1, 1.0), (2, 1, 1.0)]
