"""Whitened vectors against a full eigendecomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from pyrolake.llm import whitening
from tests.conftest import data_dir


def decomposed(matrix, count):
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1][:count], vectors[:, ::-1][:, :count]


@pytest.mark.parametrize("decay", [10, 60, 1e9])
def test_eigenpairs(decay):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 300)) * np.exp(-np.arange(300) / decay)
    matrix = x.T @ x / 900
    values, vectors = whitening.leading_eigenpairs(lambda q: matrix @ q, 300, 20)
    wanted, axes = decomposed(matrix, 20)
    assert np.allclose(values, wanted, rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes).sum(axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_given_embeddings(spark, dataset):
    rows = [r for r in spark.read.parquet(f"{data_dir(dataset)}/embeddings.parquet").collect()
            if r.embedding is not None and all(e is not None and np.isfinite(e) for e in r.embedding)]
    steps = np.floor(64 * np.array([r.embedding for r in rows], dtype=float)).astype(np.int64) + 1_000_000
    n, sums = len(steps), steps.sum(axis=0)
    centred = steps - sums / n
    values, axes = decomposed(centred.T @ centred / n, 32)
    white = centred @ axes / np.sqrt(values)
    got = whitening.whitened_embeddings(spark, data_dir(dataset)).toPandas()
    assert set(got.n) == {n} and len(got) == 32 * n and got.identity_error.max() <= 1e-10
    assert got.dtypes.astype(str).tolist() == ["int64", "int32", "int64", "int64", "float64", "float64", "float64"]
    found = {c: g for c, g in got.groupby("component")}
    wanted_deviation = sorted(zip((r.vec_id for r in rows), ((n * steps - sums) ** 2).sum(axis=1).tolist()))
    for component in range(1, 33):
        part, own = found[component], white[:, component - 1]
        assert sorted(zip(part.vec_id, part.deviation)) == wanted_deviation
        assert np.allclose(part.explained, values[component - 1] * n / (centred ** 2).sum(), rtol=1e-10)
        # either sign, the same for all rows
        pairs = [np.array(sorted(zip(part.vec_id, part.whitened * sign))) for sign in (1, -1)]
        wanted = np.array(sorted(zip((r.vec_id for r in rows), own)))
        assert min(np.abs(p - wanted).max() for p in pairs) < 1e-8


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 2.0], 5), (1, [1.0, 0.0, 2.0], 5), (2, [0.0, 1.0, 2.0], 5), (None, [1.0, 1.0, 2.0], 5),
            (3, None, 5), (4, [None, 1.0, 2.0], 5), (5, [nan, 1.0, 2.0], 5), (6, [1.0, -inf, 2.0], 5)]
    schema = "vec_id long, embedding array<double>, steps int"
    got = whitening.whiten(spark.createDataFrame(rows, schema)).collect()
    # the third dimension never varies, so only two components can be scaled
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [
        (0, 1, 4), (0, 2, 4), (1, 1, 4), (1, 1, 4), (1, 2, 4), (1, 2, 4), (2, 1, 4), (2, 2, 4)]
    assert max(r.identity_error for r in got) < 1e-12
    for same in ([], rows[:2]):
        assert whitening.whiten(spark.createDataFrame(same, schema)).collect() == []
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 2.0], 0)], schema))
