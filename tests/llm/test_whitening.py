"""Whitening against an eigendecomposition of the covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickcast.llm.whitening import fit_whitening, fixed_point, whitened_embeddings, with_whitened


def _components(rows, k=4):
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    return values[::-1][:k], vectors[:, ::-1][:, :k]


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 9)) * [900, 300, 100, 40, 20, 3, 1, 0.1, 0] + 5000  # the last column never changes
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, v array<double>").repartition(5)
    model, error = fit_whitening(table, "v")
    values, vectors = _components(rows)
    assert error < 1e-9 and np.allclose(model.variances, values, rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors).sum(axis=0)), 1)
    assert model.total_variance == pytest.approx(np.trace(np.cov(rows.T, bias=True)))
    white = np.array([r[0] for r in with_whitened(table, "v", model).select("whitened").collect()])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)


def test_tables_with_little_variance(spark):
    schema = "v array<double>, whitened int"
    empty, _ = fit_whitening(spark.createDataFrame([], schema), "v")
    equal, _ = fit_whitening(spark.createDataFrame([([1.0, 2.0], 0)] * 3, schema), "v")
    assert empty.components.shape[1] == equal.components.shape[1] == 0
    short = spark.createDataFrame([([1.0, 2.0], 0), ([3.0], 0), ([], 0), (None, 0)], schema)  # all but one on a line
    model, error = fit_whitening(short.where("v is not null"), "v")
    assert model.components.shape == (2, 2) and error < 1e-9
    assert [r[0] is None for r in with_whitened(short, "v", model).select("whitened").collect()] == [False, False, False, True]


def test_fixed_point_drops_vectors_with_odd_entries(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("-inf")],), ([None, 1.0],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"))).collect()]
    assert got == [[128, -1], None, None, None, None, []]


def test_embeddings_weigh_once_however_often_they_occur(spark, data_root):
    folder = f"{data_root}/odd"
    kept = [(r.vec_id, np.floor(np.array(r.embedding, np.float64) * 256).astype(np.int64))
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    fit = np.unique(np.array([x for _, x in kept]), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = _components(fit.astype(float))
    got = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, folder).collect()}
    assert len(got) == 4 * len({i for i, _ in kept})
    signs = {}
    for vec_id, x in kept:
        white = (x - sums / n) @ vectors / np.sqrt(values)
        for c in range(4):
            r = got[vec_id, c + 1]
            sign = signs.setdefault(c, np.sign(r.whitened * white[c]))
            assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
            assert r.whitened * sign == pytest.approx(white[c], abs=1e-8) and r.identity_error < 1e-8
            assert r.explained == pytest.approx(values[c] / np.trace(np.cov(fit.T, bias=True)))
