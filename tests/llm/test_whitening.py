"""Whitened vectors against the same sums in numpy."""

import numpy as np
import pytest

from plaudit.llm import queries, whitening

COLUMNS = "vec_id long, embedding array<float>, row string, x int"


def vectors():
    """Correlated vectors with copies; one dimension is constant."""
    rng = np.random.default_rng(3)
    made = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    made[:, 4] = 0.5
    return np.float32(np.concatenate([made, made[:40], np.repeat(made[:1], 200, axis=0)]))


def expected(made, components):
    x = np.floor(64 * np.float64(made)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-variances)[:components]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ directions[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


@pytest.mark.parametrize("matrix_rows", [1 << 30, 130])  # one matrix, and several
def test_equals_numpy(spark, scratch, monkeypatch, matrix_rows):
    monkeypatch.setattr(whitening, "MATRIX_ROWS", matrix_rows)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 32)
    made = vectors()
    bad = [None, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [-float("inf")] + [0.0] * 5, [1.0] * 3, []]
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(made)] + [(10_000 + i, v, "a", 1) for i, v in enumerate(bad)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/embeddings.parquet")
    found = sorted(queries.whitened_embeddings(spark, scratch, components=4).collect())
    assert [(r.vec_id, r.component) for r in found] == [(i, k) for i in range(len(made)) for k in range(1, 5)]
    n, deviation, whitened, explained = expected(made, 4)
    assert {r.n for r in found} == {n} and n == 300
    assert [r.deviation for r in found] == np.repeat(deviation, 4).tolist()
    got = np.array([r.whitened for r in found]).reshape(-1, 4)
    got *= np.sign((got * whitened).sum(axis=0))  # a component may point either way
    np.testing.assert_allclose(got, whitened, atol=1e-8)
    np.testing.assert_allclose([r.explained for r in found[:4]], explained, rtol=1e-9)
    assert found[0].identity_error < 1e-9


def test_without_variance(spark):
    schema = "id long, x array<long>"
    same = whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (2, [3, 4]), (3, None)], schema), "id", "x").collect()
    assert sorted((r.id, r.whitened, r.n, int(r.deviation)) for r in same) == [(1, [], 1, 0), (2, [], 1, 0), (2, [], 1, 0)]
    assert whitening.whiten(spark.createDataFrame([], schema), "id", "x").collect() == []
