"""Whitening against numpy's own solver, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ridewise.llm import whitening


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-12, 40), np.ones(12), np.array([3.0, 3.0, 3.0, 1.0, 1.0, 1e-9, 0.0, 0.0]),
    np.linspace(1, 1 + 1e-9, 20), np.array([2.0]), np.array([5.0, 0.0])])
def test_directions_are_eigenvectors(values):
    rng = np.random.default_rng(len(values))
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    r = np.linalg.qr(np.sqrt(values)[:, None] * turn.T, mode="r")
    found, directions = whitening.principal_directions(r, len(values))
    real = np.sort(values[values > 0])[::-1]
    assert len(found) == len(real)
    np.testing.assert_allclose(np.sqrt(found), np.sqrt(real), rtol=1e-9, atol=1e-15)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(found)), atol=1e-9)
    np.testing.assert_allclose(r.T @ (r @ directions), directions * found, atol=1e-13 * values.max())


def test_whitened_vectors_equal_plain_computation(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(900, 20)) @ rng.normal(size=(20, 20))
    vectors = [list(map(float, v)) for v in base] + [list(map(float, base[0]))] * 700
    vectors += [None, [], [1.0, None] * 10, [math.nan] + [0.0] * 19, [math.inf] + [0.0] * 19, [1.0, 2.0], [1e30] + [0.0] * 19]
    rows = [(i if i != 5 else None, v, 7) for i, v in enumerate(vectors[:-1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(40)
    found = whitening.whiten(frame).toPandas()
    x = np.array([np.floor(64 * np.float32(v).astype(float)) + 1_000_000 for v in vectors[:1600]])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    assert len(found) == 1600 * 16 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(values)[::-1][:16]
    found = found[found.vec_id.notna()].sort_values(["vec_id", "component"])
    kept = [i for i in range(1600) if i != 5]
    want = ((x - total / n) @ axes[:, order] / np.sqrt(values[order]))[kept]
    got = found.whitened.to_numpy().reshape(-1, 16)
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert found.deviation.tolist()[::16] == [int(v) for v in ((n * x - total) ** 2).sum(axis=1)[kept]]
    np.testing.assert_allclose(found.explained.to_numpy()[:16], values[order] / values.sum(), rtol=1e-9)


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    pair = whitening.whiten(spark.createDataFrame([(1, [0.0, 5.0]), (2, [1.0, 5.0]), (3, [1e30, 5.0])], schema)).collect()
    assert {(r["vec_id"], r["component"]) for r in pair} == {(1, 1), (2, 1), (3, 1)}
    assert all(r["deviation"] is None for r in pair if r["vec_id"] == 3)
