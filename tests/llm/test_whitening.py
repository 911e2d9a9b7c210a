import math

import numpy as np
import pytest

from ecoledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string, weight int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", "own", 0) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_components_equal_a_dense_computation(spark, weigh_copies):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [1.0] * 5 + [None], [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0], []]
    vectors = base + base[:50] * 3 + odd
    found = {r.vec_id: r for r in whitening.whiten(table(spark, vectors), weigh_copies=weigh_copies).collect()}
    assert set(found) == set(range(450))

    x = np.floor(np.array(vectors[:450], np.float64) * 256).astype(np.int64)
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    got = np.array([found[i].whitened for i in range(450)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(np.abs((got * expected).sum(axis=0)), (expected ** 2).sum(axis=0))
    assert [found[i].deviation for i in range(450)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, values[:4] / values.sum())
    assert {r.n for r in found.values()} == {n} and found[0].identity_error < 1e-9


def test_vectors_without_variance(spark):
    flat = whitening.whiten(table(spark, [[1.0, 2.0]] * 5)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in flat] == [(1, 0, [], [])] * 5
    line = whitening.whiten(table(spark, [[float(i), 0.0] for i in range(5)])).collect()
    assert all(len(r.whitened) == 1 and math.isclose(r.explained[0], 1) for r in line)
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [None, [None]])).collect() == []
