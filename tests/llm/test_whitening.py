"""Whitened embeddings against a plain computation in floating point and exact integers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeflowkit.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("spread", [1.0, 3e5])
def test_components_equal_those_of_the_covariance(spark, spread):
    r = np.random.default_rng(5)
    c = (r.normal(size=(700, 6)) * [5, 4, 3, 2, 1, 0.5] * spread).astype(np.float32)
    bad = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [-2.0 ** 31] * 6]
    got = whitening.whiten(frame(spark, c.tolist() + bad), 4).toPandas()
    x = np.floor(c.astype(float) * 1024).astype(np.int64).astype(object) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    expected = ((x - total / n).astype(float) @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    placed = got.pivot(index="vec_id", columns="component", values="whitened")
    assert placed.index.tolist() == list(range(n)) and placed.columns.tolist() == [1, 2, 3, 4]
    assert np.allclose(np.abs(placed.to_numpy()), np.abs(expected), atol=1e-6)
    assert np.allclose(got[got.vec_id == 0].explained, values[::-1][:4] / values.sum())
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    exact = ((n * x - total) ** 2).sum(axis=1)
    apart = got[got.component == 1].set_index("vec_id").deviation
    assert [None if np.isnan(apart[i]) else int(apart[i]) for i in range(n)] == [
        None if e >= 1 << 63 else pytest.approx(e, rel=1e-15) for e in exact]


def test_bit_planes_give_exact_sums():
    r = np.random.default_rng(2)
    for rows, low, high in ((1, 5, 6), (64, -3, 4), (130, 99_000, 101_000), (90, -(1 << 40), 1 << 40)):
        x = r.integers(low, high, (rows, 5))
        total, products = whitening.sums_of_products(x)
        whole = x.astype(object)
        assert (total == whole.sum(axis=0)).all() and (products == whole.T @ whole).all()


def test_vectors_that_do_not_vary(spark):
    same = whitening.whiten(frame(spark, [[1.0, 2.0]] * 5), 8)
    assert [tuple(x) for x in same.select("component", "deviation", F.expr("isnan(whitened) or whitened is null")).distinct()
            .orderBy("component").collect()] == [(1, 0, True), (2, 0, True)]
    assert whitening.whiten(frame(spark, [None, []]), 8).collect() == []
