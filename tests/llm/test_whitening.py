"""Whitening against numpy's eigenvectors, and the solver on awkward matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetqc.llm import whitening
from fleetqc.llm.bidiagonal import right_singular

RNG = np.random.default_rng(7)


def orthogonal(n):
    return np.linalg.qr(RNG.normal(size=(n, n)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        RNG.normal(size=(1, 1)),
        RNG.normal(size=(50, 50)),
        np.eye(9),
        np.diag([3.0, 3, 3, 1, 0, 0]),
        np.zeros((4, 4)),
        np.vstack((RNG.normal(size=(3, 20)), np.zeros((17, 20)))),
        orthogonal(30) * np.array([5.0] * 10 + [4.9999999] * 10 + [1.0] * 10) @ orthogonal(30),
        orthogonal(20) * np.logspace(0, -9, 20) @ orthogonal(20),
    ],
)
def test_solver_matches_numpy(matrix):
    squares, vectors = right_singular(matrix, 8)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    size = max(expected[0], 1e-300)
    assert np.abs(squares - expected).max() <= 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max(initial=0) < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares[: vectors.shape[1]]).max(initial=0) < 1e-12 * size
    assert vectors.shape[1] == min(8, int((expected > 1e-25 * size).sum()) if expected[0] else 0)


def test_whitened_vectors_match_numpy_far_from_the_origin(spark):
    rows = np.floor(RNG.normal(size=(700, 12)) @ np.diag(np.arange(1.0, 13)) * 100).astype(int) + 10**7
    data = [(i, [int(x) for x in r], "x") for i, r in enumerate(rows)]
    vectors = spark.createDataFrame([*data, (900, None, "x"), (901, [None] * 12, "x")], "vec_id long, embedding array<long>, whitened string").repartition(40)
    model = whitening.fit(vectors, components=5)
    centred = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    expected = centred @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = whitening.whiten(vectors, model).withColumn("apart", whitening.scaled_distance(F.col("embedding"), model)).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(700))
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(expected), atol=1e-9)
    assert whitening.identity_error(vectors, model) < 1e-12
    assert np.isclose(model.total, np.trace(np.cov(rows.T, bias=True)), rtol=1e-12)
    sums = [int(s) for s in rows.sum(axis=0)]
    assert [r.apart for r in got] == [sum((700 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in rows]


def test_incomplete_constant_missing_and_unequal_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    odd = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [None, 1.0]), (6, None)]
    vectors = spark.createDataFrame(odd, schema)
    model = whitening.fit(vectors, components=2)
    assert model.n == 3 and model.directions.shape == (2, 1)
    assert sorted(r.vec_id for r in whitening.whiten(vectors, model).collect()) == [1, 1, 2]
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = whitening.fit(same, components=2)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[], []] and whitening.identity_error(same, model) == 0
    model = whitening.fit(vectors.limit(0), components=2)
    assert model.n == 0 and whitening.whiten(vectors.limit(0), model).count() == 0
    with pytest.raises(ValueError, match="unequal length"):
        whitening.fit(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema), components=1)
