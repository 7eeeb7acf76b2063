"""The singular value solver against NumPy's, and whitening against its definition."""

from __future__ import annotations

import numpy as np
import pytest

from bidlab.llm.bidiagonal import bidiagonal, right_vectors, squared_singular_values
from bidlab.llm.whitening import _offsets, whiten

SCHEMA = "vec_id long, embedding array<float>"
RNG = np.random.default_rng(3)
ROTATION = np.linalg.qr(RNG.normal(size=(24, 24)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        RNG.normal(size=(40, 40)),
        np.eye(9),
        np.array([[3.0]]),
        np.pad(RNG.normal(size=(4, 20)), ((0, 16), (0, 0))),
        ROTATION @ np.diag([5.0] * 8 + [5 - 1e-9] * 8 + [1.0] * 8) @ ROTATION.T,
        np.diag(10.0 ** -np.arange(8)) @ RNG.normal(size=(8, 8)),
        np.zeros((3, 3)),
    ],
    ids=["any", "equal", "single", "few rows", "clusters", "graded", "zero"],
)
def test_singular_values_and_vectors(matrix):
    diagonal, above, right = bidiagonal(matrix)
    squares = squared_singular_values(diagonal, above)
    assert np.allclose(np.sqrt(squares), np.linalg.svd(matrix)[1], atol=1e-13)
    kept = squares[squares > 1e-20 * max(squares[0], 1e-300)]
    vectors = right @ right_vectors(diagonal, above, kept)
    assert np.allclose(vectors.T @ vectors, np.eye(len(kept)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * kept, atol=1e-10)


def test_offsets_are_exact_beyond_64_bits():
    x = np.array([[2**40, 5], [3, 2**55]])
    n, sums = 10**9, [17, 2**60]
    assert _offsets(x, n, sums).tolist() == [[n * int(v) - s for v, s in zip(row, sums)] for row in x]
    small = _offsets(x % 100, 7, [300, 4])
    assert small.dtype == np.int64 and small.tolist() == [[7 * int(v) - s for v, s in zip(row, [300, 4])] for row in x % 100]


def test_whitening(spark):
    """Made-up vectors in six dimensions, with repeated and unusable rows between them."""
    vectors = (RNG.normal(size=(300, 6)) @ RNG.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(300 + i, vectors[0].tolist()) for i in range(100)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], SCHEMA).repartition(4)
    got = whiten(df, components=4).toPandas()

    x = np.floor(64 * np.array([v for _, v in rows], float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(400)) and table.columns.tolist() == [1, 2, 3, 4]
    signs = np.sign(table.to_numpy()[0] * expected[0])
    assert np.allclose(table.to_numpy(), expected * signs, atol=1e-8)
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(first.explained, variances[-1] / variances.sum()) and set(got.n) == {n}
    assert got.identity_error.max() < 1e-9


def test_components_without_variance_have_no_coordinates(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 3.0]), (None, [1.0, 3.0])], SCHEMA)
    got = sorted(map(tuple, whiten(df).select("vec_id", "component", "whitened", "explained").collect()), key=str)
    assert [(i, c, None if w is None else abs(round(w, 9)), e) for i, c, w, e in got] == [
        (1, 1, 1.0, 1.0), (1, 1, 1.0, 1.0), (1, 2, None, 0.0), (1, 2, None, 0.0), (None, 1, 1.0, 1.0), (None, 2, None, 0.0),
    ]


def test_equal_and_missing_vectors(spark):
    equal = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in equal] == [(1, 0, None, None)] * 4
    assert whiten(spark.createDataFrame([(1, None)], SCHEMA)).count() == 0
