import numpy as np
import pytest
from pyspark.sql import functions as F

from pmcast.llm import whitening


@pytest.mark.parametrize("size,rank", [(1, 1), (5, 2), (30, 30), (64, 3)])
def test_leading_pairs_equal_dense_solver(size, rank):
    draw = np.random.default_rng(size)
    rows = draw.standard_normal((200, rank)) @ draw.standard_normal((rank, size))
    matrix = np.atleast_2d(np.cov(rows.T, bias=True))
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    wanted = np.linalg.eigvalsh(matrix)[::-1][: min(4, rank)]
    assert len(values) == min(4, rank)
    assert np.allclose(values, wanted, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * matrix.trace()


def test_equal_eigenvalues_and_inertia():
    values, vectors = whitening.leading_eigenpairs(np.diag([5.0, 3, 3, 3, 3, 1]), 3)
    assert np.allclose(values, [5, 3, 3]) and np.allclose(vectors.T @ vectors, np.eye(3))
    matrix = np.array([[0.0, 2, 0], [2, 0, 0], [0, 0, -1]])
    assert [whitening.eigenvalues_above(matrix, b) for b in (-3, -1.5, 0, 1.9, 2.1)] == [3, 2, 1, 1, 0]


def test_whitened_rows_equal_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 8)) * np.arange(1, 9) / 4).astype(float)
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    rows += [(0, vectors[0].tolist(), 0.5)] * 200  # copies don't move the covariance
    rows += [(None, vectors[1].tolist(), 0.5), (900, None, 0.5), (901, [None] * 8, 0.5), (902, [float("nan")] * 8, 0.5), (903, [1.0], 0.5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n double").repartition(7)
    found = whitening.whiten(df).orderBy("vec_id", "component").collect()
    x = np.floor(256 * vectors)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - x.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    assert len(found) == 4 * 501
    assert {r.vec_id for r in found} == {None, *range(300)}
    whole = [[int(e) for e in row] for row in x]
    sums = [sum(c) for c in zip(*whole, strict=True)]
    for r in found:
        i = 1 if r.vec_id is None else r.vec_id
        assert abs(abs(r.whitened) - abs(white[i, r.component - 1])) < 1e-9
        assert r.deviation == sum((300 * e - s) ** 2 for e, s in zip(whole[i], sums, strict=True))
        assert r.n == 300 and r.identity_error < 1e-10
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12


def test_large_entries_stay_exact_and_little_input_gives_nothing(spark):
    df = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [0.0, 5.0])], "vec_id long, embedding array<double>")
    first = whitening.whiten(df).where("vec_id = 1").first()
    sums = [0, 256 * 6]
    assert first.deviation == (3 * 256 * 10**12 - sums[0]) ** 2 + sums[1] ** 2
    assert whitening.whiten(df.where("vec_id = 1")).count() == 0
    assert whitening.whiten(df.where(F.lit(False))).count() == 0
