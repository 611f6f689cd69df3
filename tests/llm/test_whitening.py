"""Whitening against a plain version in floating point, and its exact arithmetic by itself."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import whitening


def plain(vectors, number):
    """(explained shares, whitened rows) by the usual eigenvalue routine."""
    away = vectors - vectors.mean(axis=0)
    values, columns = np.linalg.eigh(away.T @ away / len(away))
    order = np.argsort(-values)[: min(number, int((values > 1e-9 * values.max()).sum()))]
    return values[order] / values.sum(), away @ columns[:, order] / np.sqrt(values[order])


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, component string, n int")


@pytest.mark.parametrize("offset", [0, 10**6, 10**12])
def test_whitened_vectors_equal_a_plain_version(spark, offset):
    rng = np.random.default_rng(1)
    numbers = rng.integers(-60, 60, (80, 6)) @ np.diag([1, 2, 3, 4, 5, 0]) + rng.integers(0, 2, (80, 1))
    numbers[40:45] = numbers[3]  # repeated vectors count each time
    odd = [(900, None), (901, [1, 2, None, 4, 5, 6]), (902, [7, 8]), (903, []), (904, [None] * 6)]
    rows = [(i if i % 9 else None, (v + offset).tolist(), "x", 1) for i, v in enumerate(numbers)]
    vectors = table(spark, rows + [(i, v, "x", 1) for i, v in odd]).repartition(3)
    fit = whitening.fit_whitening(vectors, 4)
    shares, white = plain(numbers.astype(float), 4)
    assert fit.rows == 80 and np.allclose(fit.explained, shares, rtol=1e-9)
    assert whitening.identity_error(vectors, fit) < 1e-9

    got = whitening.whiten(vectors, fit).collect()
    assert len(got) == 80 * 4 and {r.component for r in got} == {1, 2, 3, 4}
    by_row = {}
    for r in got:
        by_row.setdefault(r.vec_id, {})[r.component] = r.whitened
    signs = {c: np.sign(by_row[1][c] * white[1, c - 1]) for c in (1, 2, 3, 4)}
    for i in (i for i in range(80) if i % 9):
        assert np.allclose([by_row[i][c] * signs[c] for c in (1, 2, 3, 4)], white[i], atol=1e-7)
    sums = [sum(int(v) + offset for v in column) for column in numbers.T]
    deviations = {r.vec_id: r.deviation for r in got}
    assert deviations[10] == sum((80 * (int(v) + offset) - s) ** 2 for v, s in zip(numbers[10], sums, strict=True))


def test_nothing_to_whiten(spark):
    empty = table(spark, [])
    assert whitening.fit_whitening(empty, 3) is None
    assert whitening.whiten(empty, None).collect() == []
    alike = table(spark, [(i, [3, 4], "", 0) for i in range(5)])
    fit = whitening.fit_whitening(alike, 3)
    assert fit.rows == 5 and whitening.whiten(alike, fit).collect() == [] and whitening.identity_error(alike, fit) == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    far = table(spark, [(i, [i * 2**40, 1 - i], "", 0) for i in range(3)])
    fit = whitening.fit_whitening(far, 1)
    assert {r.vec_id: r.deviation for r in whitening.whiten(far, fit).collect()} == {0: None, 1: 0, 2: None}


def test_polynomial_and_roots_are_exact():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 7):
        factor = rng.integers(-10**6, 10**6, (size + 2, size)).astype(object)
        matrix = factor.T.dot(factor)
        # Newton's sums: the traces of powers give the same coefficients.
        powers, traces, expected = matrix, [], [1]
        for k in range(1, size + 1):
            traces.append(int(np.trace(powers)))
            powers = powers.dot(matrix)
            expected.append(-sum(expected[k - i] * traces[i - 1] for i in range(1, k + 1)) // k)
        assert whitening.characteristic_polynomial(matrix) == expected[::-1]


def test_equal_roots_keep_their_whole_space():
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], dtype=object)  # 3 times an orthogonal matrix
    matrix = turn.dot(np.diag([5, 5, 2]).astype(object)).dot(turn.T)
    roots = whitening.largest_roots(whitening.characteristic_polynomial(matrix), 100, 3)
    assert roots == [(45 << 100, 2), (18 << 100, 1)]
    shifted = matrix * (1 << 100) - np.eye(3, dtype=int).astype(object) * roots[0][0]
    basis = whitening.null_space(shifted, 2, whitening.PRECISION)
    assert np.allclose(matrix.astype(float) @ basis, 45 * basis) and np.allclose(basis.T @ basis, np.eye(2))


def test_products_of_large_numbers_are_exact():
    numbers = np.random.default_rng(3).integers(-(2**61), 2**61, (50, 3))
    assert (whitening.exact_products(numbers, numbers) == numbers.astype(object).T.dot(numbers.astype(object))).all()


def test_query_takes_components_in_64ths(spark, tmp_path):
    from tablekit.llm.queries import whitened_vectors

    rng = np.random.default_rng(4)
    numbers = rng.normal(size=(60, 5)).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(numbers)] + [(98, [float("nan")] * 5, 0), (99, [float("inf"), 0.0, 0.0, 0.0, 0.0], 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_vectors(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    whole = np.floor(numbers.astype(float) * 64)
    shares, white = plain(whole, 32)
    assert len(got) == 60 * 5 and {r.n for r in got} == {60} and got[0].identity_error < 1e-9
    assert np.allclose([r.explained for r in got[:5]], shares)
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(white.ravel()), atol=1e-8)
    away = 60 * whole - whole.sum(axis=0)
    assert [r.deviation for r in got[::5]] == (away**2).sum(axis=1).astype(int).tolist()
    assert whitened_vectors(spark, str(tmp_path)).select(F.count_distinct("vec_id")).first()[0] == 60
