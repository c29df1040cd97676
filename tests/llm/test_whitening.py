"""Whitening against the eigenvectors of the covariance, and its defined results on degenerate tables."""

import numpy as np
import pytest

from strata.llm import whitening

VECTORS = "vec_id long, vector array<long>, n int"


def fitted(spark, rows, k):
    df = spark.createDataFrame([(i, None if v is None else [int(x) for x in v], 0) for i, v in enumerate(rows)], VECTORS).repartition(3)
    fit = whitening.fit_whitening(df, k)
    found = whitening.with_whitened(df, fit).orderBy("vec_id").collect()
    return df, fit, [r.whitened for r in found]


def test_equals_eigenvectors_of_the_covariance(spark):
    pick = np.random.default_rng(4)
    rows = (pick.normal(size=(400, 6)) * [900, 300, 90, 30, 9, 3] @ np.linalg.qr(pick.normal(size=(6, 6)))[0]).round() + 1_000_000
    rows[7] = rows[8]
    df, fit, found = fitted(spark, [*rows, None], 4)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    got = np.array(found[:400])
    assert found[400] is None and fit.n == 400
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    np.testing.assert_allclose(fit.variances / fit.total_variance, values[:1:-1] / values.sum(), rtol=1e-9)
    assert whitening.identity_error(df, fit) < 1e-9


def test_columns_that_depend_on_each_other_give_fewer_components(spark):
    pick = np.random.default_rng(5)
    a, b = pick.integers(-99, 99, (2, 300))
    df, fit, found = fitted(spark, np.stack([a, b, a + b, 2 * a, 0 * a + 5], axis=1), 5)
    assert len(fit.variances) == 2 and np.shape(found) == (300, 2)
    assert whitening.identity_error(df, fit) < 1e-9


@pytest.mark.parametrize("rows", [[], [None], [[3, 4]], [[3, 4]] * 5, [[]]])
def test_no_variance_gives_no_components(spark, rows):
    _, fit, found = fitted(spark, rows, 3)
    assert fit.directions.shape[1] == 0 and found == [None if r is None else [] for r in rows]


def test_shorter_vectors_are_filled_up(spark):
    full, short = [[1, 2, 0], [5, 0, 0], [2, 9, 4]], [[1, 2], [5], [2, 9, 4]]
    assert fitted(spark, full, 3)[2] == fitted(spark, short, 3)[2]
