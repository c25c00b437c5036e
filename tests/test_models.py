"""Split sizes, standardisation, the logistic optimum, MARS pieces and raw-file parsing."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from carecost.operators import models


# ---------------------------------------------------------------- split


def test_test_quotas_largest_remainder():
    assert models.test_quotas({0: 1800, 1: 200}) == {0: 450, 1: 50}
    # n_test = ceil(0.25·7) = 2; shares 1.428… and 0.571… → remainders go to label 1 first.
    assert models.test_quotas({0: 5, 1: 2}) == {0: 1, 1: 1}
    # equal remainders go to the lower label
    assert models.test_quotas({0: 2, 1: 2}) == {0: 1, 1: 0}


def test_stratified_split_sizes_and_stability(spark):
    rows = [(f"m{i:04d}", int(i % 10 == 0)) for i in range(1001)]
    labels = spark.createDataFrame(rows, "member_id string, label int")
    a = {r["member_id"]: r["split"] for r in models.stratified_split(labels).collect()}
    b = {r["member_id"]: r["split"] for r in models.stratified_split(labels.repartition(7)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.25 * 1001)
    pos_test = sum(1 for (m, y) in rows if y == 1 and a[m] == "test")
    assert pos_test == models.test_quotas({0: 900, 1: 101})[1]


# ---------------------------------------------------------------- standardise and logistic


def _toy_rows(spark, n=600, width=4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) * [1.0, 10.0, 0.1, 3.0] + [0.0, 5.0, 1.0, -2.0]
    z = 0.8 * x[:, 0] - 0.05 * x[:, 1] + 2.0 * x[:, 2] - 1.0
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(float)
    rows = [(f"m{i}", [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "member_id string, features array<double>, label double"), x, y


def test_standardize_population_deviation(spark):
    df, x, _ = _toy_rows(spark)
    means, scales = models.feature_stats(df, width=4)
    assert means == pytest.approx(list(x.mean(axis=0)))
    assert scales == pytest.approx(list(x.std(axis=0)))


def _newton(x, y, iters=50):
    """Minimise ½‖w‖² + Σ log-loss with an unpenalised intercept."""
    a = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (p - y) + pen @ beta
        hess = (a * (p * (1 - p))[:, None]).T @ a + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_reaches_the_unique_optimum(spark):
    df, x, y = _toy_rows(spark)
    intercept, weights = models.fit_logistic(df, "features")
    beta = _newton(x, y)
    assert [intercept, *weights] == pytest.approx(list(beta), rel=1e-8, abs=1e-9)


def test_predicted_class_half_goes_to_zero(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (None,)], "p double")
    assert [r[0] for r in df.select(models.predicted_class(F.col("p"))).collect()] == [0, 1, None]


# ---------------------------------------------------------------- MARS


@pytest.fixture(scope="module")
def mars_rows(spark):
    rows = []
    for i in range(1001):
        y = max(0.0, i - 500) / 500 + 0.01 * (-1) ** (i // 2)
        rows.append(([float(i), float(i % 2), float(i % 25 == 0), 7.0], y))
    return spark.createDataFrame(rows, "features array<double>, label double")


# ---------------------------------------------------------------- raw claim files
