"""Model fits against independent computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F


def newton_logistic(X, y, w, C=1.0, iters=50):
    """Minimise C * sum w*logloss + 0.5*|beta|^2 (intercept unpenalised)."""
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = C * Xb.T @ (w * (p - y)) + pen @ beta
        hess = C * (Xb * (w * p * (1 - p))[:, None]).T @ Xb + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.fixture(scope="module")
def small_train(spark):
    rng = np.random.default_rng(3)
    n = 600
    a = rng.normal(size=n)
    b = rng.normal(size=n)
    c = rng.integers(0, 3, size=n).astype(float)
    z = 0.8 * a - 1.2 * b + 0.5 * (c == 2) - 0.7
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(float(x1), float(x2), float(x3), int(t)) for x1, x2, x3, t in zip(a, b, c, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, label int")


def test_train_end_equals_the_train_row_count(spark, sf001):
    from scorewright.plans import modeling
    p = modeling.prepare(spark, sf001)
    assert p.train_end == p.rows.where(F.col("split") == "train").count()
    assert p.n_rows == p.rows.count()
