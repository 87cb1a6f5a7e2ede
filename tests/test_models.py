"""Model fits from distributed sufficient statistics, checked against plain
numpy computed row by row on small built inputs, and against held-out
accuracy where no closed form exists."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from matchlake.functions.labels import AWAY_WIN, DRAW, HOME_WIN
from matchlake.models.data import ModelData

CLASSES = [HOME_WIN, DRAW, AWAY_WIN]


def built_rows(spark, n=240, p=4, seed=0, separable=False):
    """Random feature rows with a result class; class means differ so that the
    class can be learned. A constant column is included on purpose."""
    rng = np.random.default_rng(seed)
    y = rng.choice(CLASSES, size=n, p=[0.45, 0.25, 0.30])
    shift = {HOME_WIN: -1.0, DRAW: 0.0, AWAY_WIN: 1.0}
    gap = 4.0 if separable else 0.7
    x = rng.normal(size=(n, p)) + np.array([shift[c] * gap for c in y])[:, None] * \
        np.linspace(1.0, 0.2, p)[None, :]
    x[:, -1] = 2.5
    goals = np.clip(np.round(2.5 + x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=n)), 0, None)
    pdf = pd.DataFrame({"match_id": np.arange(n, dtype="int64"), "result": y.astype("int32"),
                        "total_score": goals.astype("int32"), "x": list(x)})
    return spark.createDataFrame(pdf), x, y, goals


def _lda_numpy(x, y):
    """Shrunk LDA computed directly from the rows."""
    classes = sorted(set(y.tolist()))
    n, p = x.shape
    sigma = np.zeros((p, p))
    means = []
    for k in classes:
        xk = x[y == k]
        mk = xk.mean(axis=0)
        sk = xk.std(axis=0)
        sk = np.where(sk > 0, sk, 1.0)
        z = (xk - mk) / sk
        emp = z.T @ z / len(z)
        mu = np.trace(emp) / p
        delta = ((emp - mu * np.eye(p)) ** 2).sum() / p
        z2 = z ** 2
        beta = ((z2.T @ z2).sum() / len(z) - (emp ** 2).sum()) / (p * len(z))
        shrink = 0.0 if min(beta, delta) <= 0 else min(beta, delta) / delta
        cov = (1 - shrink) * emp + shrink * mu * np.eye(p)
        sigma += len(xk) / n * np.outer(sk, sk) * cov
        means.append(mk)
    means = np.array(means)
    inv = np.linalg.pinv(sigma)
    scores = x @ inv @ means.T - 0.5 * np.einsum("kp,pq,kq->k", means, inv, means) + \
        np.log([np.mean(y == k) for k in classes])
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return classes, e / e.sum(axis=1, keepdims=True)


def _model_data(df) -> ModelData:
    rows = df.withColumn("features", array_to_vector("x"))
    train = rows.where(F.col("match_id") % 4 != 0)
    test = rows.where(F.col("match_id") % 4 == 0)
    return ModelData(rows, train, test, ["a", "b", "c", "d"], train.count(), 8)


def test_first_rounds_equal_a_shorter_fit(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor

    from matchlake.models.trees import first_rounds

    x = np.random.default_rng(5).normal(size=(200, 4))
    rows = spark.createDataFrame([([*map(float, v)], float(v[0] + v[1] ** 2 > 1)) for v in x], "x array<double>, y double")
    rows = rows.withColumn("features", array_to_vector("x")).repartition(2).checkpoint()
    for kind in (GBTClassifier, GBTRegressor):
        settings = {"labelCol": "y", "seed": 3, "subsamplingRate": 0.7, "featureSubsetStrategy": "0.7", "maxDepth": 2}
        long, short = (kind(maxIter=n, **settings).fit(rows) for n in (12, 5))
        got, want = ([r["prediction"] for r in m.transform(rows).collect()] for m in (first_rounds(long, 5), short))
        np.testing.assert_allclose(got, want)
