"""Linear models for many penalties, and the vectors that models are trained on."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler

from lathe.models import elastic_net


def table(spark, x, y):
    names = [f"x{i}" for i in range(x.shape[1])]
    frame = spark.createDataFrame([(*map(float, row), float(label)) for row, label in zip(x, y)], [*names, "label"]).repartition(3)
    return VectorAssembler(inputCols=names, outputCol="features").transform(frame)


def test_all_penalties_share_a_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    level = rng.integers(0, 3, 600)
    x = np.column_stack([rng.normal(size=(600, 2)), level[:, None] == np.arange(3)])
    y = rng.random(600) < 1 / (1 + np.exp(-(1.5 * x[:, 0] + x[:, 3] - 1)))
    settings = [(0.0001, 0.0), (0.001, 1.0), (0.01, 0.5), (0.1, 1.0), (10.0, 1.0)]
    passes, real = [], elastic_net.summed
    monkeypatch.setattr(elastic_net, "summed", lambda *a: passes.append(1) or real(*a))
    found = elastic_net.fit_penalties(table(spark, x, y), "label", settings)
    assert len(passes) <= 12
    for (penalty, share), w in zip(settings, found):
        slope = x.T @ (1 / (1 + np.exp(-(x @ w[:-1] + w[-1]))) - y) / len(y) + penalty * (1 - share) * w[:-1]
        # At the minimum, the slope is balanced by the penalty, or smaller where the weight is 0.
        l1 = penalty * share
        assert np.all(np.where(w[:-1] != 0, np.abs(slope + l1 * np.sign(w[:-1])), np.maximum(np.abs(slope) - l1, 0)) < 1e-4)
    assert not found[-1][:-1].any() and np.isclose(1 / (1 + np.exp(-found[-1][-1])), y.mean(), atol=1e-4)
