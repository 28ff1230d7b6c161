"""Factorisation machines learn what no single feature tells."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lathe.models.factors import FactorizationMachine


def test_factors_find_a_product_of_features(spark):
    rng = np.random.default_rng(4)
    x = rng.choice([-1.0, 1.0], (2000, 4))
    y = x[:, 0] * x[:, 1] > 0
    names = [f"x{i}" for i in range(4)]
    rows = spark.createDataFrame([(*map(float, row), float(label)) for row, label in zip(x, y)], [*names, "label"])
    frame = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = FactorizationMachine(factors=4, penalty=0.0, rate=0.05).fit(frame)
    right = model.transform(frame).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.99


def test_same_model_as_mllib(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 3))
    y = rng.random(500) < 1 / (1 + np.exp(-(x[:, 0] - 2 * x[:, 1] + 0.5)))
    rows = spark.createDataFrame([(*map(float, row), float(label)) for row, label in zip(x, y)], ["a", "b", "c", "label"])
    frame = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows).persist()
    ours = FactorizationMachine(factors=2, penalty=0.01, rate=0.01, steps=60).fit(frame)
    theirs = FMClassifier(factorSize=2, regParam=0.01, stepSize=0.01, maxIter=60, solver="adamW", initStd=0.01, seed=1).fit(frame)
    # First values of the factors are random, so the models are close, not equal.
    assert np.allclose([*ours.linear, ours.intercept], [*theirs.linear, theirs.intercept], atol=0.01)
