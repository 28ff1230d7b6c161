"""Factorisation machines trained by matrix products over blocks of rows.

Model and training are those of MLlib's ``FMClassifier`` with its ``adamW`` solver on
all rows: log loss, steps by decaying means of slopes and their squares, and weight decay.
The result is an MLlib ``FMClassificationModel``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import FMClassificationModel
from pyspark.ml.linalg import Matrices, MatrixUDT, Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lathe.functions.keys import col
from lathe.models.blocks import feature_blocks, stored_model, summed


def slopes(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple:
    """Rows, loss and its slope, summed over the rows.  ``weights`` has a row for each feature (linear, then factors) and one for the bias."""
    w = weights.astype(np.float32)
    linear, factors, bias = w[:-1, 0], w[:-1, 1:], w[-1, 0]
    mixed, squares = x @ factors, x * x
    margin = (bias + x @ linear + ((mixed * mixed).sum(1) - squares @ (factors * factors).sum(1)) / 2).astype(float)
    left = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - y).astype(np.float32)
    out = np.zeros(weights.shape)
    out[:-1, 0], out[-1, 0] = left @ x, left.sum(dtype=float)
    out[:-1, 1:] = x.T @ (left[:, None] * mixed) - (left @ squares)[:, None] * factors
    return len(y), float(np.logaddexp(0, margin).sum() - y @ margin), out


@dataclass
class FactorizationMachine:
    """A bias, a weight and ``factors`` latent numbers for each feature."""

    factors: int = 8
    penalty: float = 0.01
    rate: float = 0.01
    steps: int = 100
    tolerance: float = 1e-6
    seed: int = 42
    features: str = "features"
    label: str = "label"

    def setFeaturesCol(self, name: str) -> FactorizationMachine:
        self.features = name
        return self

    def setLabelCol(self, name: str) -> FactorizationMachine:
        self.label = name
        return self

    def fit(self, frame: DataFrame) -> FMClassificationModel:
        blocks = feature_blocks(frame, self.features, self.label)
        try:
            w = np.zeros((frame.select(col(self.features)).first()[0].size + 1, self.factors + 1))
            w[:-1, 1:] = np.random.default_rng(self.seed).normal(0, 0.01, (len(w) - 1, self.factors))
            mean, square = np.zeros(w.shape), np.zeros(w.shape)
            for step in range(1, self.steps + 1):
                n, _, slope = summed(blocks, lambda x, y, w=w: slopes(w, x, y))
                mean, square = 0.9 * mean + 0.1 * slope / n, 0.999 * square + 0.001 * (slope / n) ** 2
                # The decay is a share of the weights that does not depend on the rate.
                change = self.rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8) + self.penalty * w
                w = w - change
                if np.linalg.norm(change) < self.tolerance * max(np.linalg.norm(w), 1.0):
                    break
        finally:
            blocks.unpersist()
        schema = T.StructType([T.StructField("intercept", T.DoubleType()), T.StructField("linear", VectorUDT()), T.StructField("factors", MatrixUDT())])
        params = {"factorSize": self.factors, "regParam": self.penalty, "stepSize": self.rate, "maxIter": self.steps, "seed": self.seed,
                  "featuresCol": self.features, "labelCol": self.label}
        row = (float(w[-1, 0]), Vectors.dense(w[:-1, 0]), Matrices.dense(len(w) - 1, self.factors, w[:-1, 1:].ravel("F")))
        return stored_model(frame.sparkSession, FMClassificationModel, params, row, schema)
