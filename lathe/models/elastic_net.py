"""Logistic models for many penalties at once.

All settings share each pass over the rows, which gives slope and curvature of
every loss; the penalised steps are then solved on the driver, on tables as wide as the
features.  A few passes are enough, where a search along slopes takes hundreds for each setting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, MatrixUDT, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lathe.functions.keys import col
from lathe.models.blocks import feature_blocks, stored_model, summed


def chances(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities by row and setting; the last weight of a setting is its intercept."""
    return 1 / (1 + np.exp(-np.clip(x @ weights[:, :-1].T + weights[:, -1], -500, 500)))


def derivatives(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple:
    """Rows, then loss, slope and curvature of each setting, summed over the rows."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    margin = x.astype(float) @ weights.T
    p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
    loss = np.logaddexp(0, margin).sum(0) - y @ margin
    curve = np.stack([(x * v[:, None]).T @ x for v in (p * (1 - p)).astype(np.float32).T])
    return len(y), loss, (p - y[:, None]).T @ x, curve.astype(float)


def settle(near: np.ndarray, weights: np.ndarray, slope: np.ndarray, curve: np.ndarray, l1: float, l2: float) -> np.ndarray | None:
    """The minimum, if its weights have the signs and zeros of ``near``, else None."""
    signs = np.sign(near)
    on = signs != 0
    on[-1], signs[-1] = True, 0.0  # the intercept has no penalty
    ridge = np.append(np.full(len(near) - 1, l2), 0.0)
    new = np.zeros(len(near))
    new[on] = np.linalg.lstsq(curve[np.ix_(on, on)] + np.diag(ridge[on]), curve[on] @ weights - slope[on] - l1 * signs[on], rcond=1e-12)[0]
    left = slope + curve @ (new - weights) + ridge * new + l1 * signs
    fits = np.all(new[:-1] * signs[:-1] >= 0) and np.all(np.abs(left) <= np.where(on, 1e-9, l1 + 1e-9))
    return new if fits else None


def best_steps(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray, l1: np.ndarray, l2: np.ndarray, tries: int = 20, sweeps: int = 20) -> np.ndarray:
    """New weights that minimise each setting's quadratic model plus its penalty.

    Sweeps over the features, one after the other, find out which weights are 0;
    the others then follow from linear equations.
    """
    new, left, width = weights.copy(), slope.copy(), np.einsum("kii->ki", curve) + 1e-12
    found: dict[int, np.ndarray] = {}
    for _ in range(tries):
        for k in set(range(len(weights))) - set(found):
            exact = settle(new[k], weights[k], slope[k], curve[k], l1[k], l2[k])
            if exact is not None:
                found[k] = exact
        if len(found) == len(weights):
            break
        for j in [*range(weights.shape[1])] * sweeps:
            wanted = width[:, j] * new[:, j] - left[:, j]
            free = j == weights.shape[1] - 1
            at = wanted / width[:, j] if free else np.sign(wanted) * np.maximum(np.abs(wanted) - l1, 0) / (width[:, j] + l2)
            left += (at - new[:, j])[:, None] * curve[:, j]
            new[:, j] = at
    for k, exact in found.items():
        new[k] = exact
    return new


def fit_penalties(train: DataFrame, label: str, settings: Sequence[tuple[float, float]], features: str = "features", steps: int = 50,
                  tolerance: float = 1e-9) -> np.ndarray:
    """Weights (the intercept last) for each pair of penalty and L1 share.

    They minimise mean log loss + penalty * (share * sum |w| + (1 - share) / 2 * sum w^2),
    the intercept left out of both sums.
    """
    l1, l2 = np.array([(p * s, p * (1 - s)) for p, s in settings], float).reshape(-1, 2).T
    blocks = feature_blocks(train, features, label)
    try:
        old = new = np.zeros((len(settings), train.select(col(features)).first()[0].size + 1))
        reached = np.full(len(settings), np.inf)
        for _ in range(steps):
            n, loss, slope, curve = summed(blocks, lambda x, y, w=new: derivatives(w, x, y))
            goal = loss / n + l1 * np.abs(new[:, :-1]).sum(1) + l2 / 2 * (new[:, :-1] ** 2).sum(1)
            worse = goal > reached + tolerance
            done = np.abs(reached - goal) <= tolerance
            if done.all():
                break
            # A step that went too far is halved; the others go on from where they are.
            ahead = best_steps(new, slope / n, curve / n, l1, l2)
            ahead = np.where(worse[:, None], (old + new) / 2, ahead)
            old = np.where(worse[:, None], old, new)
            reached, new = np.where(worse, reached, goal), ahead
    finally:
        blocks.unpersist()
    return new


def score_penalties(weights: np.ndarray, rows: DataFrame, label: str, features: str = "features") -> DataFrame:
    """``label`` and ``scores``, the probabilities by each setting's weights."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                scores = pa.array(chances(x, weights).ravel())
                ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(weights))
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(ends, scores)], names=[label, "scores"])

    given = rows.select(vector_to_array(col(features)).alias("x"), col(label).cast("double").alias(label))
    return given.mapInArrow(score, f"`{label}` double, scores array<double>")


def as_model(spark: SparkSession, weights: np.ndarray, label: str, setting: tuple[float, float]) -> LogisticRegressionModel:
    """One setting's weights as MLlib's own model."""
    schema = T.StructType([T.StructField("numClasses", T.IntegerType()), T.StructField("numFeatures", T.IntegerType()), T.StructField("interceptVector", VectorUDT()),
                           T.StructField("coefficientMatrix", MatrixUDT()), T.StructField("isMultinomial", T.BooleanType())])
    w = [float(v) for v in weights]
    row = (2, len(w) - 1, Vectors.dense(w[-1:]), Matrices.dense(1, len(w) - 1, w[:-1]), False)
    return stored_model(spark, LogisticRegressionModel, {"labelCol": label, "regParam": setting[0], "elasticNetParam": setting[1], "standardization": False}, row, schema)
