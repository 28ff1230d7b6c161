"""Logistic regression on one pandas frame, for models that are trained per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd


def logistic(label: str, numbers: Sequence[str], strings: Sequence[str], penalty: float = 0.01, steps: int = 30) -> tuple[Callable, Callable]:
    """``train`` and ``predict`` for mean log loss plus ``penalty / 2`` times the squared weights.

    Medians, deviations and levels come from the rows trained on.  Without both
    labels, training ends with the status 'one_class'.
    """

    def inputs(model: dict, rows: pd.DataFrame) -> np.ndarray:
        x = rows[list(numbers)].astype(float).fillna(model["median"])
        flags = [(rows[c] == level).to_numpy(float)[:, None] for c in strings for level in model["levels"][c]]
        return np.hstack([np.ones((len(rows), 1)), ((x - model["mean"]) / model["deviation"]).to_numpy(float), *flags])

    def chance(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))

    def train(rows: pd.DataFrame) -> tuple[dict, dict[str, float]]:
        y = rows[label].to_numpy(float)
        if len(set(y)) < 2:
            raise ValueError("one_class")
        x = rows[list(numbers)].astype(float)
        median = x.median().fillna(0.0)
        x = x.fillna(median)
        model = {"median": median, "mean": x.mean(), "deviation": x.std(ddof=0).replace(0.0, 1.0), "levels": {c: sorted(rows[c].dropna().unique()) for c in strings}}
        x = inputs(model, rows)
        held = penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))

        def loss(weights: np.ndarray) -> float:
            p = np.clip(chance(weights, x), 1e-15, 1 - 1e-15)
            return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)) + weights @ held @ weights / 2)

        weights = np.zeros(x.shape[1])
        for _ in range(steps):  # Newton's method, halved while it overshoots
            p = chance(weights, x)
            slope = x.T @ (p - y) / len(y) + held @ weights
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + held + 1e-12 * np.eye(len(weights)), slope)
            size = 1.0
            while size > 1e-6 and loss(weights - size * step) > loss(weights):
                size /= 2
            weights = weights - size * step
            if np.abs(size * step).max() < 1e-8:
                break
        return model | {"weights": weights}, {"loss": loss(weights), "positive_share": y.mean()}

    def predict(model: dict, rows: pd.DataFrame) -> np.ndarray:
        return chance(model["weights"], inputs(model, rows))

    return train, predict
