"""Chained models, calibration and grid search against plain versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from lathe.plans import conversion, penalty


def rising(scores, labels):
    """The least-squares rising function of the score: at each, the largest mean from any start to the nearest end."""
    table = pd.DataFrame({"s": scores, "y": labels}).groupby("s")["y"].agg(["sum", "count"])
    hits, n = np.cumsum([0, *table["sum"]]), np.cumsum([0, *table["count"]])
    size = len(table)
    rate = [max(min((hits[b] - hits[a]) / (n[b] - n[a]) for b in range(i + 1, size + 1)) for a in range(i + 1)) for i in range(size)]
    return dict(zip(table.index, rate))


def test_calibrated_scoring(spark, small_dir):
    rows = conversion.calibrated_scoring(spark, small_dir).toPandas()
    validation = rows[rows["split"] == "validation"]
    expected = rising(validation["score"], validation["y_yes"])
    assert np.allclose(validation["probability"], validation["score"].map(expected), atol=1e-12)
    assert set(rows["split"]) == {"validation", "test"} and rows["contact_id"].is_unique
    assert rows.sort_values("score")["probability"].is_monotonic_increasing


def minimised(x, y, penalty, l1_share):
    """Weights and intercept of the penalised logistic model, by accelerated proximal steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = ahead = np.zeros(x.shape[1])
    step, t = 4 * len(x) / np.linalg.norm(x, 2) ** 2, 1.0
    free = np.arange(x.shape[1]) < x.shape[1] - 1
    for _ in range(60_000):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x)
        new = ahead - step * slope
        shrunk = np.sign(new) * np.maximum(np.abs(new) - step * penalty * l1_share, 0) / (1 + step * penalty * (1 - l1_share))
        new = np.where(free, shrunk, new)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        if (ahead - new) @ (new - w) > 0:  # start the momentum again
            later = 1.0
        ahead, w, t = new + (t - 1) / later * (new - w), new, later
    return w


def test_grid_search(spark, small_dir):
    found = penalty.conversion_grid_search(spark, small_dir, {"penalty": [0.001, 0.01], "l1_share": [0.0, 1.0]}).toPandas()
    rows = conversion.prepare_contacts(spark.read.parquet(f"{small_dir}/prospects.parquet")).filter("split <> 'test'").selectExpr(
        "*", "cast(floor(conv(substr(md5('13:' || contact_id), 1, 8), 16, 10) / 4294967296 * 3) as int) as fold").toPandas()
    for r in found.itertuples():
        aucs, losses = [], []
        for fold in range(3):
            train, test = rows[rows["fold"] != fold], rows[rows["fold"] == fold]
            parts = []
            for part in (train, test):
                columns = [part[c].astype(float) for c in ("no_previous_contact", "not_working")]
                for c in penalty.SCALED:
                    middle = train[c].dropna().astype(float).sort_values().to_numpy()
                    middle = middle[(len(middle) - 1) // 2]
                    known = train[c].astype(float).fillna(middle)
                    columns.append((part[c].astype(float).fillna(middle) - known.mean()) / known.std() if known.std() else part[c] * 0.0)
                columns += [(part[c] == level).astype(float) for c in conversion.STRING_FEATURES for level in sorted(train[c].dropna().unique())]
                parts.append(np.column_stack(columns))
            w = minimised(parts[0], train["y_yes"].to_numpy(), r.penalty, r.l1_share)
            p, y = 1 / (1 + np.exp(-(parts[1] @ w[:-1] + w[-1]))), test["y_yes"].to_numpy()
            losses.append(-np.log(np.where(y == 1, p, 1 - p)).mean())
            aucs.append((np.sign(p[y == 1][:, None] - p[y == 0][None]) + 1).mean() / 2)
        assert np.isclose(r.mean_log_loss, np.mean(losses), rtol=2e-3) and np.isclose(r.mean_auc, np.mean(aucs), atol=5e-3)
    assert list(found["is_best"]) == list(found["mean_auc"] == found["mean_auc"].max())
