"""Random cut forest anomaly scores (Guha et al., 2016), trained on hash samples.

Each tree is grown on its own sample of rows, chosen by a key hash
``u(seed:tree, key) < sample_size / n`` in one pass over the data, so the
driver only ever holds ``trees x sample_size`` points.  A tree cuts a random
dimension, drawn in proportion to its range, at a uniform point of that range,
until points are isolated.  A row's score is ``2 ** (-E[depth] / c(sample))``,
where the depth counts the cuts needed to isolate it (plus the expected depth
of the points sharing its leaf): rows isolated early score close to 1.
Scoring runs on Arrow batches with the forest shipped inside the function.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.keys import col, unit_hash


def expected_depth(m: int) -> float:
    """Average unsuccessful-search depth in a binary tree of ``m`` points."""
    if m <= 1:
        return 0.0
    return 2.0 * (math.log(m - 1) + 0.5772156649) - 2.0 * (m - 1) / m


@dataclass
class CutTree:
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray

    def depths(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        depth = np.zeros(len(x))
        active = self.left[node] >= 0
        while active.any():
            idx = np.nonzero(active)[0]
            n = node[idx]
            go_left = x[idx, self.feature[n]] <= self.cut[n]
            node[idx] = np.where(go_left, self.left[n], self.right[n])
            depth[idx] += 1
            active = self.left[node] >= 0
        return depth + np.array([expected_depth(int(s)) for s in self.size[node]])


def grow_tree(points: np.ndarray, rng: np.random.Generator, max_depth: int) -> CutTree:
    feature, cut, left, right, size = [], [], [], [], []

    def build(rows: np.ndarray, depth: int) -> int:
        me = len(feature)
        feature.append(0)
        cut.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        if len(rows) <= 1 or depth >= max_depth:
            return me
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        span = hi - lo
        if span.sum() <= 0:
            return me
        dim = int(rng.choice(len(span), p=span / span.sum()))
        point = float(rng.uniform(lo[dim], hi[dim]))
        mask = rows[:, dim] <= point
        if mask.all() or not mask.any():
            return me
        feature[me], cut[me] = dim, point
        left[me] = build(rows[mask], depth + 1)
        right[me] = build(rows[~mask], depth + 1)
        return me

    build(points, 0)
    return CutTree(np.array(feature), np.array(cut), np.array(left), np.array(right), np.array(size))


def fit_cut_forest(df: DataFrame, key: str, features: Sequence[str], trees: int = 50, sample_size: int = 256,
                   seed: int = 42) -> list[CutTree]:
    """Grow ``trees`` cut trees, each on a hash sample of about ``sample_size`` rows."""
    features = list(features)
    n = df.count()
    p = min(1.0, sample_size / max(n, 1))
    chosen = F.array(*[F.when(unit_hash(f"{seed}:{t}", col(key)) < p, F.lit(t)) for t in range(trees)])
    samples = (df.select(F.explode(F.filter(chosen, lambda t: t.isNotNull())).alias("tree"),
                         *[col(f).cast("double").alias(f) for f in features])
               .toPandas())
    rng = np.random.default_rng(seed)
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))
    forest = []
    for t in range(trees):
        pts = samples.loc[samples["tree"] == t, features].to_numpy(dtype=float)
        pts = np.nan_to_num(pts)
        if len(pts):
            forest.append(grow_tree(pts, rng, max_depth))
    return forest


def score_cut_forest(df: DataFrame, forest: list[CutTree], features: Sequence[str], sample_size: int = 256,
                     out: str = "anomaly_score") -> DataFrame:
    """Add ``out`` in (0, 1]: higher means isolated by fewer cuts, that is more anomalous."""
    features = list(features)
    norm = expected_depth(sample_size) or 1.0
    schema = df.select("*", F.lit(0.0).alias(out)).schema

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = np.nan_to_num(pdf[features].to_numpy(dtype=float))
            depth = np.mean([t.depths(x) for t in forest], axis=0) if forest and len(x) else np.zeros(len(x))
            pdf[out] = np.power(2.0, -depth / norm)
            yield pdf

    return df.mapInPandas(score, schema)
