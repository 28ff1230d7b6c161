"""Outliers by how much they displace others in random cut trees (Guha et al., 2016).

A row that stands apart makes a large group of others its sibling as soon as it is
cut off, and so does a small group of equal outliers, which isolation by depth
misses.  Rows are put into saved trees one by one, so new rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.keys import col, unit_hash

NODES = "tree int, node int, feature int, cut double, below int, above int, size int, low array<double>, high array<double>"


def grow(points: np.ndarray, rng: np.random.Generator) -> list[list]:
    """Nodes of a tree over ``points``, each cut at a uniform place of its ranges laid end to end, until only equal points are left."""
    nodes: list[list] = []
    open_parts = [(points, None, 0)]
    while open_parts:
        part, parent, side = open_parts.pop()
        low, high = part.min(0), part.max(0)
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(part), low.tolist(), high.tolist()])
        if parent is not None:
            nodes[parent][side] = me
        if (high > low).any():
            feature = int(rng.choice(len(low), p=(high - low) / (high - low).sum()))
            cut = min(rng.uniform(low[feature], high[feature]), np.nextafter(high[feature], -np.inf))
            nodes[me][1:3] = feature, float(cut)
            below = part[:, feature] <= cut
            open_parts += [(part[below], me, 3), (part[~below], me, 4)]
    return nodes


def fit_trees(rows: DataFrame, key: str, features: Sequence[str], trees: int = 100, sample: int = 256, seed: int = 42) -> DataFrame:
    """A table of nodes: ``trees`` trees, each over its own random set of about ``sample`` rows without nulls."""
    values = rows.select(col(key).alias("_key"), *[col(f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)]).dropna()
    share = min(1.0, sample / max(1, values.count()))
    drawn = F.filter(F.array(*[F.when(unit_hash(f"{seed}:{t}", F.col("_key")) < share, F.lit(t)) for t in range(trees)]), lambda t: t.isNotNull())
    # About trees x sample rows, whatever the size of the table.
    found = values.select(F.explode(drawn).alias("tree"), "*").toPandas().sort_values(["tree", "_key"])
    nodes = [[tree, *node] for tree, part in found.groupby("tree") for node in grow(part.filter(like="_f").to_numpy(float), np.random.default_rng([seed, tree]))]
    return rows.sparkSession.createDataFrame(nodes, NODES)


def displacement(x: np.ndarray, nodes: Sequence) -> np.ndarray:
    """Expected displacement of each row of ``x`` if it were among the tree's points.

    At a node the row is cut off with the probability that a cut falls beyond the
    node's own ranges; it then displaces all its points.  Otherwise it goes on
    with one half, whose size then counts it, and may displace the other.
    """
    score = np.zeros(len(x))
    open_parts = [(0, np.arange(len(x)), np.ones(len(x)), np.zeros(len(x)))]
    while open_parts:
        at, rows, chance, most = open_parts.pop()
        node, here = nodes[at], x[rows]
        low, high = np.array(node["low"]), np.array(node["high"])
        width = (np.maximum(high, here) - np.minimum(low, here)).sum(1)
        apart = np.where(width > 0, 1 - (high - low).sum() / np.where(width > 0, width, 1), 0).clip(0, 1)
        score[rows] += chance * apart * np.maximum(most, node["size"])
        chance = chance * (1 - apart)
        if node["feature"] < 0:
            score[rows] += chance * most
            continue
        below = here[:, node["feature"]] <= node["cut"]
        for side, child, other in ((below, node["below"], node["above"]), (~below, node["above"], node["below"])):
            side = side & (chance > 0)
            if side.any():
                ratio = nodes[other]["size"] / (nodes[child]["size"] + 1)
                open_parts.append((child, rows[side], chance[side], np.maximum(most[side], ratio)))
    return score


def score_displacement(trees: DataFrame, rows: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """``key`` and ``score``: the mean displacement over all trees; null if a feature is null."""
    forest: dict[int, list] = {}
    for r in trees.orderBy("tree", "node").collect():  # bounded by trees x sample
        forest.setdefault(r["tree"], []).append(r.asDict())
    given = rows.select(col(key).alias(key), F.array(*[col(f).cast("double") for f in features]).alias("x"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([[np.nan if v is None else v for v in row] for row in batch["x"]], float).reshape(len(batch), len(features))
            good = np.isfinite(x).all(1)
            found = np.full(len(x), None, object)
            if forest and good.any():
                found[good] = sum(displacement(x[good], nodes) for nodes in forest.values()) / len(forest)
            yield pd.DataFrame({key: batch[key], "score": found})

    return given.mapInPandas(score, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")
