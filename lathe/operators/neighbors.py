"""Exact k-nearest neighbours without comparing every pair.

Space is cut into regions that hold about equally many training points, by
medians of a bounded sample.  A query first meets the points of its own region;
its k-th nearest there is a bound on the answer.  It then visits the regions
that reach within that distance, and only points inside the bound are listed.
So the result is exact, the work per query is bounded by the size of a few regions,
and there are two passes whatever the distances are.

Identical training points are first cut to their k smallest keys (salted
windows, so a single hot point is spread over many tasks): further copies
can never be among the k nearest, since ties go to smaller keys.  Equal queries
are answered once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lathe.functions.keys import col

#: Training points in a region, about, and the most halvings (beyond them regions grow).
REGION_ROWS = 2_000
MOST_LEVELS = 12
#: Distances that a task holds at a time.
BLOCK = 2_000_000


def _cell(features: Sequence[str], mins: Sequence[float], side: float, offset: Sequence[int] | None = None) -> Column:
    parts = []
    for i, (f, m) in enumerate(zip(features, mins)):
        c = F.floor((col(f).cast("double") - F.lit(m)) / F.lit(side)).cast("bigint")
        if offset is not None:
            c = c + F.col("_off")[i]
        parts.append(c.cast("string"))
    return F.concat_ws(":", *parts)


def thin_duplicates(train: DataFrame, key: str, features: Sequence[str], k: int, salts: int = 32) -> DataFrame:
    """Keep at most the ``k`` smallest keys of each distinct feature vector."""
    point = [col(f) for f in features]
    salt = F.abs(F.xxhash64(col(key))) % salts
    stage = train.withColumn("_s", salt).withColumn("_r", F.row_number().over(
        Window.partitionBy(*point, "_s").orderBy(col(key)))).filter(F.col("_r") <= k)
    final = Window.partitionBy(*point).orderBy(col(key))
    return stage.withColumn("_r", F.row_number().over(final)).filter(F.col("_r") <= k).drop("_s", "_r")


def _first_side(train: DataFrame, features: Sequence[str], mins: Sequence[float], span: float, n: int, k: int) -> float:
    """A cell side at which a point shares its cell with about ``2k`` others at most, on average."""
    if n == 0 or span == 0.0:
        return max(span, 1.0)
    side = grid_side(span, n, k, len(features))
    while side > span * 2.0 ** -40:
        sizes = train.groupBy(_cell(features, mins, side).alias("_cell")).count()
        mean = sizes.agg(F.sum(F.col("count").cast("double") * F.col("count")) / F.sum("count")).first()[0]
        if mean <= 2 * k + 1:
            break
        side /= 2.0
    return side


@dataclass(frozen=True)
class Regions:
    """A full binary tree of cuts: a point above ``cut`` in dimension ``axis`` goes right."""

    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, levels: int) -> Regions:
        axis, cut, parts = [], [], [sample]
        for _ in range(levels):
            halves = []
            for part in parts:
                widest = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
                middle = float(np.median(part[:, widest])) if len(part) else 0.0
                above = part[:, widest] > middle
                axis.append(widest)
                cut.append(middle)
                halves += [part[~above], part[above]]
            parts = halves
        return cls(np.array(axis, np.int64), np.array(cut))

    def own(self, x: np.ndarray) -> np.ndarray:
        """The region of each row."""
        at = np.zeros(len(x), np.int64)
        while len(self.axis) and len(x) and at[0] < len(self.axis):
            at = 2 * at + 1 + (x[np.arange(len(x)), self.axis[at]] > self.cut[at])
        return at - len(self.axis)

    def boxes(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest corner of each region."""
        lows, highs = [np.full(dims, -np.inf)], [np.full(dims, np.inf)]
        for i, (axis, cut) in enumerate(zip(self.axis, self.cut)):
            for right in (False, True):
                low, high = lows[i].copy(), highs[i].copy()
                (low if right else high)[axis] = cut
                lows.append(low)
                highs.append(high)
        return np.array(lows[len(self.axis):]), np.array(highs[len(self.axis):])


def _values(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[n].to_numpy() for n in names])


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``x`` to all of ``y``."""
    total = np.zeros((len(x), len(y)))
    for i in range(x.shape[1]):
        step = x[:, i, None] - y[None, :, i]
        total += step * step
    return np.sqrt(total)


def _search(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    k: int,
    carry: Sequence[str],
    nearest: Callable[[DataFrame], DataFrame],
    slack: float = 0.0,
) -> DataFrame:
    """``nearest`` of each distinct query's candidates; ``query_key`` is the struct ``q0, q1, ...`` of its features.

    ``train`` has the features, ``_n`` (how many rows a point stands for) and
    ``carry``.  ``nearest`` gets ``query_key, distance, _n`` and ``carry`` of all
    points no farther than the k-th and ``slack``, and keeps those that make up the answer.
    """
    dims = len(features)
    xs, qs = [f"x{i}" for i in range(dims)], [f"q{i}" for i in range(dims)]
    points = train.select(*[col(f).cast("double").alias(x) for f, x in zip(features, xs)], "_n", *[col(c) for c in carry]).dropna(subset=xs)
    asked = queries.select(*[col(f).cast("double").alias(q) for f, q in zip(features, qs)]).dropna().distinct()
    n = points.count()
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(n, 1) / REGION_ROWS))))
    # A bounded sample.
    sample = points.select(*xs).sample(min(1.0, 64 * 2**levels / n), 1).collect() if levels else []
    regions = Regions.of(np.array(sample, float).reshape(-1, dims), levels)

    def region(*x: pd.Series) -> pd.Series:
        return pd.Series(regions.own(np.column_stack(x)))

    def bound(points: pa.Table, asked: pa.Table) -> pa.Table:
        """The regions that each query must visit, and how far its answer may be."""
        if not asked.num_rows:
            return pa.table({q: pa.array([], pa.float64()) for q in [*qs, "bound"]} | {"region": pa.array([], pa.int64())})
        q, far = _values(asked, qs), np.full(asked.num_rows, np.inf)
        if points.num_rows >= k:
            x = _values(points, xs)
            for at in range(0, len(q), step := max(1, BLOCK // len(x))):
                far[at : at + step] = np.partition(_apart(q[at : at + step], x), k - 1, axis=1)[:, k - 1] + slack
        low, high = regions.boxes(dims)
        rows, visited = [], []
        for at in range(0, len(q), step := max(1, BLOCK // len(low))):
            part, total = q[at : at + step], 0.0
            for i in range(dims):
                gap = np.maximum(np.maximum(low[None, :, i] - part[:, i, None], part[:, i, None] - high[None, :, i]), 0.0)
                total = total + gap * gap
            r, v = np.nonzero(np.sqrt(total) <= far[at : at + step, None])
            rows.append(r + at)
            visited.append(v)
        rows = np.concatenate(rows)
        return pa.table({**{name: q[rows, i] for i, name in enumerate(qs)}, "bound": far[rows], "region": np.concatenate(visited).astype(np.int64)})

    def compare(points: pa.Table, asked: pa.Table) -> pa.Table:
        """The points of a region within each query's bound."""
        q, x = _values(asked, qs), _values(points, xs)
        far, found = asked["bound"].to_numpy(), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in range(0, len(q) if len(x) else 0, step := max(1, BLOCK // max(len(x), 1))):
            apart = _apart(q[at : at + step], x)
            r, p = np.nonzero(apart <= far[at : at + step, None])
            found.append((r + at, p, apart[r, p]))
        r, p, apart = map(np.concatenate, zip(*found))
        listed = points.select(["_n", *carry]).take(pa.array(p))
        return pa.table([*[pa.array(q[r, i]) for i in range(dims)], pa.array(apart), *listed.columns], names=[*qs, "distance", "_n", *carry])

    numbers = [StructField(q, DoubleType()) for q in qs]
    placed = points.withColumn("region", F.pandas_udf(region, "long")(*xs))
    near = asked.withColumn("region", F.pandas_udf(region, "long")(*qs))
    visits = placed.select(*xs, "region").groupBy("region").cogroup(near.groupBy("region")).applyInArrow(
        bound, StructType([*numbers, StructField("bound", DoubleType()), StructField("region", LongType())]))
    pairs = placed.groupBy("region").cogroup(visits.groupBy("region")).applyInArrow(
        compare, StructType([*numbers, StructField("distance", DoubleType()), *[points.schema[c] for c in ["_n", *carry]]]))
    return nearest(pairs.select(F.struct(*qs).alias("query_key"), "distance", "_n", *[col(c) for c in carry]))


def knn(
    train: DataFrame,
    queries: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` nearest training rows of each query (Euclidean; ties by smaller training key).

    Returns ``query_key, neighbor_key, distance, rank`` plus the ``carry``
    columns of the neighbour (prefixed ``neighbor_``).
    """
    features = list(features)
    train = thin_duplicates(train.select(key, *features, *carry), key, features, k).select(
        *[col(f) for f in features], F.lit(1).alias("_n"), col(key).alias("neighbor_key"),
        *[col(c).alias(f"neighbor_{c}") for c in carry]).persist()
    by_distance = Window.partitionBy("query_key").orderBy("distance", "neighbor_key")

    def nearest(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("rank", F.row_number().over(by_distance)).filter(F.col("rank") <= k)

    carried = [f"neighbor_{c}" for c in carry]
    found = _search(train, queries, features, k, ["neighbor_key", *carried], nearest).withColumnRenamed("query_key", "_point")
    asked = queries.select(col(key).alias("query_key"), F.struct(*[col(f).cast("double").alias(f"q{i}") for i, f in enumerate(features)]).alias("_point"))
    return asked.join(found, "_point").select("query_key", "neighbor_key", "distance", *[col(c) for c in carried], "rank")


def neighbor_means(train: DataFrame, queries: DataFrame, features: Sequence[str], value: str, k: int, digits: int = 6) -> DataFrame:
    """Mean ``value`` of all training rows no farther than the ``k``-th nearest, for each distinct query point.

    Distances are rounded to ``digits`` decimals before they are compared, and
    every row tied with the k-th counts, so the result does not depend on keys
    or order.  With fewer than ``k`` training rows all count; with none the
    result is empty.  Equal training points are added up beforehand, so many
    copies of one point cost no more than one.  Returns the features and
    ``prediction``.
    """
    features = list(features)
    points = train.filter(col(value).isNotNull()).groupBy(*[col(f) for f in features]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(col(value).cast("double")).alias("_total")).persist()
    closer = Window.partitionBy("query_key").orderBy("distance").rowsBetween(Window.unboundedPreceding, -1)

    def nearest(pairs: DataFrame) -> DataFrame:
        rings = pairs.groupBy("query_key", F.round("distance", digits).alias("distance")).agg(
            F.sum("_n").alias("_n"), F.sum("_total").alias("_total"))
        before = F.coalesce(F.sum("_n").over(closer), F.lit(0))
        return rings.withColumn("_before", before).filter(F.col("_before") < k).drop("_before")

    rings = _search(points, queries, features, k, ["_total"], nearest, slack=10.0 ** -digits)
    means = rings.groupBy("query_key").agg((F.sum("_total") / F.sum("_n")).alias("prediction"))
    return means.select(*[F.col(f"query_key.q{i}").cast(queries.schema[f].dataType).alias(f) for i, f in enumerate(features)], "prediction")


def vote(neighbors: DataFrame, label: str) -> DataFrame:
    """Majority label per query; ties by smaller summed distance, then by label."""
    per = neighbors.groupBy("query_key", F.col(label).alias("predicted")).agg(
        F.count(F.lit(1)).cast("int").alias("votes"), F.sum("distance").alias("_dist")
    )
    best = F.min_by(F.struct("predicted", "votes"), F.struct(-F.col("votes"), F.col("_dist"), F.col("predicted")))
    return per.groupBy("query_key").agg(best.alias("_b")).select("query_key", "_b.predicted", "_b.votes")


def grid_side(span: float, n: int, k: int, dims: int) -> float:
    """The first-round cell side: about ``k`` training points per cell for uniform data."""
    return span / max(1.0, math.pow(max(n, 1) / max(k, 1), 1.0 / max(dims, 1)))
