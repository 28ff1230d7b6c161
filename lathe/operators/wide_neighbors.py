"""Exact nearest neighbours of long vectors by cosine, found through pivots.

Each vector belongs to the cell of its nearest pivot.  A vector first meets the
members of its own cell; the similarities found there, and the distances
between pivots and members, bound how far away its neighbours can be.  By the
triangle inequality most other cells then hold none of them and are left out.
The result is exact for any data; the less the vectors cluster, the more cells
have to be asked, up to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.keys import col
from lathe.session import materialize

#: Vectors that are compared at once; larger cells are split into several tasks.
BLOCK = 10_000


def matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors of length 1 as bytes of doubles; rows with a zero or unusable vector are left out."""
    for batch in batches:
        rows = np.array([np.asarray(v, float) for v in batch["vector"]]).reshape(len(batch), -1)
        top = np.abs(rows).max(axis=1, initial=0.0)
        good = np.isfinite(top) & (top > 0)
        rows = rows[good] / top[good, None]
        rows = rows / np.sqrt((rows * rows).sum(axis=1))[:, None]
        yield pd.DataFrame({"key": batch["key"][good], "unit": [r.tobytes() for r in rows]})


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2.0 - 2.0 * (rows @ pivots.T), 0.0))


def closest_in_block(rows: pd.DataFrame, queries: pd.DataFrame, most: int, digits: int) -> pd.DataFrame:
    """The ``most`` rows with the largest rounded similarity to each query, ties by key."""
    members, asked = matrix(rows["unit"]), matrix(queries["unit"])
    keys, points = rows["key"].to_numpy(), queries["point"].to_numpy()
    found = []
    for at in range(0, len(asked), 256):
        likeness = asked[at : at + 256] @ members.T
        place = max(len(members) - most, 0)
        last = np.partition(likeness, place, axis=1)[:, place]
        q, r = np.nonzero(likeness >= last[:, None] - 2 * 10.0**-digits)
        # Summed in one order, so that both sides of a pair get the same number.
        exact = np.concatenate([(asked[at + q[i : i + 65536]] * members[r[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)])
        block = pd.DataFrame({"point": points[at + q], "neighbor": keys[r], "similarity": exact.round(digits) + 0.0})
        block = block.sort_values(["point", "similarity", "neighbor"], ascending=[True, False, True])
        found.append(block.groupby("point").head(most))
    return pd.concat(found)


def _compare(rows: DataFrame, queries: DataFrame, most: int, digits: int) -> DataFrame:
    """:func:`closest_in_block` for the rows and queries of each cell, in blocks of bounded size."""
    sizes = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("row_blocks")).join(
        queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks")), "cell")
    fresh = lambda *names: [F.col(name).alias(name) for name in names]  # both sides may come from one table
    own = lambda name, blocks: F.pmod(F.xxhash64(name), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    group = ["cell", "row_block", "query_block"]
    rows = rows.join(sizes, "cell").select(*fresh("cell", "key", "unit"), own("key", "row_blocks").alias("row_block"), every("query_blocks").alias("query_block"))
    queries = queries.join(sizes, "cell").select(*fresh("cell", "point", "unit"), every("row_blocks").alias("row_block"), own("point", "query_blocks").alias("query_block"))
    kind = dict(rows.dtypes)["key"]

    def meet(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"point": [], "neighbor": [], "similarity": []})
        return closest_in_block(rows, queries, most, digits)

    return rows.groupBy(*group).cogroup(queries.groupBy(*group)).applyInPandas(meet, f"point {kind}, neighbor {kind}, similarity double")


def _best(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("point").orderBy(F.desc("similarity"), "neighbor")
    return found.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= most).drop("_n")


def cells_to_ask(units: np.ndarray, cells: np.ndarray, worst: np.ndarray, pivots: np.ndarray, ranges: np.ndarray, most: int, digits: int) -> np.ndarray:
    """Which other cells may hold one of the ``most`` nearest of each vector.

    ``worst`` is the smallest similarity that its own cell has to offer (NaN if
    that cell has too few members); ``ranges`` holds the smallest and largest
    distance to the pivot and the number of members of each cell.
    """
    near, far, members = ranges.T
    to_pivot = _distances(units, pivots)
    # So far away, at most, are all members of a cell; enough cells together hold all neighbours.
    reach = np.where(members > 0, to_pivot + far, np.inf)
    order = np.argsort(reach, axis=1)
    enough = np.argmax(np.cumsum(members[order], axis=1) >= min(most, members.sum()), axis=1)
    limit = np.take_along_axis(reach, np.take_along_axis(order, enough[:, None], axis=1), axis=1)[:, 0]
    limit = np.fmin(limit, np.sqrt(np.maximum(2.0 - 2.0 * worst, 0.0)))
    # Similarities that round alike are ties, which also count.
    limit = np.sqrt(limit**2 + 4 * 10.0**-digits) + 1e-7
    own = to_pivot[np.arange(len(units)), cells]
    between = _distances(pivots, pivots)[cells]
    # Members are nearer to their own pivot than to this one's, so they lie beyond the plane between both.
    beyond = np.divide(to_pivot**2 - own[:, None] ** 2, 2 * between, out=np.zeros_like(between), where=between > 1e-6)
    least = np.maximum(np.maximum(to_pivot - far, near - to_pivot), beyond)
    ask = (least <= limit[:, None]) & (members > 0)
    ask[np.arange(len(units)), cells] = False
    return ask


def nearest_by_cosine(vectors: DataFrame, key: str, vector: str, k: int, digits: int = 6, most_pivots: int = 1024) -> DataFrame:
    """The ``k`` other rows with the largest cosine for every row: ``key, rank, neighbor, similarity``.

    Similarities are rounded to ``digits`` decimals before they are compared;
    ties go to the smaller key.  Keys must be distinct and vectors equally long.
    Rows with a null key or a vector that is null, zero or not finite take no part.  Equal
    vectors are searched once, and only their ``k + 1`` smallest keys can be found.
    """
    rows = vectors.select(col(key).alias("key"), col(vector).cast("array<double>").alias("vector")).filter(
        "key is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = materialize(rows.mapInPandas(_units, f"key {dict(rows.dtypes)['key']}, unit binary"))
    most, copies = k + 1, Window.partitionBy("unit").orderBy("key")
    thinned = rows.withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= most)
    thinned = materialize(thinned.select("key", "unit", (F.col("_n") == 1).alias("first")))
    points = thinned.filter("first")
    n_pivots = int(min(most_pivots, max(1, points.count() ** 0.5)))
    drawn = points.orderBy(F.xxhash64("unit"), "unit").limit(n_pivots).select("unit").collect()
    if not drawn:
        return rows.select("key", F.lit(0).alias("rank"), F.col("key").alias("neighbor"), F.lit(0.0).alias("similarity"))
    pivots = matrix(pd.Series([bytes(r["unit"]) for r in drawn]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = _distances(matrix(batch["unit"]), pivots)
                yield batch.assign(cell=away.argmin(axis=1), away=away.min(axis=1))

    kind = dict(rows.dtypes)["key"]
    placed = materialize(thinned.mapInPandas(place, f"key {kind}, unit binary, first boolean, cell long, away double"))
    ranges = np.zeros((len(pivots), 3))
    for r in placed.groupBy("cell").agg(F.min("away"), F.max("away"), F.count(F.lit(1))).collect():  # a row for each pivot
        ranges[r[0]] = r[1:]
    queries = placed.filter("first").select("cell", F.col("key").alias("point"), "unit")
    inside = materialize(_best(_compare(placed, queries, most, digits), most))
    worst = inside.groupBy("point").agg(F.when(F.count(F.lit(1)) == most, F.min("similarity")).alias("worst"))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                ask = cells_to_ask(matrix(part["unit"]), part["cell"].to_numpy(), part["worst"].to_numpy(float), pivots, ranges, most, digits)
                q, cell = np.nonzero(ask)
                yield pd.DataFrame({"cell": cell, "point": part["point"].to_numpy()[q], "unit": part["unit"].to_numpy()[q]})

    routed = materialize(queries.join(worst, "point").select("cell", "point", "unit", "worst").mapInPandas(
        route, f"cell long, point {kind}, unit binary"))
    found = _best(inside.unionByName(_compare(placed, routed, most, digits)), most)
    # All rows with a point's vector share what was found for it, but for themselves.
    lists = found.groupBy("point").agg(F.collect_list(F.struct((-F.col("similarity")).alias("less"), "neighbor")).alias("found"))
    lists = lists.join(points.select(F.col("key").alias("point"), "unit"), "point").select("unit", F.array_sort("found").alias("found"))
    others = F.slice(F.filter("found", lambda x: x["neighbor"] != F.col("key")), 1, k)
    return rows.join(lists, "unit").select("key", F.posexplode(others).alias("at", "other")).select(
        "key", (F.col("at") + 1).alias("rank"), F.col("other.neighbor").alias("neighbor"), (-F.col("other.less") + 0.0).alias("similarity"))
