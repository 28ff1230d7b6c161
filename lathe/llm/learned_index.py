"""Nearest neighbours through learned partitions.

A sample's neighbour graph is cut into balanced parts that keep neighbours
together.  A small classifier learns the part of a vector from the vector; it
places every row, and sends each query to its most probable parts, where all
members are compared.  How many parts are asked is measured on the sample: as
many as the wanted recall takes, up to all on data without any structure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lathe.llm.common import stored

#: Rows, and queries, that are compared at once; larger parts are split into several tasks.
BLOCK = 20_000


@dataclass
class Router:
    """A softmax classifier over parts, and how many of them a query asks."""

    weights: np.ndarray
    asked: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each unit vector, most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def graph(vectors: np.ndarray, near: int) -> np.ndarray:
    """The ``near`` nearest others of each vector, in blocks."""
    found = []
    for at in range(0, len(vectors), 128):
        likeness = vectors[at : at + 128] @ vectors.T
        likeness[np.arange(len(likeness)), np.arange(at, at + len(likeness))] = -np.inf
        found.append(np.argpartition(-likeness, min(near, len(vectors) - 1) - 1, axis=1)[:, :near])
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """A part for each node, of nearly equal sizes, with few neighbours in other parts.

    Halving along the longest direction gives a first cut; then nodes move to
    the part of most of their neighbours while it has room.
    """
    part, limit = np.zeros(len(vectors), np.int64), int(np.ceil(1.1 * len(vectors) / parts))
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = vectors[group] - vectors[group].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(along, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for i, group in enumerate(groups):
        part[group] = i
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(part), parts), np.int64)
        np.add.at(votes, (np.arange(len(part))[:, None], part[neighbours]), 1)
        wish, gain = votes.argmax(axis=1), votes.max(axis=1) - votes[np.arange(len(part)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[wish[i]] < limit:
                sizes[part[i]] -= 1
                sizes[wish[i]] += 1
                part[i], moved = wish[i], moved + 1
        if not moved:
            break
    return part


def learn(vectors: np.ndarray, parts: int = 16, near: int = 10, recall: float = 0.97, steps: int = 300) -> Router:
    """Fit parts, classifier and the number of parts to ask on a sample of unit vectors."""
    parts = max(1, min(parts, len(vectors) // 50))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    neighbours = graph(vectors, near)
    part = balanced_parts(neighbours, vectors, parts)
    # A vector's goal is where it and its neighbours lie.
    goal = np.zeros((len(vectors), parts))
    np.add.at(goal, (np.arange(len(vectors))[:, None], np.column_stack([part, part[neighbours]])), 1 / (near + 1))
    x = np.column_stack([vectors, np.ones(len(vectors))])
    weights, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    for _ in range(steps):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (goal - p) / len(x)
        weights += 2.0 * speed
    router = Router(weights, parts)
    ranked = router.ranked(vectors)
    place = np.argsort(ranked, axis=1)  # of each part, for each query
    close = graph(vectors, 5)
    needed = np.take_along_axis(place, ranked[close, 0], axis=1).ravel()
    router.asked = int(np.quantile(needed, recall, method="higher")) + 1
    return router


def parts_for(rows: int, most: int = 256) -> int:
    """Into how many parts a table of this many rows is cut: they grow with the root of its size, up to ``most``."""
    return int(min(most, max(16, rows**0.5 / 8)))


def unit_vectors(vector: Column) -> Column:
    """Vectors of length 1 as bytes of doubles; null for one that is null, zero or has a null or non-finite part."""

    @arrow_udf("binary")
    def scaled(batch: pa.Array) -> pa.Array:
        rows = []
        for value in batch:
            parts = value.as_py()
            row = np.array([np.nan if x is None else x for x in parts or [np.nan]], float)
            top = np.abs(row).max(initial=0.0)
            rows.append((row / top / np.linalg.norm(row / top)).tobytes() if np.isfinite(top) and top > 0 else None)
        return pa.array(rows, pa.binary())

    return scaled(vector)


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, most: int) -> pd.DataFrame:
    """The ``most`` nearest rows of each query, without those of its own id."""
    found = []
    for at in range(0, len(queries), 256):
        likeness = queries[at : at + 256] @ rows.T
        likeness[query_ids[at : at + 256, None] == ids[None]] = -np.inf
        last = -np.partition(-likeness, min(most, len(rows)) - 1, axis=1)[:, min(most, len(rows)) - 1]
        # Products of equal vectors may differ in the last bits; all that may tie are summed again in one order.
        q, r = np.nonzero((likeness >= last[:, None] - 1e-12) & np.isfinite(likeness))
        found.append(pd.DataFrame({"query_id": query_ids[at + q], "vec_id": ids[r], "score": (queries[at + q] * rows[r]).sum(axis=1)}))
    every = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return every.groupby("query_id").head(most)


def nearest(vectors: DataFrame, wanted: Column, key: str = "vec_id", vector: str = "embedding", most: int = 5, sample: int = 4096, parts: int | None = None) -> DataFrame:
    """For each row of ``vectors`` for which ``wanted`` holds, its ``most`` nearest rows by cosine.

    Columns: query_id, rank (from 1), vec_id, score.  Ties go to the smaller id.
    Rows with an unusable vector, a null key or another length than most take no
    part; rows with the query's own key are not its neighbours.  The index is fitted
    on at most ``sample`` rows, or 64 for each part if that is more, and holds all
    rows.  Without a number of ``parts``, see :func:`parts_for`.  Of equal vectors only the
    ``most + 1`` smallest ids can be in a result, so no more are compared.
    """
    units = stored(
        vectors.select(F.col(key).cast("long").alias("id"), unit_vectors(F.col(vector)).alias("unit"), F.coalesce(wanted, F.lit(False)).alias("wanted"))
        .filter("id is not null and unit is not null").distinct(), "vectors")
    parts = parts or parts_for(units.count())
    sample = max(sample, 64 * parts)
    drawn = [r.unit for r in units.orderBy(F.xxhash64("id"), "id", "unit").limit(sample).select("unit").collect()]
    width = max(map(len, drawn), key=[len(d) for d in drawn].count) if len({*map(len, drawn)}) > 1 else len(drawn[0]) if drawn else 8
    router = learn(np.frombuffer(b"".join(d for d in drawn if len(d) == width)).reshape(-1, width // 8), parts)

    @arrow_udf("array<int>")
    def ranked_parts(units: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in units:
            ranked = router.ranked(np.frombuffer(b"".join(batch.to_pylist())).reshape(-1, width // 8)) if len(batch) else np.empty((0, 1))
            yield pa.array(list(ranked[:, : router.asked].astype(np.int32)), pa.list_(pa.int32()))

    placed = stored(units.filter(F.octet_length("unit") == width).withColumn("parts", ranked_parts("unit")), "placed")
    copies = Window.partitionBy("unit").orderBy("id")
    rows = placed.withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= most + 1).select("id", "unit", F.col("parts")[0].alias("part"))
    queries = placed.filter("wanted").select("id", "unit", F.explode("parts").alias("part"))

    def blocks(members: DataFrame) -> Column:
        """Into how many blocks the members of a row's part are split."""
        # One row for each part.
        counts = {r["part"]: -(-r["count"] // BLOCK) for r in members.groupBy("part").count().collect()}
        return F.coalesce(F.element_at(F.create_map(*[F.lit(x).cast("int") for pair in (counts or {0: 1}).items() for x in pair]), F.col("part")), F.lit(1))

    # Each block of rows meets each block of queries of its part in a group of its own.
    row_blocks, query_blocks = blocks(rows), blocks(queries)
    own = lambda split: F.pmod(F.xxhash64("id"), split).cast("int")
    every = lambda split: F.explode(F.sequence(F.lit(0), split - 1))
    rows = rows.select("id", "unit", "part", own(row_blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = queries.select("id", "unit", "part", every(row_blocks).alias("block"), own(query_blocks).alias("query_block"))
    group = ["part", "block", "query_block"]

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        matrix = lambda units: np.frombuffer(b"".join(units)).reshape(-1, width // 8)
        return best_in_block(rows["id"].to_numpy(), matrix(rows["unit"]), queries["id"].to_numpy(), matrix(queries["unit"]), most)

    found = rows.groupBy(*group).cogroup(queries.groupBy(*group)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
