"""Flip test: do members of a group get other decisions than the most similar rows outside it?

Rows are similar if few of their features differ.  Equal rows are counted once, and
the neighbours of a row are never listed: only how many lie at each distance, and
the sums of their decisions and scores.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.keys import col
from lathe.functions.scalar import ratio
from lathe.session import materialize

#: At most this many distinct rows are compared with all others; they are sent to every task.
COMPARED = 50_000
#: Sums are exact decimals, as they are subtracted from each other.
SCORE = "decimal(38,12)"
SUMS = ("n", "votes", "score")


def hashes(columns: Sequence[str]) -> list[Column]:
    """One number for each column's value; nulls have their own."""
    return [F.xxhash64(F.lit(i), col(c).isNull(), col(c)) for i, c in enumerate(columns)]


def by_comparison(queries: DataFrame, points: DataFrame, features: Sequence[str], by: Sequence[str], k: int) -> DataFrame:
    """(query, distance, n, votes, score) of the points of a query's group, at least up to its k-th nearest.

    For at most COMPARED queries, which are sent to every task.  A query's k-th
    nearest among some points is never nearer than that among all, so what lies
    beyond it is left out early.
    """
    names = [f"h{i}" for i in range(len(by) + len(features))]
    asked = queries.select("query", *[h.alias(n) for h, n in zip(hashes([*by, *features]), names)]).toPandas()
    ids, levels, codes = asked["query"].to_numpy(np.int64), [], []
    for name in names:
        found, code = np.unique(asked[name].to_numpy(np.int64), return_inverse=True)
        levels.append(found)
        codes.append(code.astype(np.int32))
    most = len(features) + 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(ids):
                continue
            own = []
            for i, found in enumerate(levels):
                value = batch.column(i).to_numpy()
                at = np.minimum(np.searchsorted(found, value), len(found) - 1)
                own.append(np.where(found[at] == value, at, -1).astype(np.int32))
            weights = [batch.column(len(names) + i).to_numpy().astype(float) for i in range(4)]
            for start in range(0, len(ids), step := max(1, 1_000_000 // batch.num_rows)):
                apart = np.zeros((len(ids[start : start + step]), batch.num_rows), np.uint8)
                for code, value in zip(codes[len(by):], own[len(by):]):
                    apart += code[start : start + step, None] != value
                for code, value in zip(codes[: len(by)], own):
                    apart[code[start : start + step, None] != value] = most
                last = np.partition(apart, k - 1, axis=1)[:, k - 1] if batch.num_rows >= k else np.full(len(apart), most - 1)
                rows, at = np.nonzero(apart <= np.minimum(last, most - 1)[:, None])
                place, group = np.unique(rows * most + apart[rows, at], return_inverse=True)
                sums = [np.bincount(group, w[at], len(place)).astype(np.int64) for w in weights]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[start + place // most], place % most, *sums)],
                                                 names=["query", "distance", "n", "votes", "whole", "rest"])

    # Scores in two whole numbers: units and what follows the point.
    after = (F.col("score") - F.floor("score")).cast("decimal(13,12)") * F.lit(10**12).cast("decimal(13,0)")
    given = points.select(*[h.alias(n) for h, n in zip(hashes([*by, *features]), names)], "n", "votes", F.floor("score").cast("bigint").alias("whole"),
                          after.cast("bigint").alias("rest"))
    found = given.mapInArrow(compare, "query long, distance long, n long, votes long, whole long, rest long")
    score = F.sum("whole").cast(SCORE) + (F.sum(F.col("rest").cast("decimal(20,0)")).cast("decimal(24,0)") * F.lit("0.000000000001").cast("decimal(12,12)")).cast(SCORE)
    return found.groupBy("query", "distance").agg(F.sum("n").alias("n"), F.sum("votes").alias("votes"), score.cast(SCORE).alias("score"))


def left_out(rows: DataFrame, keep: Sequence[str], features: Sequence[str], by: Sequence[str], radius: int) -> DataFrame:
    """``keep`` and a ``key`` for every choice of ``radius`` features, made of the group and the values of all others."""
    parts = hashes([*by, *features])
    whole = reduce(Column.bitwiseXOR, parts)
    # The choices are data, not expressions: there may be over a thousand.
    choices = F.from_json(F.lit(json.dumps(list(combinations(range(len(features)), radius)))), "array<array<int>>")
    hashed = rows.select(*keep, whole.alias("_whole"), F.array(*parts[len(by):]).alias("_parts")).select("*", F.posexplode(choices).alias("choice", "_out"))
    rest = reduce(Column.bitwiseXOR, [F.col("_parts")[F.col("_out")[i]] for i in range(radius)], F.col("_whole"))
    return hashed.select(*keep, F.struct("choice", rest.alias("rest")).alias("key"))


def by_keys(queries: DataFrame, points: DataFrame, features: Sequence[str], by: Sequence[str], radius: int) -> DataFrame:
    """(query, n, votes, score): sums over the points that agree with a query but for ``radius`` chosen features.

    Every choice counts, so a point at distance k is counted once for each choice
    that holds its k differing features.
    """
    keyed = left_out(points, SUMS, features, by, radius).groupBy("key").agg(*[F.sum(s).alias(s) for s in SUMS])
    return left_out(queries, ["query"], features, by, radius).join(keyed, "key").groupBy("query").agg(*[F.sum(s).alias(s) for s in SUMS])


def neighbour_sums(queries: DataFrame, points: DataFrame, features: Sequence[str], by: Sequence[str], k: int, compared: int = COMPARED) -> DataFrame:
    """(query, n, votes, score) over all points of the query's group no farther than its k-th nearest.

    ``queries`` (query and the features) and ``points`` (features and sums) hold
    distinct rows.  Groups with at most ``k`` points take all of them; queries
    without any are left out.

    The radius grows from 0.  Points within it are counted through keys that leave
    out that many features, which takes time in proportion to the rows; queries
    that are met often enough are done.  As soon as few are left, these are compared
    with all points.
    """
    totals = points.groupBy(*[col(c).alias(f"_g{i}") for i, c in enumerate(by)]).agg(*[F.sum(s).alias(s) for s in SUMS])
    in_group = F.lit(True)
    for i, c in enumerate(by):
        in_group = in_group & col(c).eqNullSafe(F.col(f"_g{i}"))
    small = queries.join(totals.filter(F.col("n") <= k), in_group).select("query", *SUMS)
    left = materialize(queries.join(totals.filter(F.col("n") > k), in_group, "left_semi"))
    # Sums at each distance so far, of queries that are not done.
    known = left.select("query")
    done = [small]
    for radius in range(len(features) + 1):
        if left.count() <= compared:
            # A query has one row for each distance; those up to the k-th point count.
            before = F.sum("n").over(Window.partitionBy("query").orderBy("distance").rowsBetween(Window.unboundedPreceding, -1))
            near = by_comparison(left, points, features, by, k).withColumn("_before", F.coalesce(before, F.lit(0))).filter(F.col("_before") < k)
            done.append(near.groupBy("query").agg(*[F.sum(s).alias(s) for s in SUMS]))
            break
        reached = known.join(by_keys(left, points, features, by, radius), "query", "left")
        ring = {s: F.coalesce(F.col(s), F.lit(0)) - sum((comb(len(features) - r, radius - r) * F.col(f"{s}{r}") for r in range(radius)), F.lit(0)) for s in SUMS}
        known = materialize(reached.select(*known.columns, *[ring[s].cast(SCORE if s == "score" else "bigint").alias(f"{s}{radius}") for s in SUMS]))
        within = {s: sum(F.col(f"{s}{r}") for r in range(radius + 1)) for s in SUMS}
        done.append(known.filter(within["n"] >= k).select("query", *[within[s].alias(s) for s in SUMS]))
        known = known.filter(within["n"] < k)
        left = materialize(left.join(known, "query", "left_semi"))
    parts = [part.select("query", "n", "votes", F.col("score").cast(SCORE).alias("score")) for part in done]
    return reduce(DataFrame.unionByName, parts)


def flip_test(rows: DataFrame, member: Column, pred: str, score: str, features: Sequence[str], by: Sequence[str], k: int = 5, compared: int = COMPARED) -> DataFrame:
    """Per group ``by`` with members: how many of them the majority of their nearest non-members would decide otherwise.

    ``n_up``: members with decision 0 whose neighbours vote 1; ``n_down`` the
    reverse; ``flip_test`` is their difference as a share of the members, and
    ``score_gap`` the mean of a member's score less its neighbours' mean score.
    Rows with a null ``member`` do not count.  Neighbours are all non-members no
    farther than the k-th nearest; an even split is no vote.
    """
    counted = materialize(rows.filter(member.isNotNull()).groupBy(*[col(c) for c in [*by, *features]], member.alias("_member")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(pred).cast("bigint")).alias("votes"), F.sum(F.col(score).cast("decimal(28,12)")).cast(SCORE).alias("score")))
    points = counted.filter(~F.col("_member")).drop("_member")
    own = materialize(counted.filter("_member").drop("_member").withColumn("query", F.monotonically_increasing_id()))
    near = neighbour_sums(own.drop(*SUMS), points, features, by, k, compared).select("query", *[F.col(s).alias(f"near_{s}") for s in SUMS])
    judged = own.join(near, "query", "left")
    mean = F.col("near_score").cast("double") / F.col("near_n")
    up, down = F.col("near_votes") * 2 > F.col("near_n"), F.col("near_votes") * 2 < F.col("near_n")
    found = judged.groupBy(*[col(c) for c in by]).agg(
        F.sum("n").alias("n_d"), F.sum(F.when(up, F.col("n") - F.col("votes")).otherwise(0)).alias("n_up"), F.sum(F.when(down, F.col("votes")).otherwise(0)).alias("n_down"),
        F.sum(F.col("score").cast("double") - F.col("n") * mean).alias("_gap"))
    others = points.groupBy(*[col(c).alias(f"_g{i}") for i, c in enumerate(by)]).agg(F.sum("n").alias("_n_a"))
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & col(c).eqNullSafe(F.col(f"_g{i}"))
    return found.join(others, same, "left").select(
        *[col(c) for c in by], "n_d", F.coalesce("_n_a", F.lit(0)).cast("bigint").alias("n_a"), "n_up", "n_down",
        F.when(F.col("_n_a") > 0, ratio(F.col("n_up") - F.col("n_down"), F.col("n_d"))).alias("flip_test"),
        F.when(F.col("_n_a") > 0, F.col("_gap") / F.col("n_d")).alias("score_gap"))
