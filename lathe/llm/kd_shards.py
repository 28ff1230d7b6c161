"""Shards of nearly equal bytes that keep documents with like metadata together.

A k-d tree over the metadata: the part with more than the target is cut at the
weighted median of its widest dimension, again and again.  Medians are found for
all parts at once from sums of bytes over ever finer ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import stored, with_positions

#: A row's place along a dimension: its scaled value, then hashes that part equal values.
VALUE_BITS, HASH_BITS = 20, 40
#: Bits of the place that one pass over the rows settles.
STEP_BITS = 12
#: A cut may miss its median by this share of a shard; a single longer row can exceed it.
TOLERANCE = 0.001


def places(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> list[Column]:
    """One whole number for each dimension: rows that are near in it have near numbers; a null comes first."""
    finite = {n: F.when(~F.isnan(F.col(n).cast("double")) & (F.abs(F.col(n).cast("double")) < math.inf), F.col(n).cast("double")) for n in numbers}
    bounds = rows.agg(F.count(F.lit(1)), *[f(c) for c in finite.values() for f in (F.min, F.max)]).first()[1:]
    top = 2**VALUE_BITS - 1
    scaled = []
    for i, value in enumerate(finite.values()):
        low, high = bounds[2 * i] or 0.0, bounds[2 * i + 1] or 0.0
        # Halves are taken first, as the whole width may be beyond a double.
        width = high / 2 - low / 2
        scaled.append(F.floor((value / 2 - low / 2) / (width or 1.0) * (top - 1)) + 1)
    scaled += [F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(F.col(c)), F.lit(top)) + 1) for c in categories]
    return [F.coalesce(s, F.lit(0)).cast("bigint") for s in scaled]


def chosen(values: Sequence[object], index: Column, kind: str) -> Column:
    """``values[index]`` in SQL; the list has a value for each shard."""
    return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), index)


def cuts(rows: DataFrame, wanted: dict[int, float], slack: float) -> dict[int, int]:
    """For each part the place below which it holds nearest to ``wanted`` bytes.

    ``rows`` has _part, _at and _size.  Each pass adds up the ranges that hold a
    cut, which is one sum for each range and part; the driver reads at most
    2**STEP_BITS of them for each cut.
    """
    low, left, shift = dict.fromkeys(wanted, 0), dict(wanted), VALUE_BITS + HASH_BITS
    found: dict[int, int] = {}
    last = max(wanted) + 1
    while left:
        width, shift = min(STEP_BITS, shift), shift - min(STEP_BITS, shift)
        start = chosen([low.get(p) if p in left else None for p in range(last)], F.col("_part"), "bigint")
        bucket = F.shiftright(F.col("_at") - start, shift)
        sums = rows.filter((F.col("_at") >= start) & (bucket < 2**width)).groupBy("_part", bucket.alias("bucket")).agg(F.sum("_size").alias("bytes")).collect()
        by_part: dict[int, list[tuple[int, int]]] = {}
        for r in sums:
            by_part.setdefault(r["_part"], []).append((r["bucket"], r["bytes"]))
        for part in list(left):
            for bucket_no, size in sorted(by_part.get(part, [])):
                here = low[part] + (bucket_no << shift)
                if size < left[part]:
                    left[part] -= size
                    continue
                if size <= slack or shift == 0:
                    found[part] = here + (1 << shift) if size - left[part] < left[part] else here
                    del left[part]
                else:
                    low[part] = here
                break
            else:
                found[part] = 1 << (VALUE_BITS + HASH_BITS)
                del left[part]
    return found


def shard(rows: DataFrame, size: str, shards: int, numbers: Sequence[str] = (), categories: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``size`` of every row with its ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    Bytes are shared out evenly, but a row is never cut.  ``numbers`` and
    ``categories`` name the dimensions.  Equal values, and even equal rows, are
    parted when one side would be too large.  Null, infinite and NaN values come
    first in their dimension; rows of null size count as 0.  Fewer rows than
    shards leave some shards empty.
    """
    dimensions = places(rows, numbers, categories) or [F.lit(0).cast("bigint")]
    # Rows are told apart by their values, and equal ones by their number.
    parted = F.shiftleft(F.pmod(F.xxhash64(*keep, size), F.lit(2**20)), 20) + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2**20))
    placed = stored(rows.select(
        F.struct(*keep).alias("_row"), F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_size"), parted.alias("_hash"),
        *[d.alias(f"_d{i}") for i, d in enumerate(dimensions)]), "shard-places").withColumn("_part", F.lit(0))
    target = (placed.agg(F.sum("_size")).first()[0] or 0) / shards
    open_parts = {0: shards} if target else {}
    while any(n > 1 for n in open_parts.values()):
        widths = placed.groupBy("_part").agg(F.sum("_size").alias("bytes"), *[(F.max(f"_d{i}") - F.min(f"_d{i}")).alias(f"w{i}") for i in range(len(dimensions))]).collect()
        widest = {r["_part"]: max(range(len(dimensions)), key=lambda i: r[f"w{i}"]) for r in widths}
        # An odd number of shards is cut into two parts that differ by one.
        wanted = {r["_part"]: r["bytes"] * (open_parts[r["_part"]] // 2) / open_parts[r["_part"]] for r in widths if open_parts[r["_part"]] > 1}
        dimension = chosen([widest.get(p) for p in range(shards)], F.col("_part"), "int")
        value = F.get(F.array(*[F.col(f"_d{i}") for i in range(len(dimensions))]), dimension)
        located = placed.withColumn("_at", F.shiftleft(value, HASH_BITS) + F.col("_hash"))
        cut = cuts(located, wanted, TOLERANCE * target)
        right = {p: p + open_parts[p] // 2 for p in cut}
        beyond = F.col("_at") >= chosen([cut.get(p) for p in range(shards)], F.col("_part"), "bigint")
        placed = located.withColumn("_part", F.when(beyond, chosen([right.get(p) for p in range(shards)], F.col("_part"), "int")).otherwise(F.col("_part"))).drop("_at")
        open_parts = {q: n for p, k in open_parts.items() for q, n in (((p, k // 2), (p + k // 2, k - k // 2)) if k > 1 else ((p, k),))}
    placed = stored(placed.select("_row", F.col("_size").alias(size), F.col("_part").alias("shard"), "_hash"), "shards")
    return with_positions(placed, ["shard"], ["_hash"]).select("_row.*", size, "shard", F.col("_position").alias("slot"))
