"""Helpers shared by the operators of this package."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.session import workspace

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a new folder of the shared work folder, read back from there.

    Later steps restart from the files when an executor is lost.
    """
    path = workspace(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once_per_worker(name: str, make: Callable[[], Any]) -> Any:
    """The object ``make`` builds, kept in this Python worker process until another name is asked for.

    Functions of this library travel to the workers by value, so their module
    globals are new in every task; a vocabulary and its cache are kept here instead.
    """
    kept = sys.modules.setdefault("_lathe_worker", types.ModuleType("_lathe_worker"))
    if getattr(kept, "name", None) != name:
        kept.name, kept.value = None, None  # frees the one before first
        kept.name, kept.value = name, make()
    return kept.value


def same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Pairwise equality in which null equals null."""
    test = F.lit(True)
    for a, b in zip(left, right):
        test = test & a.eqNullSafe(b)
    return test


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], slots: int = 1024) -> DataFrame:
    """Add ``_position``: the 0-based place of each row among the rows with equal ``keys``.

    Rows are ordered by a hash of the ``order`` columns, then by those columns.
    A group is cut into ``slots`` parts by that hash; each part is numbered by
    itself and starts where the parts before it end, so one key may hold most
    of the rows without gathering them in one task.  Nulls form a group.
    ``df`` is read twice and should be stored.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_slot", F.pmod("_hash", F.lit(slots)))
    sizes = hashed.groupBy(*keys, "_slot").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_slot").alias("_s"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
    )
    joined = hashed.join(
        starts, same([F.col(k) for k in keys] + [F.col("_slot")], [F.col(f"_k{i}") for i in range(len(keys))] + [F.col("_s")])
    )
    inside = Window.partitionBy(*keys, "_slot").orderBy("_hash", *order)
    return joined.select(*df.columns, (F.col("_start") + F.row_number().over(inside) - 1).alias("_position"))


#: Rows of a group that a ranked window keeps before its shuffle; Spark trims early only up to 1,000.
TRIMMED = 999


def bounded_sample(labelled: DataFrame, label: str, keys: Sequence[str], most: int, seed: int = 1) -> DataFrame:
    """At most ``most`` rows of each value of ``label``, chosen by a seeded hash of ``keys``.

    A label is first dealt into parts that expect half of TRIMMED rows of the
    sample each.  Tasks send no more than TRIMMED rows of a part on, so a
    common label gathers nowhere.
    """
    hashed = labelled.filter(F.col(label).isNotNull()).withColumn("_hash", F.xxhash64(F.lit(seed), *keys))
    parts = hashed.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed + 1), *keys), F.lit(2 * most // TRIMMED + 1)))
    for group, limit in (([label, "_part"], min(most, TRIMMED)), ([label], most)):
        order = Window.partitionBy(*group).orderBy("_hash", *keys)
        parts = parts.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= limit)
    return parts.drop("_hash", "_part", "_n")
