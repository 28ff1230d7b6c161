"""Feature preparation: one-hot levels, reproducible splits and training frames.

Levels are fitted with one aggregate over all string columns at once and kept
on the driver (capped, because each level becomes a column).  Encoding is a
single projection, so it fuses with the scan in whole-stage code generation.
Splits are pure functions of a key hash and never depend on row order or
partitioning.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.keys import col, unit_hash


@dataclass
class DummyEncoder:
    """Fitted levels per string column; ``transform`` adds one 0/1 column per level.

    The source columns are dropped.  A null or a level unseen when fitting
    gives 0 in every indicator column of that source column.
    """

    levels: dict[str, list[str]] = field(default_factory=dict)

    def column_name(self, source: str, level: str) -> str:
        return f"{source}_{level}"

    def output_columns(self) -> list[str]:
        return [self.column_name(c, lv) for c, lvs in self.levels.items() for lv in lvs]

    def indicators(self) -> list[Column]:
        return [
            F.coalesce((col(c) == F.lit(lv)).cast("int"), F.lit(0)).alias(self.column_name(c, lv))
            for c, lvs in self.levels.items()
            for lv in lvs
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [col(c) for c in df.columns if c not in self.levels]
        return df.select(*keep, *self.indicators())

    def to_json(self) -> str:
        return json.dumps({"levels": self.levels}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "DummyEncoder":
        return cls(levels={k: list(v) for k, v in json.loads(text)["levels"].items()})

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the levels as a small JSON table beside the model."""
        rows = [(c, i, lv) for c, lvs in self.levels.items() for i, lv in enumerate(lvs)]
        spark.createDataFrame(rows, "column string, position int, level string").coalesce(1).write.mode(
            "overwrite"
        ).json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DummyEncoder":
        rows = spark.read.schema("column string, position int, level string").json(path).collect()
        levels: dict[str, list[tuple[int, str]]] = {}
        for r in rows:
            levels.setdefault(r["column"], []).append((r["position"], r["level"]))
        return cls(levels={c: [lv for _, lv in sorted(v)] for c, v in sorted(levels.items())})


def fit_dummies(df: DataFrame, columns: Sequence[str], max_levels: int = 1000) -> DummyEncoder:
    """Fit the non-null levels of each column (sorted), with one aggregate over all columns.

    Raises when a column has more than ``max_levels`` levels or when two
    indicator names collide (also ignoring case, as many sinks do).
    """
    columns = list(columns)
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v")) for c in columns])
    distinct = (
        df.select(F.explode(pairs).alias("p"))
        .select("p.c", "p.v")
        .filter(F.col("v").isNotNull())
        .distinct()
        .persist()
    )
    counts = {r["c"]: r["count"] for r in distinct.groupBy("c").count().collect()}
    wide = [c for c, n in counts.items() if n > max_levels]
    if wide:
        distinct.unpersist()
        raise ValueError(f"too many levels to one-hot encode: {wide}; raise max_levels or hash them")
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.collect():
        levels[r["c"]].append(r["v"])
    distinct.unpersist()
    enc = DummyEncoder(levels={c: sorted(levels[c]) for c in columns})
    names = [n.lower() for n in enc.output_columns()] + [c.lower() for c in df.columns if c not in columns]
    clash = {n for n in names if names.count(n) > 1}
    if clash:
        raise ValueError(f"indicator column names collide: {sorted(clash)}")
    return enc


def split_weighted(
    df: DataFrame, key: str, weights: Sequence[float], names: Sequence[str], seed: int = 42, out: str = "split"
) -> DataFrame:
    """Label each row with a split name by comparing ``u(seed, key)`` with cumulative weights."""
    total = float(sum(weights))
    u = unit_hash(seed, col(key))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (expr if expr is not None else F).when(u < F.lit(acc), F.lit(name))
    expr = expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
    return df.withColumn(out, expr)


def split_exact(df: DataFrame, key: str, fraction: float, seed: int = 42, out: str = "split",
                buckets: int | None = None, rows_per_bucket: int = 200_000) -> DataFrame:
    """Exactly ``floor(n * fraction)`` rows (smallest ``u(seed, key)``, ties by key) are ``train``.

    ``u`` is uniform, so equal-width buckets of it are balanced: rows are
    counted per bucket (a table of ``buckets`` numbers read by the driver),
    the bucket holding the boundary is found from the running counts, and only
    that bucket is ranked with a window.  Every other row is decided by its
    bucket alone.  Without a fixed ``buckets``, their number grows with the
    row count (about ``rows_per_bucket`` rows each, between 1,024 and 2**20),
    so the one ranked bucket stays small at any scale.
    """
    if buckets is None:
        buckets = int(min(1 << 20, max(1024, math.ceil(df.count() / rows_per_bucket))))
    h = df.withColumn("_u", unit_hash(seed, col(key))).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    counts = dict(h.groupBy("_b").count().collect())
    n = sum(counts.values())
    k = math.floor(n * fraction)
    running, boundary, before = 0, None, 0
    for b in range(buckets):
        c = counts.get(b, 0)
        if running + c >= k and boundary is None:
            boundary, before = b, running
        running += c
    if k == 0 or boundary is None:
        label = F.lit("train") if k >= n and n > 0 else F.lit("other")
        return h.withColumn(out, label).drop("_u", "_b")
    need = k - before
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_u", col(key)))
    inside = h.filter(F.col("_b") == boundary).withColumn("_r", rank)
    inside = inside.withColumn(out, F.when(F.col("_r") <= need, "train").otherwise("other")).drop("_r")
    outside = h.filter(F.col("_b") != boundary).withColumn(
        out, F.when(F.col("_b") < boundary, "train").otherwise("other")
    )
    return outside.unionByName(inside).drop("_u", "_b")
