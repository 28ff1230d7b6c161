"""Groups of rows, by one or two of their values, on which a model does worse than on the rest."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.keys import col
from lathe.session import materialize

SLICE = ["feature_1", "value_1", "feature_2", "value_2"]


def _variance(n: Column, total: Column, squares: Column) -> Column:
    """Population variance from sums; what is left of equal values by rounding is 0."""
    spread = squares / n - (total / n) * (total / n)
    return F.when(spread > 1e-12, spread).otherwise(0.0)


def weak_slices(rows: DataFrame, by: str, features: Sequence[str], loss: str, most: int = 10, least_rows: int = 30, least_share: float = 0.01) -> DataFrame:
    """The ``most`` slices of each ``by`` whose mean loss exceeds that of all other rows by the largest effect.

    A slice has one value of a feature, or one value each of two; null is no
    value.  The effect is the difference in units of the spread of both sides.
    Slices with fewer than ``least_rows`` rows or ``least_share`` of all are left
    out, and so are pairs that one of their values explains as well.  Every task
    adds up its own rows first, so only one row for each slice is shuffled.
    """
    single = [F.struct(F.lit(f).alias("feature_1"), col(f).alias("value_1"), F.lit(None).cast("string").alias("feature_2"),
                       F.lit(None).cast("string").alias("value_2")) for f in features]
    double = [F.struct(F.lit(f).alias("feature_1"), col(f).alias("value_1"), F.lit(g).alias("feature_2"), col(g).alias("value_2"))
              for f, g in itertools.combinations(features, 2)]
    whole = F.struct(*[F.lit(None).cast("string").alias(c) for c in SLICE])
    losses = rows.select(col(by).alias("_by"), col(loss).alias("_loss"), F.explode(F.array(whole, *single, *double)).alias("_s"))
    known = "(_s.feature_1 is null or _s.value_1 is not null) and (_s.feature_2 is null or _s.value_2 is not null)"
    sums = materialize(losses.filter(known).groupBy("_by", "_s").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_loss").alias("total"), F.sum(F.col("_loss") * F.col("_loss")).alias("squares")).select("_by", "_s.*", "n", "total", "squares"))
    every = sums.filter("feature_1 is null").select("_by", F.col("n").alias("_n"), F.col("total").alias("_total"), F.col("squares").alias("_squares"))
    n, total, squares = F.col("n"), F.col("total"), F.col("squares")
    rest = [F.col("_n") - n, F.col("_total") - total, F.col("_squares") - squares]
    spread = _variance(n, total, squares) + _variance(*rest)
    slices = sums.filter("feature_1 is not null").join(every, "_by").filter(
        (n >= least_rows) & (n >= least_share * F.col("_n")) & (n < F.col("_n"))).select(
        "_by", *SLICE, "n", (total / n).alias("mean_loss"), (rest[1] / rest[0]).alias("rest_loss"),
        F.when(spread > 0, F.round((total / n - rest[1] / rest[0]) / F.sqrt(spread / 2), 6)).alias("effect")).filter("effect > 0")
    ones, pairs = slices.filter("feature_2 is null"), slices.filter("feature_2 is not null")
    for i in (1, 2):
        part = ones.select(F.col("_by").alias("_b"), F.col("feature_1").alias("_f"), F.col("value_1").alias("_v"), F.col("effect").alias("_e"))
        explained = (F.col("_by").eqNullSafe(F.col("_b")) & (F.col(f"feature_{i}") == F.col("_f")) & (F.col(f"value_{i}") == F.col("_v"))
                     & (F.col("_e") >= F.col("effect")))
        pairs = pairs.join(part, explained, "left_anti")
    order = Window.partitionBy("_by").orderBy(F.desc("effect"), F.desc("n"), *SLICE)
    ranked = ones.unionByName(pairs).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select(F.col("_by").alias(by), "rank", *SLICE, "n", "mean_loss", "rest_loss", "effect")
