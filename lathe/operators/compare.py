"""Comparing variants of a service, with errors that allow for callers who send many like requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def against_main(totals: DataFrame, main: DataFrame, by: str, variant: str, unit: str) -> DataFrame:
    """The mean of each metric for every variant against that of its group's main variant.

    ``totals`` has, for each ``by``, ``variant``, ``unit`` and ``metric``, the number
    of values ``n`` and their sum ``total``; ``main`` names one variant for each
    ``by``.  Values of one unit depend on each other, so the standard error adds up
    the squared influence of whole units, which may be part of both sides.  It is
    null where there is only one unit.
    """
    means = totals.groupBy(by, variant, "metric").agg(F.sum("n").alias("all_n"), (F.sum("total") / F.sum("n")).alias("value"))
    is_main = F.col(variant) == F.col("main")
    means = means.join(main.select(by, F.col(variant).alias("main")), by)
    mains = means.filter(is_main).select(by, "metric", F.col("all_n").alias("main_n"), F.col("value").alias("main_value"))
    sides = means.filter(~is_main).select(by, "metric", variant, "main", F.col("all_n").alias("n"), "value").join(mains, [by, "metric"])
    other = sides.select(by, "metric", F.col(variant).alias("challenger"), F.explode(F.array(
        F.struct(F.col(variant).alias("side"), "value", F.col("n").alias("all_n"), F.lit(1).alias("sign")),
        F.struct(F.col("main").alias("side"), F.col("main_value").alias("value"), F.col("main_n").alias("all_n"), F.lit(-1).alias("sign")),
    )).alias("s")).select(by, "metric", "challenger", "s.*").withColumnRenamed("side", variant)
    influence = F.col("sign") * (F.col("total") - F.col("value") * F.col("n")) / F.col("all_n")
    units = totals.join(other, [by, "metric", variant]).groupBy(by, "metric", "challenger", unit).agg(F.sum(influence).alias("e"))
    errors = units.groupBy(by, "metric", F.col("challenger").alias(variant)).agg(
        F.when(F.count(F.lit(1)) > 1, F.round(F.sqrt(F.sum(F.col("e") * F.col("e"))), 9)).alias("std_error"))
    difference = F.round(F.col("value") - F.col("main_value"), 9)
    return sides.join(errors, [by, "metric", variant]).select(
        by, variant, "metric", "n", "value", "main_n", "main_value", difference.alias("difference"), "std_error",
        (F.abs(difference) > 1.96 * F.col("std_error")).alias("differs"))
