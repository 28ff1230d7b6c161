"""Bias measures for a facet d (the group under study) against a (everyone else).

Everything is computed from a handful of counts per group, so each report is
one partial aggregate over the data followed by arithmetic on a table with
one row per facet level.  "Each level against the rest" never joins rows to
rows: the rest's counts are the column totals minus the level's counts.
Every ratio with a zero denominator, and every logarithm of a zero
probability, gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.scalar import ratio

_COUNTS = ("n", "pos", "pp", "tp", "tn", "fp", "fn")


def _counts(label: Column, pred: Column | None) -> list[Column]:
    one = F.lit(1)
    cols = [F.count(one).alias("n"), F.sum(F.when(label == 1, 1).otherwise(0)).alias("pos")]
    if pred is not None:
        cols += [
            F.sum(F.when(pred == 1, 1).otherwise(0)).alias("pp"),
            F.sum(F.when((label == 1) & (pred == 1), 1).otherwise(0)).alias("tp"),
            F.sum(F.when((label == 0) & (pred == 0), 1).otherwise(0)).alias("tn"),
            F.sum(F.when((label == 0) & (pred == 1), 1).otherwise(0)).alias("fp"),
            F.sum(F.when((label == 1) & (pred == 0), 1).otherwise(0)).alias("fn"),
        ]
    return cols


def facet_level_counts(df: DataFrame, facets: Sequence[str], label: Column, pred: Column | None = None) -> DataFrame:
    """Counts per (facet, level) over several facet columns in one pass.

    Each row contributes one (facet, level) entry per facet with a non-null
    value; partial aggregation keeps the shuffle at one row per level per task.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("level")) for f in facets])
    long = df.select(F.explode(entries).alias("_e"), label.alias("_y"), *([pred.alias("_p")] if pred is not None else []))
    long = long.select("_e.facet", "_e.level", "_y", *(["_p"] if pred is not None else [])).filter(F.col("level").isNotNull())
    return long.groupBy("facet", "level").agg(*_counts(F.col("_y"), F.col("_p") if pred is not None else None))


def _against_rest(counts: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Rename counts to ``<c>_d`` and add ``<c>_a`` = column total minus the level's count."""
    whole = Window.partitionBy(key)
    return counts.select(
        "*", *[(F.sum(c).over(whole) - F.col(c)).alias(f"{c}_a") for c in names]
    ).select(
        *[c for c in counts.columns if c not in names],
        *[F.col(c).alias(f"{c}_d") for c in names],
        *[f"{c}_a" for c in names],
    )


def label_distribution_measures(n_d: Column, pos_d: Column, n_a: Column, pos_a: Column) -> list[Column]:
    """Class imbalance, label difference and divergences between the two label distributions."""
    q_d, q_a = ratio(pos_d, n_d), ratio(pos_a, n_a)
    pa = [q_a, 1 - q_a]
    pd_ = [q_d, 1 - q_d]
    positive = (q_d > 0) & (q_d < 1) & (q_a > 0) & (q_a < 1)
    kl = F.when(positive, sum(a * F.ln(a / d) for a, d in zip(pa, pd_)))
    m = [(a + d) / 2 for a, d in zip(pa, pd_)]
    js = F.when(
        positive,
        0.5 * sum(a * F.ln(a / mm) for a, mm in zip(pa, m)) + 0.5 * sum(d * F.ln(d / mm) for d, mm in zip(pd_, m)),
    )
    gap = F.abs(q_a - q_d)
    return [
        ratio(n_a - n_d, n_a + n_d).alias("class_imbalance"),
        (q_a - q_d).alias("label_difference"),
        kl.alias("kl"),
        js.alias("js"),
        F.sqrt(F.pow(q_a - q_d, 2) + F.pow((1 - q_a) - (1 - q_d), 2)).alias("lp"),
        (0.5 * (gap + F.abs((1 - q_a) - (1 - q_d)))).alias("tvd"),
        F.greatest(gap, F.abs((1 - q_a) - (1 - q_d))).alias("ks"),
    ]


def data_bias(df: DataFrame, label: Column, facets: Sequence[str]) -> DataFrame:
    """Pre-training bias of a 0/1 label for every level of each facet column against the rest."""
    counts = facet_level_counts(df, facets, label)
    both = _against_rest(counts, "facet", ["n", "pos"])
    return both.select(
        "facet", "level",
        F.col("n_d").cast("bigint").alias("n_d"), F.col("n_a").cast("bigint").alias("n_a"),
        *label_distribution_measures(F.col("n_d"), F.col("pos_d"), F.col("n_a"), F.col("pos_a")),
    )


def prediction_measures(s: str) -> dict[str, Column]:
    """Rates of one side (suffix ``_d`` or ``_a``) from its confusion counts."""
    def c(x: str) -> Column:
        return F.col(f"{x}_{s}")

    return {
        "q": ratio(c("pp"), c("n")),
        "acc": ratio(c("tp") + c("tn"), c("n")),
        "recall": ratio(c("tp"), c("tp") + c("fn")),
        "precision": ratio(c("tp"), c("tp") + c("fp")),
        "rr": ratio(c("tn"), c("tn") + c("fn")),
        "te": ratio(c("fn"), c("fp")),
    }


def prediction_bias(df: DataFrame, label: Column, pred: Column, facet: str) -> DataFrame:
    """Post-training bias of predictions for each level of one facet column against the rest."""
    counts = facet_level_counts(df, [facet], label, pred)
    both = _against_rest(counts, "facet", list(_COUNTS))
    d, a = prediction_measures("d"), prediction_measures("a")
    return both.select(
        "level",
        F.col("n_d").cast("bigint").alias("n_d"), F.col("n_a").cast("bigint").alias("n_a"),
        (a["q"] - d["q"]).alias("dppl"),
        ratio(d["q"], a["q"]).alias("di"),
        (a["acc"] - d["acc"]).alias("ad"),
        (a["recall"] - d["recall"]).alias("rd"),
        (a["precision"] - d["precision"]).alias("dar"),
        (d["rr"] - a["rr"]).alias("drr"),
        (d["te"] - a["te"]).alias("te"),
    )


def binary_facet_counts(df: DataFrame, is_d: Column, label: Column, pred: Column | None, by: Sequence[str]) -> DataFrame:
    """Counts of the d side and the a side per group, in one aggregate."""
    out = []
    for side, cond in (("d", is_d), ("a", ~is_d)):
        y = F.when(cond, label)
        p = F.when(cond, pred) if pred is not None else None
        out += [
            F.count(F.when(cond, F.lit(1))).alias(f"n_{side}"),
            F.coalesce(F.sum(F.when(y == 1, 1)), F.lit(0)).alias(f"pos_{side}"),
        ]
        if p is not None:
            out += [
                F.coalesce(F.sum(F.when(p == 1, 1)), F.lit(0)).alias(f"pp_{side}"),
                F.coalesce(F.sum(F.when((y == 1) & (p == 1), 1)), F.lit(0)).alias(f"tp_{side}"),
                F.coalesce(F.sum(F.when((y == 0) & (p == 0), 1)), F.lit(0)).alias(f"tn_{side}"),
                F.coalesce(F.sum(F.when((y == 0) & (p == 1), 1)), F.lit(0)).alias(f"fp_{side}"),
                F.coalesce(F.sum(F.when((y == 1) & (p == 0), 1)), F.lit(0)).alias(f"fn_{side}"),
            ]
    return df.groupBy(*by).agg(*out)


def conditional_disparity(df: DataFrame, positive: Column, is_d: Column, strata: str) -> DataFrame:
    """Conditional demographic disparity.

    Per stratum s: ``dd_s`` = d's share of the negatives minus d's share of the
    positives (null when the stratum lacks either).  A final row with a null
    stratum holds ``cdd``, the size-weighted mean of the non-null ``dd_s``, and
    the overall ``dd``.
    """
    base = df.select(F.col(strata).alias("stratum"), positive.alias("_y"), is_d.alias("_d"))
    per = base.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("_y") == 0, 1).otherwise(0)).alias("neg"),
        F.sum(F.when((F.col("_y") == 1) & F.col("_d"), 1).otherwise(0)).alias("pos_d"),
        F.sum(F.when((F.col("_y") == 0) & F.col("_d"), 1).otherwise(0)).alias("neg_d"),
    )

    def dd(neg_d: Column, neg: Column, pos_d: Column, pos: Column) -> Column:
        return F.when((neg > 0) & (pos > 0), neg_d / neg - pos_d / pos)

    per = per.withColumn("dd", dd(F.col("neg_d"), F.col("neg"), F.col("pos_d"), F.col("pos")))
    strata_rows = per.select(
        "stratum", F.col("n").cast("bigint").alias("n"), "dd", F.lit(None).cast("double").alias("cdd"),
    )
    weighted = F.when(F.col("dd").isNotNull(), F.col("n"))
    totals = per.agg(
        *[F.sum(c).alias(c) for c in ("n", "pos", "neg", "pos_d", "neg_d")],
        F.try_divide(F.sum(weighted * F.col("dd")), F.sum(weighted).cast("double")).alias("cdd"),
    )
    total_row = totals.select(
        F.lit(None).cast("string").alias("stratum"), F.col("n").cast("bigint").alias("n"),
        dd(F.col("neg_d"), F.col("neg"), F.col("pos_d"), F.col("pos")).alias("dd"),
        F.col("cdd").cast("double").alias("cdd"),
    )
    return strata_rows.unionByName(total_row)
