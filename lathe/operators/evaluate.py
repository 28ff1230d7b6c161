"""Evaluation of predictions: confusion matrices, ROC, AUC and error metrics.

Every metric is a sum of per-row terms, so each is one partial aggregate
(map-side combine, one small shuffle) per group.  The ordered metrics (ROC,
AUC) first collapse rows to one per distinct score and then use the
bucketed running totals of :mod:`lathe.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.functions.scalar import ratio

from lathe.operators.ordered import cumulative_sums


def confusion_matrix(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts of (actual, predicted) in {0, 1}; all four cells per group, empty cells as 0."""
    by = list(by)
    y, p = F.col(label), F.col(pred)
    cells = df.groupBy(*by).agg(
        *[
            F.sum(F.when((y == a) & (p == q), 1).otherwise(0)).cast("bigint").alias(f"n{a}{q}")
            for a in (0, 1)
            for q in (0, 1)
        ]
    )
    stacked = "stack(4, 0, 0, n00, 0, 1, n01, 1, 0, n10, 1, 1, n11) as (actual, predicted, n)"
    return cells.select(*by, F.expr(stacked)).select(
        *by, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint")
    )


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score: positives ``pos`` and negatives ``neg``."""
    return df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
    )


def roc_curve(df: DataFrame, label: str, score: str, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """True and false positive counts and rates at each distinct score used as a cut.

    ``tp``/``fp`` count the positives/negatives scored at or above the
    threshold; rates are null when the group lacks that class.
    """
    by = list(by)
    counts = score_counts(df, label, score, by)
    running = cumulative_sums(counts, by, score, ["pos", "neg"], descending=True, buckets=buckets)
    if by:
        totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
        joined = running.join(totals, by, "inner")
    else:
        # One pair of class totals: a bounded scalar read back to the driver.
        row = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
        joined = running.withColumn("_P", F.lit(row["P"] or 0)).withColumn("_N", F.lit(row["N"] or 0))
    return joined.select(
        *by,
        F.col(score).cast("double").alias("threshold"),
        F.col("cum_pos").cast("bigint").alias("tp"),
        F.col("cum_neg").cast("bigint").alias("fp"),
        ratio(F.col("cum_pos"), F.when(F.col("_P") > 0, F.col("_P"))).alias("tpr"),
        ratio(F.col("cum_neg"), F.when(F.col("_N") > 0, F.col("_N"))).alias("fpr"),
    )


def auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Area under the ROC curve per group: P(score of a positive > score of a negative), ties 1/2.

    Null when a group lacks either class.  Computed as
    ``sum(neg(s) * (positives above s + pos(s) / 2)) / (P * N)`` over distinct
    scores s.
    """
    by = list(by)
    counts = score_counts(df, label, score, by)
    running = cumulative_sums(counts, by, score, ["pos"], descending=True, inclusive=False, buckets=buckets)
    area = running.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") + F.col("pos") / 2.0)).alias("_area"),
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
    )
    return area.select(
        *by, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_area") / (F.col("n_pos") * F.col("n_neg")))
        .cast("double").alias("auc"),
    )


def binary_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: tp, fp, tn, fn and n, plus any extra aggregate columns."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when((y == 0) & (p == 0), 1).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0)).cast("bigint").alias("fn"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *extra,
    )


def f1(precision: Column, recall: Column) -> Column:
    return ratio(2 * precision * recall, precision + recall)


def log_loss(label: str, prob: str, eps: float = 1e-15) -> Column:
    """The log loss of each row, with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    return -(F.col(label) * F.ln(p) + (1 - F.col(label)) * F.ln(1 - p))


def classification_report(
    df: DataFrame, label: str, pred: str, prob: str, by: Sequence[str] = (), eps: float = 1e-15
) -> DataFrame:
    """Per group and class in {0, 1}, plus a support-weighted row with class null.

    Precision, recall and F1 are null on a zero denominator; accuracy and log
    loss (probabilities clipped to [eps, 1 - eps]) repeat on every row.
    """
    by = list(by)
    c = binary_counts(df, label, pred, by, [F.sum(log_loss(label, prob, eps)).alias("_ll")])
    prec1, rec1 = ratio(F.col("tp"), F.col("tp") + F.col("fp")), ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    prec0, rec0 = ratio(F.col("tn"), F.col("tn") + F.col("fn")), ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    per = c.select(
        *by, "n", "_ll", "tp", "tn",
        s0.alias("s0"), s1.alias("s1"),
        prec0.alias("p0"), rec0.alias("r0"), f1(prec0, rec0).alias("f0"),
        prec1.alias("p1"), rec1.alias("r1"), f1(prec1, rec1).alias("f1_"),
    )

    def weighted(a: str, b: str) -> Column:
        # Support-weighted mean of a per-class value; null if either needed value is null.
        return ratio(F.col("s0") * F.col(a) + F.col("s1") * F.col(b), F.col("n"))

    rows = F.array(
        F.struct(F.lit(0).alias("class"), F.col("s0").alias("support"), F.col("p0").alias("precision"),
                 F.col("r0").alias("recall"), F.col("f0").alias("f1")),
        F.struct(F.lit(1).alias("class"), F.col("s1").alias("support"), F.col("p1").alias("precision"),
                 F.col("r1").alias("recall"), F.col("f1_").alias("f1")),
        F.struct(F.lit(None).cast("int").alias("class"), F.col("n").alias("support"),
                 weighted("p0", "p1").alias("precision"), weighted("r0", "r1").alias("recall"),
                 weighted("f0", "f1_").alias("f1")),
    )
    return per.select(
        *by, F.inline(rows),
        ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        ratio(F.col("_ll"), F.col("n")).alias("log_loss"),
    ).select(
        *by, F.col("class").cast("int"), F.col("support").cast("bigint"), "precision", "recall", "f1",
        "accuracy", "log_loss",
    )


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, MSE, RMSE, MAE and R squared about the group's own mean (null if constant)."""
    r = F.col(label) - F.col(pred)
    m = df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(r * r).alias("mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("_sse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return m.select(
        *by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
    )


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x, with R squared; slope null if x is constant."""
    m = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.var_pop(x).alias("_vx"),
        F.covar_pop(x, y).alias("_cxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.corr(x, y).alias("_r"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return m.select(
        "n",
        slope.alias("slope"),
        (F.col("_my") - F.coalesce(slope, F.lit(0.0)) * F.col("_mx")).alias("intercept"),
        F.when(F.col("_vx") > 0, F.col("_r") * F.col("_r")).alias("r2"),
    )


def gcv(df: DataFrame, residual: Column, n_terms: int, penalty: float) -> DataFrame:
    """Generalised cross-validation ``MSE / (1 - C/n)^2`` with ``C = M + penalty (M - 1) / 2``."""
    c = n_terms + penalty * (n_terms - 1) / 2.0
    m = df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(residual * residual).alias("mse"))
    return m.select(
        "n", "mse",
        F.when(F.col("n") > c, F.col("mse") / F.pow(1 - F.lit(c) / F.col("n"), 2)).alias("gcv"),
    )
