"""Running totals in a global order without a single-task sort.

A window ordered over a whole group puts that group into one task.  Here the
order column is first cut into range buckets (split points from an
approximate quantile pass; only the split points reach the driver), each
bucket is totalled, the totals of the earlier buckets are summed per group
(a table of groups x buckets rows), and the running sum inside a bucket is a
window partitioned by (group, bucket).  Work per task is bounded by the
bucket size, not by the group size, so one hot group is spread over all
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.session import materialize


#: Rows of a bucket, beyond the first buckets: what one task sorts.
BUCKET_ROWS = 100_000
LEAST_BUCKETS = 64


def range_splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    """Strictly increasing split points that cut ``column`` into about ``buckets`` ranges."""
    probs = [i / buckets for i in range(1, buckets)]
    inner = df.approxQuantile(column, probs, min(1e-3, 0.1 / buckets)) if buckets > 1 else []
    points = sorted({float(x) for x in inner if x is not None and x == x}) or [0.0]  # without values any point will do
    return [float("-inf"), *points, float("inf")]


def cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    inclusive: bool = True,
    buckets: int | None = None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<value>`` = sum of ``value`` over rows of the same group up to this row.

    Rows are expected to be unique per (group, order value), for example one
    row per distinct score, unless ``tiebreak`` columns make the order total
    (ties on the order value always share a bucket).  With ``descending`` the running order starts at
    the largest value.  With ``inclusive`` false the row's own value is left
    out of its total.  The number of ``buckets`` grows with the rows unless given.
    An empty table gives an empty result.
    """
    group_cols = list(group_cols)
    df = materialize(df)
    splits = range_splits(df, order_col, buckets or max(LEAST_BUCKETS, df.count() // BUCKET_ROWS))
    bucketed = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket", handleInvalid="keep").transform(df)
    if descending:
        bucketed = bucketed.withColumn("_bucket", -F.col("_bucket"))
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(order, *tiebreak).rowsBetween(
        Window.unboundedPreceding, end
    )
    joined = bucketed.join(offsets, [*group_cols, "_bucket"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"cum_{v}") for v in value_cols],
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], buckets: int | None = None
) -> DataFrame:
    """Per group, for each level p the smallest value whose cumulative share is at least p.

    Exact, with no per-group sort or in-memory value list: values are counted
    per distinct value, ranked by bucketed running totals, and each quantile is
    the minimum value whose running count reaches ``p * n``.  Output columns:
    the group columns, ``n`` and ``q0``, ``q1``, ... in the order of ``probs``.
    """
    by = list(by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    running = cumulative_sums(counts, by, value, ["_c"], buckets=buckets)
    # The last running count of a group is its size; read it from the materialised counts.
    if by:
        totals = running.groupBy(*by).agg(F.max("cum__c").alias("_n"))
        ranked = running.join(totals, by, "inner")
    else:
        total = running.agg(F.max("cum__c")).first()[0] or 0
        ranked = running.withColumn("_n", F.lit(total))
    return ranked.groupBy(*by).agg(
        F.first("_n").cast("bigint").alias("n"),
        *[
            F.min(F.when(F.col("cum__c") >= F.lit(p) * F.col("_n") - F.lit(1e-9), F.col(value))).alias(f"q{i}")
            for i, p in enumerate(probs)
        ],
    )


def average_ranks(df: DataFrame, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based rank of ``value`` in ascending order, tied values sharing their mean rank."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    below = cumulative_sums(counts, [], value, ["_c"], inclusive=False, buckets=buckets)
    ranks = below.select(value, (F.col("cum__c") + (F.col("_c") + 1) / 2.0).alias(out))
    return df.join(ranks, value, "inner")
