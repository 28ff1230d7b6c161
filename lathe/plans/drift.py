"""Drift of model scores over time, per endpoint, against each endpoint's first week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.scalar import ratio
from lathe.operators.ordered import exact_quantiles
from lathe.plans.traffic import predictions
from lathe.sources.tables import read_table

DECILES = [k / 10 for k in range(1, 10)]
BASELINE_DAYS = 7
DRIFT_LIMIT = 0.1


def score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint and day: the largest gap between the day's score CDF and the baseline's.

    The baseline is each endpoint's first seven days of successful scored
    requests.  The gap is measured at the baseline's nine inner deciles:
    ``max_k |F_day(e_k) - F_base(e_k)|``; ``drifted`` marks gaps above 0.1.
    Decile points come from the exact bucketed quantiles (one row per
    endpoint), and each day is one conditional-count aggregate.
    """
    scored = predictions(read_table(spark, sf_dir, "invocations")).select(
        "endpoint", F.to_date("event_ts").alias("day"), "score")
    first = scored.groupBy("endpoint").agg(F.min("day").alias("_first"))
    tagged = scored.join(first, "endpoint").withColumn(
        "_base", F.col("day") < F.date_add(F.col("_first"), BASELINE_DAYS))
    points = exact_quantiles(tagged.filter("_base"), ["endpoint"], "score", DECILES).select(
        "endpoint", F.array(*[F.col(f"q{k}") for k in range(len(DECILES))]).alias("_e"))
    marked = tagged.join(points, "endpoint").select(
        "endpoint", "day", "_base",
        *[(F.col("score") <= F.col("_e")[k]).cast("int").alias(f"_le{k}") for k in range(len(DECILES))])
    base = marked.filter("_base").groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(f"_le{k}").alias(f"_b{k}") for k in range(len(DECILES))])
    daily = marked.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"_le{k}").alias(f"_d{k}") for k in range(len(DECILES))])
    gaps = [F.abs(ratio(F.col(f"_d{k}"), F.col("n")) - ratio(F.col(f"_b{k}"), F.col("_bn")))
            for k in range(len(DECILES))]
    out = daily.join(base, "endpoint").select(
        "endpoint", "day", F.col("n").cast("bigint").alias("n"), F.greatest(*gaps).alias("gap"))
    return out.withColumn("drifted", F.col("gap") > DRIFT_LIMIT)
