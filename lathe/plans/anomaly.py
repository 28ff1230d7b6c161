"""How unusual is a (caller, source address) pair: implicit matrix factorisation of pair counts.

Pairs that a caller uses often get a high affinity from ALS with implicit
feedback; the anomaly score is the negated affinity, so a caller appearing
from an address unlike its usual ones scores high.  ALS needs dense integer
ids: they are exact ranks from bucketed running counts, computed on the
executors rather than by collecting every distinct value to the driver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.models.forest import fit_cut_forest, score_cut_forest
from lathe.operators.ordered import cumulative_sums
from lathe.plans.traffic import distinct_events
from lathe.sources.capture import response_score
from lathe.sources.tables import read_table


def dense_ids(values: DataFrame, column: str, out: str) -> DataFrame:
    """``column`` and ``out``: 0-based dense ids of the distinct values, in hash order."""
    distinct = values.select(column).distinct().withColumn("_h", F.xxhash64(F.col(column))).withColumn("_one", F.lit(1))
    ranked = cumulative_sums(distinct, [], "_h", ["_one"], tiebreak=[column])
    return ranked.select(column, (F.col("cum__one") - 1).cast("int").alias(out))


def caller_address_anomaly(spark: SparkSession, sf_dir: str, rank: int = 8, seed: int = 42) -> DataFrame:
    """Per (caller, source address) pair: request count and anomaly score (higher is more unusual)."""
    events = distinct_events(read_table(spark, sf_dir, "invocations").select("event_id", "caller_id", "source_ip"))
    pairs = events.groupBy("caller_id", "source_ip").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    callers = dense_ids(pairs, "caller_id", "user")
    addresses = dense_ids(pairs, "source_ip", "item")
    rated = pairs.join(callers, "caller_id").join(addresses, "source_ip").persist()
    als = ALS(rank=rank, maxIter=10, regParam=0.01, alpha=40.0, implicitPrefs=True, seed=seed,
              userCol="user", itemCol="item", ratingCol="n", coldStartStrategy="nan")
    model = als.fit(rated)
    scored = model.transform(rated)
    return scored.select("caller_id", "source_ip", "n", (-F.col("prediction")).cast("double").alias("score"))


HOUR_FEATURES = ["n_requests", "error_rate", "mean_latency_ms", "mean_score", "n_requests_before"]


def traffic_anomaly_hours(spark: SparkSession, sf_dir: str, trees: int = 50, sample_size: int = 256) -> DataFrame:
    """Per endpoint and hour: traffic features and a random-cut-forest anomaly score, ranked per endpoint.

    Features: requests, error share, mean latency, mean score of successful
    requests and the previous hour's requests (a one-step shingle).  Higher
    scores are hours isolated by fewer random cuts: bursts, outages and
    shifts in scores or latency.
    """
    events = distinct_events(read_table(spark, sf_dir, "invocations").select(
        "event_id", "endpoint", "event_ts", "status_code", "latency_ms", "response_body"))
    hour = F.date_trunc("hour", F.col("event_ts")).alias("window_start")
    hours = events.groupBy("endpoint", hour).agg(
        F.count(F.lit(1)).cast("double").alias("n_requests"),
        F.avg((F.col("status_code") != 200).cast("double")).alias("error_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.avg(response_score(F.col("status_code"), F.col("response_body"))).alias("mean_score"),
    )
    # One series per endpoint: the lag window holds one row per hour of that endpoint.
    series = Window.partitionBy("endpoint").orderBy("window_start")
    hours = hours.withColumn("n_requests_before", F.coalesce(F.lag("n_requests").over(series), F.col("n_requests")))
    hours = hours.withColumn("mean_score", F.coalesce("mean_score", F.lit(0.0)))
    hours = hours.withColumn("_key", F.concat_ws("|", "endpoint", F.col("window_start").cast("string"))).persist()
    forest = fit_cut_forest(hours, "_key", HOUR_FEATURES, trees=trees, sample_size=sample_size)
    scored = score_cut_forest(hours, forest, HOUR_FEATURES, sample_size=sample_size)
    rank = F.row_number().over(Window.partitionBy("endpoint").orderBy(F.col("anomaly_score").desc(), "window_start"))
    return scored.select("endpoint", "window_start", *HOUR_FEATURES, "anomaly_score", rank.cast("int").alias("rank"))
