"""Jobs over captured endpoint traffic and its late ground truth.

Scored traffic is the shared input: one row per distinct successful request
with a parseable score, joined to the request's final label.  Each report is
then a single aggregate over it, grouped by endpoint (and model version).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.scalar import threshold
from lathe.operators import bias, evaluate
from lathe.operators.calibrate import rising_rates
from lathe.operators.compare import against_main
from lathe.operators.flip import flip_test as flips
from lathe.operators.labels import final_labels, first_labels
from lathe.operators.ordered import exact_quantiles
from lathe.operators.slices import weak_slices as worst_slices
from lathe.session import materialize, workspace
from lathe.sources.capture import FEATURE_TYPES, REQUEST_FEATURES, decode_capture, decode_requests, format_problems, good_events, response_score
from lathe.sources.codecs import read_jsonl, write_jsonl
from lathe.sources.tables import read_table


def distinct_events(invocations: DataFrame) -> DataFrame:
    """One row per ``event_id``; rows that share it are redeliveries of the same record."""
    return invocations.dropDuplicates(["event_id"])


def predictions(invocations: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct successful requests with a request id and a parseable score."""
    cols = ["event_id", "endpoint", "model_version", "inference_id", "event_ts", *(extra or [])]
    ok = invocations.filter((F.col("status_code") == 200) & F.col("inference_id").isNotNull())
    scored = ok.select(*cols, response_score(F.col("status_code"), F.col("response_body")).alias("score"))
    return by_request(scored.filter(F.col("score").isNotNull()))


def by_request(events: DataFrame) -> DataFrame:
    """Distinct events hash-partitioned by request id.

    Copies of an event share its request id, so de-duplicating on
    (inference_id, event_id) inside that partitioning needs no shuffle of its
    own, and the later join with labels on inference_id reuses it: one
    exchange of the capture rows instead of two.
    """
    return events.repartition("inference_id").dropDuplicates(["inference_id", "event_id"])


def scored_traffic(invocations: DataFrame, label_events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Predictions joined to their final label, with ``pred`` = score >= 0.5; unlabelled rows dropped."""
    labelled = predictions(invocations, extra).join(
        final_labels(label_events).select("inference_id", "label"), "inference_id", "inner"
    )
    return labelled.withColumn("pred", threshold("score"))


def _scored(spark: SparkSession, sf_dir: str, extra: list[str] | None = None) -> DataFrame:
    return scored_traffic(read_table(spark, sf_dir, "invocations"), read_table(spark, sf_dir, "label_events"), extra)


def traffic_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint: the 2x2 confusion matrix of captured predictions against final labels."""
    return evaluate.confusion_matrix(_scored(spark, sf_dir), "label", "pred", ["endpoint"])


def traffic_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC points at every distinct score over all endpoints."""
    return evaluate.roc_curve(_scored(spark, sf_dir), "label", "score")


def traffic_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC of captured scores per endpoint and model version."""
    return evaluate.auc(_scored(spark, sf_dir), "label", "score", ["endpoint", "model_version"])


def traffic_classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint and class: support, precision, recall, F1, accuracy and log loss."""
    return evaluate.classification_report(_scored(spark, sf_dir), "label", "pred", "score", ["endpoint"])


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint and distinct score: the observed conversion rate, made to never fall as the score rises."""
    counts = evaluate.score_counts(_scored(spark, sf_dir), "label", "score", ["endpoint"])
    counts = counts.select("endpoint", "score", (F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("n_positive"))
    return rising_rates(counts, ["endpoint"], "score", "n", "n_positive")


def prediction_bias_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Post-training bias of captured predictions for each requester job level against the rest."""
    scored = decode_requests(_scored(spark, sf_dir, ["request_body", "content_type"])).filter(F.col("bad_reason").isNull())
    return bias.prediction_bias(scored.filter(F.col("job").isNotNull()), F.col("label"), F.col("pred"), "job")


def flip_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint: how many requesters aged 60 or more would get the other decision by the vote of the most similar younger ones."""
    events = good_events(decode_capture(distinct_events(read_table(spark, sf_dir, "invocations", spread=True))))
    scored = events.filter(F.col("score").isNotNull()).withColumn("pred", threshold("score"))
    return flips(scored, F.col("age") >= 60, "pred", "score", [f for f in REQUEST_FEATURES if f != "age"], ["endpoint"])


def variant_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint and challenger variant: errors, latency and accuracy against the main variant, with standard errors by caller."""
    keys = ["endpoint", "variant", "caller_id"]

    def totals(rows: DataFrame, **metrics: Column) -> DataFrame:
        """Number and sum of each metric's values for every caller."""
        sums = [F.struct(F.lit(m).alias("metric"), F.count(x).alias("n"), F.sum(x.cast("double")).alias("total")) for m, x in metrics.items()]
        return rows.groupBy(*keys).agg(F.array(*sums).alias("_m")).select(*keys, F.inline("_m")).filter("n > 0")

    events = distinct_events(read_table(spark, sf_dir, "invocations").select("event_id", *keys, "status_code", "latency_ms"))
    served = totals(events, error=(F.col("status_code") != 200).cast("int"), latency_ms=F.col("latency_ms"))
    right = totals(_scored(spark, sf_dir, ["variant", "caller_id"]), correct=(F.col("pred") == F.col("label")).cast("int"))
    every = materialize(served.unionByName(right))
    sizes = every.filter("metric = 'error'").groupBy("endpoint", "variant").agg(F.sum("n").alias("n"))
    main = sizes.groupBy("endpoint").agg(F.min_by("variant", F.struct(-F.col("n"), "variant")).alias("variant"))
    return against_main(every, main, "endpoint", "variant", "caller_id")


def weak_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint: the ten groups of requests whose predictions are worst compared with all others."""
    scored = decode_requests(_scored(spark, sf_dir, ["request_body", "content_type"])).filter("bad_reason is null")
    features = [f for f in REQUEST_FEATURES if FEATURE_TYPES[f] == "string"]
    return worst_slices(scored.withColumn("loss", evaluate.log_loss("label", "score")), "endpoint", features, "loss")


def request_format_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint, UTC day, field and problem: events whose request breaks the agreed format, and their share."""
    events = distinct_events(read_table(spark, sf_dir, "invocations", spread=True).select(
        "event_id", "endpoint", "event_ts", "content_type", "request_body"))
    found = events.select("endpoint", F.to_date("event_ts").alias("day"),
                          format_problems(F.col("content_type"), F.col("request_body")).alias("_found"))
    # One more entry without a problem counts all events in the same pass.
    every = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("problem")))
    counts = materialize(
        found.select("endpoint", "day", F.explode(F.concat(every, "_found")).alias("_p"))
        .groupBy("endpoint", "day", "_p.field", "_p.problem").agg(F.count(F.lit(1)).alias("n_events")))
    total = counts.filter("problem is null").select(
        F.col("endpoint").alias("_endpoint"), F.col("day").alias("_day"), F.col("n_events").alias("_all"))
    same = F.col("endpoint").eqNullSafe(F.col("_endpoint")) & F.col("day").eqNullSafe(F.col("_day"))
    return counts.filter("problem is not null").join(total, same).select(
        "endpoint", "day", "field", "problem", "n_events", (F.col("n_events") / F.col("_all")).alias("share"))


def label_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per request day: labelled share, share labelled within 72 hours, median delay and corrections."""
    inv = by_request(
        read_table(spark, sf_dir, "invocations")
        .filter(F.col("inference_id").isNotNull())
        .select("event_id", "inference_id", "event_ts")
    )
    first = first_labels(read_table(spark, sf_dir, "label_events"))
    joined = inv.join(first, "inference_id", "left")
    delay_h = (F.unix_micros(F.col("label_ts")) - F.unix_micros(F.col("event_ts"))) / F.lit(3.6e9)
    per = joined.select(
        F.to_date("event_ts").alias("day"),
        delay_h.alias("delay_h"),
        F.coalesce(F.col("corrected"), F.lit(False)).alias("corrected"),
    )
    n = F.count(F.lit(1))
    labelled = F.count("delay_h")
    median = exact_quantiles(per, ["day"], "delay_h", [0.5]).select("day", F.col("q0").alias("median_delay_h"))
    return per.groupBy("day").agg(
        n.cast("bigint").alias("n_requests"),
        labelled.cast("bigint").alias("n_labelled"),
        (labelled / n).alias("labelled_share"),
        (F.count(F.when(F.col("delay_h") <= 72, 1)) / n).alias("share_within_72h"),
        F.count(F.when(F.col("corrected"), 1)).cast("bigint").alias("n_corrected"),
    ).join(median, "day", "left").select(
        "day", "n_requests", "n_labelled", "labelled_share", "share_within_72h", "median_delay_h", "n_corrected"
    )


def distinct_callers_approx(spark: SparkSession, sf_dir: str, sketch_rsd: float | None = None) -> DataFrame:
    """Per endpoint and day: rows, and counts of distinct callers and source addresses.

    By default the distinct counts are exact: Spark plans them as a partial
    de-duplication of (endpoint, day, value) before one shuffle, which stays
    cheap because callers and addresses repeat heavily.  With ``sketch_rsd``
    HyperLogLog++ sketches of that relative error are used instead; their
    error on small groups (a handful of callers a day) can exceed 5%.
    """
    inv = read_table(spark, sf_dir, "invocations")
    if sketch_rsd is None:
        callers, addresses = F.count_distinct("caller_id"), F.count_distinct("source_ip")
    else:
        callers = F.approx_count_distinct("caller_id", sketch_rsd)
        addresses = F.approx_count_distinct("source_ip", sketch_rsd)
    return inv.groupBy("endpoint", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        callers.cast("bigint").alias("callers"),
        addresses.cast("bigint").alias("addresses"),
    )


def latency_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint and day: approximate median, 95th and 99th percentile latency of successful requests."""
    inv = distinct_events(
        read_table(spark, sf_dir, "invocations")
        .filter(F.col("status_code") == 200)
        .select("event_id", "endpoint", "event_ts", "latency_ms")
    )
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10000)
    return inv.groupBy("endpoint", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")
    ).select(
        "endpoint", "day", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def payload_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request bodies as raw UTF-8 bytes with their byte length and a lossless decode check."""
    inv = distinct_events(read_table(spark, sf_dir, "invocations").select("event_id", "request_body"))
    body = F.encode(F.col("request_body"), "UTF-8")
    return inv.select(
        "event_id",
        body.alias("body"),
        F.octet_length(body).cast("int").alias("n_bytes"),
        (F.decode(body, "UTF-8") == F.col("request_body")).alias("roundtrip_equal"),
    )


def jsonl_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label events written as JSON Lines, then read back with the table's own schema."""
    labels = read_table(spark, sf_dir, "label_events")
    path = os.path.join(workspace(spark, "jsonl_export"), "label_events")
    write_jsonl(labels, path)
    return read_jsonl(spark, path, labels.schema)
