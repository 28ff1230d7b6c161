"""Matching late ground-truth labels to captured predictions.

Labels arrive after the request and may be corrected by a later label.  The
final (or first) label per request is an aggregate with ``max_by``/``min_by``
over a (time, id) struct, which combines map-side, instead of a window that
would sort every label of a request id in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_labels(labels: DataFrame) -> DataFrame:
    """Per inference id, the label with the latest ``label_ts`` (ties: larger ``label_id``)."""
    pick = F.max_by(F.struct("label", "label_ts", "label_id"), F.struct("label_ts", "label_id"))
    return (
        labels.filter(F.col("inference_id").isNotNull())
        .groupBy("inference_id")
        .agg(pick.alias("_l"))
        .select("inference_id", F.col("_l.label").alias("label"), F.col("_l.label_ts").alias("label_ts"))
    )


def first_labels(labels: DataFrame) -> DataFrame:
    """Per inference id: first label (earliest ``label_ts``, ties: smaller ``label_id``) and corrections.

    ``n_labels`` counts its labels and ``corrected`` is true when they disagree.
    """
    pick = F.min_by(F.struct("label", "label_ts", "label_id"), F.struct("label_ts", "label_id"))
    return (
        labels.filter(F.col("inference_id").isNotNull())
        .groupBy("inference_id")
        .agg(
            pick.alias("_l"),
            F.count(F.lit(1)).alias("n_labels"),
            (F.min("label") != F.max("label")).alias("corrected"),
        )
        .select("inference_id", F.col("_l.label").alias("label"), F.col("_l.label_ts").alias("label_ts"),
                "n_labels", "corrected")
    )


def labels_within(predictions: DataFrame, labels: DataFrame, max_delay_hours: float) -> DataFrame:
    """Each prediction's latest label no later than ``event_ts + max_delay`` (ties: larger ``label_id``).

    An equi-join on the request id with a time bound, then one aggregate per
    prediction; predictions without such a label are dropped.  Output: the
    prediction's columns plus ``label``.  ``predictions`` must be unique in
    ``event_id``.
    """
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(max_delay_hours) * 3600.0))
    joined = predictions.alias("p").join(
        labels.select("inference_id", "label_ts", "label_id", "label").alias("l"),
        (F.col("p.inference_id") == F.col("l.inference_id")) & (F.col("l.label_ts") <= F.col("p.event_ts") + delay),
        "inner",
    )
    pick = F.max_by(F.col("l.label"), F.struct(F.col("l.label_ts"), F.col("l.label_id")))
    others = [c for c in predictions.columns if c != "event_id"]
    return joined.groupBy(F.col("p.event_id").alias("event_id")).agg(
        *[F.first(F.col(f"p.{c}")).alias(c) for c in others], pick.alias("label")
    )
