"""Scoring with a user's own model: load once per Python worker, predict on Arrow batches.

``score_with`` wraps MLlib's ``predict_batch_udf``: ``load`` runs once per
worker process (not per row or per batch) and returns a function from a
NumPy matrix (one row per record, one column per input) to predictions.  Any framework whose model can be loaded
in the workers (NumPy, ONNX Runtime, ...) scores a whole table this way; the
rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.functions.keys import col


def score_with(
    df: DataFrame,
    load: Callable[[], Callable[..., np.ndarray]],
    inputs: Sequence[str],
    out: str = "prediction",
    return_type: T.DataType = T.DoubleType(),
    batch_size: int = 4096,
) -> DataFrame:
    """``df`` plus ``out``: the loaded model applied to the ``inputs`` columns as a matrix."""
    udf = predict_batch_udf(load, return_type=return_type, batch_size=batch_size,
                            input_tensor_shapes=[[len(inputs)]])
    return df.withColumn(out, udf(F.array(*[col(c).cast("double") for c in inputs])))


def linear_scorer(weights: Sequence[float], intercept: float, link: str = "identity"):
    """A ``load`` function for a linear model, as an example of a model kept outside MLlib."""
    w = np.asarray(weights, dtype=float)

    def load():
        def predict(x: np.ndarray) -> np.ndarray:
            z = intercept + np.asarray(x, dtype=float).reshape(len(x), -1) @ w
            return 1.0 / (1.0 + np.exp(-z)) if link == "logistic" else z

        return predict

    return load


def routed_scores(df: DataFrame, terms: DataFrame, key: str, features: Sequence[str], intercept: str = "(intercept)") -> DataFrame:
    """``df`` plus ``prediction``: the linear sum of the model that the row's ``key`` names.

    ``terms`` has ``key``, ``feature``, ``level`` and ``weight``.  A term adds
    its weight for the intercept and for a string feature that equals
    ``level``, and its weight times the value for a numeric feature.  Repeated
    terms all count; null weights, null values and unknown features add
    nothing.  Without a model, or with a null key, the prediction is null.

    Terms are first gathered to one row per model, so the rows of ``df`` meet
    them in one equi-join; Spark broadcasts that table only while it is small.
    """
    kinds = {f: df.schema[f].dataType for f in features}
    texts = [f for f in features if isinstance(kinds[f], T.StringType)]
    numbers = [f for f in features if isinstance(kinds[f], T.NumericType)]
    level = F.when(F.col("feature").isin(texts), F.col("level")).alias("level")
    summed = terms.groupBy(col(key).alias("_key"), "feature", level).agg(F.sum("weight").alias("weight"))

    def weight(feature: str) -> Column:
        return F.sum(F.when(F.col("feature") == feature, F.col("weight")))

    def by_level(feature: str) -> Column:
        known = (F.col("feature") == feature) & F.col("level").isNotNull() & F.col("weight").isNotNull()
        return F.map_from_entries(F.collect_list(F.when(known, F.struct("level", "weight"))))

    models = summed.groupBy("_key").agg(
        F.coalesce(weight(intercept), F.lit(0.0)).alias("_intercept"),
        *[weight(f).alias(f"_w{i}") for i, f in enumerate(numbers)],
        *[by_level(f).alias(f"_l{i}") for i, f in enumerate(texts)],
    )
    added = [F.col(f"_w{i}") * col(f) for i, f in enumerate(numbers)]
    # A null key would not do for a look-up; it equals no level.
    added += [F.when(col(f).isNotNull(), F.try_element_at(F.col(f"_l{i}"), col(f))) for i, f in enumerate(texts)]
    total = sum((F.coalesce(a, F.lit(0.0)) for a in added), F.col("_intercept"))
    joined = df.join(models, col(key) == F.col("_key"), "left")
    return joined.select(*[col(c) for c in df.columns if c != "prediction"], total.alias("prediction"))
