"""One model for each group, trained by any function on pandas rows.

Groups train side by side.  A group whose training fails keeps its error as a
status and stops nothing.  Models are pickled into a table with a row for each group,
so they are saved, loaded and joined like any other data.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.keys import col, unit_hash

#: Rows that one task scores at a time; larger groups are dealt to several.
SCORED_ROWS = 100_000


def _field(df: DataFrame, name: str) -> str:
    return f"`{name}` {df.schema[name].dataType.simpleString()}"


def fit_per_group(rows: DataFrame, by: str, key: str, train: Callable[[pd.DataFrame], tuple[object, dict[str, float]]], most: int = 200_000, seed: int = 1) -> DataFrame:
    """A row for each non-null value of ``by``: n_rows, status, error, metrics and model.

    ``train`` gets a group's rows and returns a model that can be pickled and
    its metrics.  If it raises ``ValueError(status)`` with a single word, that is
    the group's status; any other error gives 'failed' and its text.  A group of
    more than ``most`` rows is trained on about as many, chosen by a hash of ``key``.
    """
    counts = rows.filter(col(by).isNotNull()).groupBy(col(by).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    bounded = rows.join(counts, col(by) == F.col("_group")).filter(unit_hash(seed, F.coalesce(col(key).cast("string"), F.lit(""))) * F.col("_n") < most)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        found = {by: group[by].iloc[0], "n_rows": int(group["_n"].iloc[0]), "status": "ok", "error": None, "metrics": {}, "model": None}
        try:
            model, metrics = train(group.drop(columns=["_group", "_n"]))
            found |= {"model": pickle.dumps(model), "metrics": {k: float(v) for k, v in metrics.items()}}
        except Exception as error:  # one group's failure is part of the result
            word = str(error)
            named = type(error) is ValueError and word.isidentifier()
            found |= {"status": word if named else "failed", "error": None if named else f"{type(error).__name__}: {word}"}
        return pd.DataFrame([found])

    return bounded.groupBy("_group").applyInPandas(fit, f"{_field(rows, by)}, n_rows bigint, status string, error string, metrics map<string,double>, model binary")


def score_per_group(models: DataFrame, rows: DataFrame, by: str, key: str, predict: Callable[[object, pd.DataFrame], Sequence[float]]) -> DataFrame:
    """``key`` and ``score`` of all rows whose group has a model."""
    trained = models.filter("model is not null").select(col(by).alias("_group"), "model")
    counts = rows.groupBy(col(by).alias("_group")).agg(F.ceil(F.count(F.lit(1)) / SCORED_ROWS).alias("_parts"))
    parts = trained.join(counts, "_group").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)))
    sizes = counts.select(F.col("_group").alias("_of"), F.col("_parts").alias("_n"))
    dealt = rows.join(sizes, col(by) == F.col("_of")).withColumn("_row_part", F.pmod(F.xxhash64(col(key)), F.col("_n")))

    def score(model: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if model.empty or group.empty:
            return pd.DataFrame({key: [], "score": []})
        return pd.DataFrame({key: group[key], "score": predict(pickle.loads(model["model"].iloc[0]), group)})

    return parts.select("_group", "_part", "model").groupBy("_group", "_part").cogroup(dealt.groupBy("_of", "_row_part")).applyInPandas(score, f"{_field(rows, key)}, score double")
