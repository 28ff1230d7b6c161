"""Choosing the penalty of the linear conversion model on a full grid with cross-validation."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.keys import col, quote, unit_hash
from lathe.models.chain import Chain
from lathe.models.elastic_net import as_model, fit_penalties, score_penalties
from lathe.models.search import cross_fit, grid
from lathe.models.tabular import TabularModel, assemble, prepare_tabular
from lathe.operators import evaluate
from lathe.plans.conversion import LABEL, NUMERIC_FEATURES, STRING_FEATURES, contact_flags, prepare_contacts
from lathe.session import materialize, workspace
from lathe.sources.tables import read_table

SCALED = ["age", "campaign", "pdays", "previous"]
FOLD_SEED = 13
PENALTIES = {"penalty": [0.0001, 0.001, 0.01], "l1_share": [0.0, 0.5, 1.0]}


def fit_scaling(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """A step that fills nulls with the exact (lower) median, then centres and divides by the sample deviation.

    A constant column becomes 0.
    """
    middle = train.agg(*[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY CAST({quote(c)} AS DOUBLE))") for c in columns]).first()
    middle = [m or 0.0 for m in middle]
    filled = [F.coalesce(col(c).cast("double"), F.lit(m)) for c, m in zip(columns, middle)]
    stats = train.agg(*[F.avg(x) for x in filled], *[F.stddev_samp(x) for x in filled]).first()
    scaled = [
        f"(COALESCE(CAST({quote(c)} AS DOUBLE), {m!r}D) - {mean!r}D) / {dev!r}D AS {quote(c)}" if dev else f"0.0D AS {quote(c)}"
        for c, m, mean, dev in zip(columns, middle, stats[: len(columns)], stats[len(columns) :])
    ]
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(map(quote, columns))}), {', '.join(scaled)} FROM __THIS__")


def prepare(train: DataFrame) -> tuple[SQLTransformer, TabularModel]:
    """Scaling, levels and feature stages, all learned from ``train``."""
    scaling = fit_scaling(train, SCALED)
    return scaling, prepare_tabular(scaling.transform(train), LABEL, NUMERIC_FEATURES, STRING_FEATURES)


def setting(trial: Mapping) -> tuple[float, float]:
    return trial["penalty"], trial["l1_share"]


def conversion_grid_search(spark: SparkSession, sf_dir: str, values: Mapping[str, Sequence[float]] = PENALTIES, folds: int = 3,
                           parallelism: int = 3) -> DataFrame:
    """Mean AUC and log loss over the folds for every pair of penalty and L1 share, with the best one marked.

    Each fold is scored by models of the other folds, which also supply levels,
    medians, means and deviations.  A fold is left out if it or the others lack a
    class.  Results of every fold are written, and the best setting is trained on
    all folds and saved as a chain.
    """
    contacts = prepare_contacts(read_table(spark, sf_dir, "prospects")).filter("split <> 'test'")
    contacts = materialize(contacts.withColumn("fold", F.floor(unit_hash(FOLD_SEED, "contact_id") * folds).cast("int")))
    seen = {(r["fold"], r[LABEL]) for r in contacts.select("fold", LABEL).distinct().collect()}
    both = lambda pairs: {label for _, label in pairs} == {0, 1}
    used = [f for f in range(folds) if both(p for p in seen if p[0] == f) and both(p for p in seen if p[0] != f)]

    def fit(trials: Sequence[Mapping], fold: int) -> DataFrame:
        train, held_out = contacts.filter(F.col("fold") != fold), contacts.filter(F.col("fold") == fold)
        scaling, model = prepare(train)
        weights = fit_penalties(assemble(model, scaling.transform(train)), LABEL, [setting(t) for t in trials])
        return score_penalties(weights, assemble(model, scaling.transform(held_out)), LABEL)

    run, trials = workspace(spark, "conversion_grid_search"), grid(values)
    scored = cross_fit(trials, used, fit, parallelism)
    means = {}
    if scored is not None:
        scored, by = materialize(scored), ["trial_id", "fold"]
        losses = scored.groupBy(*by).agg(F.avg(evaluate.log_loss(LABEL, "score")).alias("log_loss"))
        path = os.path.join(run, "folds")
        evaluate.auc(scored, LABEL, "score", by).join(losses, by).select(*by, "auc", "log_loss").write.parquet(path)
        # One row for each grid point.
        for r in spark.read.parquet(path).orderBy(*by).groupBy("trial_id").agg(F.avg("auc"), F.avg("log_loss")).collect():
            means[r[0]] = (r[1], r[2])
    best = max((t for t in trials if t["trial_id"] in means), default=None,
               key=lambda t: (round(means[t["trial_id"]][0], 12), t["penalty"], t["l1_share"]))
    if best:
        scaling, model = prepare(contacts)
        weights = fit_penalties(assemble(model, scaling.transform(contacts)), LABEL, [setting(best)])
        final = as_model(spark, weights[0], LABEL, setting(best))
        model.pipeline = PipelineModel(stages=[*model.pipeline.stages, final])
        Chain([contact_flags(), scaling, model]).save(os.path.join(run, "best_model"))
    rows = [(t["penalty"], t["l1_share"], *means.get(t["trial_id"], (None, None)), t is best) for t in trials]
    table = spark.createDataFrame(rows, "penalty double, l1_share double, mean_auc double, mean_log_loss double, is_best boolean")
    table.write.parquet(os.path.join(run, "settings"))
    return table
