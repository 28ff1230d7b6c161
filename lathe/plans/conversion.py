"""Conversion modelling on marketing contacts: prepare, split, train, score, report.

The contacts table is cleaned (exact repeats once, unlabelled rows out),
given two derived flags and a 70/20/10 split keyed on the contact id, then
one-hot encoded with levels fitted on the training split only.  Each trainer
returns the held-out test split scored, and writes what a later job needs:
channels, fitted levels, the model, and evaluation tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.scalar import flag_equals, flag_in, threshold
from lathe.models.boosting import BoostedTrees
from lathe.models.calibration import Calibration
from lathe.models.chain import Chain
from lathe.models.factors import FactorizationMachine
from lathe.models.logistic import logistic
from lathe.models.per_group import fit_per_group, score_per_group
from lathe.models.search import Continuous, Integer, rank_trials, run_trials, sample_trials
from lathe.models.tabular import TabularModel, assemble, fit_tabular, prepare_tabular
from lathe.operators import evaluate
from lathe.operators.labels import final_labels
from lathe.operators.prepare import split_weighted
from lathe.plans.profile import profile_approx
from lathe.plans.traffic import predictions
from lathe.session import materialize, workspace
from lathe.sources.capture import decode_capture, decode_requests, good_events
from lathe.sources.channels import write_training_csv
from lathe.sources.tables import read_table

LABEL = "y_yes"
STRING_FEATURES = ["job", "marital", "education", "default", "housing", "loan", "contact", "month",
                   "day_of_week", "poutcome"]
NUMERIC_FEATURES = ["age", "campaign", "pdays", "previous", "no_previous_contact", "not_working"]
# Columns never given to a model: call length is only known after the outcome, and the
# economic indicators are the same for every contact of a month.
EXCLUDED = ["duration", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]
NOT_WORKING_JOBS = ["student", "retired", "unemployed"]
SPLIT_WEIGHTS = [0.7, 0.2, 0.1]
SPLIT_NAMES = ["train", "validation", "test"]
SPLIT_SEED = 42


def distinct_contacts(prospects: DataFrame) -> DataFrame:
    """Exact repeats once (rows sharing a contact id are copies), labelled rows only."""
    return prospects.dropDuplicates(["contact_id"]).filter(F.col("y").isNotNull())


def prepare_contacts(prospects: DataFrame) -> DataFrame:
    """Distinct labelled contacts with the derived flags, the label and the split name."""
    df = distinct_contacts(prospects)
    df = df.select(
        *[c for c in df.columns if c not in EXCLUDED and c != "y"],
        flag_equals("pdays", 999).alias("no_previous_contact"),
        flag_in("job", NOT_WORKING_JOBS).alias("not_working"),
        (F.col("y") == "yes").cast("int").alias(LABEL),
    )
    return split_weighted(df, "contact_id", SPLIT_WEIGHTS, SPLIT_NAMES, SPLIT_SEED)


# Smallest leaf of the boosted trees: a stand-in for a minimum child weight,
# which keeps 100 rounds of depth-5 trees from fitting single contacts.
MIN_LEAF_ROWS = 20


def _gbt() -> BoostedTrees:
    # 100 rounds of depth-5 trees, learning rate 0.2, 80% row sampling per round.
    return BoostedTrees(rounds=100, depth=5, rate=0.2, share=0.8, min_leaf=MIN_LEAF_ROWS, bins=32, seed=42)


def fit_conversion_model(prepared: DataFrame, estimator, standardize: bool = False) -> TabularModel:
    train = prepared.filter(F.col("split") == "train")
    return fit_tabular(train, LABEL, NUMERIC_FEATURES, STRING_FEATURES, estimator, standardize)


def score_split(model: TabularModel, prepared: DataFrame, split: str) -> DataFrame:
    rows = prepared.filter(F.col("split") == split)
    scored = model.score(rows, keep=["contact_id", LABEL])
    return scored.select("contact_id", F.col(LABEL).cast("int").alias(LABEL), "score",
                         threshold("score").alias("pred"))


def evaluation_tables(scored: DataFrame) -> dict[str, DataFrame]:
    return {
        "confusion_matrix": evaluate.confusion_matrix(scored, LABEL, "pred"),
        "auc": evaluate.auc(scored, LABEL, "score"),
    }


def model_path(spark: SparkSession, sf_dir: str, name: str = "conversion_gbt") -> str:
    """Stable location of the conversion model trained on the tables in ``sf_dir``."""
    whole = hashlib.sha256(os.path.normpath(sf_dir).encode()).hexdigest()[:12]  # folders may share their last name
    tag = f"{os.path.basename(os.path.normpath(sf_dir)) or 'tables'}-{whole}"
    return os.path.join(workspace(spark, "models", fresh=False), f"{name}-{tag}")


def train_conversion(spark: SparkSession, sf_dir: str) -> tuple[TabularModel, DataFrame, str]:
    """Train the boosted-tree conversion model and write its side outputs.

    Writes under a fresh run folder: the input profile, train and validation
    channels (headerless CSV, label first, column list beside them), and the
    confusion matrix and AUC of the validation and test splits.  The model
    and its fitted levels are saved at :func:`model_path`.
    """
    run = workspace(spark, "conversion_model_training")
    prospects = read_table(spark, sf_dir, "prospects")
    profile_approx(prospects).write.mode("overwrite").parquet(os.path.join(run, "profile"))
    prepared = prepare_contacts(prospects).persist()
    model = fit_conversion_model(prepared, _gbt())
    path = model_path(spark, sf_dir)
    model.save(path)
    for split in ("train", "validation"):
        rows = model.encoder.transform(prepared.filter(F.col("split") == split))
        write_training_csv(rows, os.path.join(run, "channels", split), LABEL, model.feature_names())
    for split in ("validation", "test"):
        scored = score_split(model, prepared, split).persist()
        for name, table in evaluation_tables(scored).items():
            table.write.mode("overwrite").parquet(os.path.join(run, "reports", f"{split}_{name}"))
        scored.unpersist()
    return model, prepared, run


def conversion_model_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted trees for conversion; the scored test split (contact_id, y_yes, score, pred)."""
    model, prepared, _ = train_conversion(spark, sf_dir)
    return score_split(model, prepared, "test")


def linear_learner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """L2-regularised logistic regression on standardised features; the scored test split."""
    prepared = prepare_contacts(read_table(spark, sf_dir, "prospects")).persist()
    lr = LogisticRegression(regParam=0.01, elasticNetParam=0.0, maxIter=200, tol=1e-6, standardization=False)
    model = fit_conversion_model(prepared, lr, standardize=True)
    run = workspace(spark, "linear_learner")
    model.coefficients(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(run, "coefficients"))
    model.save(os.path.join(run, "model"))
    return score_split(model, prepared, "test")


def factorization_machine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Factorisation machine (bias, linear terms, 8 factors per feature); the scored test split."""
    prepared = prepare_contacts(read_table(spark, sf_dir, "prospects")).persist()
    model = fit_conversion_model(prepared, FactorizationMachine(factors=8, penalty=0.01, rate=0.01, steps=100, seed=42), standardize=True)
    model.save(os.path.join(workspace(spark, "factorization_machine"), "model"))
    return score_split(model, prepared, "test")


def with_flags(contacts: DataFrame) -> DataFrame:
    """Contacts plus the two flags that the conversion models derive from them."""
    return contacts.select("*", flag_equals("pdays", 999).alias("no_previous_contact"),
                           flag_in("job", NOT_WORKING_JOBS).alias("not_working"))


def saved_model(spark: SparkSession, sf_dir: str) -> TabularModel:
    """The saved conversion model of these tables (trained first if absent)."""
    path = model_path(spark, sf_dir)
    if not _exists(spark, os.path.join(path, "meta")):
        train_conversion(spark, sf_dir)[1].unpersist()
    return TabularModel.load(spark, path)


def batch_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every distinct contact with the saved conversion model (trained first if absent).

    The scored table, with every input column kept, is written beside the
    model; the returned frame is contact_id, score and pred read back from it.
    """
    model = saved_model(spark, sf_dir)
    contacts = with_flags(read_table(spark, sf_dir, "prospects").dropDuplicates(["contact_id"]))
    scored = model.score(contacts).withColumn("pred", threshold("score"))
    out = os.path.join(workspace(spark, "batch_scoring"), "scored")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("contact_id", "score", "pred")


def contact_flags() -> SQLTransformer:
    """The two derived flags as a step that can be saved in a chain."""
    jobs = ", ".join(f"'{job}'" for job in NOT_WORKING_JOBS)
    return SQLTransformer(statement=f"SELECT *, CAST(pdays = 999 AS INT) AS no_previous_contact, "
                                    f"CAST(COALESCE(job IN ({jobs}), FALSE) AS INT) AS not_working FROM __THIS__")


def calibrated_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation and test contacts with their score and the probability that it stands for.

    The calibration is learned on the validation split.  Preparation, model and
    calibration are saved as one chain, which is loaded again to score the raw
    contacts.
    """
    prospects = read_table(spark, sf_dir, "prospects")
    model = saved_model(spark, sf_dir)
    validation = score_split(model, prepare_contacts(prospects), "validation")
    path = os.path.join(workspace(spark, "calibrated_scoring"), "chain")
    Chain([contact_flags(), model, Calibration.fit(validation, LABEL)]).save(path)
    contacts = split_weighted(distinct_contacts(prospects), "contact_id", SPLIT_WEIGHTS, SPLIT_NAMES, SPLIT_SEED)
    return Chain.load(spark, path).score(contacts.filter("split <> 'train'")).select(
        "contact_id", "split", (F.col("y") == "yes").cast("int").alias(LABEL), "score", "probability")


def traffic_replay(spark: SparkSession, sf_dir: str, score: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Captured requests scored again by the saved conversion model, beside the score that was served.

    ``changed`` is true when exactly one of the two scores reaches 0.5; the
    share of changed decisions per endpoint is written.  ``score`` may take the
    model's place: it gets the decoded requests and adds a ``score`` column.
    """
    if score is None:
        score = saved_model(spark, sf_dir).score
    events = decode_capture(read_table(spark, sf_dir, "invocations", spread=True).dropDuplicates(["event_id"]))
    served = good_events(events).filter(F.col("score").isNotNull()).withColumnRenamed("score", "served_score")
    replayed = materialize(score(with_flags(served)).select(
        "event_id", "endpoint", "served_score", F.col("score").alias("replay_score"),
        ((F.col("served_score") >= 0.5) != (F.col("score") >= 0.5)).alias("changed")))
    shares = replayed.groupBy("endpoint").agg(F.avg(F.col("changed").cast("int")).alias("changed_share"))
    shares.write.parquet(os.path.join(workspace(spark, "traffic_replay"), "changed_decisions"))
    return replayed


# Requests before this time train the new model; later ones test it.
RETRAINING_CUT = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)


def traffic_retraining(spark: SparkSession, sf_dir: str, cut: dt.datetime = RETRAINING_CUT) -> DataFrame:
    """Retrain the conversion model on captured requests and compare it with the served scores on later ones.

    Requests before ``cut`` train with the latest label known by then; later
    requests are tested on their final label.  The training channel, the new
    model and the AUC of both scores are written.
    """
    requests = predictions(read_table(spark, sf_dir, "invocations", spread=True), ["request_body", "content_type"])
    good = with_flags(decode_requests(requests.withColumnRenamed("score", "served_score")).filter("bad_reason is null"))
    labels = read_table(spark, sf_dir, "label_events")
    columns = ["event_id", F.col("label").alias(LABEL), "served_score", *NUMERIC_FEATURES, *STRING_FEATURES]

    def labelled(rows: DataFrame, known: DataFrame) -> DataFrame:
        return materialize(rows.join(final_labels(known), "inference_id").filter("label is not null").select(*columns))

    train = labelled(good.filter(F.col("event_ts") < F.lit(cut)), labels.filter(F.col("label_ts") < F.lit(cut)))
    test = labelled(good.filter(F.col("event_ts") >= F.lit(cut)), labels)
    run = workspace(spark, "traffic_retraining")
    model = fit_tabular(train, LABEL, NUMERIC_FEATURES, STRING_FEATURES, _gbt())
    model.save(os.path.join(run, "model"))
    write_training_csv(model.encoder.transform(train), os.path.join(run, "channels", "train"), LABEL, model.feature_names())
    scored = materialize(model.score(test, keep=["event_id", LABEL, "served_score"]).select(
        "event_id", F.col(LABEL).alias("label"), "served_score", F.col("score").alias("new_score")))
    for name in ("served_score", "new_score"):
        evaluate.auc(scored, "label", name).write.parquet(os.path.join(run, "reports", f"{name}_auc"))
    return scored


def segment_models(spark: SparkSession, sf_dir: str, train: Callable | None = None, predict: Callable | None = None) -> DataFrame:
    """Test contacts scored by the model of their own segment (job and education).

    Each segment has a logistic model of its own training contacts, or whatever
    ``train`` and ``predict`` make of them.  The status and metrics of every
    segment and all models are written, and read again for scoring.
    """
    made_of = {"job", "education", "not_working"}
    if train is None:
        train, predict = logistic(LABEL, [c for c in NUMERIC_FEATURES if c not in made_of], [c for c in STRING_FEATURES if c not in made_of])
    contacts = prepare_contacts(read_table(spark, sf_dir, "prospects")).withColumn("segment", F.concat("job", F.lit("/"), "education"))
    contacts = materialize(contacts)
    path = os.path.join(workspace(spark, "segment_models"), "models")
    fit_per_group(contacts.filter("split = 'train'"), "segment", "contact_id", train).write.parquet(path)
    models, test = spark.read.parquet(path), contacts.filter("split = 'test'")
    scores = score_per_group(models, test.filter("segment is not null"), "segment", "contact_id", predict)
    # A segment without training contacts lacks both labels.
    status = F.when(F.col("segment").isNull(), "no_segment").otherwise(F.coalesce("status", F.lit("one_class")))
    return test.join(models.select("segment", "status"), "segment", "left").join(scores, "contact_id", "left").select(
        "contact_id", "segment", LABEL, status.alias("status"), "score")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except Exception:
        return False


# The boosted-tree search space.  MLlib's trees have no minimum child Hessian
# weight or L1 leaf penalty, so those two are drawn but refused (recorded null).
TREE_SPACE = [
    Continuous("eta", 0.0, 1.0),
    Continuous("min_child_weight", 1.0, 10.0),
    Continuous("alpha", 0.0, 2.0),
    Integer("max_depth", 1, 10),
]
REFUSED = {"min_child_weight", "alpha"}


def conversion_tuning(spark: SparkSession, sf_dir: str, n_trials: int = 20, parallelism: int = 3) -> DataFrame:
    """Random search of 20 boosted-tree trials (3 at a time) maximising validation AUC.

    Features are fitted once on the training split and cached; each trial
    fits 100 rounds on them and is scored by the exact AUC on the validation
    split.  The trial table and the winning model are written.
    """
    prepared = prepare_contacts(read_table(spark, sf_dir, "prospects")).persist()
    base = prepare_tabular(prepared.filter(F.col("split") == "train"), LABEL, NUMERIC_FEATURES, STRING_FEATURES)
    train = assemble(base, prepared.filter(F.col("split") == "train")).persist()
    valid = assemble(base, prepared.filter(F.col("split") == "validation"), keep=["contact_id"]).persist()
    candidates = [r.asDict() for r in sample_trials(spark, TREE_SPACE, n_trials, seed=SPLIT_SEED).collect()]
    fitted: dict[int, object] = {}

    def run(trial: dict) -> float | None:
        if not 0.0 < trial["eta"] <= 1.0:
            return None
        model = BoostedTrees(rounds=100, depth=trial["max_depth"], rate=trial["eta"], share=0.8, min_leaf=MIN_LEAF_ROWS, seed=42,
                             label=LABEL).fit(train)
        fitted[trial["trial_id"]] = model
        scored = model.transform(valid).select(LABEL, vector_to_array("probability")[1].alias("score"))
        return evaluate.auc(scored, LABEL, "score").first()["auc"]

    results = run_trials(candidates, run, parallelism)
    for r in results:
        for name in REFUSED:
            r[name] = None
    table = rank_trials(spark, results, [("eta", "double"), ("min_child_weight", "double"), ("alpha", "double"),
                                         ("max_depth", "int")], maximise=True)
    run_dir = workspace(spark, "conversion_tuning")
    table.write.mode("overwrite").parquet(os.path.join(run_dir, "trials"))
    best = table.filter("is_best").first()
    if best is not None:
        base.pipeline = PipelineModel(stages=[*base.pipeline.stages, fitted[best["trial_id"]]])
        base.save(os.path.join(run_dir, "best_model"))
    for frame in (train, valid, prepared):
        frame.unpersist()
    return spark.read.parquet(os.path.join(run_dir, "trials")).select(
        "trial_id", "eta", "min_child_weight", "alpha", "max_depth", "objective", "rank", "is_best")


def infer_task(df: DataFrame, target: str) -> str:
    """``binary`` for a target with two levels, ``multiclass`` for a few more, else ``regression``."""
    levels = df.select(target).distinct().limit(21).count()
    kind = dict(df.dtypes)[target]
    if levels <= 2:
        return "binary"
    return "multiclass" if kind == "string" or levels <= 20 else "regression"


def conversion_leaderboard(spark: SparkSession, sf_dir: str, parallelism: int = 3) -> DataFrame:
    """Automatic model choice for conversion: candidates ranked by validation AUC, with test AUC.

    The task is inferred from the target; each candidate (preprocessing and
    learner) is fitted on the training split, in parallel threads over the
    same cached input, and scored on the validation and test splits.
    """
    prospects = read_table(spark, sf_dir, "prospects")
    task = infer_task(distinct_contacts(prospects), "y")
    prepared = prepare_contacts(prospects).persist()
    candidates = [
        {"trial_id": 1, "candidate": "logistic_standardized",
         "make": lambda: (LogisticRegression(regParam=0.01, maxIter=200, tol=1e-6, standardization=False), True)},
        {"trial_id": 2, "candidate": "boosted_trees",
         "make": lambda: (_gbt(), False)},
        {"trial_id": 3, "candidate": "factorization_machine",
         "make": lambda: (FactorizationMachine(factors=8, penalty=0.01, rate=0.01, steps=100, seed=42), True)},
    ]
    test_auc: dict[int, float] = {}

    def run(trial: dict) -> float:
        estimator, standardize = trial["make"]()
        model = fit_conversion_model(prepared, estimator, standardize)
        test_auc[trial["trial_id"]] = evaluate.auc(score_split(model, prepared, "test"), LABEL, "score").first()["auc"]
        return evaluate.auc(score_split(model, prepared, "validation"), LABEL, "score").first()["auc"]

    results = run_trials(candidates, run, parallelism)
    for r in results:
        r["test_auc"] = test_auc.get(r["trial_id"])
        r["task"] = task
    table = rank_trials(spark, results, [("candidate", "string"), ("task", "string"), ("test_auc", "double")],
                        maximise=True)
    prepared.unpersist()
    return table.select("candidate", "task", F.col("objective").alias("validation_auc"), "test_auc", "rank",
                        "is_best", "status")
