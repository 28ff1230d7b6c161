"""Regression jobs on plant measurements: error reports, per-group fits, imputation, neighbours."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import FMRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.keys import unit_hash
from lathe.models.displacement import fit_trees, score_displacement
from lathe.models.search import Categorical, Continuous, rank_trials, run_trials, sample_trials
from lathe.models.splines import fit_splines
from lathe.operators import evaluate
from lathe.operators.neighbors import knn, neighbor_means, vote
from lathe.operators.ordered import cumulative_sums, exact_quantiles
from lathe.operators.prepare import fit_dummies, split_exact
from lathe.operators.regression import fit_groups
from lathe.session import materialize, workspace
from lathe.sources.tables import read_table

TARGET = "sepal_length"
MEASURES = ["sepal_width", "petal_length", "petal_width"]
ALL_MEASURES = [TARGET, *MEASURES]
# The fixed stand-in predictor that the error reports evaluate.
STAND_IN_INTERCEPT = 4.3
STAND_IN_SLOPE = 0.41


def stand_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Specimens with a petal length, plus the stand-in prediction and its residual."""
    df = read_table(spark, sf_dir, "specimens").filter(F.col("petal_length").isNotNull())
    pred = F.lit(STAND_IN_INTERCEPT) + F.lit(STAND_IN_SLOPE) * F.col("petal_length")
    return df.withColumn("prediction", pred).withColumn("residual", F.col(TARGET) - F.col("prediction"))


def specimen_regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared of the stand-in prediction per species and overall (species null)."""
    df = stand_in(spark, sf_dir)
    per = evaluate.regression_metrics(df, TARGET, "prediction", ["species"])
    overall = evaluate.regression_metrics(df, TARGET, "prediction").select(F.lit(None).cast("string").alias("species"), "*")
    return per.unionByName(overall)


def prediction_line_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares line of the stand-in prediction on the actual value."""
    return evaluate.fit_line(stand_in(spark, sf_dir), TARGET, "prediction")


def gcv_criterion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generalised cross-validation of the stand-in as a two-term spline with penalty 3."""
    return evaluate.gcv(stand_in(spark, sf_dir), F.col("residual"), n_terms=2, penalty=3.0)


def complete_specimens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Specimens with all four measures present."""
    df = read_table(spark, sf_dir, "specimens")
    complete = F.col(TARGET).isNotNull()
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    return df.filter(complete)


def per_species_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One least-squares fit of sepal_length on the other measures per species, with status."""
    names = ["intercept", "b_sepal_width", "b_petal_length", "b_petal_width"]
    return fit_groups(complete_specimens(spark, sf_dir), ["species"], TARGET, MEASURES, min_rows=5, names=names)


def impute_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing measures with training medians, then standardise with training mean and sd.

    Training rows are those with ``u(42, specimen_id) < 0.7``.  The fitted
    statistics (one row per measure) are written for later scoring.
    """
    df = read_table(spark, sf_dir, "specimens").withColumn(
        "split", F.when(unit_hash(42, F.col("specimen_id")) < 0.7, "train").otherwise("other")
    )
    train = df.filter(F.col("split") == "train")
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    long = train.select(F.explode(entries).alias("e")).select("e.*")
    medians = {r["measure"]: r["q0"] for r in exact_quantiles(long, ["measure"], "value", [0.5]).collect()}
    filled = {m: F.coalesce(F.col(m), F.lit(medians.get(m))) for m in MEASURES}
    moments = train.agg(*[F.avg(filled[m]).alias(f"{m}_mean") for m in MEASURES],
                        *[F.stddev_samp(filled[m]).alias(f"{m}_sd") for m in MEASURES]).first()
    stats = [(m, medians.get(m), moments[f"{m}_mean"], moments[f"{m}_sd"]) for m in MEASURES]
    spark.createDataFrame(stats, "measure string, median double, mean double, sd double").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(workspace(spark, "impute_standardize"), "statistics"))
    return df.select(
        "specimen_id", "split",
        *[((filled[m] - F.lit(mean)) / F.lit(sd)).alias(m) for m, _, mean, sd in stats],
    )


def specimen_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Species of each holdout specimen by a vote of its 5 nearest training specimens."""
    df = complete_specimens(spark, sf_dir).withColumn("_u", unit_hash(42, F.col("specimen_id")))
    train, queries = df.filter(F.col("_u") < 0.7), df.filter(F.col("_u") >= 0.7)
    neighbors = knn(train, queries, "specimen_id", ALL_MEASURES, k=5, carry=["species"])
    voted = vote(neighbors, "neighbor_species")
    return queries.select("specimen_id", "species").join(
        voted.withColumnRenamed("query_key", "specimen_id"), "specimen_id", "left"
    ).select("specimen_id", "species", "predicted", F.col("votes").cast("int"))


def species_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Species of each holdout specimen by one multinomial logistic regression on the four measures.

    The confusion matrix over all species is written, empty cells as 0.
    Specimens without a species do not train and are predicted like others.
    """
    df = complete_specimens(spark, sf_dir).withColumn("_u", unit_hash(42, F.col("specimen_id")))
    train, holdout = df.filter((F.col("_u") < 0.7) & F.col("species").isNotNull()), df.filter(F.col("_u") >= 0.7)
    index = StringIndexer(inputCol="species", outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    assembler = VectorAssembler(inputCols=ALL_MEASURES, outputCol="_features")
    learner = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chances", predictionCol="_best",
                                 family="multinomial", regParam=0.01, elasticNetParam=0.0, standardization=True)
    names = IndexToString(inputCol="_best", outputCol="predicted", labels=index.labels)
    model = Pipeline(stages=[assembler, learner]).fit(index.transform(train))
    scored = names.transform(model.transform(holdout)).select(
        "specimen_id", "species", "predicted", F.array_max(vector_to_array("_chances")).alias("probability"))
    scored = materialize(scored)
    # One row per species, as many as the model has classes.
    species = sorted(r.species for r in df.select("species").filter("species is not null").distinct().collect())
    cells = spark.createDataFrame([(a, b) for a in species for b in species], "species string, predicted string")
    matrix = cells.join(scored.groupBy("species", "predicted").count(), ["species", "predicted"], "left").fillna(0, ["count"])
    matrix.write.parquet(os.path.join(workspace(spark, "species_classifier"), "confusion_matrix"))
    return scored


def sepal_length_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sepal length of each holdout specimen by a linear model, a factorisation machine and its nearest specimens.

    Rows with a missing measure are dropped and exactly floor(0.7 n) rows
    train.  The first two models use the other measures and one 0/1 column per
    species; the third is the mean of the five nearest training specimens,
    ties included, by the other measures alone.  The holdout mean squared
    error of each model is written.
    """
    df = split_exact(complete_specimens(spark, sf_dir), "specimen_id", 0.7, seed=42)
    encoder = fit_dummies(df.filter(F.col("split") == "train"), ["species"])
    levels = encoder.output_columns()
    frame = materialize(encoder.transform(df).select("specimen_id", "split", *ALL_MEASURES, *[
        F.col(f"`{c}`").cast("double").alias(f"_level{i}") for i, c in enumerate(levels)]))
    train, holdout = frame.filter(F.col("split") == "train"), frame.filter(F.col("split") != "train")
    # The factorisation machine is fitted by gradient steps, which need features and target near zero.
    center = train.agg(F.avg(TARGET)).first()[0] or 0.0
    inputs = [*MEASURES, *[f"_level{i}" for i in range(len(levels))]]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_features"),
        StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=True),
        LinearRegression(featuresCol="_features", labelCol=TARGET, predictionCol="linear"),
        FMRegressor(featuresCol="_scaled", labelCol="_centered", predictionCol="_factorised", factorSize=8,
                    stepSize=0.02, maxIter=300, regParam=0.01, initStd=0.01, seed=42),
    ]).fit(train.withColumn("_centered", F.col(TARGET) - center))
    nearest = neighbor_means(train, holdout, MEASURES, TARGET, k=5).withColumnRenamed("prediction", "nearest")
    scored = materialize(model.transform(holdout).join(nearest, MEASURES, "left").select(
        "specimen_id", TARGET, "linear", (F.col("_factorised") + center).alias("factorised"), "nearest"))
    errors = scored.agg(*[F.avg(F.pow(F.col(TARGET) - F.col(m), 2)).alias(m) for m in ("linear", "factorised", "nearest")])
    errors.write.parquet(os.path.join(workspace(spark, "sepal_length_models"), "mean_squared_errors"))
    return scored


SPLINE_SPACE = [Continuous("thresh", 0.001, 0.01), Categorical("prune", (True, False))]


def spline_tuning(spark: SparkSession, sf_dir: str, n_trials: int = 9, parallelism: int = 3) -> DataFrame:
    """Tune nine degree-2 adaptive spline regressions of sepal_length; predict the holdout with the best.

    Rows with a missing measure are dropped; species becomes one 0/1 column
    per level (levels from the training split).  Exactly floor(0.7 n) rows
    with the smallest ``u(42, specimen_id)`` train; the rest are the holdout.
    Each trial fits on 80% of the training rows and is judged by the MSE on
    the other 20%; the best setting is refitted on all training rows.  The
    trial table and the best model are written.
    """
    df = split_exact(complete_specimens(spark, sf_dir), "specimen_id", 0.7, seed=42).persist()
    train = df.filter(F.col("split") == "train")
    encoder = fit_dummies(train, ["species"])
    frame = encoder.transform(df).persist()
    variables = [*MEASURES, *encoder.output_columns()]
    fit_part = frame.filter((F.col("split") == "train") & (unit_hash(43, F.col("specimen_id")) < 0.8))
    check_part = frame.filter((F.col("split") == "train") & (unit_hash(43, F.col("specimen_id")) >= 0.8))
    candidates = [r.asDict() for r in sample_trials(spark, SPLINE_SPACE, n_trials, seed=42).collect()]

    def run(trial: dict) -> float:
        model = fit_splines(fit_part, TARGET, variables, float(trial["thresh"]), bool(trial["prune"]))
        err = check_part.select(F.avg(F.pow(F.col(TARGET) - model.predict(), 2))).first()[0]
        return float(err)

    results = run_trials(candidates, run, parallelism)
    table = rank_trials(spark, results, [("thresh", "double"), ("prune", "boolean")], maximise=False)
    run_dir = workspace(spark, "spline_tuning")
    table.write.mode("overwrite").parquet(os.path.join(run_dir, "trials"))
    best = table.filter("is_best").first()
    model = fit_splines(frame.filter(F.col("split") == "train"), TARGET, variables, float(best["thresh"]),
                        bool(best["prune"]))
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(
        os.path.join(run_dir, "best_model"))
    holdout = frame.filter(F.col("split") == "other")
    return holdout.select("specimen_id", TARGET, model.predict().alias("prediction"))


def specimen_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All specimens ranked by how far their measures stand out, small groups of equal ones included.

    A missing measure takes its column's lower median.  The trees are written and
    read again, as for specimens that come later.
    """
    specimens = read_table(spark, sf_dir, "specimens").select("specimen_id", *ALL_MEASURES)
    medians = {r["name"]: r["q0"] for r in exact_quantiles(specimens.unpivot([], ALL_MEASURES, "name", "value"), ["name"], "value", [0.5]).collect()}
    filled = specimens.fillna(medians)
    path = os.path.join(workspace(spark, "specimen_outliers"), "trees")
    fit_trees(filled, "specimen_id", ALL_MEASURES).write.parquet(path)
    scored = score_displacement(spark.read.parquet(path), filled, "specimen_id", ALL_MEASURES).withColumn("_one", F.lit(1))
    return cumulative_sums(scored, [], "score", ["_one"], descending=True, tiebreak=["specimen_id"]).select(
        "specimen_id", "score", F.col("cum__one").cast("bigint").alias("rank"))
