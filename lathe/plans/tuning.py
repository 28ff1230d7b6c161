"""Tuning and experiment analytics: trial parameters, rankings, warm starts and log metrics.

Trial tables are small per tuning run, so per-run windows are bounded by a
run's trial count; the log-mining jobs are partial aggregates over all lines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.params import config_key, typed_params
from lathe.functions.patterns import extract_metrics
from lathe.operators.stopping import replay_median_stopping
from lathe.session import workspace
from lathe.sources.tables import read_table

# Metric name and the pattern whose first group is its value, applied to every log message.
LOG_METRICS = [
    ("train-auc", r"train-auc:(NUM)"),
    ("validation-auc", r"validation-auc:(NUM)"),
    ("gcv", r"gcv: (NUM)"),
    ("mse", r"mse: (NUM)"),
]
# Parameters read from each trial's JSON and their types.
TRIAL_PARAMS = [
    ("eta", "double"), ("min_child_weight", "double"), ("alpha", "double"), ("thresh", "double"),
    ("max_depth", "int"), ("num_round", "int"), ("prune", "boolean"),
]


def maximise(objective_name: Column) -> Column:
    """An objective is maximised when its name ends with ``auc``, minimised otherwise."""
    return objective_name.endswith("auc")


def trial_hyperparameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each trial's hyperparameter JSON as typed columns."""
    trials = read_table(spark, sf_dir, "tuning_trials")
    return trials.select("training_job_name", *typed_params(F.col("hyperparameters"), TRIAL_PARAMS))


def best_trials(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Per tuning run, the ``k`` best trials by objective in the objective's direction."""
    trials = read_table(spark, sf_dir, "tuning_trials").filter(F.col("objective_value").isNotNull())
    signed = F.when(maximise(F.col("objective_name")), -F.col("objective_value")).otherwise(F.col("objective_value"))
    w = Window.partitionBy("tuning_job_name").orderBy(signed.asc(), F.col("training_job_name").asc())
    ranked = trials.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("tuning_job_name", F.col("rank").cast("int"), "training_job_name", "objective_value")


def tuning_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per trial: objective, elapsed time, dense rank in its run and best objective so far."""
    trials = read_table(spark, sf_dir, "tuning_trials")
    up = maximise(F.col("objective_name"))
    signed = F.when(up, -F.col("objective_value")).otherwise(F.col("objective_value"))
    run = Window.partitionBy("tuning_job_name")
    rank = F.dense_rank().over(run.orderBy(signed.asc_nulls_last()))
    so_far = run.orderBy("start_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.when(up, F.max("objective_value").over(so_far)).otherwise(F.min("objective_value").over(so_far))
    elapsed = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)
    return trials.select(
        "training_job_name", "tuning_job_name", "status", "objective_value",
        elapsed.alias("elapsed_seconds"),
        F.when(F.col("objective_value").isNotNull(), rank).cast("int").alias("rank"),
        best.alias("best_so_far"),
    )


def warm_start_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For runs warm-started from a parent: the parent's completed trials, and own trials with new configurations."""
    trials = read_table(spark, sf_dir, "tuning_trials").withColumn("config", config_key(F.col("hyperparameters")))
    runs = trials.filter(F.col("warm_start_parent").isNotNull()).select("tuning_job_name", "warm_start_parent").distinct()
    parent = trials.select(F.col("tuning_job_name").alias("warm_start_parent"),
                           F.col("training_job_name").alias("parent_trial"), "status", F.col("config").alias("parent_config"))
    carried = runs.join(parent.filter(F.col("status") == "Completed"), "warm_start_parent").select(
        "tuning_job_name", F.col("parent_trial").alias("training_job_name"), F.lit("parent").alias("origin"))
    own = trials.filter(F.col("warm_start_parent").isNotNull())
    tried = parent.select("warm_start_parent", F.col("parent_config").alias("config")).distinct()
    new = own.join(tried, ["warm_start_parent", "config"], "left_anti").select(
        "tuning_job_name", "training_job_name", F.lit("new").alias("origin"))
    return carried.unionByName(new)


def distinct_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log lines with exact repeats removed."""
    return read_table(spark, sf_dir, "job_logs").dropDuplicates()


def log_metrics(logs: DataFrame) -> DataFrame:
    """The long table ``job_name, ts, metric, value, match`` of every metric match in every message."""
    return extract_metrics(logs, "message", LOG_METRICS).select("job_name", "ts", "metric", "value", "match")


def _last(value: str = "value") -> Column:
    """The value at the latest ts, then the later match in its message; equal times on
    different lines fall to the larger value, so the choice never depends on row order."""
    return F.max_by(F.col(value), F.struct(F.col("ts"), F.col("match"), F.col(value)))


def training_log_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per job, metric and minute: count, mean and last value, and seconds since the job's first line.

    The long metric table is written as a side output.
    """
    logs = distinct_log_lines(spark, sf_dir)
    metrics = log_metrics(logs)
    metrics.select("job_name", "ts", "metric", "value").write.mode("overwrite").parquet(
        os.path.join(workspace(spark, "training_log_metrics"), "metrics"))
    start = logs.groupBy("job_name").agg(F.min("ts").alias("_first"))
    per = metrics.groupBy("job_name", "metric", F.window("ts", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.avg("value").alias("mean_value"),
        _last().alias("last_value"),
    )
    return per.join(start, "job_name").select(
        "job_name", "metric", "window_start", "n_values", "mean_value", "last_value",
        ((F.unix_micros("window_start") - F.unix_micros("_first")) / F.lit(1e6)).alias("elapsed_seconds"),
    )


def experiment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per training job and metric: summary of the logged values beside the trial's parameters."""
    metrics = log_metrics(distinct_log_lines(spark, sf_dir))
    summary = metrics.groupBy(F.col("job_name").alias("training_job_name"), "metric").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), _last().alias("last"),
    )
    trials = read_table(spark, sf_dir, "tuning_trials")
    params = trials.select("training_job_name", "tuning_job_name",
                           *typed_params(F.col("hyperparameters"), [("eta", "double"), ("max_depth", "int"),
                                                                    ("thresh", "double")]))
    return summary.join(params, "training_job_name", "left").select(
        "training_job_name", "tuning_job_name", "metric", "n", "min", "max", "mean",
        F.when(F.col("n") > 1, F.col("sd")).alias("sd"), "last", "eta", "max_depth", "thresh",
    )


def early_stopping_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each boosted-tree trial: the round at which the median rule would have stopped it, and the rounds saved."""
    trials = read_table(spark, sf_dir, "tuning_trials").filter("objective_name = 'validation:auc'").select(
        F.col("tuning_job_name").alias("run"), F.col("training_job_name").alias("trial"), F.col("start_ts").alias("start"))
    lines = read_table(spark, sf_dir, "job_logs").select(
        F.col("job_name").alias("trial"), "ts", "message", F.regexp_extract("message", r"^\[([0-9]+)\]", 1).try_cast("bigint").alias("round"))
    found = extract_metrics(lines.filter("round is not null"), "message", [m for m in LOG_METRICS if m[0] == "validation-auc"])
    values = found.groupBy("trial", "round").agg(F.max_by("value", F.struct("ts", "value")).alias("value"))
    return replay_median_stopping(trials.join(values, "trial")).select(
        F.col("run").alias("tuning_job_name"), F.col("trial").alias("training_job_name"), "n_rounds", "stop_round", "n_saved", "best_value", "is_run_best")
