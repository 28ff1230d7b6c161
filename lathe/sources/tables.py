"""Named Parquet tables in one folder, read with column pruning and pushdown."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (lazy; Catalyst prunes columns and pushes filters).

    With ``spread``, a table stored as fewer splits than the session has cores
    (a small file with one row group) is spread over all cores, so per-row
    work before the first shuffle is not left to one task.  Large tables
    already have more splits than cores and are read as they are.
    """
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
