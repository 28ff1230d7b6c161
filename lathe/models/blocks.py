"""Feature vectors as matrices, for models that pass over the same rows many times.

A task holds its rows as a few matrices of single-precision numbers, so that one pass
is a few matrix products, whatever the number of models that it serves.
"""

from __future__ import annotations

import functools
import json
import os
import time
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from lathe.functions.keys import col
from lathe.session import workspace


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            parts = [batch.column(i).to_numpy(zero_copy_only=False) if i else batch.column(0).flatten().to_numpy() for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array([p.astype(np.float32).tobytes()], pa.binary()) for p in parts], names=["x", "y"])


def unpack(row) -> tuple[np.ndarray, np.ndarray]:
    y = np.frombuffer(row["y"], np.float32)
    return np.frombuffer(row["x"], np.float32).reshape(len(y), -1), y


def feature_blocks(frame: DataFrame, features: str, label: str) -> RDD:
    """Pairs of a matrix (a row for each row of ``frame``) and its labels, kept in memory or on disk by at most one task for each core."""
    rows = frame.select(vector_to_array(col(features), "float32").alias("x"), col(label).cast("double").alias("y"))
    packed = rows.mapInArrow(pack, "x binary, y binary").coalesce(frame.sparkSession.sparkContext.defaultParallelism)
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def summed(blocks: RDD, part: Callable[[np.ndarray, np.ndarray], tuple]) -> tuple:
    """The sums over all blocks of the arrays that ``part`` returns for one; one sum of each task reaches the driver."""

    def add(a: tuple, b: tuple) -> tuple:
        return tuple(x + y for x, y in zip(a, b))

    def whole(found: Iterator[tuple]) -> Iterator[tuple]:
        total = None
        for x, y in found:
            new = part(x, y)
            total = new if total is None else add(total, new)
        if total is not None:
            yield total

    return functools.reduce(add, blocks.mapPartitions(whole).collect())


def stored_model(spark: SparkSession, kind: type, params: dict, row: tuple, schema):
    """An MLlib model of the class ``kind`` with these parameters and this content, loaded from the form that MLlib saves."""
    path = os.path.join(workspace(spark, "trained_models"), "model")
    package = kind.__module__.removeprefix("pyspark.")
    about = {"class": f"org.apache.spark.{package}.{kind.__name__}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
             "uid": f"{kind.__name__}_{uuid.uuid4().hex[:12]}", "paramMap": params, "defaultParamMap": {}}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(os.path.join(path, "data"))
    return kind.load(path)
