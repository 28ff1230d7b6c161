"""Session settings and the shared work folder.

Jobs that persist side outputs (models, channels, reports) or cut lineage
write under the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage, so it is read from the session and never
invented.  Only a local-mode session without one gets a fresh temporary
folder, which is then registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lathe",
                  **conf: str) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE and Arrow.

    Extra settings are passed as keyword arguments with dots written as
    underscores after the ``spark_`` prefix is dropped, for example
    ``build_session(checkpoint_dir="/shared/ckpt")`` sets ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder
    for key, value in conf.items():
        builder = builder.config("spark." + key.replace("_", "."), value)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Set by the cluster in ``spark.checkpoint.dir``.  A local session without
    one gets its own temporary folder; a cluster session without one is an
    error, because a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not current:
        if not _is_local(spark):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="lathe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def workspace(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the checkpoint folder.

    With ``fresh`` every call gets a new sub-folder, so runs never overwrite
    each other; without it the path is stable, for outputs that later jobs
    look up (saved models).
    """
    root = spark.conf.get("lathe.work.dir", None) or os.path.join(checkpoint_root(spark), "lathe-work")
    path = os.path.join(root, name)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex[:12])
    return path




def materialize(df):
    """Compute ``df`` once into the checkpoint folder and return a frame that reads it back.

    Used where a plan is consumed several times (a sketch pass and two
    branches of a join): the upstream work runs once, lineage is cut, and a
    lost executor re-reads shared storage instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
