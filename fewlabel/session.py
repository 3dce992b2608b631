"""Session helpers: the shared work folder and runtime settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since every executor has to
    reach the folder. In local mode an unset value is replaced by a fresh
    temporary folder, so tests and single-machine runs work unconfigured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="fewlabel-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for tables written by one job run."""
    return f"{checkpoint_root(spark)}/fewlabel/{name}/{uuid.uuid4().hex}"


def kept_path(spark: SparkSession, name: str) -> str:
    """The folder path of a table that later runs find again, in other sessions too."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/fewlabel-kept/{name}"


def ensure_top_k_limit(spark: SparkSession, k: int) -> None:
    """Let Spark cut each group to ``k`` rows before the shuffle of a top-k.

    Spark inserts a partial per-partition limit for ``row_number() <= k``
    only while ``k`` is below this threshold; raising it keeps the shuffle
    bounded by ``k`` rows per group and map task.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if k >= current:
        spark.conf.set(key, str(int(k) + 1))
