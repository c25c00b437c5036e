"""Session helpers: shared work folder and checkpoints.

Intermediate tables, checkpoints and streaming progress live under the
folder that the cluster names in ``spark.checkpoint.dir``. Only when that is
unset and Spark runs in local mode does the library make its own scratch
folder, because a machine-local folder is meaningless on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint/work folder of this session, set up if needed."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="carecost-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work folder for one run's output."""
    root = work_dir(spark)
    if "://" in root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise df to the reliable checkpoint folder, cutting its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
