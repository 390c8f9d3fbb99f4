"""Where jobs keep checkpoints and intermediate tables.

Everything a job writes for itself (streaming checkpoints, lineage cuts of
iterative algorithms, stream output tables) goes under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, object storage, a network file system). Without the setting
it is a folder in the session's warehouse, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, for plans that read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
