"""Where jobs put the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint`` uses), each run in a fresh folder of
its own. A job never removes a folder it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder from the session; raises when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_root(spark)}/eventmart-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/eventmart-checkpoints")
    return df.checkpoint(eager=eager)
