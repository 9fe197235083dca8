"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def write_batch_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as its own ``batch_id=<n>`` partition.

    A replayed batch overwrites its own partition with the same rows (dynamic
    partition overwrite), and never touches other batches.
    """
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
