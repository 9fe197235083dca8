"""Live hourly volume of the raw log by event name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.time import truncate_hour
from eventmart.streaming.common import start, write_batch_partition


def batch_volume(batch: DataFrame) -> DataFrame:
    """Per micro-batch: distinct (event_name, hour, ingested_at, payload digest) with copies."""
    return (batch.select("event_name", truncate_hour(F.col("ingested_at")).alias("hour"),
                         "ingested_at", F.sha2(F.col("data"), 256).alias("data_digest"))
            .groupBy("event_name", "hour", "ingested_at", "data_digest")
            .agg(F.count(F.lit(1)).alias("copies")))


def start_volume_stream(raw: DataFrame, store_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep per-batch partial counts; :func:`hourly_volume` merges them.

    Exact repeats may arrive in different batches, so distinct rows are
    counted when the partials are merged, never by dropping late rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch_volume(batch), store_path, batch_id)
    return start(raw.writeStream.foreachBatch(run), checkpoint, trigger)


def hourly_volume(spark: SparkSession, store_path: str) -> DataFrame:
    """Rows and distinct (ingested_at, data) per event name and UTC hour, so far."""
    parts = spark.read.parquet(store_path)
    return parts.groupBy("event_name", "hour").agg(
        F.sum("copies").alias("row_count"),
        F.countDistinct("ingested_at", "data_digest").alias("distinct_rows"))
