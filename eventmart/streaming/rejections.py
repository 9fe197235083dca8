"""Running daily rejection counts while request bodies stream in."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventmart.operators import validate as v
from eventmart.plans.ingestion import rejection_counts
from eventmart.specs import EventSpec
from eventmart.streaming.common import start, write_batch_partition


def start_rejection_stream(bodies: DataFrame, events: Mapping[str, EventSpec], store_path: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's verdicts (body_id, received_at, error) in its own partition."""
    def run(batch: DataFrame, batch_id: int) -> None:
        verdicts = v.validate_events(v.distinct_bodies(batch), events).select(
            "body_id", "received_at", "error")
        write_batch_partition(verdicts, store_path, batch_id)
    return start(bodies.writeStream.foreachBatch(run), checkpoint, trigger)


def daily_rejections(spark: SparkSession, store_path: str) -> DataFrame:
    """Counts so far; a body id delivered in several batches counts once."""
    verdicts = spark.read.parquet(store_path).drop("batch_id")
    return rejection_counts(v.distinct_bodies(verdicts))
