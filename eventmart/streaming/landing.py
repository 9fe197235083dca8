"""Continuous load of newly landed objects into the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.plans.ingestion import load_landed
from eventmart.streaming.common import start


def start_load_landing(objects: DataFrame, raw_path: str, quarantine_path: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start loading a stream of (object_key, last_modified, content).

    Records append to the raw log (Parquet by event_name); other objects go to
    quarantine. Both skip object keys already loaded.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        load_landed(batch, raw_path, quarantine_path)
    return start(objects.writeStream.foreachBatch(run), checkpoint, trigger)
