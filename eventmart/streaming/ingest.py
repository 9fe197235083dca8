"""Streaming ingestion of request bodies: validate, stamp and land as they arrive."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.operators import validate as v
from eventmart.plans.ingestion import ingest
from eventmart.specs import EventSpec
from eventmart.streaming.common import start


def ingest_batch(events: Mapping[str, EventSpec], landing_path: str, rejects_path: str):
    """The per-micro-batch step: one row per delivery id, validate, land or reject.

    Landing and rejects skip delivery ids already written, so a replayed batch
    and a body id delivered again in a later batch both add nothing.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        ingest(v.validate_events(v.distinct_bodies(batch), events), landing_path, rejects_path)
    return run


def start_ingest(bodies: DataFrame, events: Mapping[str, EventSpec], landing_path: str,
                 rejects_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a stream of (body_id, received_at, body)."""
    writer = bodies.writeStream.foreachBatch(ingest_batch(events, landing_path, rejects_path))
    return start(writer, checkpoint, trigger)
