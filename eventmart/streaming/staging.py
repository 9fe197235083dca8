"""Continuous staging of one event type as the raw log grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.operators.staging import stage_event
from eventmart.specs import EventSpec
from eventmart.streaming.common import start


def start_stage_stream(raw: DataFrame, spec: EventSpec, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append typed rows of ``spec`` to a Parquet table, one file set per micro-batch.

    Staging is a per-row map, so no state is kept. The file sink records each
    committed batch in its log: a replayed batch is not appended again, and
    readers of the table only see committed files.
    """
    writer = stage_event(raw, spec).writeStream.format("parquet").outputMode("append")
    return start(writer.option("path", path), checkpoint, trigger)
