"""Keep a metric table current while the raw log grows.

Each micro-batch is parsed once and added up into the totals of its groups, which are stored as one
load beside the table. The groups that the batch touches are then put together from all stored
totals and upserted by key, so no earlier event is read again and stored totals are merged as they
become many. Groups are found from the batch itself rather than from a global arrival mark, so an
event of any age, arriving in any order, corrects its own day; no watermark drops anything and no
state store is needed.

A batch is known by its id, so a replay changes nothing. A table therefore belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.plans import engagement
from eventmart.plans.declared import DeclaredTable, take_in
from eventmart.specs import EventSpec
from eventmart.streaming.common import start

DAILY_ENGAGEMENT = DeclaredTable.of(engagement.PRODUCT_IMPRESSIONS, engagement.PRODUCT_ENGAGEMENT_DAILY)


def refresh_batch(events: Mapping[str, EventSpec], path: str, table: DeclaredTable = DAILY_ENGAGEMENT) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        take_in(batch.sparkSession, path, table, batch.select("event_name", "ingested_at", "data"), events, f"batch-{batch_id}")
    return run


def start_refresh_stream(raw: DataFrame, events: Mapping[str, EventSpec], path: str, checkpoint: str,
                         trigger: dict | None = None, table: DeclaredTable = DAILY_ENGAGEMENT) -> StreamingQuery:
    """Start keeping the metric table at ``path`` current from a raw stream; by default the daily engagement table."""
    return start(raw.writeStream.foreachBatch(refresh_batch(events, path, table)), checkpoint, trigger)
