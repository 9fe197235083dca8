"""The nightly run: load newly landed records, then refresh every declared metric table.

Everything lives below one folder. ``log/load=<id>`` holds the raw rows of one load and
``source/load=<id>`` the same rows parsed, by local day, so that a refresh reads no JSON of
earlier nights. Groups to recompute are those with rows of a load that no refresh has finished yet,
whatever the rows' arrival times; a load is ticked off in ``refreshed/`` last. A table without a time key
is refreshed from stored sums and counts of each load, so it does not read earlier rows either. A run that was broken off is completed by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.operators import incremental as inc
from eventmart.operators import mart as mart_ops
from eventmart.operators import totals
from eventmart.plans import engagement
from eventmart.sources import landing, loads, tables, workspace
from eventmart.specs import EventSpec, Pipeline, pipeline_from_dict

FIRST_RUN_BEFORE = dt.datetime(2026, 4, 1)
#: The load id of the log that exists before the first run.
HISTORY = "history"
_MEASURE = "product_view__dwell_time"
_SOURCE_SCHEMA = (f"event_type STRING, user_id STRING, product_id STRING, ts TIMESTAMP_NTZ, {_MEASURE} DOUBLE, "
                  "_ingested_at TIMESTAMP_NTZ, load STRING, date DATE")
_LOG_SCHEMA = f"{landing.RAW_SCHEMA}, load STRING"


@dataclass(frozen=True)
class StoredMart:
    """A declared metric table, the key it is partitioned by (None: not at all), that key as an
    expression of a source row's local day, and the key that tells the period of a row."""

    pipeline: Pipeline
    partition: str | None
    of_day: Column | None
    period: str | None

    @property
    def schema(self) -> StructType:
        return engagement.mart_schema(self.pipeline)


def declared_marts() -> dict[str, StoredMart]:
    daily, hourly = engagement.PRODUCT_ENGAGEMENT_DAILY, engagement.PRODUCT_ENGAGEMENT_HOURLY
    by_hour = {"product_id": {}, "date": daily["group_keys"]["date"], "hour": hourly["group_keys"]["hour"]}
    day = F.col("date")
    return {
        "daily": StoredMart(pipeline_from_dict(daily), "date", day, "date"),
        "weekly": StoredMart(pipeline_from_dict(engagement.PRODUCT_ENGAGEMENT_WEEKLY), "week", F.trunc(day, "week"), "week"),
        # An hour lies in one day, so the day changes no group; it spares a folder for each hour.
        "hourly": StoredMart(pipeline_from_dict({**hourly, "group_keys": by_hour}), "date", day, "hour"),
        "product_total": StoredMart(pipeline_from_dict({**daily, "name": "product_total", "group_keys": {"product_id": {}}}), None, None, None),
    }


def store_source(spark: SparkSession, root: str, raw: DataFrame, catalog: dict[str, EventSpec], load: str) -> None:
    """Parse the raw rows of one load and store what the metric tables read, by local day."""
    parsed = engagement.mart_source(raw, catalog, engagement.daily_pipeline())
    rows = parsed.select("event_type", "user_id", "product_id", "ts", _MEASURE, "_ingested_at", engagement.local_day().alias("date"))
    loads.write_load(rows, f"{root}/source", load, "date")


def load_objects(spark: SparkSession, root: str, objects: DataFrame) -> None:
    """Append the records among landed objects that no load has seen; quarantine the others."""
    parsed = workspace.cut_lineage(landing.parse_landed_objects(objects))
    landing.append_quarantine(parsed.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    seen = loads.read_loads(spark, f"{root}/log", _LOG_SCHEMA).select("object_key")
    records = parsed.where(F.col("reason").isNull()).dropDuplicates(["object_key"])
    fresh = workspace.cut_lineage(records.join(seen, "object_key", "left_anti").select("object_key", "ingested_at", "data", "event_name"))
    if not fresh.isEmpty():
        loads.write_load(fresh, f"{root}/log", uuid.uuid4().hex[:12], "event_name")


def refresh_marts(spark: SparkSession, root: str) -> None:
    """Recompute, in every stored mart, the groups with rows of loads not refreshed yet."""
    finished = loads.finished_loads(spark, f"{root}/source").keys()
    pending = sorted(finished - loads.ticked(spark, f"{root}/refreshed"))
    if not pending:
        return
    source = loads.read_loads(spark, f"{root}/source", _SOURCE_SCHEMA)
    # Read on their own, so that Spark knows how small the new loads are and need not shuffle the history to join them.
    new = loads.read_loads(spark, f"{root}/source", _SOURCE_SCHEMA, pending)
    load_id = F.substring_index("load", ".", 1)
    for name, mart in declared_marts().items():
        keys, path = mart.pipeline.key_names, f"{root}/marts/{name}"
        if not mart.partition:
            for load in pending:
                keyed = mart_ops.derive_group_keys(source.where(load_id == load), mart.pipeline.group_keys)
                totals.store_totals(spark, path, load, keyed, mart.pipeline, None)
            totals.refresh_from_totals(spark, path, mart.pipeline, mart.schema, None)
            continue
        touched = inc.distinct_days(new.select(mart.of_day.alias("_part")), "_part")
        affected = mart_ops.derive_group_keys(source, mart.pipeline.group_keys)
        if len(pending) < len(finished):
            dated = source.withColumn("_part", mart.of_day).where(inc.on_days("_part", touched)).drop("_part")
            keyed = mart_ops.derive_group_keys(dated, mart.pipeline.group_keys)
            changed = mart_ops.derive_group_keys(new, mart.pipeline.group_keys).select(*keys).distinct()
            affected = keyed.alias("l").join(changed.alias("r"), inc.null_safe_match(keys), "left_semi")
        folder = inc.scratch_folder(path, "delta")
        mart_ops.aggregate_groups(affected, mart.pipeline).write.parquet(folder)
        delta = inc.read_stored(spark, folder, mart.schema)
        inc.upsert_by_key(spark, path, delta, keys, mart.partition, mart.schema, keys, touched)
        inc.remove_scratch(spark, folder)
    loads.tick_off(spark, f"{root}/refreshed", pending)
    loads.merge_loads(spark, f"{root}/source", f"{root}/refreshed", _SOURCE_SCHEMA, "date")


def nightly_run(spark: SparkSession, root: str, objects: DataFrame, catalog: dict[str, EventSpec]) -> None:
    """Load new objects, parse loads that are not parsed yet, and refresh the marts."""
    load_objects(spark, root, objects)
    parsed = loads.known_loads(spark, f"{root}/source")
    log = loads.read_loads(spark, f"{root}/log", _LOG_SCHEMA)
    for load in loads.finished_loads(spark, f"{root}/log"):
        if load not in parsed:
            store_source(spark, root, log.where(F.substring_index("load", ".", 1) == load), catalog, load)
    refresh_marts(spark, root)


def all_marts(spark: SparkSession, root: str) -> DataFrame:
    """The stored marts in one frame: mart, user_id, product_id, period, and the metrics."""
    def rows(name: str, mart: StoredMart) -> DataFrame:
        stored = inc.read_stored(spark, f"{root}/marts/{name}", mart.schema)
        keys = [F.col("user_id") if "user_id" in stored.columns else F.lit(None).cast("string").alias("user_id"), "product_id",
                (F.col(mart.period) if mart.period else F.lit(None)).cast("timestamp_ntz").alias("period")]
        return stored.select(F.lit(name).alias("mart"), *keys, "_ingested_at", *(m.name for m in mart.pipeline.metrics))
    return reduce(DataFrame.unionByName, [rows(name, mart) for name, mart in declared_marts().items()])


def refresh_marts_from_landing(spark: SparkSession, base: str) -> DataFrame:
    """Store four marts from the existing log, then run two nights over the landing bucket:
    the first sees the objects of before April, the second all of them. Returns the marts."""
    catalog, objects = tables.read_catalog(spark, base), tables.read_landed_objects(spark, base)
    root = workspace.new_run_dir(spark, "nightly")
    store_source(spark, root, tables.read_raw_events(spark, base), catalog, HISTORY)
    refresh_marts(spark, root)
    first = F.unix_micros("last_modified") < int(FIRST_RUN_BEFORE.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    nightly_run(spark, root, objects.where(first), catalog)
    nightly_run(spark, root, objects, catalog)
    return all_marts(spark, root)
