"""Raw-log hygiene: volume, exact repeats, client retries, undeclared event
types, payload schema drift, content-hash ids and epoch conversion.

These jobs read every raw row, any event name, and compare payloads as
exact text unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import hashing
from eventmart.functions import json as js
from eventmart.functions import time as tm
from eventmart.operators.validate import is_known
from eventmart.operators.incremental import rebalanced
from eventmart.sources import tables, workspace


def volume_by_hour(raw: DataFrame) -> DataFrame:
    """Rows and distinct (ingested_at, data) pairs per event name and UTC arrival hour."""
    return raw.groupBy("event_name", tm.truncate_hour(F.col("ingested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("ingested_at", F.sha2("data", 256)).alias("distinct_rows"))


def event_volume_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Raw log volume by event name and UTC arrival hour, every name included."""
    return volume_by_hour(tables.read_raw_events(spark, base))


def _copies(raw: DataFrame) -> DataFrame:
    return raw.groupBy("event_name", "ingested_at", "data").agg(F.count(F.lit(1)).alias("copies"))


def duplicate_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows loaded more than once, identical in every column."""
    return _copies(tables.read_raw_events(spark, base)).where(F.col("copies") > 1)


def retried_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The same payload text landed at more than one arrival time."""
    raw = tables.read_raw_events(spark, base)
    return (raw.groupBy("event_name", "data").agg(
        F.countDistinct("ingested_at").alias("arrivals"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
        .where(F.col("arrivals") > 1))


def dedup_raw_events(spark: SparkSession, base: str) -> DataFrame:
    """A copy of the raw log without exact repeats (retries kept), partitioned by event name."""
    path = workspace.new_run_dir(spark, "raw_events_dedup")
    copies = _copies(tables.read_raw_events(spark, base))
    rebalanced(copies, "event_name").write.partitionBy("event_name").parquet(path)
    # Read with the written schema: partition values are names, never inferred as numbers.
    return spark.read.schema(copies.schema).parquet(path).select("event_name", "ingested_at", "data", "copies")


def unknown_event_types(spark: SparkSession, base: str) -> DataFrame:
    """Raw event names that match no declared event exactly, with their volume."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    return (raw.where(~is_known(F.col("event_name"), catalog))
            .groupBy("event_name").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min("ingested_at").alias("first_ingested_at"),
                F.max("ingested_at").alias("last_ingested_at")))


def payload_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Top-level payload keys per event name: rows holding each, how often null,
    and whether the catalog declares it."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    parsed = raw.select("event_name", js.parse(F.col("data")).alias("_v"))
    # Only members of an object have a key.
    members = parsed.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer())).where("key is not null")
    counts = members.groupBy("event_name", F.col("key").alias("payload_key")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.is_variant_null(F.col("value")), F.lit(1))).alias("null_rows"))
    declared_pairs = [(e, f.name) for e, spec in catalog.items() for f in spec.fields]
    declared = spark.createDataFrame(declared_pairs or [("", "")], "d_event string, d_key string")
    # The declared side is the catalog: bounded by the number of declared fields.
    joined = counts.join(F.broadcast(declared),
                         (counts.event_name == declared.d_event) & (counts.payload_key == declared.d_key),
                         "left")
    return joined.select("event_name", "payload_key", "row_count", "null_rows",
                         F.col("d_event").isNotNull().alias("declared"))


def event_id_hash(spark: SparkSession, base: str) -> DataFrame:
    """Content-hash id of each distinct raw row."""
    raw = tables.read_raw_events(spark, base).distinct()
    return raw.select("event_name", "ingested_at", "data",
                      hashing.event_id(F.col("data"), F.col("ingested_at")).alias("event_id"))


def epoch_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Integer epoch ``ts`` of declared events as timestamps, by each event's declared unit."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    units = {name: spec.field("ts").unit for name, spec in catalog.items()
             if spec.field("ts") is not None and spec.field("ts").type == "timestamp"}
    rows = raw.where(F.col("event_name").isin(*units.keys())).distinct()
    ts = js.member(js.parse(F.col("data")), "ts")
    with_epoch = rows.withColumn("ts_epoch", F.when(js.is_integer_literal(ts),
                                                    F.try_variant_get(ts, "$", "bigint")))
    converted = None
    for name, unit in units.items():
        conv = tm.epoch_to_timestamp(F.col("ts_epoch"), unit)
        cond = F.col("event_name") == name
        converted = F.when(cond, conv) if converted is None else converted.when(cond, conv)
    return (with_epoch.where(F.col("ts_epoch").isNotNull())
            .select("event_name", "ingested_at", "data", "ts_epoch", converted.alias("ts")))



# ------------------------------------------------- reference SQL (DuckDB)

EVENT_VOLUME_HOURLY_SQL = """
SELECT event_name, date_trunc('hour', ingested_at) AS hour, count(*) AS row_count,
       count(DISTINCT (ingested_at, data)) AS distinct_rows
FROM raw_events GROUP BY 1, 2
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT event_name, ingested_at, data, count(*) AS copies
FROM raw_events GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

RETRIED_PAYLOADS_SQL = """
SELECT event_name, data, count(DISTINCT ingested_at) AS arrivals, count(*) AS row_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_events GROUP BY 1, 2 HAVING count(DISTINCT ingested_at) > 1
"""

DEDUP_RAW_EVENTS_SQL = """
SELECT event_name, ingested_at, data, count(*) AS copies FROM raw_events GROUP BY 1, 2, 3
"""

UNKNOWN_EVENT_TYPES_SQL = """
SELECT event_name, count(*) AS row_count, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM raw_events WHERE event_name NOT IN (SELECT event_name FROM event_fields)
GROUP BY 1
"""

PAYLOAD_KEY_INVENTORY_SQL = """
WITH objects AS (
  SELECT event_name, data FROM raw_events WHERE json_valid(data) AND json_type(data) = 'OBJECT'),
members AS (
  SELECT event_name, data, unnest(json_keys(data)) AS payload_key FROM objects)
SELECT event_name, payload_key, count(*) AS row_count,
       count(*) FILTER (WHERE json_type(json_extract(data, '$."' || payload_key || '"')) = 'NULL') AS null_rows,
       EXISTS (SELECT 1 FROM event_fields f
               WHERE f.event_name = members.event_name AND f.field_name = members.payload_key) AS declared
FROM members GROUP BY event_name, payload_key
"""

EPOCH_TO_TIMESTAMP_SQL = """
WITH rows AS (
  SELECT DISTINCT event_name, ingested_at, data FROM raw_events
  WHERE event_name IN (SELECT event_name FROM event_fields WHERE field_name = 'ts'))
SELECT event_name, ingested_at, data, CAST(json_extract(data, '$.ts') AS BIGINT) AS ts_epoch,
       make_timestamp(CAST(json_extract(data, '$.ts') AS BIGINT) * 1000) AS ts
FROM rows
WHERE json_type(data, '$.ts') = 'BIGINT'
   OR (json_type(data, '$.ts') = 'UBIGINT' AND CAST(json_extract(data, '$.ts') AS UBIGINT) <= 9223372036854775807)
"""
