"""The product-engagement model: staging, the impressions spine and its marts.

Declared configuration (the event group and the pipelines) lives here as
plain dicts, the same shape a spec file would have. Jobs take the folder
holding the service's tables and return DataFrames; jobs that store a table
write it under the session's shared folder and return what they read back.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from eventmart.functions.time import local_date
from eventmart.operators import mart as mart_ops
from eventmart.operators import spine as spine_ops
from eventmart.operators import staging
from eventmart.operators.incremental import read_stored, rebalanced, write_partitioned
from eventmart.sources import tables, workspace
from eventmart.specs import EventGroup, EventSpec, Pipeline, group_from_dict, pipeline_from_dict

# The event group: all four product events, keyed by actor, object and session.
PRODUCT_IMPRESSIONS = {
    "name": "product_impressions",
    "events": ["product_view", "product_click", "product_add_to_cart", "product_order"],
    "actor_key": "user_id",
    "object_key": "product_id",
    "session_key": "request_id",
}

REPORTING_ZONE = "America/Toronto"

_ENGAGEMENT_METRICS = {
    "impressions": {"event": "product_view", "agg": "count"},
    "avg_dwell_time": {"event": "product_view", "agg": "avg", "fields": ["dwell_time"]},
    "clicks": {"event": "product_click", "agg": "count"},
    "add_to_carts": {"event": "product_add_to_cart", "agg": "count"},
    "orders": {"event": "product_order", "agg": "count"},
}

_LOCAL_DAY = [
    "DATE",
    {"name": "CONVERT_TIMEZONE", "args": ["UTC", REPORTING_ZONE], "field_pos": 2},
]

# Daily engagement per user, product and local (Toronto) day.
PRODUCT_ENGAGEMENT_DAILY = {
    "name": "product_engagement_daily",
    "source": "int_product_impressions",
    "source_row_differentiator": "event_type",
    "incremental_time_field": "_ingested_at",
    "group_keys": {
        "user_id": {"type": "string"},
        "product_id": {"type": "string"},
        "date": {"type": "date", "field": "ts", "transforms": _LOCAL_DAY},
    },
    "metrics": _ENGAGEMENT_METRICS,
}

# Weekly engagement: the local day truncated to the Monday starting its week.
PRODUCT_ENGAGEMENT_WEEKLY = {
    **PRODUCT_ENGAGEMENT_DAILY,
    "name": "product_engagement_weekly",
    "group_keys": {
        "user_id": {"type": "string"},
        "product_id": {"type": "string"},
        "week": {"type": "date", "field": "ts",
                 "transforms": [{"name": "TRUNC", "args": ["week"], "field_pos": 0}, *_LOCAL_DAY]},
    },
}

# Hourly engagement per product: local wall-clock time cut to the hour. The
# cut rewrites the minutes and seconds of the time's text form, which does not
# depend on the session time zone.
PRODUCT_ENGAGEMENT_HOURLY = {
    **PRODUCT_ENGAGEMENT_DAILY,
    "name": "product_engagement_hourly",
    "group_keys": {
        "product_id": {"type": "string"},
        "hour": {"type": "timestamp", "field": "ts", "transforms": [
            "TO_TIMESTAMP_NTZ",
            {"name": "REGEXP_REPLACE", "args": [r":\d{2}:\d{2}(\.\d+)?$", ":00:00"], "field_pos": 0},
            "STRING",
            {"name": "CONVERT_TIMEZONE", "args": ["UTC", REPORTING_ZONE], "field_pos": 2},
        ]},
    },
}

# Daily engagement per user across all products.
USER_ENGAGEMENT_DAILY = {
    **PRODUCT_ENGAGEMENT_DAILY,
    "name": "user_engagement_daily",
    "group_keys": {
        "user_id": {"type": "string"},
        "date": {"type": "date", "field": "ts", "transforms": _LOCAL_DAY},
    },
}

_SPARK_KEY_TYPES = {"string": StringType(), "date": DateType(), "timestamp": TimestampNTZType()}


def impressions_group() -> EventGroup:
    return group_from_dict(PRODUCT_IMPRESSIONS)


def daily_pipeline() -> Pipeline:
    return pipeline_from_dict(PRODUCT_ENGAGEMENT_DAILY)


def mart_schema(pipeline: Pipeline) -> StructType:
    """Stored column order: incremental time, keys, metrics."""
    fields = [StructField(pipeline.incremental_time_field, TimestampNTZType())]
    fields += [StructField(k.name, _SPARK_KEY_TYPES.get(k.type, StringType())) for k in pipeline.group_keys]
    fields += [StructField(m.name, LongType() if m.agg == "count" else DoubleType())
               for m in pipeline.metrics]
    return StructType(fields)


MART_SCHEMA = mart_schema(pipeline_from_dict(PRODUCT_ENGAGEMENT_DAILY))


def group_specs(catalog: Mapping[str, EventSpec], group: EventGroup) -> list[EventSpec]:
    missing = [e for e in group.events if e not in catalog]
    if missing:
        raise ValueError(f"group {group.name} names undeclared events {missing}")
    return [catalog[e] for e in group.events]


def staged_group(raw: DataFrame, catalog: Mapping[str, EventSpec], group: EventGroup,
                 with_id: bool = True) -> DataFrame:
    """All events of the group staged in one pass (``event_type`` tells them apart)."""
    return staging.stage_events(raw, group_specs(catalog, group), with_id=with_id)


def mart_source(raw: DataFrame, catalog: Mapping[str, EventSpec], pipeline: Pipeline,
                group: EventGroup | None = None) -> DataFrame:
    """Spine-shaped rows with the pipeline's measures carried along.

    The mart never reads ``event_seq`` or ``event_id``, so neither is computed:
    no window, no hash, and no join back to staging.
    """
    group = group or impressions_group()
    staged = staged_group(raw, catalog, group, with_id=False)
    return mart_ops.carry_measures(staged, pipeline)


def engagement_mart(raw: DataFrame, catalog: Mapping[str, EventSpec],
                    spec: Mapping = PRODUCT_ENGAGEMENT_DAILY) -> DataFrame:
    """Full build of an engagement pipeline over a raw log."""
    pipeline = pipeline_from_dict(spec)
    return mart_ops.aggregate_groups(
        mart_ops.derive_group_keys(mart_source(raw, catalog, pipeline), pipeline.group_keys),
        pipeline)


def impressions_spine(raw: DataFrame, catalog: Mapping[str, EventSpec],
                      session_key: str | None = None) -> DataFrame:
    """The sequenced spine of the impressions group."""
    group = impressions_group()
    return spine_ops.build_spine(staged_group(raw, catalog, group), group, session_key)


def store_mart(spark: SparkSession, mart: DataFrame, name: str,
               schema: StructType = MART_SCHEMA, partition_col: str = "date") -> DataFrame:
    """Write a mart partitioned by its date key into a fresh run folder and read it back."""
    path = workspace.new_run_dir(spark, name)
    write_partitioned(mart.select(*schema.fieldNames()), path, partition_col,
                      [f for f in schema.fieldNames()[1:3]])
    return read_stored(spark, path, schema)


# ---------------------------------------------------------------- jobs


def build_engagement_mart(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: daily engagement per user, product and Toronto day, stored by date."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    return store_mart(spark, engagement_mart(raw, catalog), "mart_product_engagement_daily")


def build_impressions_spine(spark: SparkSession, base: str) -> DataFrame:
    """The four product events in one spine, numbered within each request session.
    Registered as the session view ``int_product_impressions``."""
    raw = tables.read_raw_events(spark, base)
    spine = impressions_spine(raw, tables.read_catalog(spark, base))
    spine.createOrReplaceTempView(impressions_group().table_name)
    return spine


def visit_spine(spark: SparkSession, base: str) -> DataFrame:
    """The same spine with the visit as its session."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    group = impressions_group()
    staged = staged_group(raw, catalog, group)
    cols = ["event_type", "event_id", "user_id", "visit_id", "product_id", "ts", "_ingested_at"]
    return spine_ops.sequence_events(staged.select(*cols), "visit_id")


def stage_declared(spark: SparkSession, base: str, event: str) -> DataFrame:
    """Typed staging table of one declared event, exposed as ``stg_<event>``."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    if event not in catalog:
        raise ValueError(f"{event} is not a declared event")
    staged = staging.stage_event(raw, catalog[event])
    staged.createOrReplaceTempView(f"stg_{event}")
    return staged


def stage_product_view(spark: SparkSession, base: str) -> DataFrame:
    return stage_declared(spark, base, "product_view")


def stage_product_click(spark: SparkSession, base: str) -> DataFrame:
    return stage_declared(spark, base, "product_click")


def stage_product_add_to_cart(spark: SparkSession, base: str) -> DataFrame:
    return stage_declared(spark, base, "product_add_to_cart")


def stage_product_order(spark: SparkSession, base: str) -> DataFrame:
    return stage_declared(spark, base, "product_order")


def stage_product_search(spark: SparkSession, base: str) -> DataFrame:
    return stage_declared(spark, base, "product_search")


def store_staging(spark: SparkSession, raw: DataFrame, catalog: Mapping[str, EventSpec]) -> list[tuple[list[EventSpec], DataFrame]]:
    """Write ``stg_<event>`` for every declared event and return what was stored.

    Events whose shared fields agree in type are staged in one pass and written
    once, partitioned by event type; each ``stg_<event>`` is then a pruned read of
    its own partition. Events that give a field another type get a pass of their own.
    """
    stored = []
    for specs in staging.compatible_specs(catalog.values()):
        path = workspace.new_run_dir(spark, "staging")
        staged = staging.stage_events(raw, specs)
        rebalanced(staged, "event_type").write.partitionBy("event_type").parquet(path)
        rows = spark.read.schema(staged.schema).parquet(path)
        for spec in specs:
            (rows.where(F.col("event_type") == spec.name)
             .select("event_id", *spec.field_names, "_ingested_at")
             .createOrReplaceTempView(f"stg_{spec.name}"))
        stored.append((specs, rows))
    return stored


def stage_all_events(spark: SparkSession, base: str) -> DataFrame:
    """Write ``stg_<event>`` for every declared event; report sizes per event."""
    catalog = tables.read_catalog(spark, base)
    sizes = [rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.countDistinct("event_id").alias("distinct_event_ids"),
        F.count(F.when((F.col("ts") if "ts" in rows.columns else F.lit(None)).isNull(), 1)).alias("null_ts"))
        for _, rows in store_staging(spark, tables.read_raw_events(spark, base), catalog)]
    names = spark.createDataFrame([(n,) for n in catalog], "event_name string")
    sizes = reduce(DataFrame.unionByName, sizes)
    return (names.join(sizes, names.event_name == sizes.event_type, "left")
            .select("event_name",
                    F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
                    F.coalesce("distinct_event_ids", F.lit(0)).alias("distinct_event_ids"),
                    F.coalesce("null_ts", F.lit(0)).alias("null_ts")))


def engagement_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Engagement per user, product and Toronto week (starting Monday)."""
    raw = tables.read_raw_events(spark, base)
    return engagement_mart(raw, tables.read_catalog(spark, base), PRODUCT_ENGAGEMENT_WEEKLY)


def engagement_hourly_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Engagement per product and local hour."""
    raw = tables.read_raw_events(spark, base)
    return engagement_mart(raw, tables.read_catalog(spark, base), PRODUCT_ENGAGEMENT_HOURLY)


def user_engagement_daily(spark: SparkSession, base: str) -> DataFrame:
    """Engagement per user and Toronto day, across products."""
    raw = tables.read_raw_events(spark, base)
    return engagement_mart(raw, tables.read_catalog(spark, base), USER_ENGAGEMENT_DAILY)


def null_key_groups(spark: SparkSession, base: str) -> DataFrame:
    """Mart groups whose user or product key is NULL."""
    raw = tables.read_raw_events(spark, base)
    mart = engagement_mart(raw, tables.read_catalog(spark, base))
    return mart.where(F.col("user_id").isNull() | F.col("product_id").isNull())


def mart_from_stored_spine(spark: SparkSession, base: str) -> DataFrame:
    """The daily mart from a stored spine, fetching dwell time from view staging."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    path = workspace.new_run_dir(spark, "int_product_impressions")
    impressions_spine(raw, catalog).write.parquet(path)
    stored_spine = spark.read.parquet(path)
    pipeline = daily_pipeline()
    views = staging.stage_event(raw, catalog["product_view"])
    return mart_ops.build_mart(stored_spine, pipeline, {"product_view": views})


def local_day(ts_col: str = "ts"):
    return local_date(F.col(ts_col), REPORTING_ZONE)


# ------------------------------------------------- reference SQL (DuckDB)
#
# Independent statements of what the jobs above return, written for DuckDB
# over the same tables registered as views under their names. Tests compare
# the Spark jobs with them.

def staged_product_events_sql(name: str = "staged", where: str = "TRUE") -> str:
    """CTE text staging the four product events of raw rows matching ``where``."""
    return _STAGED_TEMPLATE.replace("staged AS (", f"{name} AS (", 1).replace("__WHERE__", where)


_STAGED_TEMPLATE = """
staged AS (
  SELECT
    event_name AS event_type,
    CASE WHEN json_type(data, '$.user_id') = 'VARCHAR' THEN json_extract_string(data, '$.user_id') END AS user_id,
    CASE WHEN json_type(data, '$.visit_id') = 'VARCHAR' THEN json_extract_string(data, '$.visit_id') END AS visit_id,
    CASE WHEN json_type(data, '$.product_id') = 'VARCHAR' THEN json_extract_string(data, '$.product_id') END AS product_id,
    CASE WHEN json_type(data, '$.request_id') = 'VARCHAR' THEN json_extract_string(data, '$.request_id') END AS request_id,
    CASE WHEN event_name = 'product_view' AND json_type(data, '$.dwell_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(data, '$.dwell_time') AS DOUBLE) END AS dwell_time,
    CASE WHEN json_type(data, '$.ts') = 'BIGINT'
              OR (json_type(data, '$.ts') = 'UBIGINT' AND CAST(json_extract(data, '$.ts') AS UBIGINT) <= 9223372036854775)
         THEN make_timestamp(CAST(json_extract(data, '$.ts') AS BIGINT) * 1000)
         WHEN json_type(data, '$.ts') = 'BOOLEAN'
         THEN make_timestamp(CASE WHEN CAST(json_extract(data, '$.ts') AS BOOLEAN) THEN 1000 ELSE 0 END)
    END AS ts,
    CAST(ingested_at AS TIMESTAMP) AS _ingested_at,
    data
  FROM raw_events
  WHERE event_name IN ('product_view', 'product_click', 'product_add_to_cart', 'product_order')
    AND (__WHERE__)
)"""

STAGED_PRODUCT_EVENTS_SQL = staged_product_events_sql()

LOCAL_DAY_SQL = "CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/Toronto' AS DATE)"

_ENGAGEMENT_METRICS_SQL = """
  count(*) FILTER (WHERE event_type = 'product_view') AS impressions,
  avg(dwell_time) FILTER (WHERE event_type = 'product_view') AS avg_dwell_time,
  count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
  count(*) FILTER (WHERE event_type = 'product_add_to_cart') AS add_to_carts,
  count(*) FILTER (WHERE event_type = 'product_order') AS orders"""

def daily_engagement_sql(source: str = "staged") -> str:
    """SELECT of the daily mart over a CTE of staged rows named ``source``."""
    return f"""SELECT max(_ingested_at) AS _ingested_at, user_id, product_id, {LOCAL_DAY_SQL} AS date,
  {_ENGAGEMENT_METRICS_SQL}
FROM {source} GROUP BY user_id, product_id, {LOCAL_DAY_SQL}"""


DAILY_ENGAGEMENT_SQL = f"""
WITH {STAGED_PRODUCT_EVENTS_SQL}
{daily_engagement_sql()}
"""

NULL_KEY_GROUPS_SQL = f"""
SELECT * FROM ({DAILY_ENGAGEMENT_SQL}) m WHERE user_id IS NULL OR product_id IS NULL
"""

WEEKLY_ENGAGEMENT_SQL = f"""
WITH {STAGED_PRODUCT_EVENTS_SQL},
keyed AS (SELECT *, CAST(date_trunc('week', {LOCAL_DAY_SQL}) AS DATE) AS week FROM staged)
SELECT max(_ingested_at) AS _ingested_at, user_id, product_id, week, {_ENGAGEMENT_METRICS_SQL}
FROM keyed GROUP BY user_id, product_id, week
"""

HOURLY_PRODUCT_ENGAGEMENT_SQL = f"""
WITH {STAGED_PRODUCT_EVENTS_SQL},
keyed AS (SELECT *, date_trunc('hour', CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/Toronto' AS TIMESTAMP)) AS hour
          FROM staged)
SELECT max(_ingested_at) AS _ingested_at, product_id, hour, {_ENGAGEMENT_METRICS_SQL}
FROM keyed GROUP BY product_id, hour
"""

USER_DAILY_ENGAGEMENT_SQL = f"""
WITH {STAGED_PRODUCT_EVENTS_SQL},
keyed AS (SELECT *, {LOCAL_DAY_SQL} AS date FROM staged)
SELECT max(_ingested_at) AS _ingested_at, user_id, date, {_ENGAGEMENT_METRICS_SQL}
FROM keyed GROUP BY user_id, date
"""
