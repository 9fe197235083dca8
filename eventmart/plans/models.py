"""Named models for SQL use, the not-null audit, and marts built from a spec.

``register_models`` exposes the raw log, one ``stg_<event>`` per declared
event, the spine and the mart as session views, so analysts can query them by
name and a pipeline spec can name any of them as its ``source``. Every layer is
stored and built from the one before, so the raw log is read and parsed once.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import mart as mart_ops
from eventmart.operators import spine as spine_ops
from eventmart.plans import engagement
from eventmart.sources import tables, workspace
from eventmart.specs import EventGroup, EventSpec, pipeline_from_dict


def register_spine(raw: DataFrame, catalog: Mapping[str, EventSpec], group: EventGroup) -> str:
    """Expose the numbered events of any declared group as the session view ``int_<group>``."""
    spine = spine_ops.build_spine(engagement.staged_group(raw, catalog, group), group)
    spine.createOrReplaceTempView(group.table_name)
    return group.table_name


def register_models(spark: SparkSession, base: str) -> list[str]:
    """Store every layer and register its tables as session views; returns the names in layer order."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    raw.createOrReplaceTempView("raw_events")
    engagement.store_staging(spark, raw, catalog)
    group, pipeline = engagement.impressions_group(), engagement.daily_pipeline()
    staged = spine_ops.union_events(spark.table(f"stg_{e}").withColumn("event_type", F.lit(e)) for e in group.events)
    spine = spine_ops.build_spine(staged, group)
    path = workspace.new_run_dir(spark, group.table_name)
    spine.write.parquet(path)
    spark.read.schema(spine.schema).parquet(path).createOrReplaceTempView(group.table_name)
    mart = mart_ops.build_mart(mart_ops.carry_measures(staged, pipeline), pipeline)
    engagement.store_mart(spark, mart, pipeline.table_name).createOrReplaceTempView(pipeline.table_name)
    return ["raw_events", *(f"stg_{event}" for event in catalog), group.table_name, pipeline.table_name]


def model_views(spark: SparkSession, base: str) -> DataFrame:
    """Register the models and report how many rows a SELECT over each returns."""
    names = register_models(spark, base)
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """(model, column_name, failures): NULLs per checked column, one pass per model."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    return agg.unpivot([], columns, "column_name", "failures").select(
        F.lit(model).alias("model"), "column_name", "failures")


def audit_not_null_layers(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts for the declared columns of staging, spine and mart; never raises."""
    register_models(spark, base)
    group, pipeline = engagement.impressions_group(), engagement.daily_pipeline()
    checked = {f"stg_{event}": ["event_id", *spec.field_names] for event, spec in tables.read_catalog(spark, base).items()}
    checked[group.table_name] = [c for c in spark.table(group.table_name).columns if c != "event_seq"]
    checked[pipeline.table_name] = [*pipeline.key_names, *(m.name for m in pipeline.metrics)]
    return reduce(DataFrame.unionByName, [null_counts(spark.table(model), model, columns) for model, columns in checked.items()])


def build_declared_mart(spark: SparkSession, base: str, spec: Mapping) -> DataFrame:
    """Build any metric table from a pipeline spec whose source is a registered model.

    Group keys may apply function chains; ``count`` and ``avg`` metrics are
    supported. Measures the source lacks are fetched from staging by event id.
    """
    pipeline = pipeline_from_dict(spec)
    register_models(spark, base)
    source = spark.table(pipeline.source)
    catalog = tables.read_catalog(spark, base)
    staged = {e: spark.table(f"stg_{e}") for e in catalog}
    return mart_ops.build_mart(source, pipeline, staged)


# A declared pipeline over the spine: product engagement per local day and
# product, with views' mean dwell time fetched from view staging.
PRODUCT_DAILY_SPEC = {
    "name": "product_daily",
    "source": "int_product_impressions",
    "source_row_differentiator": "event_type",
    "incremental_time_field": "_ingested_at",
    "group_keys": {
        "product_id": {"type": "string"},
        "date": {"type": "date", "field": "ts", "transforms": [
            "DATE", {"name": "CONVERT_TIMEZONE", "args": ["UTC", "America/Toronto"], "field_pos": 2}]},
    },
    "metrics": {
        "views": {"event": "product_view", "agg": "count"},
        "avg_dwell_time": {"event": "product_view", "agg": "avg", "fields": ["dwell_time"]},
        "orders": {"event": "product_order", "agg": "count"},
    },
}


def declarative_mart_from_spec(spark: SparkSession, base: str) -> DataFrame:
    """The product-daily pipeline, built from its declared spec."""
    return build_declared_mart(spark, base, PRODUCT_DAILY_SPEC)


# ------------------------------------------------- reference SQL (DuckDB)

PRODUCT_DAILY_SQL = f"""
WITH {engagement.STAGED_PRODUCT_EVENTS_SQL}
SELECT max(_ingested_at) AS _ingested_at, product_id, {engagement.LOCAL_DAY_SQL} AS date,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       avg(dwell_time) FILTER (WHERE event_type = 'product_view') AS avg_dwell_time,
       count(*) FILTER (WHERE event_type = 'product_order') AS orders
FROM staged GROUP BY product_id, {engagement.LOCAL_DAY_SQL}
"""
