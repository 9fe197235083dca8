"""Metric tables for any declared event group and pipeline, kept current load by load.

:class:`DeclaredTable` names a group of events, a pipeline on it and the date key that the stored
table is partitioned by. :func:`take_in` adds a load of raw rows to the table. Two jobs use it: one
declares a new group and follows it through a refresh, the other deletes raw rows once the table holds them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.time import ntz_lit
from eventmart.operators import incremental as inc
from eventmart.operators import mart as mart_ops
from eventmart.operators import totals
from eventmart.plans import engagement, models
from eventmart.sources import loads, tables, workspace
from eventmart.specs import EventGroup, EventSpec, Pipeline, group_from_dict, pipeline_from_dict

# What users search for, view and order in one visit.
VISIT_ACTIVITY = {
    "name": "visit_activity",
    "events": ["product_search", "product_view", "product_order"],
    "actor_key": "user_id",
    "session_key": "visit_id",
    "object_key": "request_id",
}
VISIT_ACTIVITY_DAILY = {
    "name": "visit_activity_daily",
    "source": "int_visit_activity",
    "source_row_differentiator": "event_type",
    "incremental_time_field": "_ingested_at",
    "group_keys": {"visit_id": {"type": "string"}, "date": engagement.PRODUCT_ENGAGEMENT_DAILY["group_keys"]["date"]},
    "metrics": {
        "searches": {"event": "product_search", "agg": "count"},
        "avg_results": {"event": "product_search", "agg": "avg", "fields": ["result_count"]},
        "views": {"event": "product_view", "agg": "count"},
        "avg_dwell_time": {"event": "product_view", "agg": "avg", "fields": ["dwell_time"]},
        "orders": {"event": "product_order", "agg": "count"},
    },
}
FIRST_STORED_BEFORE = "2026-04-01 00:00:00"


@dataclass(frozen=True)
class DeclaredTable:
    """A pipeline on an event group, stored in folders by its date key ``partition`` (None: in one)."""

    group: EventGroup
    pipeline: Pipeline
    partition: str | None

    @classmethod
    def of(cls, group: Mapping, pipeline: Mapping) -> DeclaredTable:
        """From the dict forms of both specs; the first key of type date becomes the partition."""
        built = pipeline_from_dict(pipeline)
        return cls(group_from_dict(group), built, next((k.name for k in built.group_keys if k.type == "date"), None))


def take_in(spark: SparkSession, path: str, table: DeclaredTable, raw: DataFrame, catalog: Mapping[str, EventSpec], load: str) -> None:
    """Add the raw rows of one load to the metric table at ``path``. A load that it holds is not added again."""
    source = engagement.mart_source(raw, catalog, table.pipeline, table.group)
    keyed = mart_ops.derive_group_keys(source, table.pipeline.group_keys)
    totals.store_totals(spark, path, load, keyed, table.pipeline, table.partition)
    totals.refresh_from_totals(spark, path, table.pipeline, engagement.mart_schema(table.pipeline), table.partition)


def read_table(spark: SparkSession, path: str, table: DeclaredTable) -> DataFrame:
    return inc.read_stored(spark, path, engagement.mart_schema(table.pipeline))


def count_nulls(spark: SparkSession, path: str, table: DeclaredTable) -> DataFrame:
    """NULLs in each column of the table's spine, which has to be registered, and of the table itself."""
    spine = spark.table(table.group.table_name)
    stored = read_table(spark, path, table)
    return models.null_counts(spine, table.group.table_name, [c for c in spine.columns if c != "event_seq"]).unionByName(
        models.null_counts(stored, table.pipeline.table_name, [c for c in stored.columns if c != table.pipeline.incremental_time_field]))


def refresh_declared_group(spark: SparkSession, base: str) -> DataFrame:
    """Declare the group of visit activity with a daily table, store it from history, and refresh it.

    The group's numbered events become the view ``int_visit_activity``, and the NULL counts of both the
    view ``audit_visit_activity_daily``.
    """
    raw, catalog = tables.read_raw_events(spark, base), tables.read_catalog(spark, base)
    table = DeclaredTable.of(VISIT_ACTIVITY, VISIT_ACTIVITY_DAILY)
    path = f"{workspace.new_run_dir(spark, 'declared')}/{table.pipeline.table_name}"
    models.register_spine(raw, catalog, table.group)
    is_early = F.col("ingested_at") < ntz_lit(FIRST_STORED_BEFORE)
    take_in(spark, path, table, raw.where(is_early), catalog, "history")
    take_in(spark, path, table, raw.where(~is_early), catalog, "since")
    workspace.cut_lineage(count_nulls(spark, path, table)).createOrReplaceTempView(f"audit_{table.pipeline.name}")
    return read_table(spark, path, table)


class MonthlyLog:
    """A copy of the raw log by month of arrival, in a folder that it makes itself; it deletes no other."""

    def __init__(self, spark: SparkSession, raw: DataFrame) -> None:
        self._spark, self._folder = spark, workspace.new_run_dir(spark, "monthly_log")
        monthly = raw.withColumn("month", F.substring(F.col("ingested_at").cast("string"), 1, 7))
        inc.rebalanced(monthly, "month").write.partitionBy("month").parquet(self._folder)

    def months(self) -> list[str]:
        """Months that are not deleted yet, oldest first."""
        return [n.removeprefix("month=") for n in loads.folder_names(self._spark, self._folder) if n.startswith("month=")]

    def read(self, month: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/month={month}")

    def delete(self, month: str) -> None:
        inc.remove_scratch(self._spark, f"{self._folder}/month={month}")


def expire_months(spark: SparkSession, log: MonthlyLog, path: str, table: DeclaredTable, catalog: Mapping[str, EventSpec]) -> None:
    """Take the months of a log into the table at ``path``, oldest first, and delete each once it is in.

    A month that is in the table already, as a run broke off before it was deleted, is only deleted.
    """
    for month in log.months():
        if month not in loads.ticked(spark, f"{path}-taken"):
            take_in(spark, path, table, log.read(month), catalog, month)
        log.delete(month)


def expire_raw_log(spark: SparkSession, base: str) -> DataFrame:
    """The daily engagement table from a log whose months are deleted as soon as the table holds them.

    The job works on its own copy of the log.
    """
    table = DeclaredTable.of(engagement.PRODUCT_IMPRESSIONS, engagement.PRODUCT_ENGAGEMENT_DAILY)
    path = f"{workspace.new_run_dir(spark, 'expire')}/{table.pipeline.table_name}"
    expire_months(spark, MonthlyLog(spark, tables.read_raw_events(spark, base)), path, table, tables.read_catalog(spark, base))
    return read_table(spark, path, table)


# ------------------------------------------------- reference SQL (DuckDB)

_SEARCHES = engagement.staged_product_events_sql().replace("'product_order')", "'product_order', 'product_search')")

VISIT_ACTIVITY_DAILY_SQL = f"""
WITH {_SEARCHES},
results AS (
  SELECT *, CASE WHEN json_type(data, '$.result_count') = 'BOOLEAN' THEN CAST(CAST(json_extract(data, '$.result_count') AS BOOLEAN) AS BIGINT)
                 WHEN json_type(data, '$.result_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(data, '$.result_count') AS BIGINT) END AS result_count
  FROM staged WHERE event_type IN ('product_search', 'product_view', 'product_order'))
SELECT max(_ingested_at) AS _ingested_at, visit_id, {engagement.LOCAL_DAY_SQL} AS date,
       count(*) FILTER (WHERE event_type = 'product_search') AS searches,
       avg(result_count) FILTER (WHERE event_type = 'product_search') AS avg_results,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       avg(dwell_time) FILTER (WHERE event_type = 'product_view') AS avg_dwell_time,
       count(*) FILTER (WHERE event_type = 'product_order') AS orders
FROM results GROUP BY 2, 3
"""
