"""Erase the data of users who have not been seen since a date.

Every result goes into a folder of its own and counts once it is finished, so a run that broke off goes
on where it stopped. The receipt comes first: it settles who is erased.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import json as js
from eventmart.functions.time import ntz_lit, utc_wall_clock
from eventmart.operators import incremental as inc
from eventmart.operators import mart as mart_ops
from eventmart.plans import engagement
from eventmart.sources import loads, tables, workspace
from eventmart.specs import EventSpec, Pipeline, pipeline_from_dict

LAST_SEEN_BEFORE = "2026-04-01 00:00:00"
#: For each table, the column that holds JSON text, whether the payload is its member data, and the arrival time.
OWNED = {"raw_events": ("data", False, "ingested_at"), "landed_objects": ("content", True, "last_modified"), "request_bodies": ("body", True, "received_at")}
COUNTS = {"raw_events": "log_rows", "landed_objects": "landed_rows", "request_bodies": "body_rows"}
#: Stored metric tables and the key that they are partitioned by.
METRIC_TABLES = {
    "daily": (engagement.PRODUCT_ENGAGEMENT_DAILY, "date"),
    "product_total": ({**engagement.PRODUCT_ENGAGEMENT_DAILY, "name": "product_total", "group_keys": {"product_id": {}}}, None),
}


def owner(parsed: Column, inner: bool) -> Column:
    """The user whose id a parsed JSON object names, in itself or in its member data; NULL for any other value."""
    return js.as_string(js.member(js.member(parsed, "data") if inner else parsed, "user_id"))


def with_owner(rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with the column __owner. Its JSON text is parsed once, also where rows are chosen by their owner."""
    def owned(df: DataFrame, column: str, inner: bool) -> DataFrame:
        parsed = js.compute_once(df, __parsed=js.parse_single(F.col(column)))
        return parsed.withColumn("__owner", owner(F.col("__parsed"), inner)).drop("__parsed")
    return {name: owned(df, *OWNED[name][:2]) for name, df in rows.items()}


def inactive_users(owned: Mapping[str, DataFrame], before: str) -> DataFrame:
    """Users without a row that arrived at or after ``before``: user_id, last_seen and their rows in each table."""
    def seen(name: str, df: DataFrame) -> DataFrame:
        arrival = F.col(OWNED[name][2])
        arrival = arrival if dict(df.dtypes)[OWNED[name][2]] == "timestamp_ntz" else utc_wall_clock(arrival)
        return df.where("__owner is not null").groupBy(F.col("__owner").alias("user_id")).agg(F.max(arrival).alias("last_seen"), F.count("*").alias("rows")).withColumn("table", F.lit(name))
    counts = [F.coalesce(F.sum(F.when(F.col("table") == name, F.col("rows"))), F.lit(0)).alias(count) for name, count in COUNTS.items()]
    return reduce(DataFrame.unionByName, [seen(name, df) for name, df in owned.items()]).groupBy("user_id").agg(
        F.max("last_seen").alias("last_seen"), *counts).where(F.col("last_seen") < ntz_lit(before))


def _stored_once(df: DataFrame, folder: str, name: str) -> DataFrame:
    """What a finished earlier attempt stored under this name, else df, stored now."""
    if name not in loads.finished_loads(df.sparkSession, folder):
        loads.write_load(df, folder, name)
    return df.sparkSession.read.schema(df.schema).parquet(loads.finished_loads(df.sparkSession, folder)[name])


def metric_source(log: DataFrame, catalog: Mapping[str, EventSpec]) -> DataFrame:
    """What all metric tables read of a log, parsed and stored once."""
    source = engagement.mart_source(log, catalog, engagement.daily_pipeline())
    return workspace.cut_lineage(source.drop("visit_id", "request_id", "dwell_time"))


def metric_rows(log: DataFrame, catalog: Mapping[str, EventSpec], pipeline: Pipeline) -> DataFrame:
    return mart_ops.derive_group_keys(engagement.mart_source(log, catalog, pipeline), pipeline.group_keys)


def forget_groups(spark: SparkSession, path: str, pipeline: Pipeline, partition: str | None, erased: DataFrame, remaining: DataFrame) -> None:
    """Compute the groups of ``erased`` rows anew from the ``remaining`` ones; groups without any are gone."""
    schema, keys = engagement.mart_schema(pipeline), pipeline.key_names
    inc.finish_interrupted(spark, path, partition, schema, keys)
    touched = workspace.cut_lineage(erased.select(*keys).distinct())
    left = remaining.alias("l").join(touched.alias("r"), inc.null_safe_match(keys), "left_semi")
    kept = inc.read_stored(spark, path, schema).alias("l").join(touched.alias("r"), inc.null_safe_match(keys), "left_anti")
    inc.replace_table(spark, path, kept.unionByName(mart_ops.aggregate_groups(left, pipeline)), partition, schema)


def erase_users(spark: SparkSession, rows: Mapping[str, DataFrame], catalog: Mapping[str, EventSpec], root: str, before: str = LAST_SEEN_BEFORE) -> DataFrame:
    """Store the tables ``rows`` (named as in OWNED) below ``root`` without the users last seen before a date,
    and take these out of the metric tables in ``root``/marts. Returns the receipt, a row for each erased user."""
    owned = with_owner(rows)
    receipt = _stored_once(inactive_users(owned, before), f"{root}/receipt", "users")
    gone = receipt.select(F.col("user_id").alias("__owner"))
    kept = {name: _stored_once(df.join(gone, "__owner", "left_anti").drop("__owner"), f"{root}/tables", name) for name, df in owned.items()}
    erased = owned["raw_events"].join(gone, "__owner", "left_semi").drop("__owner")
    gone_rows, left_rows = metric_source(erased, catalog), metric_source(kept["raw_events"], catalog)
    for name, (spec, partition) in METRIC_TABLES.items():
        pipeline = pipeline_from_dict(spec)
        keyed = [mart_ops.derive_group_keys(rows, pipeline.group_keys) for rows in (gone_rows, left_rows)]
        forget_groups(spark, f"{root}/marts/{name}", pipeline, partition, *keyed)
    return receipt


def erase_inactive_users(spark: SparkSession, base: str) -> DataFrame:
    """Store two metric tables from the log, then erase inactive users from them and from all tables that hold events."""
    catalog, root = tables.read_catalog(spark, base), workspace.new_run_dir(spark, "erasure")
    rows = {"raw_events": tables.read_raw_events(spark, base), "landed_objects": tables.read_landed_objects(spark, base),
            "request_bodies": tables.read_request_bodies(spark, base)}
    source = metric_source(rows["raw_events"], catalog)
    for name, (spec, partition) in METRIC_TABLES.items():
        pipeline = pipeline_from_dict(spec)
        keyed = mart_ops.derive_group_keys(source, pipeline.group_keys)
        inc.write_partitioned(mart_ops.aggregate_groups(keyed, pipeline), f"{root}/marts/{name}", partition, pipeline.key_names)
    return erase_users(spark, rows, catalog, root)
