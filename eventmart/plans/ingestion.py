"""Ingestion jobs: validate received request bodies, land accepted events,
quarantine rejects, and load landed objects into the raw log.

Every job first reduces the received bodies to one row per delivery id (the
delivery log can repeat a whole row), then works on that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import json as js
from eventmart.functions.time import utc_wall_clock
from eventmart.operators import validate as v
from eventmart.operators.incremental import rebalanced
from eventmart.plans import engagement
from eventmart.sources import landing, tables, workspace


def _bodies(spark: SparkSession, base: str) -> DataFrame:
    return v.distinct_bodies(tables.read_request_bodies(spark, base))


def _validated(spark: SparkSession, base: str) -> DataFrame:
    """One verdict per delivery."""
    return v.validate_events(_bodies(spark, base), tables.read_catalog(spark, base))


def _stored_verdicts(spark: SparkSession, base: str, *columns: str | Column) -> DataFrame:
    """``columns`` of the verdicts, materialised. Jobs that split or filter verdicts
    need that: a filter on ``error`` would otherwise be pushed below the
    projection and evaluate every rule a second time."""
    return workspace.cut_lineage(_validated(spark, base).select("error", *columns))


def validate_events(spark: SparkSession, base: str) -> DataFrame:
    """Each delivery with its first validation error (NULL when accepted)."""
    return _validated(spark, base).select("body_id", "received_at", "event_name", "error")


def check_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Is each body a usable JSON object with an event name and a payload?"""
    return v.check_envelope(_bodies(spark, base))


def check_known_event(spark: SparkSession, base: str) -> DataFrame:
    """Usable envelopes flagged by whether their event name is declared."""
    return v.check_known_event(_bodies(spark, base), tables.read_catalog(spark, base))


def check_required_fields(spark: SparkSession, base: str) -> DataFrame:
    """First absent declared field per body of a declared event."""
    return v.check_required_fields(_bodies(spark, base), tables.read_catalog(spark, base))


def check_field_types(spark: SparkSession, base: str) -> DataFrame:
    """First present declared field of the wrong JSON type per body of a declared event."""
    return v.check_field_types(_bodies(spark, base), tables.read_catalog(spark, base))


def read_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Bodies split into event name and payload, original text kept."""
    return v.read_envelopes(_bodies(spark, base))


def rejected_bodies(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine of rejected requests, written as a table and read back."""
    rejected = _stored_verdicts(spark, base, "body_id", "received_at", F.when(F.col("error").isNotNull(), F.col("body")).alias("body")).where(F.col("error").isNotNull())
    path = workspace.new_run_dir(spark, "rejected_bodies")
    landing.write_rejects(rejected, path)
    return spark.read.schema(landing.REJECTS_SCHEMA).parquet(path).select("body_id", "received_at", "body", "error")


def rejection_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily rejected bodies by error kind, with the day's received total."""
    return rejection_counts(_stored_verdicts(spark, base, "received_at"))


def rejection_counts(validated: DataFrame) -> DataFrame:
    """(day, error_kind) counts of rejections over one-row-per-delivery verdicts."""
    day = F.to_date(utc_wall_clock(F.col("received_at")))
    per_day = validated.select(day.alias("day"), v.error_kind(F.col("error")).alias("error_kind"))
    received = per_day.groupBy("day").agg(F.count(F.lit(1)).alias("received"))
    rejected = (per_day.where(F.col("error_kind").isNotNull())
                .groupBy("day", "error_kind").agg(F.count(F.lit(1)).alias("rejected")))
    # One row per day with rejections; the per-day totals are a small side.
    return (rejected.join(received, ["day"])
            .select("day", "error_kind", "rejected", "received",
                    (F.col("rejected") / F.col("received")).alias("share")))


def stamp_ingestion(spark: SparkSession, base: str) -> DataFrame:
    """Accepted deliveries stamped with UTC arrival time and date (the clock is received_at)."""
    accepted = _stored_verdicts(spark, base, "body_id", "event_name", "received_at").where(F.col("error").isNull())
    return landing.stamp_ingestion(accepted, F.col("received_at")).select(
        "body_id", "event_name", "ingested_at", "arrival_date")


def landing_key(spark: SparkSession, base: str) -> DataFrame:
    """Landing object name of each accepted event with string user, request and product ids."""
    payload = js.parse(F.col("data"))
    ids = [js.as_string(js.member(payload, k)).alias(k) for k in ("user_id", "request_id", "product_id")]
    verdicts = _stored_verdicts(spark, base, "body_id", "event_name", "received_at", *ids)
    named = verdicts.where("error is null and user_id is not null and request_id is not null and product_id is not null")
    return named.select("body_id", landing.landing_key(
        F.col("event_name"), F.col("received_at"), [F.col("user_id"), F.col("request_id"), F.col("product_id")]).alias("landing_key"))


def ingest(validated: DataFrame, landing_path: str, rejects_path: str) -> None:
    """Land accepted records and quarantine rejects; both skip ids already written.

    The verdicts are checkpointed once so the two writes do not validate twice.
    """
    accepted, rejected = v.split_validated(workspace.cut_lineage(validated))
    landing.write_landing(accepted, landing_path)
    landing.write_rejects(rejected, rejects_path)


def ingest_request_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Batch ingestion: validate, land accepted events as JSON, keep rejects.

    Returns the landed records read back from the landing folder.
    """
    run = workspace.new_run_dir(spark, "ingest")
    ingest(_validated(spark, base), f"{run}/landing", f"{run}/rejects")
    return landing.landed_records(spark, f"{run}/landing")


def load_landed(objects: DataFrame, raw_path: str, quarantine_path: str) -> None:
    """Load landed objects into the raw log; quarantine objects that are not records.

    The classified objects are checkpointed once and feed both writes.
    """
    parsed = workspace.cut_lineage(landing.parse_landed_objects(objects))
    landing.append_raw(parsed.where(F.col("reason").isNull()), raw_path)
    landing.append_quarantine(parsed.where(F.col("reason").isNotNull()), quarantine_path)


def load_landing_into_raw(spark: SparkSession, base: str) -> DataFrame:
    """Load the landing bucket's record objects into the raw log (Parquet by event_name)."""
    run = workspace.new_run_dir(spark, "load_landing")
    load_landed(tables.read_landed_objects(spark, base), f"{run}/raw", f"{run}/quarantine")
    return landing.read_raw(spark, f"{run}/raw")


def landing_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Objects, bytes and time range per landing folder and date partition."""
    objects = tables.read_landed_objects(spark, base)
    second = F.split(F.col("object_key"), "/").getItem(1)
    day_text = F.regexp_extract(second, r"^date=(\d{4}-\d{2}-\d{2})$", 1)
    return (objects.select(
        F.substring_index(F.col("object_key"), "/", 1).alias("folder"),
        F.when(F.col("object_key").contains("/"), F.try_to_date(F.nullif(day_text, F.lit("")), "yyyy-MM-dd"))
        .alias("day"),
        F.octet_length("content").alias("_bytes"),
        "last_modified")
        .groupBy("folder", "day")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("_bytes").alias("total_bytes"),
             F.min("last_modified").alias("first_modified"),
             F.max("last_modified").alias("last_modified")))


def bodies_to_engagement_mart(spark: SparkSession, base: str) -> DataFrame:
    """End to end: bodies → landing → raw log → staging → spine → daily mart.

    Every stage is written, so each can be inspected or re-run on its own.
    """
    catalog = tables.read_catalog(spark, base)
    run = workspace.new_run_dir(spark, "bodies_to_mart")
    ingest(v.validate_events(_bodies(spark, base), catalog), f"{run}/landing", f"{run}/rejects")
    raw = landing.load_raw_from_landing(spark, f"{run}/landing", f"{run}/raw_events")
    group = engagement.impressions_group()
    staged = engagement.staged_group(raw, catalog, group)
    rebalanced(staged, "event_type").write.partitionBy("event_type").parquet(f"{run}/staging")
    stored_staged = spark.read.schema(staged.schema).parquet(f"{run}/staging")
    spine = engagement.spine_ops.build_spine(stored_staged, group)
    spine.write.parquet(f"{run}/int_product_impressions")
    pipeline = engagement.daily_pipeline()
    source = engagement.mart_ops.carry_measures(stored_staged, pipeline)
    mart = engagement.mart_ops.aggregate_groups(
        engagement.mart_ops.derive_group_keys(source, pipeline.group_keys), pipeline)
    return engagement.store_mart(spark, mart, "mart_from_bodies")


# ------------------------------------------------- reference SQL (DuckDB)

LANDING_INVENTORY_SQL = """
SELECT split_part(object_key, '/', 1) AS folder,
       CASE WHEN object_key LIKE '%/%' AND regexp_matches(split_part(object_key, '/', 2), '^date=\\d{4}-\\d{2}-\\d{2}$')
            THEN try_strptime(substr(split_part(object_key, '/', 2), 6), '%Y-%m-%d')::DATE END AS day,
       count(*) AS objects, sum(octet_length(encode(content))) AS total_bytes,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM landed_objects GROUP BY 1, 2
"""
