"""Readers for the service's stored tables.

Every reader takes the folder that holds the tables; nothing here names a
location. Tables are Parquet, one folder or file per table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.specs import EventSpec, catalog_from_table

RAW_LOG_COLUMNS = ("event_name", "ingested_at", "data")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_raw_events(spark: SparkSession, base: str) -> DataFrame:
    """The raw event log: event_name, ingested_at (UTC wall clock), data (JSON text)."""
    return read_table(spark, base, "raw_events").select(
        F.col("event_name"), F.col("ingested_at").cast("timestamp_ntz"), F.col("data"))


def read_request_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Received request bodies: body_id, received_at (instant), body (text as sent)."""
    return read_table(spark, base, "request_bodies").select("body_id", "received_at", "body")


def read_landed_objects(spark: SparkSession, base: str) -> DataFrame:
    """Objects of the landing bucket: object_key, last_modified, content."""
    return read_table(spark, base, "landed_objects").select("object_key", "last_modified", "content")


def read_catalog(spark: SparkSession, base: str) -> dict[str, EventSpec]:
    """Declared events from the event_fields catalog table."""
    return catalog_from_table(spark.read.parquet(table_path(base, "event_fields")))
