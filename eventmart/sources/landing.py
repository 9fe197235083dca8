"""The landing area and the raw event log.

Accepted events land as JSON records, one line per event, in folders
``event_name=<name>/date=<UTC arrival day>/``. A record is
``{"body_id", "event_name", "ingested_at", "data"}`` with ``ingested_at`` an
ISO-8601 instant with microseconds and a ``+00:00`` offset, and ``data`` the
payload object with every key kept. ``body_id`` is the delivery id: writes
skip ids already landed, so re-running a load or replaying a micro-batch never
lands an event twice.

The raw log is Parquet partitioned by ``event_name``:
``(object_key, event_name, ingested_at TIMESTAMP_NTZ, data STRING)``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import json as js
from eventmart.functions.time import ntz_lit, utc_wall_clock
from eventmart.operators.incremental import distinct_days, on_days, path_exists, rebalanced

LANDING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
LANDING_SCHEMA = "body_id BIGINT, ingested_at TIMESTAMP, data VARIANT, event_name STRING, date DATE"
REJECTS_SCHEMA = "body_id BIGINT, received_at TIMESTAMP, body STRING, error STRING, date DATE"
QUARANTINE_SCHEMA = "object_key STRING, reason STRING, content STRING"
RAW_SCHEMA = "object_key STRING, ingested_at TIMESTAMP_NTZ, data STRING, event_name STRING"
LANDED_LOG_SCHEMA = "body_id BIGINT, ingested_at TIMESTAMP_NTZ, data STRING, event_name STRING"

# ISO-8601 instant with a UTC offset, fraction optional (up to six digits).
ISO_INSTANT_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def stamp_ingestion(accepted: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add the UTC arrival time (``ingested_at``, microseconds) and its UTC date.

    ``clock`` is an instant column; the current time when omitted.
    """
    instant = clock if clock is not None else F.current_timestamp()
    return (accepted.withColumn("ingested_at", utc_wall_clock(instant))
            .withColumn("arrival_date", F.to_date(F.col("ingested_at"))))


def landing_key(event_name: Column, ingested_at_instant: Column,
                id_fields: Sequence[Column]) -> Column:
    """``<event>/date=<UTC day>/<f1>-<f2>-...-<epoch ms>.json``.

    Field values go in verbatim. Callers keep only rows whose id fields are
    all present; equal keys may occur and are only names, nothing is dropped.
    """
    day = utc_wall_clock(ingested_at_instant).cast("date").cast("string")
    ms = F.unix_millis(ingested_at_instant).cast("string")
    return F.concat(event_name, F.lit("/date="), day, F.lit("/"),
                    F.concat_ws("-", *id_fields, ms), F.lit(".json"))


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Landed records: body_id, ingested_at (instant), data (VARIANT), event_name, date."""
    return (spark.read.schema(LANDING_SCHEMA)
            .option("timestampFormat", LANDING_TIME_FORMAT)
            .json(landing))


def in_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of a date-partitioned table in the days ``new`` writes to.

    The days are collected (one value per calendar day, a short list) and
    become a partition filter, so older partitions are never listed or read.
    """
    return stored.where(on_days("date", distinct_days(new, "date")))


def write_landing(records: DataFrame, landing: str) -> None:
    """Append accepted records not landed before (by ``body_id``).

    ``records``: body_id, event_name, received_at (instant), data (JSON text).
    Previously landed ids are looked up only in the arrival days being written:
    copies of a delivery share its arrival time, hence its day folder.
    """
    out = records.select(
        "body_id", "event_name",
        F.col("received_at").alias("ingested_at"),
        js.parse(F.col("data")).alias("data"),
        F.to_date(utc_wall_clock(F.col("received_at"))).alias("date"))
    spark = records.sparkSession
    if path_exists(spark, landing):
        landed = in_days(read_landing(spark, landing), out).select("date", "body_id")
        out = out.join(landed, ["date", "body_id"], "left_anti")
    (rebalanced(out, "event_name", "date").write.mode("append").partitionBy("event_name", "date")
     .option("timestampFormat", LANDING_TIME_FORMAT).option("timeZone", "UTC")
     .json(landing))


def write_rejects(rejected: DataFrame, path: str) -> None:
    """Append rejected bodies (body_id, received_at, body, error) not stored before."""
    out = rejected.select("body_id", "received_at", "body", "error",
                          F.to_date(utc_wall_clock(F.col("received_at"))).alias("date"))
    spark = rejected.sparkSession
    if path_exists(spark, path):
        stored = in_days(spark.read.schema(REJECTS_SCHEMA).parquet(path), out).select("date", "body_id")
        out = out.join(stored, ["date", "body_id"], "left_anti")
    rebalanced(out, "date").write.mode("append").partitionBy("date").parquet(path)


def _as_log_rows(landed: DataFrame) -> DataFrame:
    return landed.select("body_id", "event_name", utc_wall_clock(F.col("ingested_at")).alias("ingested_at"), F.to_json("data").alias("data"))


def landed_records(spark: SparkSession, landing: str) -> DataFrame:
    """Landed records as rows: body_id, event_name, ingested_at (UTC wall clock), data (JSON text)."""
    return _as_log_rows(read_landing(spark, landing))


def parse_landed_objects(objects: DataFrame) -> DataFrame:
    """Classify landed objects as event records or not.

    A record is a single JSON object whose ``event_name`` is a non-empty
    string, whose ``ingested_at`` is ISO-8601 text with a UTC offset, and whose
    ``data`` is a non-empty object. Returns ``object_key``, ``content``,
    ``event_name``, ``ingested_at`` (UTC wall clock), ``data`` (JSON text) and
    ``reason`` (NULL for records).
    """
    parsed = js.compute_once(objects, _v=js.parse_single(F.col("content")))
    pv = F.col("_v")
    name = js.as_string(js.member(pv, "event_name"))
    stamp = js.as_string(js.member(pv, "ingested_at"))
    data = js.member(pv, "data")
    well_formed = F.coalesce(stamp.rlike(ISO_INSTANT_WITH_OFFSET), F.lit(False))
    instant = F.when(well_formed, F.try_to_timestamp(stamp))
    is_obj = F.coalesce(js.is_object(pv), F.lit(False))
    reason = (F.when(~is_obj, F.lit("not a JSON object"))
              .when(F.coalesce(F.length(name) == 0, F.lit(True)), F.lit("event_name missing or empty"))
              .when(instant.isNull(), F.lit("ingested_at missing or not an ISO-8601 instant with offset"))
              .when(~F.coalesce(js.is_nonempty_object(data), F.lit(False)), F.lit("data missing or empty")))
    return parsed.select(
        "object_key", "content",
        F.when(reason.isNull(), name).alias("event_name"),
        F.when(reason.isNull(), utc_wall_clock(instant)).alias("ingested_at"),
        F.when(reason.isNull(), F.to_json(data)).alias("data"),
        reason.alias("reason"),
    )


def _append_unseen(records: DataFrame, path: str, key: str, schema: str) -> None:
    """Append records to a raw log, skipping those whose ``key`` is already there.

    Stored keys are looked up within the arrival-time range of the new rows;
    the log is written in arrival order, so Parquet row-group statistics on
    ``ingested_at`` skip the rest of the history.
    """
    spark = records.sparkSession
    out = records.select(key, "ingested_at", "data", "event_name").dropDuplicates([key])
    if path_exists(spark, path):
        bounds = out.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        if bounds[0] is None:
            return
        stored = (spark.read.schema(schema).parquet(path)
                  .where(F.col("ingested_at").between(ntz_lit(bounds[0]), ntz_lit(bounds[1])))
                  .select(key))
        out = out.join(stored, [key], "left_anti")
    rebalanced(out, "event_name").write.mode("append").partitionBy("event_name").parquet(path)


def append_raw(records: DataFrame, raw_path: str) -> None:
    """Append record rows (object_key, event_name, ingested_at, data) to the raw
    log, skipping object keys already loaded."""
    _append_unseen(records, raw_path, "object_key", RAW_SCHEMA)


def append_quarantine(rejects: DataFrame, path: str) -> None:
    """Append non-record objects (object_key, reason, content) not quarantined before."""
    spark = rejects.sparkSession
    out = rejects.select("object_key", "reason", "content").dropDuplicates(["object_key"])
    if path_exists(spark, path):
        out = out.join(spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("object_key"), ["object_key"], "left_anti")
    out.write.mode("append").parquet(path)


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The stored raw log, columns in log order."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(
        "object_key", "event_name", "ingested_at", "data")


def load_raw_from_landing(spark: SparkSession, landing: str, raw_path: str) -> DataFrame:
    """Append landed JSON records that the raw log lacks (Parquet partitioned by event_name).

    The landing folder is read as a stream that ends with the last file present. Its checkpoint beside
    the log remembers the files, so the next load opens only new ones. A load that broke off repeats
    its last files, and delivery ids that are in the log are skipped.

    Returns the raw log as ``(event_name, ingested_at, data)``. The landing
    records keep microseconds and their payload as a JSON object; the raw log
    stores the payload as JSON text. Stored rows are never rewritten.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        _append_unseen(_as_log_rows(batch), raw_path, "body_id", LANDED_LOG_SCHEMA)

    files = spark.readStream.schema(LANDING_SCHEMA).option("timestampFormat", LANDING_TIME_FORMAT).json(landing)
    files.writeStream.foreachBatch(append).option("checkpointLocation", f"{raw_path}-loaded").trigger(availableNow=True).start().awaitTermination()
    log = spark.read.schema(LANDED_LOG_SCHEMA).parquet(raw_path) if path_exists(spark, raw_path) else spark.createDataFrame([], LANDED_LOG_SCHEMA)
    return log.select("event_name", "ingested_at", "data")
