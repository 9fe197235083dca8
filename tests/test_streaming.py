"""Streaming jobs on small made-up rows: several batches, replays, restarts."""

import contextlib
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventmart.operators.incremental import read_stored
from eventmart.plans import engagement
from eventmart.sources import landing, loads
from eventmart.specs import events_from_dict
from eventmart.streaming import ingest, refresh, rejections, volume
from helpers import assert_same_rows

EVENTS = events_from_dict({
    "product_view": {"schema": {"user_id": "string", "visit_id": "string", "product_id": "string",
                                "request_id": "string", "dwell_time": "float", "ts": "timestamp"},
                     "units": {"ts": "ms"}},
    "product_click": {"schema": {"user_id": "string", "visit_id": "string", "product_id": "string",
                                 "request_id": "string", "ts": "timestamp"}, "units": {"ts": "ms"}},
    "product_add_to_cart": {"schema": {"user_id": "string", "visit_id": "string", "product_id": "string",
                                       "request_id": "string", "ts": "timestamp"}, "units": {"ts": "ms"}},
    "product_order": {"schema": {"user_id": "string", "visit_id": "string", "product_id": "string",
                                 "request_id": "string", "ts": "timestamp"}, "units": {"ts": "ms"}},
})


def ms(text):
    return int((dt.datetime.fromisoformat(text) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def payload(user, product, request, ts, dwell=None):
    d = {"user_id": user, "visit_id": "v1", "product_id": product, "request_id": request, "ts": ms(ts)}
    if dwell is not None:
        d["dwell_time"] = dwell
    return json.dumps(d)


# Made-up raw rows in three arrival batches; the second holds a late view of
# an earlier day and the third a row arriving exactly at an earlier mark.
BATCHES = [
    [("product_view", "2024-01-15 15:00:01", payload("u1", "p1", "r1", "2024-01-15 15:00:00", 2.0)),
     ("product_click", "2024-01-15 15:00:11", payload("u1", "p1", "r1", "2024-01-15 15:00:10")),
     ("product_view", "2024-01-16 05:00:00", payload("u1", "p1", "r2", "2024-01-16 04:59:59", 4.0)),
     ("product_view", "2024-01-16 05:00:01", payload("u1", "p1", "r2", "2024-01-16 05:00:00", 10.0)),
     ("product_add_to_cart", "2024-01-16 12:00:01", payload("u2", "p1", "r3", "2024-01-16 12:00:00")),
     ("product_order", "2024-01-16 12:00:01", payload("u2", "p1", "r3", "2024-01-16 12:00:00"))],
    [("product_view", "2024-01-18 00:00:00", payload("u1", "p1", "r1", "2024-01-15 14:59:00", 9.0)),
     ("product_click", "2024-01-18 06:00:01", payload("u3", "p2", "r4", "2024-01-18 06:00:00"))],
    [("product_click", "2024-01-18 06:00:01", payload("u4", "p2", "r5", "2024-01-18 06:00:00")),
     ("product_view", "2024-01-18 00:00:00", payload(None, "p1", None, "2024-01-15 14:59:00", 1.0))],
]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, "event_name string, t string, data string").select(
        "event_name", F.col("t").cast("timestamp_ntz").alias("ingested_at"), "data")


def test_refresh_batches_replays_and_restart(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = refresh.refresh_batch(EVENTS, f"{run}/mart")
    seen = []
    for i, rows in enumerate(BATCHES):
        batch = raw_frame(spark, rows)
        step(batch, i)
        step(batch, i)  # a replayed micro-batch
        seen += rows
        got = read_stored(spark, f"{run}/mart", engagement.MART_SCHEMA)
        want = engagement.engagement_mart(raw_frame(spark, seen), EVENTS)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    got = {(r.user_id, r.product_id, r.date): r for r in
           read_stored(spark, f"{run}/mart", engagement.MART_SCHEMA).collect()}
    first = got[("u1", "p1", dt.date(2024, 1, 15))]
    assert (first.impressions, first.avg_dwell_time, first.clicks) == (3, 5.0, 1)
    assert got[("u1", "p1", dt.date(2024, 1, 16))].impressions == 1


def test_totals_of_many_batches_are_merged(spark, monkeypatch):
    monkeypatch.setattr(loads, "MERGED_AT_ONCE", 3)
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/mart"
    rows = [r for b in BATCHES for r in b]
    step = refresh.refresh_batch(EVENTS, path)
    for i in range(9):
        step(raw_frame(spark, [rows[i % len(rows)]]), i)
    step(raw_frame(spark, rows[:1]), 0)  # a replay of a batch that was merged
    assert len(loads.finished_loads(spark, f"{path}-totals")) == 1
    assert len(loads.replaced_folders(spark, f"{path}-totals")) == 12
    step(raw_frame(spark, rows[:1]), 9)
    seen = [rows[i % len(rows)] for i in range(9)] + rows[:1]
    want = engagement.engagement_mart(raw_frame(spark, seen), EVENTS)
    assert_same_rows(read_stored(spark, path, engagement.MART_SCHEMA), want.collect())


def test_a_merge_that_broke_off_is_repeated(spark, monkeypatch):
    folder, schema = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/rows", "k long, load string"
    monkeypatch.setattr(loads, "MERGED_AT_ONCE", 2)
    for k in range(2):
        loads.write_load(spark.range(k, k + 1).toDF("k"), folder, f"l{k}")
    loads.tick_off(spark, f"{folder}-done", ["l0", "l1"])
    write = loads.write_load

    def die(*_):
        raise RuntimeError("died")

    for attempt in (die, write):
        monkeypatch.setattr(loads, "write_load", attempt)
        with pytest.raises(RuntimeError) if attempt is die else contextlib.nullcontext():
            loads.merge_loads(spark, folder, f"{folder}-done", schema)
        assert sorted(r.k for r in loads.read_loads(spark, folder, schema).collect()) == [0, 1]
    assert loads.known_loads(spark, folder) > {"l0", "l1"} and len(loads.finished_loads(spark, folder)) == 1


def test_refresh_stream_from_files_with_restart(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{run}/source"
    for phase in (BATCHES[:2], BATCHES[2:]):
        for rows in phase:
            raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(source)
        stream = (spark.readStream.schema("event_name string, ingested_at timestamp_ntz, data string")
                  .option("maxFilesPerTrigger", 1).parquet(source))
        q = refresh.start_refresh_stream(stream, EVENTS, f"{run}/mart", f"{run}/checkpoint", {"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
    all_rows = [r for b in BATCHES for r in b]
    got = read_stored(spark, f"{run}/mart", engagement.MART_SCHEMA)
    want = engagement.engagement_mart(raw_frame(spark, all_rows), EVENTS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def bodies(spark, rows):
    return spark.createDataFrame(rows, "body_id long, t string, body string").select(
        "body_id", F.to_timestamp(F.concat("t", F.lit("+00:00"))).alias("received_at"), "body")


def test_ingest_batches_are_idempotent(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = ingest.ingest_batch(EVENTS, f"{run}/landing", f"{run}/rejects")
    env = lambda d: json.dumps({"event_name": "product_view", "data": json.loads(d)})
    good = env(payload("u1", "p1", "r1", "2024-01-15 15:00:00", 2.0))
    rows1 = [(1, "2024-01-15 15:00:01.123456", good), (1, "2024-01-15 15:00:01.123456", good),
             (2, "2024-01-15 15:00:02", "{}")]
    rows2 = [(1, "2024-01-15 15:00:01.123456", good), (3, "2024-01-15 15:00:04", good)]
    step(bodies(spark, rows1), 0)
    step(bodies(spark, rows1), 0)
    step(bodies(spark, rows2), 1)
    landed = landing.landed_records(spark, f"{run}/landing").orderBy("body_id").collect()
    assert [r.body_id for r in landed] == [1, 3]
    assert landed[0].ingested_at == dt.datetime(2024, 1, 15, 15, 0, 1, 123456)
    rejected = spark.read.parquet(f"{run}/rejects").collect()
    assert [(r.body_id, r.error) for r in rejected] == [(2, "Invalid JSON")]
    files = [f for _, _, fs in os.walk(f"{run}/landing") for f in fs if f.endswith(".json")]
    text = "".join(open(os.path.join(dp, f)).read() for dp, _, fs in os.walk(f"{run}/landing")
                   for f in fs if f.endswith(".json"))
    assert files and ".123456+00:00" in text


def test_volume_and_rejection_partials_merge(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = BATCHES[0] + [BATCHES[0][0]]
    vol_step_rows = raw_frame(spark, rows)
    from eventmart.streaming.common import write_batch_partition
    write_batch_partition(volume.batch_volume(vol_step_rows), f"{run}/vol", 0)
    write_batch_partition(volume.batch_volume(raw_frame(spark, [BATCHES[0][0]])), f"{run}/vol", 1)
    write_batch_partition(volume.batch_volume(raw_frame(spark, [BATCHES[0][0]])), f"{run}/vol", 1)
    got = {(r.event_name, r.hour): (r.row_count, r.distinct_rows)
           for r in volume.hourly_volume(spark, f"{run}/vol").collect()}
    assert got[("product_view", dt.datetime(2024, 1, 15, 15))] == (3, 1)
    step_rows = [(1, "2024-01-15 15:00:01", "{}"), (2, "2024-01-15 16:00:01", "[")]
    from eventmart.operators import validate as v
    for i in (0, 0, 1):
        verdicts = v.validate_events(bodies(spark, step_rows), EVENTS).select("body_id", "received_at", "error")
        write_batch_partition(verdicts, f"{run}/rej", i)
    daily = rejections.daily_rejections(spark, f"{run}/rej").collect()
    assert [(r.error_kind, r.rejected, r.received) for r in daily] == [("Invalid JSON", 2, 2)]
