"""Stored tables survive interrupted runs, far dates and streams with an empty side."""

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventmart.functions import hashing
from eventmart.operators import incremental as inc
from eventmart.operators import validate as v
from eventmart.plans import engagement, refresh
from eventmart.sources import landing, tables, workspace
from eventmart.specs import Transform
from eventmart.streaming.ingest import ingest_batch
from eventmart.streaming.landing import load_landed
from eventmart.streaming.refresh import refresh_batch
from helpers import assert_same_rows, duck_rows

RAW = "event_name string, ingested_at timestamp_ntz, data string"


def view(ts: int, user: str = "u1") -> str:
    """A made-up product view."""
    return json.dumps({"user_id": user, "visit_id": "v", "product_id": "p", "request_id": "r", "dwell_time": 1.5, "ts": ts})


def test_refresh_after_a_crash_inside_the_overwrite(spark, odd_dir, duck_odd, monkeypatch):
    raw, catalog = refresh._inputs(spark, odd_dir)
    path = refresh.store_initial_mart(spark, raw, catalog, "crash")
    replace = inc._replace_partitions

    def die(spark, merged, path, *rest):
        # The overwrite has removed an old partition and not yet moved the new one in.
        folder = sorted(glob.glob(f"{path.replace('file:', '')}/date=2026-03-3*"))[0]
        os.rename(folder, f"{workspace.shared_root(spark).replace('file:', '')}/lost-{uuid.uuid4().hex}")
        raise RuntimeError("died")

    monkeypatch.setattr(inc, "_replace_partitions", die)
    with pytest.raises(RuntimeError, match="died"):
        refresh.refresh_stored(spark, path, raw, catalog)
    monkeypatch.setattr(inc, "_replace_partitions", replace)
    refresh.refresh_stored(spark, path, raw, catalog)
    assert_same_rows(inc.read_stored(spark, path, refresh.SCHEMA), duck_rows(duck_odd, refresh.REFRESHED_MART_SQL))


def test_upsert_without_partition_column(spark):
    path = workspace.new_run_dir(spark, "plain")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    first.write.parquet(path)
    inc.upsert_by_key(spark, path, spark.createDataFrame([(2, "B"), (None, "C"), (4, "d")], first.schema), ["k"], None, first.schema)
    assert {tuple(r) for r in inc.read_stored(spark, path, first.schema).collect()} == {(1, "a"), (2, "B"), (None, "C"), (4, "d")}
    assert not glob.glob(f"{path.replace('file:', '')}-merged/*")


def test_far_dates_pass_full_build_refresh_and_stream(spark, odd_dir):
    catalog = tables.read_catalog(spark, odd_dir)
    old, new = dt.datetime(2026, 3, 5), dt.datetime(2026, 4, 20)
    micros = 1_773_000_000_000_000  # microseconds where milliseconds belong: the year 58154
    raw = spark.createDataFrame([("product_view", old, view(1_773_000_000_000)), ("product_view", new, view(micros)), ("product_view", new, view(micros, "u2"))], RAW)

    def rows(df):
        return sorted(tuple(r) for r in df.select("user_id", F.col("date").cast("string"), "impressions").collect())

    full = rows(engagement.engagement_mart(raw, catalog))
    path = refresh.store_initial_mart(spark, raw, catalog, "far")
    refresh.refresh_stored(spark, path, raw, catalog)
    assert rows(inc.read_stored(spark, path, refresh.SCHEMA)) == full
    run = workspace.new_run_dir(spark, "far_stream")
    step = refresh_batch(catalog, f"{run}/mart")
    step(raw.where(F.col("ingested_at") < F.lit(new)), 0)
    step(raw.where(F.col("ingested_at") >= F.lit(new)), 1)
    assert rows(inc.read_stored(spark, f"{run}/mart", refresh.SCHEMA)) == full


def test_streams_whose_first_batch_has_an_empty_side(spark, odd_dir):
    catalog = tables.read_catalog(spark, odd_dir)
    run, when = workspace.new_run_dir(spark, "sides"), dt.datetime(2026, 3, 5)
    good = json.dumps({"event_name": "product_view", "data": json.loads(view(1_773_000_000_000))})
    step = ingest_batch(catalog, f"{run}/landing", f"{run}/rejects")
    for k, body in enumerate([good, "{}", good, "[]"]):
        step(spark.createDataFrame([(k, when, body)], "body_id long, received_at timestamp, body string"), k)
    assert landing.landed_records(spark, f"{run}/landing").count() == 2
    assert spark.read.schema(landing.REJECTS_SCHEMA).parquet(f"{run}/rejects").count() == 2

    step = refresh_batch(catalog, f"{run}/mart")
    step(spark.createDataFrame([("page_ping", when, "{}")], RAW), 0)
    step(spark.createDataFrame([("product_view", when, view(1_773_000_000_000))], RAW), 1)
    assert inc.read_stored(spark, f"{run}/mart", refresh.SCHEMA).count() == 1


def test_object_delivered_twice_in_a_batch_loads_once(spark):
    run = workspace.new_run_dir(spark, "twice")
    record = json.dumps({"event_name": "product_view", "ingested_at": "2026-03-05T00:00:00+00:00", "data": {"a": 1}})
    objects = spark.createDataFrame([("k", record), ("k", record), ("bad", "{}"), ("bad", "{}")], "object_key string, content string")
    load_landed(objects, f"{run}/raw", f"{run}/quarantine")
    load_landed(objects, f"{run}/raw", f"{run}/quarantine")
    assert landing.read_raw(spark, f"{run}/raw").count() == 1
    assert spark.read.parquet(f"{run}/quarantine").count() == 1


def test_invalid_body_names_no_event_and_long_integers_are_integers(spark, odd_dir):
    catalog = tables.read_catalog(spark, odd_dir)
    long_int = view(0).replace('"ts": 0', '"ts": 100000000000000000000')
    whole_float = view(0).replace("1.5", "100000000000000000000")
    bodies = [f'{{"event_name": "product_view", "data": {view(0)}}} tail', f'{{"event_name": "product_view", "data": {long_int}}}',
              f'{{"event_name": "product_view", "data": {whole_float}}}', f'{{"event_name": "product_view", "data": {view(0).replace("1.5", "12.0")}}}']
    rows = v.validate_events(spark.createDataFrame(list(enumerate(bodies)), "body_id long, body string"), catalog).orderBy("body_id").collect()
    assert [(r.event_name, r.error) for r in rows] == [(None, "Invalid JSON"), ("product_view", None), ("product_view", "dwell_time must be float"), ("product_view", None)]


def test_number_forms_and_names_that_are_no_text(spark, odd_dir):
    catalog, ok = tables.read_catalog(spark, odd_dir), view(0)
    cases = [
        ("5", ok, "Unknown event: 5"), ("true", ok, "Unknown event: True"), ("2.5", ok, "Unknown event: 2.5"),
        ("0", ok, "event_name and data required"), ("false", ok, "event_name and data required"), ("5", "{}", "event_name and data required"),
        ('"product_view"', ok.replace('"ts": 0', '"ts": ' + "7" * 45), None), ('"product_view"', ok.replace("1.5", "7" * 45), "dwell_time must be float"),
        ('"product_view"', ok.replace("1.5", "12345678901234567890.0"), None), ('"product_view"', ok.replace('"ts": 0', '"ts": 12345678901234567890.0'), "ts must be timestamp"),
        ('"product_view"', ok.replace("1.5", "1e400"), None), ('"product_view"', ok.replace('"ts": 0', '"ts": 3e0'), "ts must be timestamp")]
    bodies = [(i, f'{{"event_name": {name}, "data": {data}}}') for i, (name, data, _) in enumerate(cases)]
    rows = v.validate_events(spark.createDataFrame(bodies, "body_id long, body string"), catalog).orderBy("body_id").collect()
    assert [r.error for r in rows] == [error for _, _, error in cases]


def test_event_ids_of_numbers_beyond_double_range(spark):
    texts = {'{"a": 1e400}': '{"a":1' + "0" * 400 + "}", '{"a": -25.0e-999999999}': '{"a":-25e-999999999}', '{"a": 100e2000}': '{"a":1e2002}'}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", hashing.canonical(F.col("t")).alias("c")).collect()
    assert {r.t: r.c for r in found} == texts


def test_a_first_write_that_broke_off_is_built_in_full(spark, odd_dir):
    raw, catalog, pipeline = tables.read_raw_events(spark, odd_dir), tables.read_catalog(spark, odd_dir), engagement.daily_pipeline()
    source, path = engagement.mart_source(raw, catalog, pipeline), f"{workspace.new_run_dir(spark, 'broken')}/mart"
    full = engagement.engagement_mart(raw, catalog)
    latest = full.orderBy(F.desc("_ingested_at")).first().date
    full.where(F.col("date") == F.lit(latest)).write.partitionBy("date").parquet(path)
    fs, success = inc._fs(spark, f"{path}/_SUCCESS")
    fs.delete(success, False)
    inc.refresh_mart(spark, path, source, pipeline, engagement.MART_SCHEMA)
    assert_same_rows(inc.read_stored(spark, path, engagement.MART_SCHEMA), full.collect())


def test_quoted_function_names_are_refused():
    for name in ("`reflect`", "reflect", "a.b", "x y", ""):
        with pytest.raises(ValueError):
            Transform(name)
