"""New event declarations, recovered rows and the nightly run, on small made-up rows and the odd tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventmart.functions import hashing
from eventmart.operators import validate as v
from eventmart.plans import engagement, ingestion, nightly
from eventmart.sources import landing, tables, workspace
from helpers import normalise, parses

AT = dt.datetime(2026, 3, 2, 12, 0, 0, 5)


@pytest.fixture(scope="module")
def made_up(spark, odd_dir):
    """Tables with a few made-up rows and the stored event catalog."""
    base = workspace.new_run_dir(spark, "made_up")
    tables.read_table(spark, odd_dir, "event_fields").write.parquet(f"{base}/event_fields.parquet")
    log = [("page_ping", AT, '{"user_id": "u", "ts": 7}'), ("page_ping", AT, '{"ts": "x"}'),
           ("product_share", AT, '{"user_id": "u", "product_id": "p", "ts": 1000}'),
           ("Product _View", AT, '{"user_id": "u", "dwell_time": 2.5, "ts": 1000}'), ("product_viewed", AT, "{}")]
    spark.createDataFrame(log, "event_name string, ingested_at timestamp_ntz, data string").write.parquet(f"{base}/raw_events.parquet")
    view = {"user_id": "u", "visit_id": "v", "product_id": "p", "request_id": "r", "ts": 1}
    bodies = [(1, {"event_name": "product_view", "data": view}), (2, {"event_name": "page_ping", "data": {"user_id": "u", "ts": 1, "more": [1]}}),
              (3, {"event_name": "PAGE_PING", "data": {"user_id": "u", "ts": 1}}), (4, {"event_name": "product_view", "data": {**view, "dwell_time": 1.5}}),
              (5, {"event_name": "PRODUCT_CLICK", "data": {"user_id": 5}})]
    rows = spark.createDataFrame([(k, json.dumps(b)) for k, b in bodies], "body_id long, body string")
    rows.select("body_id", F.timestamp_micros(F.lit(1_772_452_800_000_005)).alias("received_at"), "body").write.parquet(f"{base}/request_bodies.parquet")
    return base


def test_canonical_text_of_rare_keys_and_long_numbers(spark):
    digits = "0." + "123456789" * 5
    texts = {'{"\U0001F600": 1, "ﬀ": 2}': '{"ﬀ":2,"\U0001F600":1}', f'{{"a": {digits}, "b": 1e2}}': f'{{"a":{digits},"b":100}}', f'{{"a": {digits}}}': f'{{"a":{digits}}}'}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", hashing.canonical(F.col("t")).alias("c")).collect()
    assert {r.t: r.c for r in rows} == texts


def test_nightly_runs_equal_full_builds(spark, odd_dir, monkeypatch):
    catalog, objects = tables.read_catalog(spark, odd_dir), tables.read_landed_objects(spark, odd_dir)
    raw = tables.read_raw_events(spark, odd_dir)
    root = workspace.new_run_dir(spark, "nightly")
    nightly.store_source(spark, root, raw, catalog, nightly.HISTORY)
    nightly.refresh_marts(spark, root)
    # The first night dies after it loaded its records; the second has to make up for it.
    with monkeypatch.context() as broken:
        broken.setattr(nightly, "refresh_marts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_run(spark, root, objects.where("xxhash64(object_key) % 2 = 0"), catalog)
    nightly.nightly_run(spark, root, objects, catalog)
    found = normalise(map(tuple, nightly.all_marts(spark, root).collect()))
    nightly.nightly_run(spark, root, objects, catalog)
    assert normalise(map(tuple, nightly.all_marts(spark, root).collect())) == found

    records = landing.parse_landed_objects(objects).where("reason is null").dropDuplicates(["object_key"])
    everything = workspace.cut_lineage(raw.unionByName(records.select(*raw.columns)))
    assert records.count() > 0
    daily = engagement.engagement_mart(everything, catalog).collect()
    assert normalise(("daily", r.user_id, r.product_id, r.date and dt.datetime.combine(r.date, dt.time()), r._ingested_at, *r[4:]) for r in daily) == normalise(k for k in found.elements() if k[0] == "daily")
    hourly = engagement.engagement_mart(everything, catalog, engagement.PRODUCT_ENGAGEMENT_HOURLY).collect()
    assert normalise(("hourly", None, r.product_id, r.hour, r._ingested_at, *r[3:]) for r in hourly) == normalise(k for k in found.elements() if k[0] == "hourly")
    weekly = engagement.engagement_mart(everything, catalog, engagement.PRODUCT_ENGAGEMENT_WEEKLY).collect()
    assert normalise(("weekly", r.user_id, r.product_id, r.week and dt.datetime.combine(r.week, dt.time()), r._ingested_at, *r[4:]) for r in weekly) == normalise(k for k in found.elements() if k[0] == "weekly")


def test_landed_records_are_appended_once(spark, odd_dir):
    run = workspace.new_run_dir(spark, "append")
    ingestion.ingest(ingestion._validated(spark, odd_dir), f"{run}/landing", f"{run}/rejects")
    first = landing.load_raw_from_landing(spark, f"{run}/landing", f"{run}/raw").count()
    assert first > 0 and landing.load_raw_from_landing(spark, f"{run}/landing", f"{run}/raw").count() == first


def test_landed_objects_are_parsed_once_for_all_their_columns(spark, odd_dir):
    # One parse for the value, two that show whether the text holds anything else.
    parsed = landing.parse_landed_objects(tables.read_landed_objects(spark, odd_dir))
    assert parses(parsed.where("reason is null and ingested_at is not null")) == 3
