import datetime as dt
import json
import os
import re


from eventmart.plans import ingestion
from eventmart.sources import landing, tables, workspace
from helpers import assert_same_rows, duck_rows
from reference_validator import first_error, parse_single
from test_validation import declared, distinct_bodies

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")


def utc_naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def accepted_bodies(spark, folder):
    events = declared(spark, folder)
    return [r for r in distinct_bodies(spark, folder) if first_error(r.body, events) is None]


def test_ingest_lands_accepted_and_quarantines_rest(spark, odd_dir):
    events = declared(spark, odd_dir)
    bodies = distinct_bodies(spark, odd_dir)
    run = workspace.new_run_dir(spark, "ingest_test")
    validated = ingestion._validated(spark, odd_dir)
    ingestion.ingest(validated, f"{run}/landing", f"{run}/rejects")
    ingestion.ingest(validated, f"{run}/landing", f"{run}/rejects")  # a rerun adds nothing
    landed = landing.landed_records(spark, f"{run}/landing").collect()
    expected = {r.body_id: r for r in bodies if first_error(r.body, events) is None}
    assert sorted(r.body_id for r in landed) == sorted(expected)
    for r in landed:
        src = expected[r.body_id]
        assert r.event_name == json.loads(src.body)["event_name"]
        assert r.ingested_at == utc_naive(src.received_at)
        assert json.loads(r.data) == json.loads(src.body)["data"]
    rejects = spark.read.parquet(f"{run}/rejects").collect()
    assert sorted(r.body_id for r in rejects) == sorted(r.body_id for r in bodies if r.body_id not in expected)
    assert all(r.error == first_error(r.body, events) for r in rejects)
    local = f"{run}/landing".replace("file:", "")
    text = "".join(open(os.path.join(d, f)).read() for d, _, fs in os.walk(local) for f in fs if f.endswith(".json"))
    stamps = re.findall(r'"ingested_at":"([^"]+)"', text)
    assert stamps and all(re.match(r".*\.\d{6}\+00:00$", s) for s in stamps)


def test_stamp_and_landing_key(spark, sf_dir):
    acc = accepted_bodies(spark, sf_dir)
    stamps = [(r.body_id, json.loads(r.body)["event_name"], utc_naive(r.received_at), utc_naive(r.received_at).date())
              for r in acc]
    assert_same_rows(ingestion.stamp_ingestion(spark, sf_dir), stamps)
    keys = []
    for r in acc:
        d = json.loads(r.body)["data"]
        ids = [d.get(k) for k in ("user_id", "request_id", "product_id")]
        if all(isinstance(x, str) for x in ids):
            t = utc_naive(r.received_at)
            ms = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            name = json.loads(r.body)["event_name"]
            keys.append((r.body_id, f"{name}/date={t.date().isoformat()}/{'-'.join(ids)}-{ms}.json"))
    assert_same_rows(ingestion.landing_key(spark, sf_dir), keys)


def test_rejected_bodies_and_report(spark, sf_dir):
    events = declared(spark, sf_dir)
    bodies = distinct_bodies(spark, sf_dir)
    errors = {r.body_id: first_error(r.body, events) for r in bodies}
    rejected = [(r.body_id, r.received_at, r.body, errors[r.body_id]) for r in bodies if errors[r.body_id]]
    assert_same_rows(ingestion.rejected_bodies(spark, sf_dir), rejected)
    per_day, totals = {}, {}
    for r in bodies:
        day = utc_naive(r.received_at).date()
        totals[day] = totals.get(day, 0) + 1
        e = errors[r.body_id]
        if e:
            kind = e.split(": ")[0]
            per_day[(day, kind)] = per_day.get((day, kind), 0) + 1
    report = [(d, k, n, totals[d], n / totals[d]) for (d, k), n in per_day.items()]
    assert_same_rows(ingestion.rejection_report(spark, sf_dir), report)


def _classify(content):
    ok, value = parse_single(content)
    if not ok or not isinstance(value, dict):
        return None
    name, stamp, data = value.get("event_name"), value.get("ingested_at"), value.get("data")
    if not isinstance(name, str) or not name:
        return None
    if not isinstance(stamp, str) or not ISO.match(stamp):
        return None
    if not isinstance(data, dict) or not data:
        return None
    instant = dt.datetime.fromisoformat(stamp.replace("Z", "+00:00"))
    return name, utc_naive(instant), data


def test_load_landing_matches_brute_force(spark, odd_dir):
    objects = tables.read_landed_objects(spark, odd_dir).collect()
    expected = {}
    for o in objects:
        c = _classify(o.content)
        if c:
            expected[o.object_key] = c
    run = workspace.new_run_dir(spark, "load_test")
    src = tables.read_landed_objects(spark, odd_dir)
    ingestion.load_landed(src, f"{run}/raw", f"{run}/quarantine")
    ingestion.load_landed(src, f"{run}/raw", f"{run}/quarantine")  # loading again adds nothing
    got = landing.read_raw(spark, f"{run}/raw").collect()
    assert sorted(r.object_key for r in got) == sorted(expected)
    for r in got:
        name, ts, data = expected[r.object_key]
        assert (r.event_name, r.ingested_at, json.loads(r.data)) == (name, ts, data)
    quarantined = spark.read.parquet(f"{run}/quarantine").collect()
    assert sorted(q.object_key for q in quarantined) == sorted(o.object_key for o in objects
                                                             if o.object_key not in expected)
    assert all(q.reason for q in quarantined)


def test_landing_inventory(spark, sf_dir, duck):
    assert_same_rows(ingestion.landing_inventory(spark, sf_dir), duck_rows(duck, ingestion.LANDING_INVENTORY_SQL))


def test_bodies_to_mart_equals_mart_of_accepted_bodies(spark, odd_dir):
    from eventmart.plans import engagement
    acc = accepted_bodies(spark, odd_dir)
    raw = spark.createDataFrame(
        [(json.loads(r.body)["event_name"], utc_naive(r.received_at), json.dumps(json.loads(r.body)["data"]))
         for r in acc], "event_name string, ingested_at timestamp_ntz, data string")
    want = engagement.engagement_mart(raw, tables.read_catalog(spark, odd_dir))
    got = ingestion.bodies_to_engagement_mart(spark, odd_dir)
    assert_same_rows(got, [tuple(r) for r in want.collect()])
