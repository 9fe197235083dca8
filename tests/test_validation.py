import json

import pytest

from eventmart.operators import validate as v
from eventmart.plans import ingestion
from eventmart.sources import tables
from helpers import assert_same_rows
from reference_validator import envelope_error, event_name_of, first_error, parse_single


def declared(spark, folder):
    catalog = tables.read_catalog(spark, folder)
    return {name: [(f.name, f.type) for f in spec.fields] for name, spec in catalog.items()}


def distinct_bodies(spark, folder):
    rows = tables.read_request_bodies(spark, folder).collect()
    seen = {}
    for r in rows:
        seen.setdefault(r.body_id, r)
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_validate_events_matches_brute_force(spark, folder):
    events = declared(spark, folder)
    expected = [(r.body_id, r.received_at, event_name_of(r.body), first_error(r.body, events))
                for r in distinct_bodies(spark, folder)]
    got = ingestion.validate_events(spark, folder)
    assert got.columns == ["body_id", "received_at", "event_name", "error"]
    assert_same_rows(got, expected)


def test_check_envelope_matches_brute_force(spark, folder):
    expected = [(r.body_id, envelope_error(r.body)) for r in distinct_bodies(spark, folder)]
    assert_same_rows(ingestion.check_envelope(spark, folder), expected)


def test_field_checks_match_brute_force(spark, folder):
    events = declared(spark, folder)
    known, missing, types = [], [], []
    for r in distinct_bodies(spark, folder):
        if envelope_error(r.body):
            continue
        value = json.loads(r.body)
        name, data = value["event_name"], value["data"]
        known.append((r.body_id, name, name in events, None if name in events else f"Unknown event: {name}"))
        if name not in events:
            continue
        miss = next((f for f, _ in events[name] if f not in data), None)
        missing.append((r.body_id, name, miss, f"Missing field: {miss}" if miss else None))
        from reference_validator import fits
        bad = next(((f, t) for f, t in events[name] if f in data and not fits(data[f], t)), None)
        types.append((r.body_id, name, bad[0] if bad else None, f"{bad[0]} must be {bad[1]}" if bad else None))
    assert_same_rows(ingestion.check_known_event(spark, folder), known)
    assert_same_rows(ingestion.check_required_fields(spark, folder), missing)
    assert_same_rows(ingestion.check_field_types(spark, folder), types)


def test_read_envelopes_matches_brute_force(spark, folder):
    expected = []
    for r in distinct_bodies(spark, folder):
        ok, value = parse_single(r.body)
        is_obj = ok and isinstance(value, dict)
        name = value.get("event_name") if is_obj and isinstance(value.get("event_name"), str) else None
        data = value.get("data", None) if is_obj and "data" in value else None
        has_data = is_obj and "data" in value
        expected.append((r.body_id, is_obj, name, has_data, data, r.body))
    got = ingestion.read_envelopes(spark, folder).collect()
    rows = [(g.body_id, g.is_object, g.event_name, g.data is not None,
             json.loads(g.data) if g.data is not None else None, g.body) for g in got]
    # JSON values compare by value: 0 and 0.0 are the same number.
    assert sorted(rows, key=lambda t: t[0]) == sorted(expected, key=lambda t: t[0])


# Made-up request bodies for the rule-by-rule cases below.
VALID = {"user_id": "u1", "visit_id": "v1", "product_id": "p1", "request_id": "r1",
         "dwell_time": 2.5, "ts": 1700000000000}


def _body(data=VALID, name="product_view", **extra):
    return json.dumps({"event_name": name, "data": data, **extra})


CASES = [
    ("{}", "Invalid JSON"),
    ("[]", "Invalid JSON"),
    ("[1]", "Invalid JSON"),
    ("null", "Invalid JSON"),
    ('"text"', "Invalid JSON"),
    ("not json", "Invalid JSON"),
    (_body()[:-3], "Invalid JSON"),
    (_body() + " trailing", "Invalid JSON"),
    (_body() + "] x", "Invalid JSON"),
    (_body() + "} x", "Invalid JSON"),
    (_body() + ", 1", "Invalid JSON"),
    ('{"event_name":"product_view","event_name":"product_view","data":{}}', "Invalid JSON"),
    ('{"event_name":"product_view","data":{"a":1,"a":2}}', "Invalid JSON"),
    ('{"event_name":"product_view","data":{"n":{"x":1,"x":2}}}', "Invalid JSON"),
    ("  " + _body() + "\n", None),
    (json.dumps({"data": VALID}), "event_name and data required"),
    (_body(name=""), "event_name and data required"),
    (_body(name=7), "Unknown event: 7"),
    (_body(data={}), "event_name and data required"),
    (_body(data=[1]), "event_name and data required"),
    (json.dumps({"event_name": "product_view"}), "event_name and data required"),
    (_body(name="Product_View"), "Unknown event: Product_View"),
    (_body(name="product_view "), "Unknown event: product_view "),
    (_body(data={k: x for k, x in VALID.items() if k != "visit_id"}), "Missing field: visit_id"),
    (_body(data={**VALID, "user_id": 7}), "user_id must be string"),
    (_body(data={**VALID, "user_id": None}), "user_id must be string"),
    (_body(data={**{k: x for k, x in VALID.items() if k != "visit_id"}, "user_id": 7}), "user_id must be string"),
    (_body(data={**VALID, "dwell_time": 3}), "dwell_time must be float"),
    ('{"event_name":"product_view","data":{"user_id":"u","visit_id":"v","product_id":"p","request_id":"r","dwell_time":3.0,"ts":1}}', None),
    ('{"event_name":"product_view","data":{"user_id":"u","visit_id":"v","product_id":"p","request_id":"r","dwell_time":3e0,"ts":1}}', None),
    (_body(data={**VALID, "ts": "2024-01-01T00:00:00Z"}), "ts must be timestamp"),
    (_body(data={**VALID, "ts": 1.5}), "ts must be timestamp"),
    (_body(data={**VALID, "ts": True}), None),
    (_body(data={**VALID, "extra": {"nested": [1, 2]}}), None),
    (_body(sent_at=1), None),
]


def test_rule_cases(spark, sf_dir):
    catalog = tables.read_catalog(spark, sf_dir)
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "body_id long, body string")
    got = {r.body_id: r.error for r in v.validate_events(df, catalog).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == want, (text, got[i], want)


def test_null_body_is_invalid(spark, sf_dir):
    catalog = tables.read_catalog(spark, sf_dir)
    df = spark.createDataFrame([(1, None)], "body_id long, body string")
    assert v.validate_events(df, catalog).first().error == "Invalid JSON"


def test_int_and_boolean_fields(spark):
    from eventmart.specs import events_from_dict
    events = events_from_dict({"e": {"schema": {"n": "int", "b": "boolean"}}})
    bodies = [('{"event_name":"e","data":{"n":12,"b":true}}', None),
              ('{"event_name":"e","data":{"n":true,"b":false}}', None),
              ('{"event_name":"e","data":{"n":12.0,"b":true}}', "n must be int"),
              ('{"event_name":"e","data":{"n":1,"b":1}}', "b must be boolean"),
              ('{"event_name":"e","data":{"n":1,"b":"true"}}', "b must be boolean")]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(bodies)], "body_id long, body string")
    got = {r.body_id: r.error for r in v.validate_events(df, events).collect()}
    assert [got[i] for i in range(len(bodies))] == [w for _, w in bodies]
