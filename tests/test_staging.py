import datetime as dt
import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmart.functions.hashing import canonical_text
from eventmart.plans import engagement, hygiene
from eventmart.sources import tables
from helpers import assert_same_rows, parses

EPOCH = dt.datetime(1970, 1, 1)


def _py_value(data, field):
    """Brute-force typing of one payload member by its declaration."""
    try:
        obj = json.loads(data)
    except ValueError:
        return None
    if not isinstance(obj, dict) or field.name not in obj:
        return None
    x = obj[field.name]
    if field.type == "string":
        return x if isinstance(x, str) else None
    if field.type == "float":
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
    if field.type in ("int", "timestamp"):
        if isinstance(x, bool):
            x = int(x)
        if not isinstance(x, int) or not -(2 ** 63) <= x < 2 ** 63:
            return None
        if field.type == "int":
            return x
        per = {"s": 1_000_000, "ms": 1_000, "us": 1}[field.unit]
        try:
            return EPOCH + dt.timedelta(microseconds=x * per)
        except OverflowError:
            return "out-of-range"
    if field.type == "boolean":
        return x if isinstance(x, bool) else None
    return None


def _py_event_id(data, ingested_at):
    text = canonical_text(data) + ingested_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@pytest.mark.parametrize("event", ["product_view", "product_click", "product_add_to_cart",
                                   "product_order", "product_search"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_staging_matches_brute_force(spark, sf_dir, odd_dir, event, which):
    folder = sf_dir if which == "sf" else odd_dir
    spec = tables.read_catalog(spark, folder)[event]
    raw = tables.read_raw_events(spark, folder).where(F.col("event_name") == event).collect()
    expected = []
    for r in raw:
        values = [_py_value(r.data, f) for f in spec.fields]
        if "out-of-range" in values:
            continue
        expected.append((_py_event_id(r.data, r.ingested_at), *values, r.ingested_at))
    got = engagement.stage_declared(spark, folder, event)
    assert got.columns == ["event_id", *spec.field_names, "_ingested_at"]
    assert_same_rows(got, expected, places=9)
    assert spark.table(f"stg_{event}").count() == len(raw)


def test_event_id_hash_matches_brute_force(spark, sf_dir):
    raw = {(r.event_name, r.ingested_at, r.data) for r in tables.read_raw_events(spark, sf_dir).collect()}
    expected = [(n, t, d, _py_event_id(d, t)) for n, t, d in raw]
    assert_same_rows(hygiene.event_id_hash(spark, sf_dir), expected)


# Made-up payloads exercising the canonical text rules.
CANONICAL_CASES = [
    ('{"b":1,"a":2}', '{"a":2,"b":1}'),
    ('{ "a" : [ 1 , 2 ] }', '{"a":[1,2]}'),
    ('{"x":3.0,"y":2.50,"z":1e2,"w":1.5e-7,"v":-0.0}', '{"v":0,"w":0.00000015,"x":3,"y":2.5,"z":100}'),
    ('{"s":"caf\\u00e9 \\n\\t\\u001f\\u007f/"}', '{"s":"café \\n\\t\\u001f\x7f/"}'),
    ('{"s":"\\b\\f\\r\\"\\\\"}', '{"s":"\\b\\f\\r\\"\\\\"}'),
    ('{"n":{"d":null,"c":true,"b":false}}', '{"n":{"b":false,"c":true,"d":null}}'),
    ('{"big":12345678901234567890123}', '{"big":12345678901234567890123}'),
]


def test_canonical_cases_in_spark(spark):
    from eventmart.functions.hashing import canonical
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CANONICAL_CASES)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", canonical(F.col("t")).alias("c")).collect()}
    for i, (_, want) in enumerate(CANONICAL_CASES):
        assert got[i] == want, (CANONICAL_CASES[i][0], got[i], want)
        assert canonical_text(CANONICAL_CASES[i][0]) == want


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10 ** 12, 10 ** 12) | st.text(max_size=8)
    | st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-1000, max_value=1000),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=5), children, max_size=4),
    max_leaves=10)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(max_size=5), json_values, min_size=1, max_size=5), st.booleans(), st.booleans())
def test_canonical_ignores_key_order_spacing_and_escapes(obj, ascii_escapes, indent):
    def plain(o):
        if isinstance(o, dict):
            return {k: plain(v) for k, v in o.items()}
        if isinstance(o, list):
            return [plain(v) for v in o]
        return float(o) if hasattr(o, "as_tuple") else o
    value = plain(obj)
    a = json.dumps(value, ensure_ascii=ascii_escapes, indent=2 if indent else None)
    b = json.dumps(dict(reversed(list(value.items()))), ensure_ascii=not ascii_escapes)
    assert canonical_text(a) == canonical_text(b)


def test_filters_on_staged_columns_do_not_parse_payloads_again(spark, small_dir):
    raw, catalog = tables.read_raw_events(spark, small_dir), tables.read_catalog(spark, small_dir)
    staged = engagement.staged_group(raw, catalog, engagement.impressions_group(), with_id=False)
    assert parses(staged.where("ts is not null and user_id is not null and dwell_time > 1")) == 1
    assert parses(engagement.engagement_mart(raw, catalog).where("date = date'2026-03-08'")) == 1
