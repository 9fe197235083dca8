"""Randomly generated payloads: staged values equal the plain-Python typing."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmart.functions.time import ntz_to_micros
from eventmart.operators.staging import stage_event
from eventmart.specs import events_from_dict
from test_staging import _py_event_id, _py_value

SPEC = events_from_dict({"e": {"schema": {"s": "string", "f": "float", "i": "int", "b": "boolean",
                                          "t": "timestamp"}, "units": {"t": "ms"}}})["e"]

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 16, 10 ** 16),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=5))
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
payloads = st.dictionaries(st.sampled_from(["s", "f", "i", "b", "t", "x", "S"]), values, max_size=6)


# Made-up payloads generated for the test.
@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads, min_size=40, max_size=100))
def test_staged_values_equal_python_typing(spark, objs):
    arrival = dt.datetime(2026, 3, 8, 2, 30, 0, 123456)
    texts = [json.dumps(o) for o in objs]
    raw = spark.createDataFrame([("e", t) for t in texts], "event_name string, data string").select(
        "event_name", F.lit(arrival.isoformat(sep=" ")).cast("timestamp_ntz").alias("ingested_at"), "data")
    # As a number: event times may lie beyond the years that Python's dates hold.
    got = stage_event(raw, SPEC).withColumn("t", ntz_to_micros(F.col("t"))).collect()
    want = []
    for t in texts:
        vals = [_py_value(t, f) for f in SPEC.fields if f.name != "t"]
        ms = json.loads(t).get("t")
        vals.append(int(ms) * 1000 if isinstance(ms, int) and abs(int(ms) * 1000) < 2 ** 63 else None)
        want.append((_py_event_id(t, arrival), *vals, arrival))
    key = lambda row: json.dumps([str(x) for x in row])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
