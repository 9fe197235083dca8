"""Randomly generated request bodies: the Spark validator agrees with the
plain-Python statement of the rules on every one."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmart.operators import validate as v
from eventmart.specs import events_from_dict
from reference_validator import first_error

DECLARED = {
    "product_view": {"schema": {"user_id": "string", "dwell_time": "float", "ts": "timestamp"},
                     "units": {"ts": "ms"}},
    "product_search": {"schema": {"query": "string", "result_count": "int", "has_filters": "boolean"}},
}
EVENTS = events_from_dict(DECLARED)
FIELDS = ["user_id", "dwell_time", "ts", "query", "result_count", "has_filters", "extra"]

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 15, 10 ** 15),
                    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=4))
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
names = st.one_of(st.sampled_from(["product_view", "product_search", "Product_View", "product_view ", "", "x"]),
                  st.integers(0, 3), st.none())


@st.composite
def bodies(draw):
    data = draw(st.dictionaries(st.sampled_from(FIELDS), values, max_size=7))
    envelope = {}
    if draw(st.integers(0, 9)) > 0:
        envelope["event_name"] = draw(names)
    if draw(st.integers(0, 9)) > 0:
        envelope["data"] = data if draw(st.integers(0, 9)) > 0 else draw(values)
    if draw(st.booleans()):
        envelope["sent_at"] = 1
    items = list(envelope.items())
    if draw(st.booleans()):
        items.reverse()
    text = json.dumps(dict(items), indent=draw(st.sampled_from([None, 2])))
    return text


# Made-up request bodies generated for the test.
@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(bodies(), min_size=50, max_size=120))
def test_spark_rules_equal_python_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "body_id long, body string")
    got = {r.body_id: r.error for r in v.validate_events(df, EVENTS).collect()}
    declared = {n: list(spec["schema"].items()) for n, spec in DECLARED.items()}
    for i, t in enumerate(texts):
        assert got[i] == first_error(t, declared), t
