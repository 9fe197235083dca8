"""Randomly generated rows: the skew-safe operators equal their naive forms."""

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmart.functions.time import minute_bucket
from eventmart.plans.reports import exact_median

BASE = dt.datetime(2026, 3, 1)
rows = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                 st.one_of(st.none(), st.integers(0, 7200)),
                 st.sampled_from(["product_view", "product_click", "product_order"]),
                 st.sampled_from(["e1", "e2", "e3", None]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", None]), st.integers(0, 50).map(lambda x: x / 4)),
                min_size=1, max_size=400))
def test_median_equals_statistics_median(spark, data):
    df = spark.createDataFrame(data, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v").collect()}
    groups = {}
    for k, x in data:
        groups.setdefault(k, []).append(x)
    assert got == {k: (len(xs), statistics.median(xs)) for k, xs in groups.items()}
