import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.operators import mart as mart_ops
from eventmart.specs import Transform, events_from_rows, pipeline_from_dict

BASE = {"name": "p", "source": "s", "source_row_differentiator": "event_type",
        "incremental_time_field": "_ingested_at", "group_keys": {"k": {"type": "string"}},
        "metrics": {"n": {"event": "a", "agg": "count"}}}


def spec(**over):
    return {**BASE, **over}


def test_spec_errors():
    with pytest.raises(ValueError):
        pipeline_from_dict(spec(metrics={"n": {"event": "a", "agg": "sum"}}))
    with pytest.raises(ValueError):
        pipeline_from_dict(spec(metrics={"n": {"event": "a", "agg": "avg"}}))
    with pytest.raises(ValueError):
        pipeline_from_dict(spec(metrics={"n": {"event": "a", "agg": "avg", "fields": ["x", "y"]}}))
    with pytest.raises(ValueError):
        pipeline_from_dict(spec(group_keys={"d": {"transforms": ["DATE"]}}))
    with pytest.raises(ValueError):
        pipeline_from_dict(spec(group_keys={"d": {"field": "ts"}}))
    with pytest.raises(ValueError):
        pipeline_from_dict(spec(group_keys={"d": {"field": "ts", "transforms": [{"name": "ROUND", "args": ["2"]}]}}))
    with pytest.raises(ValueError):
        Transform("reflect", ("java.lang.System", "exit"), 0)
    with pytest.raises(ValueError):
        events_from_rows([{"event_name": "e", "field_pos": 1, "field_name": "x", "field_type": "string"},
                          {"event_name": "e", "field_pos": 2, "field_name": "x", "field_type": "int"}])


def test_transform_chain_first_is_outermost(spark):
    p = pipeline_from_dict(spec(group_keys={"k": {"field": "v", "transforms": [
        "UPPER", {"name": "CONCAT", "args": ["it's 100%"], "field_pos": 0}, "TRIM"]}}))
    df = spark.createDataFrame([(" ab ",)], "v string")
    got = mart_ops.derive_group_keys(df, p.group_keys).first().k
    assert got == "AB" + "IT'S 100%"


# Made-up staged rows for two event types with the same initials and a
# repeated view (same event id twice).
ROWS = [("product_view", "e1", "k1", 2.0, "2024-01-01 00:00:01"),
        ("product_view", "e1", "k1", 2.0, "2024-01-01 00:00:01"),
        ("product_view", "e2", "k1", 4.0, "2024-01-01 00:00:02"),
        ("page_view", "e3", "k1", 100.0, "2024-01-01 00:00:03"),
        ("product_click", "e4", None, None, "2024-01-01 00:00:04")]


def staged(spark):
    return spark.createDataFrame(ROWS, "event_type string, event_id string, k string, dwell_time double, t string") \
        .withColumn("_ingested_at", F.col("t").cast("timestamp_ntz")).drop("t")


def test_count_only_and_same_initials(spark):
    p = pipeline_from_dict(spec(metrics={
        "views": {"event": "product_view", "agg": "count"},
        "page_views": {"event": "page_view", "agg": "count"},
        "avg_pv": {"event": "product_view", "agg": "avg", "fields": ["dwell_time"]},
        "avg_page": {"event": "page_view", "agg": "avg", "fields": ["dwell_time"]}}))
    src = mart_ops.carry_measures(staged(spark), p)
    got = {r.k: r for r in mart_ops.build_mart(src, p).collect()}
    assert (got["k1"].views, got["k1"].page_views) == (3, 1)
    assert got["k1"].avg_pv == pytest.approx(8.0 / 3) and got["k1"].avg_page == 100.0
    assert got[None].views == 0 and got[None].avg_pv is None
    assert got["k1"]._ingested_at == dt.datetime(2024, 1, 1, 0, 0, 3)
    only_counts = pipeline_from_dict(spec(metrics={"views": {"event": "product_view", "agg": "count"}}))
    assert mart_ops.build_mart(staged(spark), only_counts).columns == ["_ingested_at", "k", "views"]


def test_join_back_counts_repeats_once_each(spark):
    p = pipeline_from_dict(spec(metrics={"avg_pv": {"event": "product_view", "agg": "avg", "fields": ["dwell_time"]},
                                         "views": {"event": "product_view", "agg": "count"}}))
    spine = staged(spark).drop("dwell_time")
    views = staged(spark).where(F.col("event_type") == "product_view")
    got = {r.k: r for r in mart_ops.build_mart(spine, p, {"product_view": views}).collect()}
    # Three view rows (two copies of e1): mean over three values, not over nine.
    assert got["k1"].views == 3 and got["k1"].avg_pv == pytest.approx(8.0 / 3)
